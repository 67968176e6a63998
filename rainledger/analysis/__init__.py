"""Rainfall statistics and network checks computed from the warehouse's tables."""
