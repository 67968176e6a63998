"""Readers for landing zone files and Parquet inputs, and the warehouse storage layer."""
