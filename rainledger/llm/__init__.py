"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. See ``README.md`` in this directory for an overview.
"""
