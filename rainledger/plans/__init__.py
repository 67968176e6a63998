"""Batch jobs that chain operators and publish the results to a warehouse.

Functions that return changes only plan the writes, so a larger job can publish several tables in
one commit. The other jobs commit their own changes.
"""
