"""Batch jobs that write warehouse tables.

When given an export directory but no warehouse, a job writes to a new scratch warehouse under the
cluster's shared directory, so it can be tested without affecting existing tables.
"""
