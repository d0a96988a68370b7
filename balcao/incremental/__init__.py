"""Incremental table updates between daily refreshes, using files delivered after the export.

The tables are stored in the `live` layer. Each step writes only the changed rows and commits
atomically. Steps are idempotent, safe to interrupt and independent of load order.
"""
