"""Data quality: cross-table checks, audits of individual issues, and alerts."""
