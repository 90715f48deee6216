"""Data quality checks for the source tables, and source-to-mart reconciliation reports."""
