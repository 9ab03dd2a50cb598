"""Data quality checks: profiling, validation rules and reconciliation."""
