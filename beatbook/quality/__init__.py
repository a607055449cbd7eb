"""Data quality checks: column profiling, export validation and cross-system reconciliation."""
