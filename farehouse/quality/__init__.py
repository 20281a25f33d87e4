"""Data quality checks, violation reports, freshness, and reconciliation between layers."""
