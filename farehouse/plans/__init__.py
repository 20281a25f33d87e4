"""End-to-end warehouse pipelines run by a scheduler: ingestion, builds, quality gates and exports."""
