"""A ride-hailing warehouse on Spark: from append-only raw tables to tested marts and reports."""

__version__ = "0.1.0"
