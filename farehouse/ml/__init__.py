"""Spark ML models built on the staging tables, trained on all rows before a cutoff date.

Jobs that persist a model accept ``retrain=False`` to score with the saved model instead.
"""
