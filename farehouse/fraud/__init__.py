"""Fraud detection jobs, from trip-level checks to rider-driver network analysis."""
