"""Readers and writers for raw inputs, warehouse tables and scratch space."""
