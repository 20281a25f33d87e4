"""Streaming jobs that maintain tables from file streams of the raw tables.

Each job resumes from a checkpoint stored in its target table's directory and returns that table
once the stream stops.
"""
