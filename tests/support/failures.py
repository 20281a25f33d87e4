"""Fault injection helpers that crash a job just before or after a commit."""

from contextlib import contextmanager
from unittest.mock import patch

from farehouse.sources.files import Journal


class SimulatedCrash(RuntimeError):
    pass


@contextmanager
def crash_before_commit():
    """Simulate a crash after all data files are written but before any table commit."""
    with patch.object(Journal, "add", side_effect=SimulatedCrash("made-up crash")):
        yield


@contextmanager
def crash_after_commit():
    """Simulate a crash right after the first table commit, before a stream can checkpoint it."""
    original_add = Journal.add

    def add_and_crash(journal, entry):
        original_add(journal, entry)
        raise SimulatedCrash("made-up crash")

    with patch.object(Journal, "add", add_and_crash):
        yield
