"""Shared test utilities: synthetic input tables and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
