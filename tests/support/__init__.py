"""Helpers for building test data and asserting on results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
