"""Tests for the repostnet library."""

import pytest

pytest.register_assert_rewrite("tests.support")
