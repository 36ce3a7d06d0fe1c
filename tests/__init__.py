"""Tests for the library. All generated voters, names and files are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.compare")
