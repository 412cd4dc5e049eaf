"""Test suite for orderlake."""

import pytest

pytest.register_assert_rewrite("tests.support")
