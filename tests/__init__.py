"""Library tests. All accounts, amounts and models are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.sql_comparison")
