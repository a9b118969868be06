"""Library test suite. All people, companies, reports and files in the test data are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
