"""All names, phone numbers, addresses, tokens and malformed documents in these tests are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
