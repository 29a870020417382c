"""The row comparison of the tests tells NaN from null."""

import pyarrow as pa
import pytest

from tests.conftest import assert_same_rows


def test_nan_is_not_null():
    nan, null = pa.table({"x": [1.0, float("nan")]}), pa.table({"x": [1.0, None]})
    assert_same_rows(nan, nan)
    with pytest.raises(AssertionError):
        assert_same_rows(nan, null)
