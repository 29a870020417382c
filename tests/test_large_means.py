"""Exact means of values too large to sum exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bedside.functions.numeric import exact_mean


@pytest.mark.parametrize("values", [[9e19, 9e19], [9e14] * 200, [1e300, 3e300], [9e16, 1.0], [1e-25, 3e-25], [-9e19, 9e19, 3.0]])
def test_mean_of_extreme_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(exact_mean(F.col("v"))).first()[0] == pytest.approx(sum(values) / len(values))
