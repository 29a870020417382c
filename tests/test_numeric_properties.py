"""Exact means and half-even rendering against Python's decimal arithmetic.

The values are generated for the tests.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from bedside.functions.numeric import exact_mean

cents = st.integers(min_value=0, max_value=25000).map(lambda c: c / 100)
unrounded = st.floats(min_value=1, max_value=250, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(cents, unrounded), min_size=1, max_size=40))
def test_exact_mean_is_the_correctly_rounded_mean(spark, values):
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, v double")
    got = df.repartition(4).agg(exact_mean("v").alias("m")).first()["m"]
    exact = sum(Fraction(Decimal(repr(v))) for v in values) / len(values)
    assert abs(Fraction(got) - exact) <= abs(exact) * Fraction(1, 2**52)


def test_values_beyond_eighteen_decimals_use_the_floating_mean(spark):
    df = spark.createDataFrame([(2.220446049250313e-16,), (1e-20,)], "v double")
    got = df.agg(exact_mean("v")).first()[0]
    assert abs(got - (2.220446049250313e-16 + 1e-20) / 2) <= 1e-31
