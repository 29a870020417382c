"""Numeric column expressions: exact means, half-even rounding, breach tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale used to sum readings exactly.  A double is converted through its
# shortest decimal text, so readings with two decimals (or whole numbers) sum
# without error, and unrounded readings are carried to 1e-18.
EXACT_SUM_TYPE = DecimalType(38, 18)


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def exact_mean(value: str | Column) -> Column:
    """Aggregate: mean of the non-null values, summed exactly.

    NaN anywhere gives NaN, no non-null value gives null.  Values that are
    whole cents (most readings) are summed as integer cents; any other finite
    value is summed as DECIMAL(38, 18) from its shortest decimal text.  The
    mean therefore does not depend on the order in which partial sums meet,
    and readings averaging exactly 100 give exactly 100.  The decimal path
    runs only for the rows that need it, so the aggregate costs about what a
    floating-point mean does.  Groups take the floating-point mean where an
    exact sum overflows, or where a value is infinite or has more than 18
    decimals.
    """
    v = col_of(value)
    whole = F.when(~F.isnan(v) & (v == F.rint(v * F.lit(100.0)) / F.lit(100.0)), F.rint(v * F.lit(100.0)))
    cents = whole.try_cast("long")
    as_decimal = v.try_cast(EXACT_SUM_TYPE)
    rest = F.when(cents.isNull() & (as_decimal.cast("double") == v), as_decimal)
    return mean_of_parts(F.count(v), F.count(cents), F.count(rest), F.try_sum(cents), F.try_sum(rest), F.avg(v))


def mean_of_parts(n: Column, n_cents: Column, n_rest: Column, cents: Column, rest: Column, floating: Column) -> Column:
    """The mean of ``n`` values from their sum in whole cents and the sum of the others.

    ``floating`` is the mean where the exact sums don't cover all values or overflowed.
    """
    # A sum over no rows is 0; a null over some rows is an overflow and must stay null.
    zero = F.lit(0).cast(EXACT_SUM_TYPE)
    sum_of = lambda count, total: F.when(count == 0, zero).otherwise(total.try_cast(EXACT_SUM_TYPE))
    total = F.try_add(F.try_divide(sum_of(n_cents, cents), F.lit(100)), sum_of(n_rest, rest))
    exact = F.try_divide(total, n).cast("double")
    return F.when(n == 0, F.lit(None).cast("double")).when((n_cents + n_rest == n) & exact.isNotNull(), exact).otherwise(floating)


def round_half_even(value: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, exact halves to even (null and NaN pass).

    ``bround`` rounds the double's shortest decimal text, which is the exact
    mean whenever that mean has a short decimal form, so 116.995 gives
    117.0 and 100.0025 gives 100.0, as decimal arithmetic would.
    """
    return F.bround(col_of(value), digits)


def is_breach(avg: str | Column, threshold: float) -> Column:
    """True when ``avg > threshold`` strictly; null and NaN never breach."""
    a = col_of(avg)
    return F.coalesce((a > F.lit(float(threshold))) & ~F.isnan(a), F.lit(False))


def breach_level(avg: str | Column) -> Column:
    """The average as a comparable level: null and NaN become -infinity.

    ``breach_level(avg) > t`` equals ``is_breach(avg, t)`` for every t, which
    lets one aggregate answer many thresholds at once.
    """
    a = col_of(avg)
    return F.when(a.isNull() | F.isnan(a), F.lit(float("-inf"))).otherwise(a)
