"""Exact numeric helpers: sums and means of money, ratios, correlation.

Spark's decimal average rounds to six places before any final rounding, which
can be a cent off on large groups. The helpers here keep sums in whole cents and
round the exact quotient once, in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_cents(amount: Column) -> Column:
    """A 2-place amount as a whole number of cents."""
    return (amount * 100).cast(T.DecimalType(38, 0))


def mean_cents(total_cents: Column, count: Column) -> Column:
    """total_cents / count rounded once, half away from zero, as 2-place money.

    NULL when count is 0 or NULL. Uses exact integer division:
    sign(s) * ((2|s| + n) div 2n).
    """
    s = total_cents.cast(T.DecimalType(38, 0))
    n = count.cast(T.DecimalType(38, 0))
    num = F.abs(s) * 2 + n
    den = n * 2
    # Exact floor division: subtract the remainder, then divide an exact multiple.
    q = ((num - F.pmod(num, den)) / den).cast(T.DecimalType(38, 0))
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast(T.DecimalType(38, 0)) / F.lit(100)).cast(T.DecimalType(18, 2)))


def mean_money(total: Column, count: Column) -> Column:
    """Exact mean of money values from their sum and count, rounded once to cents."""
    return mean_cents(to_cents(total), count)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double from exact integers; NULL on a zero divisor."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def money_sum(col: Column) -> Column:
    """Aggregate: sum of amounts as decimal(18,2)."""
    return F.sum(col).cast(T.DecimalType(18, 2))


def guarded_corr(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation, NULL for fewer than two pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast(T.DoubleType()))
    ys = F.when(both, y.cast(T.DoubleType()))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    # Rounding can push |r| a hair past 1; clamp into the valid range.
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
