"""Exact amount weights for the per-customer weighted score.

The customer score is ``floor(sum(w * score) / sum(w))`` where ``w`` is the
principal rounded half up to a whole millionth.  Summing doubles would make
the truncated result depend on row order and partitioning, so the weights are
integer micro-units held as DECIMAL and the quotient is taken exactly.
DECIMAL sums of weighted scores stay exact far beyond 1e20 loans of the
largest valid size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000
# Valid principal stays below 9e12, i.e. 13 integer digits plus 6 decimals.
_MICRO_DECIMAL = "decimal(20,6)"
WEIGHT_TYPE = "decimal(19,0)"
SCORE_TYPE = "decimal(3,0)"


def micro_units(amount: Column) -> Column:
    """Principal rounded half up to millionths, as an integral DECIMAL(19,0)."""
    return (amount.try_cast(_MICRO_DECIMAL) * F.lit(MICRO)).cast(WEIGHT_TYPE)


def weighted_score(weight: Column, score: Column) -> Column:
    return weight * score.cast(SCORE_TYPE)


def floor_quotient(numerator: Column, denominator: Column) -> Column:
    """``floor(numerator / denominator)`` for integral DECIMALs with a positive denominator.

    The remainder is removed first, so the decimal division is exact and no
    rounding of the quotient can push it over an integer.  0 without weight.
    Sums that fit whole numbers of 64 bits, as nearly all do, are divided as such,
    which is exact too and much faster.
    """
    small, divisor = numerator.try_cast("bigint"), denominator.try_cast("bigint")
    fast = F.when(small >= 0, F.call_function("div", small, divisor))
    remainder = F.pmod(numerator, denominator)
    quotient = F.try_divide(numerator - remainder, denominator)
    return F.when(denominator > 0, F.coalesce(fast, quotient.cast("bigint"))).otherwise(F.lit(0).cast("bigint"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, for reporting the untruncated mean."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# Money values below 9e12, carried to 18 decimal places.
EXACT_MONEY = "decimal(31,18)"


def exact_sum(value: Column) -> Column:
    """Sum of doubles that does not depend on row order or partitioning.

    Each value is taken to 18 decimal places and summed as DECIMAL, so the
    total is the same on any cluster layout; the result is a double again.
    """
    return F.sum(value.try_cast(EXACT_MONEY)).cast("double")


# Customer totals have no such bound; twelve decimal places leave room for 26 digits before the point.
EXACT_TOTAL = "decimal(38,12)"


def exact_total_sum(total: Column) -> Column:
    """Like :func:`exact_sum` for values that are sums themselves, of any number of loans."""
    return F.sum(total.cast(EXACT_TOTAL)).cast("double")


def exact_partial_sum(value: Column) -> Column:
    """Like :func:`exact_sum` but left as DECIMAL, for partial sums merged later."""
    return F.sum(value.try_cast(EXACT_MONEY))
