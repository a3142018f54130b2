"""Integer sums and rounded means without overflow or floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

_WORD_BASE = 2**32


def exact_sum(value: Column) -> Column:
    """Sum bigints into a decimal. Summing the high and low words as bigints is faster than a single decimal sum."""
    high = F.sum(_int_div(value, lit(_WORD_BASE)))
    low = F.sum(value % _WORD_BASE)
    return high.cast("decimal(20,0)") * _WORD_BASE + low.cast("decimal(20,0)")


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a decimal rounded to two places (half away from zero), or null if the count is 0."""
    remainder = total % count
    cents = _int_div(
        remainder * 200 + when(remainder < 0, -count).otherwise(count), count * 2
    )
    return when(
        count > 0,
        (_int_div(total, count) + cents.cast("decimal(3,0)") / 100).cast(
            "decimal(22,2)"
        ),
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, divisor)
