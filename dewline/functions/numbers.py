"""Parsing, comparing and rounding measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used in threshold comparisons, so floating-point noise does not trigger alerts.
COMPARISON_DECIMALS = 6

_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def finite_or_null(number: Column) -> Column:
    """Return ``number`` as a double, or null if it is NaN or infinite.

    ``x % inf`` is ``x`` for finite values and NaN otherwise. Unlike a conditional, this references
    ``number`` only once, so the expression tree does not double in size at each nesting level.
    """
    return F.nanvl(number % float("inf"), F.lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def _is_greater(left: Column, right: Column, rounded_comparison: Column) -> Column:
    """Check ``left > right``, rounding only near ties to avoid the slow conversion to decimal."""
    is_close = F.abs(left - right) < 2 * 10.0**-COMPARISON_DECIMALS
    return F.when(is_close, rounded_comparison).otherwise(left > right)


def exceeds(left: Column, right: Column) -> Column:
    """Check whether ``left > right`` after rounding both to six decimal places."""
    return _is_greater(
        left,
        right,
        F.round(left, COMPARISON_DECIMALS) > F.round(right, COMPARISON_DECIMALS),
    )


def exceeds_setting(value: Column, threshold: Column) -> Column:
    """Check whether ``value > threshold`` after rounding only ``value`` to six decimal places."""
    return _is_greater(
        value, threshold, F.round(value, COMPARISON_DECIMALS) > threshold
    )


def reaches(left: Column, right: Column) -> Column:
    """Check whether ``left >= right`` after rounding both to six decimal places."""
    return ~exceeds(right, left)


def round_prediction(number: Column) -> Column:
    """Round the exact binary value to two decimal places, half to even, like Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so 2.675 becomes 2.68.
    """
    return F.call_function("format_number", number, F.lit("0.00")).try_cast("double")
