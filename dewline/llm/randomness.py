"""A battery of statistical tests of whether a string was drawn at random, in built-in functions.

A generated key is a sequence of independent, uniform symbols of some encoding. Names, paths and
placeholders are not. Four statistics test this, and they are built to be nearly independent for a
random string, so that Fisher's method can combine them:

* chi-squared of the counts of the symbol classes: digits, vowels and consonants of each case;
* chi-squared of the counts of the symbols, less the part that the classes explain;
* the number of runs in the lower and the upper half of the alphabet;
* the serial correlation of the symbols' places within their half.
"""

import math
import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits

# The alphabets of common encodings, smallest first. All have an even size.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}

_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
_CHARACTER_CLASSES = (
    string.digits,
    _VOWELS,
    _CONSONANTS,
    _VOWELS.upper(),
    _CONSONANTS.upper(),
    "+/-_",
)

# For counting, p-values are rounded up to so many steps per factor of ten, down to 1e-20.
_STEPS_PER_DECADE = 50
_LAST_STEP = 20 * _STEPS_PER_DECADE


def with_randomness_p_value(rows: DataFrame, token: Column) -> DataFrame:
    """Add the ``encoding`` of a string of at least two symbols, and its ``p_value``.

    The encoding is the first of ``ALPHABETS`` that has all its symbols. A small p-value says that a
    random string would rarely look so orderly. Both are null if no alphabet fits.
    """
    encoding = F.coalesce(
        *(
            F.when(token.rlike(rf"\A[{re.escape(symbols)}]{{2,}}+\z"), name)
            for name, symbols in ALPHABETS.items()
        )
    )
    alphabet = F.coalesce(
        *(
            F.when(F.col("encoding") == name, symbols)
            for name, symbols in ALPHABETS.items()
        )
    )
    symbols = F.when(F.isnotnull("encoding"), F.split("_token", ""))
    values = F.transform(symbols, lambda symbol: F.instr("_alphabet", symbol) - 1)
    tested = (
        rows.withColumns({"_token": token, "encoding": encoding})
        .withColumn("_alphabet", alphabet)
        .withColumn("_values", values)
        .withColumn("_between", _chi_squared(F.lit(list(_CHARACTER_CLASSES))))
        .withColumn("_surprise", F.when(F.isnotnull("encoding"), _surprise()))
    )
    # Half of Fisher's statistic for four tests has a gamma distribution of shape four.
    series = sum(
        F.pow("_surprise", power) / math.factorial(power) for power in range(4)
    )
    p_value = F.exp(-F.col("_surprise")) * series
    return tested.select(*rows.columns, "encoding", p_value.alias("p_value"))


def with_is_random(tested: DataFrame, length: Column, rate: float) -> DataFrame:
    """Add ``is_random``: false for the strings that are discovered to be orderly.

    The Benjamini-Hochberg procedure runs over all rows, so that truly random strings are expected
    to make up at most ``rate`` of those discoveries. The tests' power and the share of keys both
    change with the ``length``, so each doubling of it is a family of its own. Rows without a
    p-value get null. The procedure works on a histogram, and broadcasts one cutoff per family.
    """
    step = F.floor(-_STEPS_PER_DECADE * F.log10(F.col("p_value") + 1e-300))
    graded = tested.withColumns(
        {
            "_family": F.floor(F.log2(length + 0.5)),
            "_step": F.when(F.isnotnull("p_value"), F.least(step, F.lit(_LAST_STEP))),
        }
    )
    family = Window.partitionBy("_family")
    rank = F.sum("count").over(family.orderBy(F.desc("_step")))
    size = F.sum("count").over(family)
    passes = F.pow(10.0, -F.col("_step") / _STEPS_PER_DECADE) <= rate * rank / size
    histogram = graded.filter("_step IS NOT NULL").groupBy("_family", "_step").count()
    cutoffs = (
        histogram.withColumn("_cutoff", F.when(passes, F.col("_step")))
        .groupBy("_family")
        .agg(F.coalesce(F.min("_cutoff"), F.lit(_LAST_STEP + 1)).alias("_cutoff"))
    )
    judged = graded.join(F.broadcast(cutoffs), "_family", "left")
    return judged.select(
        *tested.columns, (F.col("_step") < F.col("_cutoff")).alias("is_random")
    )


def _surprise() -> Column:
    """Minus the sum of the four tests' log p-values."""
    size = F.length("_alphabet")
    pairs = F.size("_values") - 1
    half = (size / 2).cast("int")
    classes = F.size(
        F.filter(
            F.lit(list(_CHARACTER_CLASSES)),
            lambda cell: _count_symbols("_alphabet", cell) > 0,
        )
    )
    within = _chi_squared(F.split("_alphabet", "")) - F.col("_between")

    changes = _sum_adjacent_pairs(
        lambda a, b: ((a < half) != (b < half)).cast("double")
    )
    mean = (half - 1) / 2
    variance = (half * half - 1) / 12
    products = _sum_adjacent_pairs(lambda a, b: (a % half - mean) * (b % half - mean))

    one_sided = [
        _chi_squared_to_z_score(F.col("_between"), classes - 1),
        _chi_squared_to_z_score(within, size - classes),
    ]
    two_sided = [
        (2 * changes - pairs) / F.sqrt(pairs),
        products / variance / F.sqrt(pairs),
    ]
    deviations = F.array(*one_sided, *map(F.abs, two_sided))
    return F.greatest(
        -_array_sum(F.transform(deviations, _log_normal_tail)) - math.log(4), F.lit(0.0)
    )


def _chi_squared(cells: Column) -> Column:
    """Pearson's statistic for cells that are given as strings of their symbols."""

    def term(cell: Column) -> Column:
        return F.try_divide(
            F.pow(_count_symbols("_token", cell), 2), _count_symbols("_alphabet", cell)
        )

    length = F.length("_token")
    total = (
        F.length("_alphabet")
        / length
        * _array_sum(F.array_compact(F.transform(cells, term)))
    )
    return F.when(F.isnotnull("_alphabet"), total - length)


def _count_symbols(text: str, symbols: Column) -> Column:
    return F.length(text) - F.length(
        F.call_function("translate", F.col(text), symbols, F.lit(""))
    )


def _sum_adjacent_pairs(term) -> Column:
    pairs = F.size("_values") - 1
    return _array_sum(
        F.zip_with(F.slice("_values", 1, pairs), F.slice("_values", 2, pairs), term)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared_to_z_score(chi_squared: Column, freedom: Column) -> Column:
    """The normal deviate with the same upper tail (Wilson and Hilferty 1931)."""
    variance = 2 / (9 * freedom)
    return (F.cbrt(chi_squared / freedom) - 1 + variance) / F.sqrt(variance)


def _log_normal_tail(z: Column) -> Column:
    """The log of the upper tail, which is right to 0.3 % (Börjesson and Sundberg 1979)."""
    divisor = math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    beyond = -z * z / 2 - F.log(divisor)
    return F.when(z >= 0, beyond).otherwise(F.log1p(-F.exp(beyond)))
