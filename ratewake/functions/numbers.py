"""Strict number parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from ratewake.functions.text import matches

# A plain cast would also accept "NaN", "inf", "12.5d" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 so that bitwise comparisons and formatted output are consistent."""
    return value + 0.0


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces; null if invalid."""
    return when(
        matches(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 15 digits as a long; return null for anything else."""
    return when(matches(text, "[0-9]{1,15}"), text.try_cast("long"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round in floating point as NumPy does, avoiding the per-row BigDecimal allocation of ``bround``."""
    scale = 10.0**decimals
    return normalize_negative_zero(rint(value * scale) / scale)


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))
