"""Integer expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full ``bigint`` range."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: int, high: int) -> Column:
    """Clamp a value to the inclusive range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def first_digit(number: Column) -> Column:
    """Return the leading decimal digit of an integer, ignoring its sign."""
    return F.regexp_extract(number.cast("string"), r"\d", 0).cast("int")
