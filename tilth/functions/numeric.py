"""Missing value handling, rounding, clamping and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, rint, when

# Stricter than Spark's cast, which would also parse "12d", "0x1p3" and "Infinity" as numbers.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^\s*([+-]?\d+)(?:\.0*)?\s*\z"


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < float("inf")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling and applying ``rint``, matching how stored values are rounded."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; null for invalid input such as ``21,4`` or ``17 mm``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer string such as ``120`` or ``120.0`` as a bigint; null for invalid input."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")
