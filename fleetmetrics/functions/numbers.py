"""Numeric parsing and helpers for aggregating and comparing monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

MONEY_DECIMALS = 4

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a number of ``data_type``, returning null if it is invalid.

    Integers are an optional sign and digits, unpadded and within the type's range. Doubles use
    decimal or scientific notation and may be padded. A plain cast would also accept ``5d``.
    """
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def round_money(amount: Column | str) -> Column:
    """Round a monetary total for ranking, so that summation order cannot break a tie."""
    return F.round(amount, MONEY_DECIMALS)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so they do not corrupt aggregates."""
    return F.when(F.abs(col_name) < math.inf, F.col(col_name))


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``value`` to ``[min_value, max_value]``. Null becomes ``min_value``."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))
