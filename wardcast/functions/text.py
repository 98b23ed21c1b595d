"""Column expressions for cleaning and parsing raw string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

# Every character with the Unicode White_Space property. Spark's trim only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Types that can be inferred for a string column, from narrowest to widest.
INFERRED_TYPES = ("empty", "long", "double", "string")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_LOWER_BOUND_PATTERN = r"\A\+?[0-9]{1,9}\z"
_AGE_BUCKETS = [f"[{start}-{start + 10})" for start in range(0, 100, 10)]


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def binary_label(outcome: Column, positive: str) -> Column:
    """Return 1 if the stripped outcome equals ``positive``, else 0 (including for null)."""
    text = outcome.cast("string")
    # Two cheap checks short-circuit for nearly every value, so only padded values are stripped.
    matches = (text == positive) | (
        text.contains(positive) & (strip_whitespace(text) == positive)
    )
    return F.when(matches, 1).otherwise(0)


def range_midpoint(band: Column, offset: int = 5) -> Column:
    """Return the lower bound of a range like ``[70-80)`` plus ``offset``, or null if unparseable.

    The upper bound is ignored, so this is only the midpoint for ranges of width ``2 * offset``.
    """
    unbracketed = F.translate(F.btrim(band, F.lit("[]()")), ")]", "")
    lower_bound = strip_whitespace(F.substring_index(unbracketed, "-", 1))
    parsed = F.regexp_substr(lower_bound, F.lit(_LOWER_BOUND_PATTERN)).cast("int")
    # Fast path: nearly every value is a standard bucket, and a lookup is far cheaper than parsing.
    decade = F.array_position(F.lit(_AGE_BUCKETS), band).cast("int") - 1
    return F.when(decade >= 0, 10 * decade).otherwise(parsed) + offset


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid or out of range.

    Numbers must be plain ASCII, optionally padded with spaces. A cast alone would also accept
    ``1d`` or ``Infinity``, and incurs the cost of an exception for every invalid value.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate a column to the narrowest of ``INFERRED_TYPES`` that fits all non-null values."""
    type_index = (
        F.when(text.isNull(), 0)
        .when(parse_as(text, LongType()).isNotNull(), 1)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    return F.lit(list(INFERRED_TYPES))[F.coalesce(F.max(type_index), F.lit(0))]
