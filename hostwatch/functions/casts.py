"""Guarded casts from payload text; bad text gives NULL, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation; Java's parser alone would also take
# ``NaN``, ``Infinity`` and suffixes such as ``3.5f``.
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_float(text: Column, dtype: str = "float") -> Column:
    """Decimal or scientific text as ``dtype`` (32-bit float by default)."""
    return F.when(F.regexp_like(text, F.lit(_DECIMAL)), text.try_cast(dtype))


def to_int(text: Column) -> Column:
    """Integer text as a 32-bit int; ``-``, ``12.5`` and out-of-range give NULL."""
    return text.try_cast("int")


def to_long(text: Column) -> Column:
    """Integer text as a 64-bit int; anything else gives NULL."""
    return text.try_cast("bigint")
