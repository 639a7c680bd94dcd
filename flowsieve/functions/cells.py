"""Cell-level semantics: what counts as missing, how values compare and print.

A cell is *missing* when it is null, or NaN, +infinity or -infinity in a
floating-point column. Text is missing only when null; an empty string is a value.
For counting distinct values, -0.0 and 0.0 are one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.schema import POSITIVE_CLASS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def is_non_finite_type(dtype: T.DataType) -> bool:
    """True for types that can hold NaN or infinities (float and double)."""
    return isinstance(dtype, _FLOATING)


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """Boolean column: the cell is null, or non-finite in a floating column."""
    if is_non_finite_type(dtype):
        return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    return col.isNull()


def normalized_double(col: Column, dtype: T.DataType) -> Column:
    """A floating cell as double, null when missing, with -0.0 turned into 0.0."""
    d = col.cast("double")
    return F.when(is_missing(col, dtype), F.lit(None).cast("double")).when(d == 0.0, F.lit(0.0)).otherwise(d)


def binary_label(col: Column, positive: str = POSITIVE_CLASS) -> Column:
    """1 when the class text equals ``positive`` exactly (case and spaces count), else 0.

    A null class gives 0.
    """
    return F.coalesce((col == F.lit(positive)).cast("int"), F.lit(0))


# SQL-text forms of the expressions above. Wide tables need one expression per
# column; building them as SQL text lets Spark parse each whole expression in one
# call instead of one driver round trip per function.


def sql_name(name: str) -> str:
    """Backtick-quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def sql_is_missing(name: str, dtype: T.DataType) -> str:
    """SQL text of :func:`is_missing`."""
    c = sql_name(name)
    if is_non_finite_type(dtype):
        return f"({c} IS NULL OR isnan({c}) OR abs({c}) = double('inf'))"
    return f"({c} IS NULL)"


def sql_value(name: str, dtype: T.DataType) -> str:
    """SQL text of a cell as bigint, double or string: null if missing, and -0.0 as 0.0."""
    c = sql_name(name)
    if isinstance(dtype, _INTEGRAL):
        return f"CAST({c} AS BIGINT)"
    if is_non_finite_type(dtype):
        return (
            f"CASE WHEN {sql_is_missing(name, dtype)} THEN CAST(NULL AS DOUBLE) "
            f"WHEN {c} = 0 THEN 0.0D ELSE CAST({c} AS DOUBLE) END"
        )
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({c})"
    if isinstance(dtype, T.BinaryType):
        return f"hex({c})"
    return f"CAST({c} AS STRING)"


def sql_string_literal(text: str) -> str:
    """A SQL string literal for arbitrary text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
