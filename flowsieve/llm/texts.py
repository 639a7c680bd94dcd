"""Native column expressions over text, shared by the operators that use no Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filled(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")


def lower_ascii(text: str | Column) -> Column:
    """Lower-case A to Z and leave every other character as it is.

    ``lower`` is much faster than ``translate`` but also changes letters outside
    ASCII, so it only takes texts without any.
    """
    text = filled(text)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
