"""Words of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Every ASCII character but digits and letters separates words; all other characters belong to them.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII keep their case."""
    # lower() is several times faster than translate(), and equal to it where all characters are ASCII
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def word_array(text: Column) -> Column:
    """The text's words in order, A-Z lower-cased; no words for a null or empty text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def word_count(text: Column) -> Column:
    """Number of words of the text, as ``word_array`` splits it."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), ""))
