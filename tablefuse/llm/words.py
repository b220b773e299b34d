"""Word counts of texts as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null and wordless texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.size(split_words(text)).cast("bigint")
