"""Column expressions on texts that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BETWEEN_WORDS = "[\\x20\\x09-\\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS + "+"), "")
