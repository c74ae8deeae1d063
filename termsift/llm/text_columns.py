"""Column expressions shared by the operators that stay inside Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but space, tab and the line breaks.
SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, SPACES), "")


def count_matches(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular-expression class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))
