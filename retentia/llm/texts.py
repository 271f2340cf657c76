"""Column expressions on texts: words, lower case and counts, evaluated without Python."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word between spaces, tabs and line breaks, and what stands between such words.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
#: What stands between runs of ASCII letters, digits and characters beyond ASCII.
NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column, between: str = SPACES) -> Column:
    """The words of a text in order; a null text has none.

    Splitting is many times faster on long texts than extracting every match.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def word_count(text: Column) -> Column:
    """How many words between spaces a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A to Z as a to z, all other characters unchanged (lower() alone would also change letters like É)."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
