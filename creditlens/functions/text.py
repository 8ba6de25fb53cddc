"""Text expressions: normalisation, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s in UNICODE_CHARACTER_CLASS mode) plus the
# four ASCII separator controls that Python's str.split/strip also treat as
# white space.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = "(?U)" + WHITESPACE_CLASS + "+"

# Tokens: runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Default stop words removed before counting terms.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "in", "is",
              "it", "its", "of", "on", "or", "that", "the", "their", "this", "to", "was", "were",
              "which", "while", "with"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, "(?U)^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space with one space and trim both ends."""
    return strip_ws(F.regexp_replace(c, _WS_RUN, " "))


def normalize(c: Column) -> Column:
    """Lower-case (Unicode default rules), collapse white space, trim."""
    return collapse_ws(F.lower(c))


def tokens(c: Column) -> Column:
    """Lower-cased tokens of ``c`` in order; NULL text has no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit("(" + TOKEN_PATTERN + ")"), 1)


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for blank text."""
    return F.regexp_count(c, F.lit("(?U)[^\\s\\x{1c}-\\x{1f}]+")).cast("bigint")
