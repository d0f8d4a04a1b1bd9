"""Text helpers for listener emails and artists' genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions._cols import as_col

# Characters dropped from a genre list before splitting: brackets and both quote marks.
GENRE_LIST_PUNCTUATION = "[\\[\\]'\"]"
# Separators between genres in a list.
GENRE_SEPARATORS = "[,;]"


def split_genres(col: str | Column) -> Column:
    """An artist's genre list as an array of single genres.

    Brackets and quotes are removed, the text is split at ',' and ';', each piece is trimmed
    and lower-cased, and empty pieces are dropped.  Null or empty lists give an empty array.
    """
    text = F.regexp_replace(as_col(col), GENRE_LIST_PUNCTUATION, "")
    pieces = F.split(F.coalesce(text, F.lit("")), GENRE_SEPARATORS)
    cleaned = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")))
    return F.filter(cleaned, lambda p: p != "")


def normalize_email(col: str | Column) -> Column:
    """An email with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(as_col(col), r"^\s+|\s+$", ""))


def matched_email(col: str | Column) -> Column:
    """The form in which all spellings of an address are equal; white space of any script is removed at both ends."""
    return F.lower(F.regexp_replace(as_col(col), r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$", ""))
