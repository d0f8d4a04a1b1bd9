"""Reading numbers that arrive as text.

Raw measures look like '85%', ' 72.5 ', '3:45', '2h 30m' or 'n/a'.  The summaries read them
with a deliberately simple rule: keep only ASCII digits and dots, then read a double.  It is
lossy on purpose ('-5' gives 5, '3:45' gives 345, '1e3' gives 13) and is the only way the jobs
read a measure, so every summary agrees on what a value is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions._cols import as_col

# Characters removed before reading a measure: anything but ASCII digits and the dot.
NON_NUMERIC_PATTERN = "[^0-9.]"

# A number as written: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of the special values, case-insensitive, with an optional sign.
NAN_PATTERN = r"^(?i)[+-]?nan$"
POSITIVE_INFINITY_PATTERN = r"^(?i)[+]?inf(inity)?$"
NEGATIVE_INFINITY_PATTERN = r"^(?i)-inf(inity)?$"
# Leading and trailing white space (space, tab, line breaks, form feed, vertical tab).
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def strip_non_numeric(col: str | Column) -> Column:
    """Remove every character except ASCII digits and '.', keeping the order of the rest."""
    return F.regexp_replace(as_col(col), NON_NUMERIC_PATTERN, "")


def clean_number(col: str | Column) -> Column:
    """The cleaned value of a raw measure: digits and dots only, read as a double.

    Null when the input is null, when nothing is left, or when the rest is not a number
    ('.', '1.2.3').  The result is never negative, NaN or infinite.
    """
    value = strip_non_numeric(col).try_cast("double")
    return F.when(~F.isnan(value) & (value != F.lit(float("inf"))), value)


def try_double(col: str | Column) -> Column:
    """Strictly read a text as a double: null unless it is a number exactly as written.

    Leading and trailing white space is ignored; '85%', '1,234', '3:45' and '1.2.3' give null,
    '-5' gives -5.  Spellings of NaN and infinity give those special values.
    """
    text = F.regexp_replace(as_col(col), EDGE_SPACE_PATTERN, "")
    return (F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
            .when(text.rlike(NAN_PATTERN), F.lit(float("nan")))
            .when(text.rlike(POSITIVE_INFINITY_PATTERN), F.lit(float("inf")))
            .when(text.rlike(NEGATIVE_INFINITY_PATTERN), F.lit(float("-inf"))))
