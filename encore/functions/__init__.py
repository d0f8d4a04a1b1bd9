"""Column expressions shared by the jobs; all are built-in Spark functions, so they stay in codegen."""

from encore.functions.numbers import clean_number, strip_non_numeric, try_double
from encore.functions.text import normalize_email, split_genres
from encore.functions.timebuckets import utc_date, utc_hour_start, utc_week_start

__all__ = [
    "clean_number",
    "strip_non_numeric",
    "try_double",
    "normalize_email",
    "split_genres",
    "utc_date",
    "utc_hour_start",
    "utc_week_start",
]
