"""Date and timestamp parsing. Assumes the UTC time zone set by ``session.configure_session``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import full_match_or_null

# Spark's casts also accept '2024' or '2024-1-5'; the warehouse only accepts full ISO formats.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


def iso_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date, ignoring surrounding whitespace; invalid values give null."""
    return full_match_or_null(text, _DATE).try_cast("date")


def iso_instant(text: Column | str) -> Column:
    """Parse an ISO timestamp with optional time, fraction and offset (default: midnight, UTC)."""
    return full_match_or_null(text, f"{_DATE}(?:{_TIME})?").try_cast("timestamp")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")
