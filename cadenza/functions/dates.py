"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_date_from_text(text: Column) -> Column:
    """Release dates as the API gives them, ``YYYY``, ``YYYY-MM`` or
    ``YYYY-MM-DD`` by their precision, become the first day of that period.
    Anything else, including the placeholder year ``0000`` and impossible
    days, becomes NULL."""
    padded = (
        F.when(text.rlike(r"^\d{4}$"), F.concat(text, F.lit("-01-01")))
        .when(text.rlike(r"^\d{4}-\d{2}$"), F.concat(text, F.lit("-01")))
        .when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text)
    )
    parsed = F.try_to_date(padded, "yyyy-MM-dd")
    return F.when(F.substring(text, 1, 4) != F.lit("0000"), parsed)


def week_start(day: Column) -> Column:
    """The Monday that starts the Monday-to-Sunday week of ``day``."""
    return F.date_trunc("week", day).cast("date")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock time of a naive
    ``datetime``, whatever the session or process time zone."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ", timespec="microseconds")))


def earlier_first(ts: Column) -> Column:
    """A number that is larger for earlier wall-clock times (microseconds
    before the epoch), for taking the earliest with ``max_by``. It does not
    depend on the session time zone."""
    return F.timestamp_diff("MICROSECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
