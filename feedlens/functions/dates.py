"""Day and month handling for the raw feeds.

Feed dates arrive as text in three forms: ``d-M-yyyy`` and ``d/M/yyyy`` (day first, one or
two digits for day and month) and ISO ``yyyy-MM-dd``. Anything else - blanks, ``N/A``,
spreadsheet errors, impossible days such as 31 February - is a bad date and parses to null.
ISO text is always read year-month-day, never day first.

Everything here is a built-in Spark expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text shapes (full match): ISO year-month-day, and day-first with one
# separator used twice ("-" or "/"), one or two digit day and month, four digit year.
ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"
DAY_FIRST = r"^\d{1,2}([-/])\d{1,2}\1\d{4}\z"


def parse_day(text: Column | str) -> Column:
    """Parse feed date text to a ``DateType`` value; bad or missing text gives null.

    One regular expression checks the shape (patterns end in ``\\z``: Java's ``$`` would also
    match before a final newline), then ``try_to_date`` with the matching pattern and
    Spark's strict resolver rejects days that are not on the calendar, such as 31 February.
    """
    text = F.col(text) if isinstance(text, str) else text
    day_first = text.rlike(DAY_FIRST)
    return (
        F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
        .when(day_first & text.contains("-"), F.try_to_date(text, "d-M-yyyy"))
        .when(day_first, F.try_to_date(text, "d/M/yyyy"))
    )


def month_of(day: Column | str) -> Column:
    """First day of the month of a date (the grouping key of every monthly result)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def month_text(day: Column | str, pattern: str = "yyyy-MM") -> Column:
    """Format a date's month as text: ``2025-11`` by default, ``MMM yyyy`` for chart labels."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, pattern)


def month_index(month: Column | str) -> Column:
    """Months since year 0 for ``yyyy-MM`` text, so that consecutive months differ by one."""
    month = F.col(month) if isinstance(month, str) else month
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone.

    Computed from microseconds since the epoch, so no time zone rule is involved.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def months_between_days(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier``'s month to ``later``'s month (days ignored)."""
    return (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))
