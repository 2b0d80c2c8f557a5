"""Column expressions for parsing dates and extracting date parts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"

_MICROS_PER_HOUR = 3_600_000_000
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
}


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse `text` as a date, returning null unless it is a valid date in exactly `date_format`.

    The format is a Spark datetime pattern of numeric fields and English month names; any time of
    day is dropped. A regex check filters out malformed text first, because parse failures are slow.
    """

    def field_to_regex(field: re.Match) -> str:
        return _DATE_FIELD_PATTERNS.get(
            field[0], f"[0-9]{{{len(field[0])},{max(len(field[0]), 2)}}}"
        )

    date_regex = re.sub(
        r"([yMdHms])\1*", field_to_regex, re.escape(date_format.replace("'", ""))
    )
    return F.when(text.rlike(rf"\A{date_regex}\z"), F.try_to_date(text, date_format))


def strip_time(text: Column) -> Column:
    """Remove a valid trailing time of day from the text."""
    return F.regexp_replace(
        text, r"[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?Z?\z", ""
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the year, month, day of month and weekday (Monday = 0), keyed by column name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.weekday(date),
    }


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
