"""Timezone-naive date and timestamp helpers. Results never depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_DATE_PATTERN = r"\d{1,2}/\d{1,2}/(?!0000)\d{4}"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"\d{1,2}:[0-5]\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _extract_year(text: Column) -> Column:
    return F.substring(F.substring_index(text, "/", -1), 1, 4)


def _to_year_first_format(text: Column) -> Column:
    """Reformat a leading M/D/YYYY as YYYY-M-D, which can be cast without a time zone."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat(_extract_year(text), F.lit("-"), month_and_day)


def parse_hour(text: Column) -> Column:
    """Parse `M/D/YYYY H:MM`, truncated to the hour. Other formats and invalid times return null."""
    hour = F.substring_index(F.substring_index(text, ":", 1), " ", -1)
    normalized = F.concat(_to_year_first_format(text), F.lit(" "), hour, F.lit(":00"))
    is_valid_format = _matches_pattern(
        text, f"{_US_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}"
    )
    return F.when(is_valid_format, normalized.try_cast("timestamp_ntz"))


def parse_minute_offset(text: Column) -> Column:
    """Parse the minutes as an interval that can be added to the result of `parse_hour`."""
    return F.substring(text, -2, 2).try_cast("int") * F.expr("INTERVAL 1 MINUTE")


def unchecked_months_since(text: Column, origin: date) -> Column:
    """Count calendar months from `origin` to an `M/D/YYYY` string, without validating its format.

    This is much cheaper than a full parse, so it can be used to pre-filter rows.
    """
    year = _extract_year(text).try_cast("smallint")
    month = F.substring_index(text, "/", 1).try_cast("smallint")
    return (year - origin.year) * 12 + month - origin.month


def parse_date(text: Column) -> Column:
    """Parse `M/D/YYYY` or `YYYY-MM-DD`. Other formats and invalid dates return null."""
    return (
        F.when(_matches_pattern(text, _US_DATE_PATTERN), _to_year_first_format(text))
        .when(_matches_pattern(text, _ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def day_start(day: date) -> Column:
    """Return the timestamp for midnight at the start of `day`."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def make_hour_timestamp(day: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day (0 to 23)."""
    return day.cast("timestamp_ntz") + hour * F.expr("INTERVAL 1 HOUR")


def hours_between(start: Column, end: Column) -> Column:
    """Return the difference in wall-clock hours. `timestamp_diff` would apply daylight saving."""
    return F.datediff(end, start).cast("bigint") * 24 + F.hour(end) - F.hour(start)


def month_start(day: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day.cast("date"), "month")


def in_period(
    day: Column, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether `start <= day < end`. Omitted bounds are not checked."""
    start_condition = day >= start if start else F.lit(True)
    return start_condition & (day < end) if end else start_condition
