"""Holiday and season expressions, computed from the date for any year without a lookup join."""

from __future__ import annotations

from collections import defaultdict
from datetime import MINYEAR, date, timedelta
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, THURSDAY, FRIDAY, SATURDAY = 0, 3, 4, 5
_REFERENCE_YEAR = 2001

Day = TypeVar("Day", int, Column)

# Fixed-date US federal holidays: (month, day, first year observed).
_FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, MINYEAR),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, MINYEAR),
    "Veterans Day": (11, 11, MINYEAR),
    "Christmas Day": (12, 25, MINYEAR),
}

# Floating US federal holidays: (month, weekday, earliest possible day of the month).
_FLOATING_HOLIDAYS = {
    "Martin Luther King Day": (1, MONDAY, 15),
    "Washington's Birthday": (2, MONDAY, 15),
    "Memorial Day": (5, MONDAY, 25),
    "Labor Day": (9, MONDAY, 1),
    "Columbus Day": (10, MONDAY, 8),
    "Thanksgiving": (11, THURSDAY, 22),
}


def _encode_day(month: Day, day: Day, weekday: Day) -> Day:
    """Encode a month, day and weekday as a single integer key for holiday lookups."""
    return month * 1000 + day * 10 + weekday


def _holiday_codes_by_start_year() -> dict[int, list[int]]:
    """Return the day codes of all holidays observed on weekdays, keyed by first year observed."""
    codes = defaultdict(list)
    for month, day, start_year in _FIXED_HOLIDAYS.values():
        prev_day, next_day = (
            date(_REFERENCE_YEAR, month, day) + timedelta(shift) for shift in (-1, 1)
        )
        codes[start_year] += [
            _encode_day(month, day, weekday) for weekday in range(SATURDAY)
        ]
        codes[start_year].append(_encode_day(prev_day.month, prev_day.day, FRIDAY))
        codes[start_year].append(_encode_day(next_day.month, next_day.day, MONDAY))
    for month, weekday, min_day in _FLOATING_HOLIDAYS.values():
        codes[MINYEAR] += [
            _encode_day(month, day, weekday) for day in range(min_day, min_day + 7)
        ]
    return codes


def holiday_flag(day: Column) -> Column:
    """Return 1 for weekends and US federal holidays, otherwise 0.

    Saturday holidays are also observed on the preceding Friday, and Sunday holidays on the
    following Monday.
    """
    weekday = F.weekday(day)
    code = _encode_day(F.month(day), F.dayofmonth(day), weekday)
    is_day_off = weekday >= SATURDAY
    for start_year, codes in _holiday_codes_by_start_year().items():
        is_day_off |= F.array_contains(F.expr(f"array{tuple(codes)}"), code) & (
            F.year(day) >= start_year
        )
    return is_day_off.cast("int")


def season(month: Column) -> Column:
    """Return the season (1 to 4) as a three-month period, where 1 is February to April."""
    return (F.floor(F.pmod(month - 2, F.lit(12)) / 3) + 1).cast("int")


def month_key(day: Column) -> Column:
    """Return a key made of the year and the unpadded month, such as `2014_3`."""
    return F.concat_ws("_", F.year(day), F.month(day))
