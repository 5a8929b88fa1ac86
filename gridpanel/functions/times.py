"""Helpers for dates and timezone-naive timestamps, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMER_MONTHS = (12, 1, 2)
WINTER_MONTHS = (6, 7, 8)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy/MM/dd HH:mm:ss``. Other formats and invalid times become null."""
    iso_text = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or null if it is invalid or outside the years 1 to 9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def day_of(time_col: str) -> Column:
    """Return the calendar date of a timestamp column. Midnight belongs to the day it starts."""
    return F.expr(f"CAST(`{time_col}` AS DATE)")


def month_label(date_col: Column | str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(time_col: Column | str) -> Column:
    """Return the months since the start of year 0, so each year begins at a multiple of 12."""
    return F.year(time_col) * 12 + F.month(time_col) - 1


def season_of(time_col: str) -> Column:
    """Return the southern hemisphere season: ``summer``, ``winter`` or ``other``."""
    is_summer, is_winter = (
        F.month(time_col).isin(*months) for months in (SUMMER_MONTHS, WINTER_MONTHS)
    )
    return F.when(is_summer, "summer").when(is_winter, "winter").otherwise("other")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in whole seconds, which sum exactly, unlike fractional minutes."""
    return F.expr(f"CAST(`{end}` - `{start}` AS BIGINT)")


def minutes_between(start: str, end: str) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return seconds_between(start, end) / 60


def day_fraction(time_col: str) -> Column:
    """Return the fraction of the day elapsed at a timestamp, in the range [0, 1)."""
    return F.expr(f"{_second_of_day(time_col)} / (24 * 60 * 60)")


def interval_start(time_col: str, minutes: int) -> Column:
    """Round down to a multiple of ``minutes`` after midnight. Boundary values are unchanged."""
    return _round_to_interval(time_col, minutes, "floor")


def interval_end(time_col: str, minutes: int) -> Column:
    """Round up to a multiple of ``minutes`` after midnight. Boundary values are unchanged."""
    return _round_to_interval(time_col, minutes, "ceil")


def _round_to_interval(time_col: str, minutes: int, rounding: str) -> Column:
    num_intervals = f"{rounding}({_second_of_day(time_col)} / {60 * minutes:d})"
    return F.expr(
        f"{_midnight(time_col)} + INTERVAL {minutes:d} MINUTES * {num_intervals}"
    )


def _midnight(time_col: str) -> str:
    return f"CAST(CAST(`{time_col}` AS DATE) AS TIMESTAMP_NTZ)"


def _second_of_day(time_col: str) -> str:
    """Return SQL for seconds since midnight, scaling before the cast to preserve the fraction."""
    return (
        f"(CAST((`{time_col}` - {_midnight(time_col)}) * 1000000 AS BIGINT) / 1000000)"
    )
