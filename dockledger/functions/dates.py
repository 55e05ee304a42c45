"""Timezone-naive date parsing and arithmetic. Never raises on malformed data or depends on the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_dt_interval,
    regexp_replace,
    trim,
    trunc,
    when,
)

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

# Years outside this range, such as 0001 or 9999, are sentinel values rather than real dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss")
_NAMED_FIELD = "(?<{name}>{digits})"

# Alternative date formats known to appear in source data.
_OTHER_DATE_LAYOUTS = ("yyyy/MM/dd", "dd.MM.yyyy")


def _layout_regex(layout: str, field_pattern: str) -> str:
    """Build an anchored regex for ``layout``. ``field_pattern`` may use ``{name}`` and ``{digits}`` placeholders."""

    def build_field_regex(match: re.Match) -> str:
        return field_pattern.format(name=match[0], digits=r"\d" * len(match[0]))

    return rf"\A{_FIELD.sub(build_field_regex, re.escape(layout))}\z"


def _to_iso_order(text: Column, layout: str) -> Column:
    if layout in (ISO_DATE, ISO_TIMESTAMP):
        return text
    replacement = _FIELD.sub(
        lambda match: f"${{{match[0]}}}" if match[0] in layout else "00", ISO_TIMESTAMP
    )
    return regexp_replace(text, _layout_regex(layout, _NAMED_FIELD), replacement)


def parse_timestamp(text: Column, layout: str = ISO_TIMESTAMP) -> Column:
    """Parse a timestamp, returning null unless the text matches ``layout`` exactly and is a valid time.

    A layout consists of ``yyyy``, ``MM``, ``dd``, optionally ``HH``, ``mm``, ``ss``, and literal characters.
    """
    if not {"yyyy", "MM", "dd"} <= set(_FIELD.findall(layout)):
        raise ValueError(f"a date layout needs yyyy, MM and dd, unlike {layout!r}")
    iso_text = _to_iso_order(text, layout)
    is_parseable = text.rlike(_layout_regex(layout, "{digits}")) & iso_text.between(
        str(FIRST_YEAR), str(LAST_YEAR + 1)
    )
    return when(is_parseable, iso_text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column, layout: str = ISO_TIMESTAMP) -> Column:
    """Format a timestamp in ``layout``. Spark's ``date_format`` would shift times in the session zone's DST gaps."""
    return regexp_replace(
        timestamp.cast("string"),
        _layout_regex(ISO_TIMESTAMP, _NAMED_FIELD),
        _FIELD.sub(r"${\g<0>}", layout),
    )


def recover_timestamp(text: Column) -> Column:
    """Parse a date in any known format, ignoring leading and trailing spaces.

    A time, with or without seconds, may follow after a space or a ``T``.
    """
    space_separated = regexp_replace(trim(text), r"(?<=\A.{10})T", " ")
    with_time = regexp_replace(space_separated, r"\A.{10}\z", "$0 00:00")
    normalized = regexp_replace(with_time, r"\A.{16}\z", "$0:00")
    for layout in _OTHER_DATE_LAYOUTS:
        normalized = _to_iso_order(normalized, f"{layout} HH:mm:ss")
    return parse_timestamp(normalized)


def timestamp_literal(value: str | date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Create an interval of ``count`` hours for timestamp arithmetic."""
    return make_dt_interval(hours=lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    interval = end - start
    truncated_seconds = interval.cast("bigint")
    return truncated_seconds - (
        truncated_seconds.cast("interval second") > interval
    ).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``, rounded down: four hours early is -1, twenty hours late is 0."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(day_of(column), "month")


def format_run_time(run_time: datetime | None = None) -> Column:
    """Format the run time (default: now) as a string literal, so every row gets the same value."""
    return lit(f"{run_time or datetime.now():%Y-%m-%d %H:%M:%S}")
