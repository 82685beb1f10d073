"""Date and timestamp expressions. Dates are in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from orderbarn.functions.text import literal

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def timestamp_literal(value: datetime | date) -> str:
    """Build a timestamp literal. Dates become midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return f"TIMESTAMP '{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def bucket_index(number: str, width: int) -> str:
    """Return the index of the fixed-width bucket containing an integer. Unlike ``floor(a / b)``, this is exact."""
    return f"(({number} - pmod({number}, {width})) DIV {width})"


def parse_timestamp(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date with an optional time and zone; return null for anything else."""

    def matches_format(pattern: str) -> str:
        return f"{text} RLIKE {literal(rf'\A{pattern}\z')}"

    return f"""try_cast(CASE
        WHEN {matches_format(_DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN)} THEN {text}
        WHEN {matches_format(_DATE_PATTERN + _TIME_PATTERN)} THEN concat({text}, 'Z')
        WHEN {matches_format(_DATE_PATTERN)} THEN concat({text}, 'T00:00:00Z')
    END AS timestamp)"""


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_week(timestamp: str) -> str:
    """Return the Monday on or before the timestamp's UTC date."""
    return f"trunc({utc_day(timestamp)}, 'week')"


def day_of_week(day: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({day}) - 1)"
