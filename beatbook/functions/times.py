"""SQL expressions for the feeds' date and time formats. All times are local and timezone-naive."""

from __future__ import annotations

MINUTES_PER_DAY = 24 * 60

# Only the first ten characters are parsed. A midnight time often follows and is ignored.
_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = "^([0-9]{2})/([0-9]{2})/([0-9]{4})"

# HHMM with or without leading zeros, from 0 to 2359, and 2400 for the next day's midnight.
_HHMM_PATTERN = r"\A(?:(?:[01]?[0-9]|2[0-3])?[0-5][0-9]|[0-9]|2400)\z"


def try_parse_date(text: str) -> str:
    """Parse a leading yyyy-MM-dd date from `text`, returning null if invalid."""
    return f"if({text} RLIKE '{_ISO_DATE_PATTERN}', try_cast(substring({text}, 1, 10) AS date), NULL)"


def us_date_to_iso(text: str) -> str:
    """Convert a leading MM/dd/yyyy date to yyyy-MM-dd, leaving any other text unchanged."""
    return f"regexp_replace({text}, '{_US_DATE_PATTERN}', '$3-$1-$2')"


def try_parse_csv_date(text: str) -> str:
    """Parse a leading yyyy-MM-dd or MM/dd/yyyy date from `text`, returning null if invalid."""
    return try_parse_date(us_date_to_iso(text))


def hhmm_to_minutes(text: str) -> str:
    """Convert HHMM to minutes since midnight (930 is 09:30, 2400 gives 1440); null if invalid."""
    hhmm = f"try_cast({text} AS int)"
    return (
        f"if({text} RLIKE r'{_HHMM_PATTERN}', {hhmm} div 100 * 60 + {hhmm} % 100, NULL)"
    )


def to_epoch_minute(date: str, time_text: str) -> str:
    """Convert a date and HHMM time to epoch minutes for cheap arithmetic; null if either is null."""
    return f"(unix_date({date}) * {MINUTES_PER_DAY}L + {hhmm_to_minutes(time_text)})"


def epoch_minute_to_timestamp(epoch_minute: str) -> str:
    """Convert a `to_epoch_minute` value to a timestamp."""
    return (
        f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {epoch_minute} * INTERVAL '1' MINUTE)"
    )


def event_time(date_text: str, time_text: str) -> str:
    """Combine date and time strings into a timestamp; null if either is null or invalid."""
    return epoch_minute_to_timestamp(
        to_epoch_minute(try_parse_date(date_text), time_text)
    )


def to_month_index(date: str) -> str:
    """Return a sequential index for the calendar month of a date."""
    return f"(12 * year({date}) + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month for a `to_month_index` value."""
    return f"make_date({month_index} div 12, {month_index} % 12 + 1, 1)"


def to_week_index(date: str) -> str:
    """Return a date's sequential week index. Weeks start on Monday; 1970-01-01 was a Thursday."""
    return f"int(floor((unix_date({date}) + 3) / 7))"


def week_start(week_index: str) -> str:
    """Return the Monday of the week for a `to_week_index` value."""
    return f"date_from_unix_date(({week_index}) * 7 - 3)"
