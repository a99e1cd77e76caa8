"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap, so they are avoided here.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_BAR_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_LENGTH_WITHOUT_ZONE = len("yyyy-MM-dd HH:mm:ss")


def parse_local_timestamp(text: Column) -> Column:
    """Parse a bar time string as a local timestamp, ignoring any time zone suffix."""
    return F.substring(text, 1, _LENGTH_WITHOUT_ZONE).try_cast("timestamp_ntz")


def is_valid_bar_time(text: Column) -> Column:
    """Check for a valid ISO date with an optional time and UTC offset. Never returns null."""
    return parse_local_timestamp(text).isNotNull() & text.rlike(_BAR_TIME_PATTERN)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret the value in the system time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def extract_date(ts: str) -> Column:
    """Return the date part of a timestamp column."""
    return F.col(ts).cast("date")


def day_start(ts: str) -> Column:
    """Truncate a timestamp to the start of the day."""
    return extract_date(ts).cast("timestamp_ntz")


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


def hour_end(ts: str) -> Column:
    """Return the start of the next hour."""
    return F.timestamp_add("HOUR", F.hour(ts) + 1, day_start(ts))


def add_days(ts: Column | str, days: Column | int) -> Column:
    """Add calendar days to a timestamp, preserving the time of day."""
    return F.timestamp_add("DAY", F.lit(days), ts)


def interval_since_epoch(ts: str) -> Column:
    """Return the wall-clock time since 1970-01-01 as an interval."""
    return F.col(ts) - timestamp_ntz_literal(datetime(1970, 1, 1))


def epoch_seconds(ts: str) -> Column:
    """Return wall-clock seconds since 1970-01-01 as a double, including fractional seconds."""
    return interval_since_epoch(ts).cast("decimal(18,6)").cast("double")
