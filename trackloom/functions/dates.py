"""Date expressions, independent of the session time zone. Timestamps are UTC ``timestamp_ntz``."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    substring,
    substring_index,
    trunc,
    when,
)

_SERVICE_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"


def raw_release_year(release_date: Column | str = "release_date") -> Column:
    """Extract the release year as an unvalidated string, which may not be numeric."""
    return substring(release_date, 1, 4)


def release_year(release_date: Column | str = "release_date") -> Column:
    """Extract the release year as an integer; null unless it is four digits other than 0000."""
    year = raw_release_year(release_date)
    return when(year.rlike("(?!0000)[0-9]{4}"), year.try_cast("int"))


def release_decade(release_date: Column | str = "release_date") -> Column:
    """Round the release year down to the start of its decade."""
    return (floor(release_year(release_date) / 10) * 10).cast("int")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as ``2020-03-15 12:00:00``."""
    return substring_index(col(timestamp_col).cast("string"), ".", 1)


def parse_service_timestamp(text: Column) -> Column:
    """The time written as ``2020-03-15T12:00:00Z``; null for any other text."""
    return when(text.rlike(_SERVICE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def descending_time_key(timestamp_col: str) -> Column:
    """Return a latest-first sort key, for use where only ascending order is available."""
    return timestamp_literal(datetime(1970, 1, 1)) - col(timestamp_col)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a literal for ``timestamp``, defaulting to now. Naive datetimes are treated as UTC.

    Unlike ``current_timestamp``, the value is constant across all actions of a job.
    """
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
