"""Human-readable formatting of millisecond durations. Values are truncated; hours never wrap."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, when

from trackloom.functions.numbers import floor_div

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def format_duration(duration_ms: Column) -> Column:
    """Format a track duration as ``2:03``, or as ``1:02:03`` if it is an hour or longer."""
    hours, minutes, seconds = _split_duration(duration_ms)
    long_form = format_string("%d:%02d:%02d", hours, minutes, seconds)
    short_form = format_string("%d:%02d", minutes, seconds)
    return when(hours > 0, long_form).when(hours == 0, short_form)


def format_hours_minutes(duration_ms: Column) -> Column:
    """Format a total duration as ``130h 3m``."""
    hours, minutes, _ = _split_duration(duration_ms)
    return when(duration_ms.isNotNull(), format_string("%dh %dm", hours, minutes))


def _split_duration(duration_ms: Column) -> tuple[Column, Column, Column]:
    whole_ms = floor(duration_ms)
    return (
        floor_div(whole_ms, MS_PER_HOUR),
        floor_div(whole_ms, MS_PER_MINUTE) % 60,
        floor_div(whole_ms, MS_PER_SECOND) % 60,
    )
