"""Merge planning: sort the merged library and split it into parts that each fit one playlist."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from trackloom.defaults import BATCH_SIZE, PART_SIZE
from trackloom.functions.links import track_uri
from trackloom.functions.numbers import floor_div
from trackloom.functions.ordering import ascending
from trackloom.merge.dedup import merged_tracks
from trackloom.operators.numbering import NumberedRows, number_ranges, sort_into_ranges
from trackloom.sources.scratch import materialize


def library_order() -> list[Column]:
    """Return the sort keys for tracks in a merged library."""
    return ascending("name", "artist", "id")


def default_name(run_date: date) -> str:
    """Return the default name for a merged library."""
    return f"Master Library {run_date:%Y-%m-%d}"


def default_description(run_date: date) -> str:
    """Return the default description for a merged library's playlists."""
    return f"Merged playlist created on {run_date:%Y-%m-%d}"


def part_number(part_size: int) -> Column:
    """Return the 1-based part number for a track's ``ordinal``."""
    return floor_div(col("ordinal") - 1, part_size) + 1


def build_sorted_library(entries: DataFrame) -> DataFrame:
    """Return deduplicated tracks and their weights, sorted with ``sort_into_ranges``.

    This is the only data that a plan persists.
    """
    tracks = merged_tracks(entries).select("id", "name", "artist", "weight")
    return sort_into_ranges(tracks, library_order())


def plan_merge(entries: DataFrame, name: str, part_size: int = PART_SIZE) -> DataFrame:
    """Merge the entries and build a plan with ``split_into_parts``."""
    library = number_ranges(materialize(build_sorted_library(entries), "library"))
    return split_into_parts(library, name, part_size)


def split_into_parts(
    library: NumberedRows,
    name: str,
    part_size: int = PART_SIZE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return one row per track with its library position, part, batch and URI.

    Parts are named ``name``, suffixed with the part number if there is more than one.
    """
    part_no = part_number(part_size)
    numbered_name = format_string("%s (Part %d)", lit(name), part_no)
    pos_in_part = (col("ordinal") - 1) % part_size
    return library.rows.select(
        "id",
        "name",
        "artist",
        "weight",
        "ordinal",
        part_no.alias("part_no"),
        (numbered_name if library.total > part_size else lit(name)).alias("part_name"),
        pos_in_part.cast("int").alias("pos_in_part"),
        floor_div(pos_in_part, batch_size).cast("int").alias("batch_no"),
        track_uri().alias("uri"),
    )


def compute_part_sizes(plan: DataFrame) -> DataFrame:
    """Return the name, track count and batch count of each part in a plan."""
    return plan.groupBy("part_no", "part_name").agg(
        count("*").alias("track_count"), (F.max("batch_no") + 1).alias("batch_count")
    )


def build_target_playlists(
    plan: DataFrame, description: str, public: bool = False
) -> DataFrame:
    """Return the metadata that the sender needs to create each part's playlist."""
    return compute_part_sizes(plan).withColumns(
        {"description": lit(description), "is_public": lit(public)}
    )
