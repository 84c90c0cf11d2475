"""Parse the service's paginated responses, each containing consecutive items of a playlist.

A page is *readable* if its body is a JSON object with an ``items`` array. An item's *position* is
the page's offset plus its index. A position may have been fetched several times; its *current* item
comes from the latest page, even if that item is invalid. A playlist is complete (state ``whole``)
if it has a readable page and an item at every position below the maximum reported ``total``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    when,
)

from trackloom.defaults import PAGE_SIZE
from trackloom.entries import entry_counts
from trackloom.functions.documents import parse_document
from trackloom.functions.numbers import floor_div
from trackloom.ingest.items import flatten_items, valid_items
from trackloom.operators.gaps import first_gap
from trackloom.operators.ranking import first_per_key
from trackloom.operators.skew import salted_join
from trackloom.operators.spread import ensure_parallelism, spread_by
from trackloom.sources.schemas import ITEM_COLUMNS
from trackloom.sources.scratch import materialize

_PAGE_SCHEMA = "STRUCT<items: ARRAY<STRING>, total: BIGINT>"

# Number of page offsets per range when checking for missing pages.
_PAGES_PER_RANGE = 1_000


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``readable``, plus ``total``, ``item_count`` and raw ``items`` (null if unreadable)."""
    items = col("page.items")
    columns = {
        "readable": items.isNotNull(),
        "total": when(items.isNotNull(), col("page.total")),
        "item_count": array_size(items),
        "items": items,
    }
    parsed = ensure_parallelism(pages).withColumn(
        "page", parse_document("body", _PAGE_SCHEMA)
    )
    return parsed.withColumns(columns).drop("page")


def materialize_headers(pages: DataFrame) -> DataFrame:
    """Materialize ``parse_pages`` without the items, so downstream steps avoid reparsing."""
    return materialize(parse_pages(pages).drop("body", "items"), "page-headers")


def page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one flattened row per item, including invalid items.

    A page without items yields one row with a null position. The output has everything downstream
    steps need from the JSON, so a job parses each page once. Rejected items and unreadable pages
    have a ``reject_reason`` and keep their ``raw_text``.
    """
    exploded = (
        parse_pages(pages)
        .withColumn("body", when(~col("readable"), col("body")))
        .select("*", posexplode_outer("items").alias("item_index", "raw_json"))
        .drop("items")
    )
    is_item = col("item_index").isNotNull()
    reason = when(~col("readable"), "unreadable_page").when(
        is_item, col("reject_reason")
    )
    json_null = when(is_item, "null")
    columns = {
        "position": col("page_offset") + col("item_index"),
        "reject_reason": reason,
        "raw_text": when(reason.isNotNull(), coalesce("body", "raw_json", json_null)),
    }
    return flatten_items(exploded).withColumns(columns).drop("body", "raw_json")


def page_headers(items: DataFrame) -> DataFrame:
    """Return one ``page_items`` row per page, which avoids rerunning ``parse_pages``."""
    return items.filter(col("item_index").isNull() | (col("item_index") == 0))


def get_rejected_records(items: DataFrame) -> DataFrame:
    """Return the unreadable pages (at index -1) and invalid items in landed ``page_items``.

    A corrupt line is reported as an unreadable page with only its ``file`` and raw text.
    """
    return items.filter(col("reject_reason").isNotNull()).select(
        "page_id",
        coalesce("item_index", lit(-1)).alias("item_index"),
        "playlist_id",
        "position",
        col("reject_reason").alias("reason"),
        coalesce("damaged_text", "raw_text").alias("raw_text"),
        col("damaged_file").alias("file"),
    )


def get_current_items(items: DataFrame) -> DataFrame:
    """Deduplicate ``page_items``, keeping the latest item per playlist and position."""
    positioned_items = items.filter(col("position").isNotNull())
    latest_first = [desc("fetched_at"), desc("page_id")]
    return first_per_key(positioned_items, ["playlist_id", "position"], latest_first)


def to_entries(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert positioned items to entries, dropping invalid items."""
    return valid_items(items).select(
        col("playlist_id").alias("playlist_source"),
        "position",
        *extra_columns,
        *ITEM_COLUMNS,
    )


def complete_playlist_entries(items: DataFrame, states: DataFrame) -> DataFrame:
    """Return the current entries of complete playlists from stored ``page_items``."""
    complete_playlists = states.filter(col("state") == "whole").select("playlist_id")
    matched_items = salted_join(
        get_current_items(items),
        complete_playlists,
        ["playlist_id"],
        "left_semi",
        census=items,
    )
    return to_entries(matched_items)


def page_spans(headers: DataFrame) -> DataFrame:
    """Return the position range ``[start, stop)`` covered by each readable page."""
    return headers.filter("readable").select(
        "playlist_id",
        col("page_offset").alias("start"),
        (col("page_offset") + col("item_count")).alias("stop"),
    )


def reported_totals(headers: DataFrame) -> DataFrame:
    """Return each landed playlist's maximum ``total`` and whether any page is ``readable``."""
    return headers.groupBy("playlist_id").agg(
        bool_or("readable").alias("readable"), F.max("total").alias("total")
    )


def fetch_state() -> Column:
    """Derive a playlist's fetch state from its ``reported_totals`` and ``next_offset``."""
    return (
        when(col("readable").isNull(), "unfetched")
        .when(~col("readable"), "unreadable")
        .when(col("next_offset") < col("total"), "incomplete")
        .otherwise("whole")
    )


def playlist_states(headers: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Return the ``state``, ``total`` and first missing position of each playlist.

    Covers the playlists in ``manifest`` if given, otherwise all landed playlists.
    """
    totals = reported_totals(headers).filter(col("playlist_id").isNotNull())
    if manifest is not None:
        totals = manifest.select("playlist_id").join(totals, "playlist_id", "left")
    return (
        totals.join(
            first_gap(page_spans(headers), "playlist_id"), "playlist_id", "left"
        )
        .withColumn("next_offset", coalesce("first_gap", lit(0)))
        .select("playlist_id", fetch_state().alias("state"), "total", "next_offset")
    )


def missing_pages(headers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the pages that manifest playlists still need, and whether each was attempted before.

    A playlist needs offset 0 and every multiple of the page size below its total. Offsets are
    compared in fixed-size ranges to distribute a very large playlist across many tasks.
    """
    range_size = _PAGES_PER_RANGE * PAGE_SIZE
    offset = col("page_offset")
    landed_offsets = (
        headers.filter(offset % PAGE_SIZE == 0)
        .groupBy("playlist_id", floor_div(offset, range_size).alias("stretch"))
        .agg(
            collect_set(offset).alias("tried"),
            collect_set(when(col("readable"), offset)).alias("fetched"),
        )
    )
    last_position = greatest(col("total") - 1, lit(0))
    start = col("stretch") * range_size
    expected_offsets = sequence(
        start, least(start + range_size - 1, last_position), lit(PAGE_SIZE)
    )
    range_ids = sequence(lit(0), floor_div(last_position, range_size))
    reason = when(array_contains("tried", offset), "unreadable").otherwise("absent")
    missing_offsets = array_except(expected_offsets, coalesce("fetched", array()))
    playlists = manifest.join(reported_totals(headers), "playlist_id", "left")
    return (
        spread_by(
            playlists.withColumn("stretch", explode(range_ids)),
            "playlist_id",
            "stretch",
        )
        .join(landed_offsets, ["playlist_id", "stretch"], "left")
        .withColumn("page_offset", explode(missing_offsets))
        .select("playlist_id", "page_offset", "total", reason.alias("reason"))
    )


def load_report(
    states: DataFrame, entries: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Report the name, state, and entry and track counts per playlist in ``playlist_states``."""
    counts = entries.groupBy(col("playlist_source").alias("playlist_id")).agg(
        *entry_counts()
    )
    return (
        states.join(playlists.select("playlist_id", "name"), "playlist_id", "left")
        .join(counts, "playlist_id", "left")
        .select("playlist_id", "name", "state", "entries", "unique_tracks")
        .fillna(0)
    )
