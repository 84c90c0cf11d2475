"""Detect duplicate playlist loads.

A *load* is the entries of one playlist that share a ``fetched_at``. Two loads of a playlist are
*duplicates* if they contain the same multiset of ``(id, added_at)`` pairs. Repeated tracks within a
load are intentional and are never flagged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull, struct, xxhash64

from trackloom.entries import aggregate_weights
from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import materialize

LOAD_KEYS = ["playlist_source", "fetched_at"]


def find_duplicate_loads(entries: DataFrame) -> DataFrame:
    """Return each load's ``entries``, ``unique_tracks`` and any earlier load it is a ``copy_of``.

    Candidates are matched by a sum of row hashes, which avoids sorting or collecting a whole load
    in one task. They are then verified entry by entry.
    """
    entry_hash = xxhash64("id", "added_at", isnull("added_at")).cast("decimal(20,0)")
    loads = entries.groupBy(LOAD_KEYS).agg(
        count("*").alias("entries"),
        count_distinct("id").alias("unique_tracks"),
        F.sum(entry_hash).alias("contents"),
    )
    loads = materialize(loads, "loads")
    match_keys = ["playlist_source", "entries", "contents"]
    earliest = loads.groupBy(match_keys).agg(F.min("fetched_at").alias("copy_of"))
    candidates = (
        loads.join(earliest, match_keys)
        .filter("copy_of < fetched_at")
        .select(*LOAD_KEYS, "copy_of")
    )
    duplicates = _verify_duplicates(
        materialize(candidates, "suspected-copies"), entries
    )
    return loads.join(duplicates, LOAD_KEYS, "left").drop("contents")


def _verify_duplicates(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the candidates whose entries exactly match those of their original load.

    Both loads have the same row count, so an anti join in one direction is sufficient.
    """
    candidate_playlists = candidates.select("playlist_source").distinct()
    rows = entries.select(*LOAD_KEYS, struct("id", "added_at").alias("addition"))
    counts = aggregate_weights(
        salted_join(rows, candidate_playlists, ["playlist_source"], "left_semi"),
        *rows.columns
    )
    original_counts = counts.withColumnRenamed("fetched_at", "copy_of")
    unmatched = counts.join(candidates, LOAD_KEYS).join(
        original_counts, original_counts.columns, "left_anti"
    )
    return candidates.join(unmatched.select(LOAD_KEYS), LOAD_KEYS, "left_anti")
