"""Parse and apply the manifest, which lists the playlists to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from trackloom.functions.text import strip_whitespace
from trackloom.ingest.snapshots import snapshot_playlist_id

# Maximum number of playlist id hashes (8 bytes each) to broadcast.
MAX_BROADCAST_PLAYLISTS = 1_000_000


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per listed ``playlist_id``, with its ``first_line`` and ``times_listed``.

    Lines are stripped; blank lines and those starting with ``#`` are skipped. Each remaining line
    is used verbatim as the id.
    """
    playlist_id = col("playlist_id")
    return (
        lines.withColumn("playlist_id", strip_whitespace("line_text"))
        .filter((playlist_id != "") & ~playlist_id.startswith("#"))
        .groupBy("playlist_id")
        .agg(F.min("line_no").alias("first_line"), count("*").alias("times_listed"))
    )


def select_sources(
    lines: DataFrame, pages: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each manifest playlist with its landed page count and whether it has a snapshot."""
    page_counts = pages.groupBy("playlist_id").agg(count("*").alias("landed_pages"))
    snapshot_flags = snapshots.select(
        snapshot_playlist_id(), lit(True).alias("has_snapshot")
    )
    return (
        parse_manifest(lines)
        .join(page_counts, "playlist_id", "left")
        .join(snapshot_flags, "playlist_id", "left")
        .fillna({"landed_pages": 0, "has_snapshot": False})
    )


def prefilter_by_manifest(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop unlisted playlists before parsing, if the manifest is small enough to broadcast.

    With a larger manifest all rows are kept, since shuffling raw JSON would cost more than parsing
    it. Callers must therefore still filter the parsed rows by the manifest. Rows with a null
    ``playlist_id`` are always kept.
    """
    if lines.count() > MAX_BROADCAST_PLAYLISTS:
        return df
    null_id_row = lines.sparkSession.range(1, numPartitions=1).select(lit(None))
    ids = lines.select(strip_whitespace("line_text").alias("playlist_id")).union(
        null_id_row
    )
    hashes = ids.select(xxhash64("playlist_id").alias("listed"))
    return df.join(broadcast(hashes), xxhash64("playlist_id") == col("listed"), "semi")
