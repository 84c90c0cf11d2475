"""Report track ids that share a recording, based on ISRC. These tracks are never merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct

from trackloom.functions.ordering import descending_sort_keys
from trackloom.operators.components import connected_components
from trackloom.operators.lists import sorted_list_per_key
from trackloom.operators.ranking import top_k
from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import materialize


def isrc_variant_values(entries: DataFrame, k: int = 20) -> DataFrame:
    """Return one row per distinct title or album of the ``k`` ISRCs with the most track ids.

    ``list`` indicates whether ``value`` belongs to ``track_names`` or ``albums``. Unlike
    ``isrc_variants``, this scales to any number of values per ISRC.
    """
    return _unpivot_top_values(entries, k).filter(col("value").isNotNull()).distinct()


def isrc_variants(entries: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` ISRCs with the most track ids, with all their titles and albums."""
    group_keys = ["ordinal", "isrc", "id_count"]
    value_lists = sorted_list_per_key(
        _unpivot_top_values(entries, k),
        [*group_keys, "list"],
        "value",
        piece_length=2,
        separator=" | ",
    )
    return (
        value_lists.groupBy(group_keys)
        .pivot("list", ["track_names", "albums"])
        .agg(F.max("value"))
    )


def recording_groups(entries: DataFrame) -> DataFrame:
    """Group track ids that share an ISRC, transitively, to cover ISRCs that changed over time.

    Each id is linked to the minimum id of its ISRC, so the edge count is linear in the id count.
    """
    isrc_tracks = entries.filter(col("isrc") != "").select("isrc", "id")
    isrc_stats = isrc_tracks.groupBy("isrc").agg(
        F.min("id").alias("least_id"), (F.min("id") != F.max("id")).alias("is_shared")
    )
    isrc_stats = materialize(isrc_stats, "recording-codes")
    edges = salted_join(
        isrc_tracks, isrc_stats.filter("is_shared"), ["isrc"], census=entries
    )
    members = connected_components(edges.select("id", "least_id")).toDF(
        "id", "group_id"
    )

    # Attribute each ISRC to its minimum id so that it is counted once per group.
    isrc_counts = isrc_stats.groupBy(col("least_id").alias("id")).agg(
        count("*").alias("codes")
    )
    group_stats = (
        members.join(isrc_counts, "id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), F.sum("codes").alias("isrc_count"))
    )
    return salted_join(members, group_stats, ["group_id"]).select(
        "id", *group_stats.columns
    )


def _unpivot_top_values(entries: DataFrame, k: int) -> DataFrame:
    isrc_entries = entries.filter(col("isrc").isNotNull())
    id_counts = isrc_entries.groupBy("isrc").agg(count_distinct("id").alias("id_count"))
    top_isrcs = top_k(
        id_counts.filter("id_count > 1"), descending_sort_keys("id_count", "isrc"), k
    )
    value_columns = {"track_names": col("name"), "albums": col("album")}
    top_entries = isrc_entries.join(broadcast(top_isrcs), "isrc").withColumns(
        value_columns
    )
    return top_entries.unpivot(top_isrcs.columns, list(value_columns), "list", "value")
