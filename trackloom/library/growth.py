"""Library growth over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from trackloom.functions.dates import truncate_to_month
from trackloom.functions.sketches import distinct_sketch

_DISTINCT_COUNT_COLUMNS = {
    "tracks_to_date": "id",
    "artists_to_date": "artist_id",
    "albums_to_date": "album_id",
}


def approx_library_growth(entries: DataFrame) -> DataFrame:
    """Return cumulative entries and approximate distinct tracks, artists and albums by month.

    Only one sketch per month and task is shuffled, and the window runs over one row per month.
    """
    monthly_stats = (
        entries.filter(col("added_at").isNotNull())
        .groupBy(truncate_to_month("added_at").alias("month"))
        .agg(
            count("*").alias("entries"),
            *(
                distinct_sketch(column).alias(column)
                for column in _DISTINCT_COUNT_COLUMNS.values()
            ),
        )
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_stats.select(
        "month",
        F.sum("entries").over(cumulative_window).alias("entries_to_date"),
        *(
            hll_sketch_estimate(hll_union_agg(column).over(cumulative_window)).alias(
                name
            )
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
