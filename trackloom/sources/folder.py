"""Input tables for the named queries, stored in a data folder as Parquet under fixed names."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources import schemas

TABLE_SCHEMAS = {
    "tracks": schemas.ENTRIES,
    "audio_features": schemas.FEATURES,
    "playlists": schemas.PLAYLISTS,
    "artist_genres": schemas.ARTIST_GENRES,
    "manifest_lines": schemas.MANIFEST_LINES,
    "playlist_pages": schemas.PAGES,
    "playlist_snapshots": schemas.SNAPSHOTS,
    "raw_playlist_items": schemas.RAW_ITEMS,
    "feature_batches": schemas.FEATURE_BATCHES,
    "feature_checkpoints": schemas.FEATURE_CHECKPOINTS,
    "write_progress": schemas.PROGRESS_NOTES,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
