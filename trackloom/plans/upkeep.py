"""Table maintenance jobs for compaction and storage retention."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources import schemas
from trackloom.sources.readers import read_entries
from trackloom.sources.tables import Table


def compact_entries(spark: SparkSession, entry_table: str) -> DataFrame:
    """Compact an entry table into one folder, independent of earlier writes and linked files."""
    read_entries(spark, entry_table)
    return Table(spark, entry_table, schemas.STORED_ENTRIES).compact()


def superseded_folders(spark: SparkSession, table: str) -> DataFrame:
    """List the folders that a table no longer references, for a retention policy to expire.

    Active readers and tables initialized from this one may still depend on them.
    """
    folders = Table(spark, table).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder STRING")
