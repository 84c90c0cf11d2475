"""Convert small DataFrames to scalar subqueries for nesting in a report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, map_from_entries, sort_array, struct


def row_as_struct(df: DataFrame) -> Column:
    """Return a single-row DataFrame as a struct."""
    return df.select(struct(*df.columns)).scalar()


def rows_as_array(df: DataFrame) -> Column:
    """Return a bounded result, such as a top-k list, as structs sorted by its leading columns."""
    return df.agg(sort_array(collect_list(struct(*df.columns)))).scalar()


def rows_as_map(df: DataFrame, key_col: str, value_col: str) -> Column:
    """Return a small DataFrame with one row per category, such as a band or decade, as a map."""
    return map_from_entries(rows_as_array(df.select(key_col, value_col)))
