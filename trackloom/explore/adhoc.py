"""Ad hoc Spark SQL over the ``tracks`` and ``audio_features`` tables."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

# Default query. Averages use decimal arithmetic so that exact halves round up.
POPULAR_ARTISTS_SQL = """
    SELECT
        artist,
        count(DISTINCT id) AS tracks,
        double(round(CAST(sum(popularity) AS DECIMAL(20, 0)) / count(popularity), 1))
            AS avg_popularity,
        double(round(CAST(sum(duration_ms) AS DECIMAL(20, 0)) / (count(duration_ms) * 60000), 2))
            AS avg_duration_min
    FROM tracks
    GROUP BY artist
    HAVING count(DISTINCT id) >= 10
    ORDER BY avg_popularity DESC NULLS LAST, artist NULLS LAST
    LIMIT 20
"""

_TABLE_CTES = """
    WITH tracks AS (SELECT * FROM {entries}), audio_features AS (SELECT * FROM {features})
"""

_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\n]*+|/\*.*?\*/)*+"
_QUOTED_OR_COMMENT = (
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)
_DESCRIBE_TABLE = rf"{_WHITESPACE_OR_COMMENTS}DESC(?:RIBE)?\s+(?:TABLE\s+)?(`?\w+`?){_WHITESPACE_OR_COMMENTS}"
_EXPLAIN_OR_DESCRIBE_PREFIX = rf"{_WHITESPACE_OR_COMMENTS}(?:EXPLAIN(?:\s+(?:EXTENDED|CODEGEN|COST|FORMATTED))?|DESC(?:RIBE)?(?:\s+QUERY)?)\b"


def run_sql(
    entries: DataFrame, features: DataFrame, query: str, **parameters: object
) -> DataFrame:
    """Run a query, ``DESCRIBE`` or ``EXPLAIN``, binding parameters to ``:name`` markers.

    The query is wrapped in parentheses, where the grammar only allows queries, so any statement
    that would modify a table is a syntax error. No temporary views remain in the session.
    """
    flags = re.IGNORECASE | re.DOTALL
    sql_text = re.sub(
        rf"({_QUOTED_OR_COMMENT})|;(?={_WHITESPACE_OR_COMMENTS}\Z)",
        r"\1",
        query,
        flags=flags,
    )
    if describe_match := re.fullmatch(_DESCRIBE_TABLE, sql_text, flags):
        sql_text = f"DESCRIBE SELECT * FROM {describe_match[1]}"
    escaped = sql_text.replace("{", "{{").replace("}", "}}")
    command, body = re.fullmatch(
        rf"({_EXPLAIN_OR_DESCRIBE_PREFIX}|)(.*)", escaped, flags
    ).groups()
    statement = f"{command} {_TABLE_CTES} (\n{body}\n)"
    return entries.sparkSession.sql(
        statement, parameters or None, entries=entries, features=features
    )


def describe_tables(entries: DataFrame, features: DataFrame) -> DataFrame:
    """List the ``run_sql`` tables' columns, types and null counts, scanning each table once."""
    return _describe_table("tracks", entries).union(
        _describe_table("audio_features", features)
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("column_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    table_stats = df.agg(array(*column_stats).alias("columns"))
    return table_stats.select(lit(table_name).alias("table_name"), inline("columns"))
