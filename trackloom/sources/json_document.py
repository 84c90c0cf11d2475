"""Serialize a JSON document of any size as text lines that can be written in parallel.

Concatenating the output part files in file name order produces the complete document.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from trackloom.sources.formats import JSON_LINES


def build_document_records(
    header: DataFrame, arrays: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per document value, with its ``member``, ``element`` key and ``json``.

    Each column of the single-row ``header`` becomes a member with a null key. Each DataFrame in
    ``arrays`` becomes a member with one element per row, keyed by its first column, which must
    contain unique strings.
    """
    options = dict(JSON_LINES.options)
    null_key = lit(None).cast("string")
    members = [
        struct(lit(name), null_key, to_json(name, options)) for name in header.columns
    ]
    record_dfs = [header.select(inline(array(*members)))]
    for name, df in arrays.items():
        record_dfs.append(
            df.select(lit(name), df.columns[0], to_json(struct("*"), options))
        )
    return reduce(DataFrame.union, record_dfs).toDF("member", "element", "json")


def render_document_lines(
    records: DataFrame, objects: Sequence[str], arrays: Sequence[str]
) -> DataFrame:
    """Render stored ``build_document_records`` output as ordered lines with JSON delimiters."""
    members = [*objects, *arrays]
    delimiters, prefix = [], "{"
    for name in members:
        delimiters.append(f"{prefix}{json.dumps(name)}:{'[' if name in arrays else ''}")
        prefix = "]," if name in arrays else ","
    delimiters.append(prefix.removesuffix(",") + "}")
    delimiter_lines = records.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(delimiters)).alias("member_no", "line")
    )

    first_elements = records.groupBy("member").agg(
        F.min("element").alias("first_element")
    )
    comma = when(col("element") != col("first_element"), ",")
    value_lines = records.join(broadcast(first_elements), "member").select(
        (array_position(lit(members), col("member")) - 1).alias("member_no"),
        coalesce("element", lit("")).alias("element"),
        concat_ws("", comma, "json").alias("line"),
    )
    # Delimiter lines have a null element key, so they sort before their member's values.
    lines = delimiter_lines.unionByName(value_lines, allowMissingColumns=True)
    return lines.orderBy("member_no", "element").select("line")
