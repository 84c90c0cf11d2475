"""Size-limited sampling of labeled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from trackloom.llm.corpus import sanitize_text
from trackloom.operators.ranking import first_per_key
from trackloom.sources.scratch import materialize


class LabeledSample(NamedTuple):
    """Full texts and their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, modulo ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    bytes_per_class: int,
    seed: int = 0,
) -> LabeledSample:
    """Draw a seeded sample of each class, within the row and byte limits.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and those without a
    matching document, are ignored. Texts are deduplicated within each class. Ids are sampled before
    texts are read, so only the sampled texts are shuffled.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.filter(col("label") == label)
        .orderBy(sample_key)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .select(
            col("label").cast("int"), xxhash64(lit(seed), "text").alias("lot"), "text"
        )
        .withColumn("bytes", octet_length("text"))
    )
    sampled = materialize(
        first_per_key(texts, ["label", "lot"], [col("bytes")]), "sample"
    )

    def build_budget_filter(label: int) -> Column:
        class_rows = sampled.filter(
            (col("label") == label) & (col("bytes") <= bytes_per_class)
        )
        candidates = (
            class_rows.select("lot", "bytes")
            .orderBy("lot")
            .limit(rows_per_class)
            .toArrow()
        )
        n_within_budget = np.searchsorted(
            np.cumsum(candidates["bytes"]), bytes_per_class, side="right"
        )
        cutoff_hash = (
            candidates["lot"][n_within_budget - 1].as_py() if n_within_budget else None
        )
        return (col("label") == label) & (col("lot") <= cutoff_hash)

    table = sampled.filter(
        (build_budget_filter(0) | build_budget_filter(1))
        & (col("bytes") <= bytes_per_class)
    ).toArrow()
    table = table.sort_by([("lot", "ascending"), ("label", "ascending")])
    return LabeledSample(table["text"].combine_chunks(), table["label"].to_numpy())
