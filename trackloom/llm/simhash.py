"""Near-duplicate detection with SimHash (Charikar 2002; Manku et al. 2007).

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. The bits are split
into ``radius + 2`` blocks. Two fingerprints within the Hamming radius must match on at least two
blocks, so they share the *bucket* keyed by those blocks' values. Oversized buckets are split
recursively on their unmasked bits, which bounds bucket size without missing any pair. Within a
bucket, ``bit_slices`` compares the fingerprints on bit planes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, to_json

from trackloom.llm.bit_slices import find_hamming_pairs
from trackloom.llm.corpus import document_key, sanitize_text
from trackloom.operators.components import connected_components
from trackloom.operators.ranking import first_per_key
from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import materialize

_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than a
    shingle is treated as a single shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 8_192,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Buckets larger than
    ``bucket_limit`` are split; the limit does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. Texts are not truncated.
    Rows with a duplicate or null id are each grouped by their own text, and a group with only null
    ids has a null ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, radius, bucket_limit
    ).drop("key")
    return salted_join(fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 8_192,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each near-duplicate group.

    Groups are defined as in ``find_near_duplicate_groups``. All columns are preserved. Rows with
    the same id and text are deduplicated.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), radius, bucket_limit
    )
    keys_to_keep = representatives.filter(col("key") == col("leader")).select("key")
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = first_per_key(
        keyed_docs, ["key"], [to_json(col("row").dropFields("text"))]
    )
    return deduplicated.join(keys_to_keep, "key").select("row.*")


def find_fingerprint_pairs(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 8_192
) -> DataFrame:
    """Find all fingerprint pairs (``a``, ``b``) within the Hamming radius.

    The input fingerprints must be distinct. A pair may be returned more than once.
    """
    if not 0 <= radius <= 62:
        raise ValueError("radius must lie between 0 and 62")
    bucketed = _assign_buckets(fingerprints, radius, bucket_limit)
    return (
        bucketed.repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
        .select("mask", "fingerprint")
        .mapInArrow(partial(_compare_buckets, radius), "a BIGINT, b BIGINT")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(sanitize_text(), shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint")),
        "prints",
    )


def _find_group_representatives(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each fingerprint's smallest document ``key`` and group representative (``leader``)."""
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("key")), "classes"
    )
    edges = materialize(
        find_fingerprint_pairs(distinct_fingerprints, radius, bucket_limit),
        "near-links",
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    grouped = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left"), "groups"
    )
    singletons = grouped.filter(col("component").isNull()).withColumn(
        "leader", col("key")
    )
    connected = grouped.filter(col("component").isNotNull())
    representatives = connected.groupBy("component").agg(min_key.alias("leader"))
    return (
        salted_join(connected, representatives, ["component"])
        .unionByName(singletons)
        .drop("component")
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to its buckets, keyed by ``mask`` and masked value."""
    finalized, masks = [], {0}
    to_split = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    while True:
        splits = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _refine_mask(mask, radius)
        ]
        masks = {child_mask for _, child_mask in splits}
        # Deduplicate after the first level, where different masks can produce the same child mask.
        bucketed = (
            _split_buckets(to_split, splits).distinct()
            if finalized
            else _split_buckets(to_split, splits)
        )
        n_free_bits = 64 - min(mask.bit_count() for mask in masks)
        if 2**n_free_bits <= bucket_limit or n_free_bits <= radius + 2:
            break
        bucket_sizes = bucketed.groupBy("mask", "bucket").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_limit), "crowded-buckets"
        )
        if oversized.isEmpty():
            break
        flagged = materialize(
            salted_join(bucketed, oversized, ["mask", "bucket"], "left"), "buckets"
        )
        finalized.append(flagged.filter(col("count").isNull()).drop("count"))
        to_split = flagged.filter(col("count").isNotNull())
    return reduce(DataFrame.unionByName, finalized, bucketed)


def _refine_mask(mask: int, radius: int) -> set[int]:
    free_bits = _unmasked_bits(mask)
    block_masks = [
        sum(1 << bit for bit in free_bits[i :: radius + 2]) for i in range(radius + 2)
    ]
    return {mask | left | right for left, right in combinations(block_masks, 2)}


def _unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _split_buckets(bucketed: DataFrame, splits: list[tuple[int, int]]) -> DataFrame:
    """Reassign fingerprints to the buckets of their child masks.

    The size of the broadcast mask table depends on the radius and split depth, not on the data.
    """
    parent_masks, child_masks = np.array(splits, np.uint64).view(np.int64).T
    masks = bucketed.sparkSession.createDataFrame(
        pa.table({"mask": parent_masks, "finer": child_masks})
    )
    return bucketed.join(broadcast(masks), "mask").selectExpr(
        "fingerprint", "finer AS mask", "fingerprint & finer AS bucket"
    )


def _compare_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for mask, fingerprints in _iter_complete_buckets(batches):
        buckets = fingerprints & np.uint64(mask)
        bucket_ends = np.append(
            np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(fingerprints)
        )
        row_bucket_ends = np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
        signed = fingerprints.view(np.int64)
        for left, right in find_hamming_pairs(
            fingerprints, row_bucket_ends, _unmasked_bits(mask), radius
        ):
            yield pa.record_batch({"a": signed[left], "b": signed[right]})


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(mask, fingerprints)`` runs of complete buckets from sorted batches.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    masks = fingerprints = np.empty(0, np.uint64)
    for batch in filter(len, batches):
        masks = np.concatenate([masks, batch["mask"].to_numpy().view(np.uint64)])
        fingerprints = np.concatenate(
            [fingerprints, batch["fingerprint"].to_numpy().view(np.uint64)]
        )
        in_last_bucket = (masks == masks[-1]) & (
            (fingerprints ^ fingerprints[-1]) & masks == 0
        )
        for mask in np.unique(masks[~in_last_bucket]):
            yield int(mask), fingerprints[~in_last_bucket & (masks == mask)]
        masks = masks[in_last_bucket]
        fingerprints = fingerprints[in_last_bucket]
    if len(masks):
        yield int(masks[0]), fingerprints
