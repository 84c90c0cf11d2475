"""Connected components of a graph given as an edge list.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Every node points to smaller nodes, its *parents*, and each iteration moves the
pointers towards the component's minimum node. The iteration count is logarithmic in the path
length. Tasks also contract their edges locally, which saves iterations and limits each node to at
most one parent per chunk of edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, posexplode

from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import RollingTable


def connected_components(edges: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its minimum node.

    ``edges`` has two non-null columns of the same type. A task buffers about ``chunk_rows`` rows.
    """
    links = edges.toDF("node", "parent")
    checkpoint = RollingTable("links")
    while True:
        links = _contract_to_stars(
            links.select("node", array("parent").alias("parents")), chunk_rows
        )
        adjacency = links.groupBy("node").agg(collect_set("parent").alias("parents"))
        links = checkpoint.replace(_contract_to_stars(adjacency, chunk_rows))
        if _has_converged(links):
            break
        links = _compress_paths(links)
    roots = (
        links.select("parent").distinct().select(col("parent").alias("node"), "parent")
    )
    return links.union(roots).toDF("node", "component")


def _contract_to_stars(adjacency: DataFrame, chunk_rows: int) -> DataFrame:
    """Contract each component within a chunk of edges to a star rooted at its minimum node.

    The helpers are nested so that they are serialized with the task and need no executor import.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, parents = pa.concat_batches(batches).columns
        endpoints = pa.concat_arrays(
            [nodes.take(pc.list_parent_indices(parents)), parents.flatten()]
        )
        node_ids = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
        indices = np.arange(len(node_ids))
        root = indices.copy()
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        non_roots = np.flatnonzero(root != indices)
        return pa.record_batch(
            {"node": node_ids.take(non_roots), "parent": node_ids.take(root[non_roots])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_rows:
                yield contract_chunk(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield contract_chunk(chunk)

    node_type = adjacency.schema["node"].dataType.simpleString()
    return adjacency.mapInArrow(
        contract_partition, f"node {node_type}, parent {node_type}"
    )


def _has_converged(links: DataFrame) -> bool:
    """Check whether only stars remain: no node has two parents, or both a parent and children."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    role_count = F.sum("has_parent") + F.max(1 - col("has_parent"))
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("tangles"))
        .filter("tangles > 1")
        .isEmpty()
    )


def _compress_paths(links: DataFrame) -> DataFrame:
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return salted_join(links, grandparents, ["parent"], "left").select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )
