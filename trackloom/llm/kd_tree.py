"""A KD-tree for maximum inner product search over integer vectors.

Nodes split at the median of their widest dimension and store a tight bounding box. The box corner
furthest along the query direction gives an upper bound on the score of any point in the node, so
the node is pruned for a query when that bound is below the query's k-th best score.
"""

import heapq
import io
from typing import NamedTuple

import numpy as np

from trackloom.llm.batches import positions_within_segments

_INT64_INFO = np.iinfo(np.int64)

# Sentinel below every valid score, since scores are clipped to the symmetric int64 range.
NO_SCORE = _INT64_INFO.min


class KdTree(NamedTuple):
    """An array-backed KD-tree.

    Node n holds ``points[start[n]:stop[n]]``, with bounding box ``boxes[n]`` (maxima, then minima).
    Its children are ``left[n]`` and ``left[n] + 1``. For a leaf, ``left[n]`` is 0.
    """

    ids: np.ndarray
    points: np.ndarray
    boxes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    left: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
    """Build a KD-tree, splitting by rank so it stays balanced even with many duplicate points."""
    order = np.arange(len(points))
    spans, boxes, left = [(0, len(points))], [], []
    for start, stop in spans:
        node_points = points[order[start:stop]]
        maxes = node_points.max(axis=0)
        mins = node_points.min(axis=0)
        boxes.append(np.concatenate([maxes, mins]))
        left.append(len(spans) if stop - start > leaf_size else 0)
        if left[-1]:
            split_dim = np.argmax(maxes.astype(np.float64) - mins)
            mid = (stop - start) // 2
            order[start:stop] = order[start:stop][
                np.argpartition(node_points[:, split_dim], mid)
            ]
            spans += [(start, start + mid), (start + mid, stop)]
    return KdTree(
        ids[order], points[order], np.array(boxes), *np.array(spans).T, np.array(left)
    )


def search_tree(
    tree: KdTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, point ids and scores for each query's top ``k`` matches.

    Matches must score at least the query's value in ``min_scores``. Ties go to the smaller id, and
    self-matches are excluded. Queries traverse the tree as a batch in best-first order, and each
    skips nodes whose upper bound is below its current k-th best score.
    """
    queries = pad_or_truncate(queries, tree.points.shape[1])
    box_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    exact_dtype = _select_exact_dtype(queries, tree.points)
    queries = queries.astype(exact_dtype)
    box_weights = box_weights.astype(exact_dtype)
    top_k = _TopK(len(queries), k, min_scores)
    all_query_idx = np.arange(len(queries))
    frontier = [(0.0, 0, all_query_idx, _products(box_weights, tree.boxes[:1])[:, 0])]
    while frontier:
        _, node, active, bounds = heapq.heappop(frontier)
        active = active[bounds >= top_k.needed[active]]
        if not len(active):
            continue
        if child := tree.left[node]:
            child_bounds = _products(box_weights[active], tree.boxes[child : child + 2])
            for side, bounds in enumerate(child_bounds.T):
                heapq.heappush(frontier, (-bounds.mean(), child + side, active, bounds))
        else:
            leaf = slice(tree.start[node], tree.stop[node])
            scores = _products(queries[active], tree.points[leaf])
            scores[query_ids[active, None] == tree.ids[leaf]] = NO_SCORE
            top_k.offer(active, tree.ids[leaf], scores)
    query_idx, rank = np.nonzero(top_k.scores > NO_SCORE)
    return (
        query_ids[query_idx],
        top_k.ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    )


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate to ``width``, preserving inner products with vectors of that width."""
    return np.pad(vectors[:, :width], [(0, 0), (0, max(width - vectors.shape[1], 0))])


def to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays, each with the smallest signed dtype that fits its values."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(
            buffer, array.astype(np.min_scalar_type(min(array.min(), ~array.max(), -1)))
        )
    return buffer.getvalue()


def from_bytes(data: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by ``to_bytes``."""
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays


class _TopK:
    """The running top k points per query. ``needed`` is the minimum score for a new candidate."""

    def __init__(self, n_queries: int, k: int, min_scores: np.ndarray) -> None:
        self.scores = np.full((n_queries, k), NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)
        self.needed = np.maximum(min_scores.astype(np.int64), NO_SCORE + 1)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        row, column = np.nonzero(scores >= self.needed[queries, None])
        updated, n_candidates = np.unique(queries[row], return_counts=True)
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated, k), queries[row]])
        all_ids = np.concatenate([self.ids[updated].ravel(), ids[column]])
        all_scores = np.concatenate([self.scores[updated].ravel(), scores[row, column]])
        top_idx = np.lexsort((all_ids, ~all_scores, query_idx))[
            positions_within_segments(n_candidates + k) < k
        ]
        self.ids[updated] = all_ids[top_idx].reshape(-1, k)
        self.scores[updated] = all_scores[top_idx].reshape(-1, k)
        self.needed[updated] = np.maximum(
            self.needed[updated], self.scores[updated, -1]
        )


def _select_exact_dtype(queries: np.ndarray, points: np.ndarray) -> type:
    """Select the fastest exact dtype: float64 up to 2 ** 53, then int64, then Python integers."""
    score_bound = queries.shape[1]
    for vectors in (queries, points):
        score_bound *= max(int(vectors.max()), -int(vectors.min()), 1)
    return (
        np.float64
        if score_bound <= 2**53
        else np.int64 if score_bound <= _INT64_INFO.max else object
    )


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    products = queries @ points.T.astype(queries.dtype)
    if products.dtype == object:
        products = products.clip(-_INT64_INFO.max, _INT64_INFO.max)
    return products.astype(np.int64)
