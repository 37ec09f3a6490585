"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are
packed or split into cells of bounded size. Each query traverses the tree in best-bin-first order
and is routed once to each cell that contains one of its leaves. The number of leaves to visit is
calibrated beforehand against a brute-force search on a sample of the queries.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeledger.frames import local_frame, summarize
from codeledger.llm.arrays import Ragged
from codeledger.llm.kmeans_tree import KMeansTree, fit_tree
from codeledger.llm.steps import checkpoint_to_storage, get_shuffle_partitions

SAMPLE_ROWS = 50_000
LEAF_ROWS = 64
BRANCHING = 16
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256
MIN_CELL_ROWS, MAX_CELL_ROWS = 1 << 10, 1 << 15
BLOCK_QUERIES = 1 << 14

_MIN_LEAF_SAMPLE = 8
_DISTANCES_AT_ONCE = 1 << 21
_FOUND_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"


class VectorIndex(NamedTuple):
    tree: KMeansTree
    # Columns: ``vec_id, vector, leaf, cell``
    rows: DataFrame
    # Per leaf: its row count and the range of consecutive cells that store its rows.
    leaf_sizes: np.ndarray
    first_cell: np.ndarray
    n_cells: np.ndarray


class Search(NamedTuple):
    # Columns: ``query_id, rank, vec_id, score``
    neighbours: DataFrame
    leaf_visits: int
    # Measured on the calibration queries.
    recall: float


def build_index(
    embeddings: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    leaf_rows: int = LEAF_ROWS,
    branching: int = BRANCHING,
) -> VectorIndex:
    """Index every valid row of ``embeddings`` (``vec_id, embedding``).

    The tree is fitted on at most ``sample_rows`` rows. Rows are dropped if their id or vector is
    null, or if the vector is zero, has a null or non-finite component, or does not have the most
    common dimension. Duplicate ids keep the minimum vector. Other columns are ignored.
    """
    valid_rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).filter(
        """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"""
    )
    dim_counts = summarize(valid_rows, ["size(vector) AS n_dims"], "count(*) AS n_rows")
    n_dims, n_rows = dim_counts.orderBy(F.desc("n_rows"), "n_dims").first() or (1, 0)
    vectors = valid_rows.filter(f"size(vector) = {n_dims}")
    sample = _to_matrix(_sample_vectors(vectors, n_rows, sample_rows), n_dims)
    samples_per_leaf = max(
        leaf_rows * len(sample) // max(n_rows, 1), min(leaf_rows, _MIN_LEAF_SAMPLE)
    )
    tree = fit_tree(sample, samples_per_leaf, branching)

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.leaves_of(_to_matrix(batch, n_dims)))
            )

    deduped = summarize(vectors, ["vec_id"], "min(vector) AS vector")
    assigned = checkpoint_to_storage(
        deduped.mapInArrow(assign_leaves, f"{deduped.schema.toDDL()}, leaf int"),
        "vectors",
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in assigned.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size

    spark = embeddings.sparkSession
    cell_capacity = min(
        max(n_rows // get_shuffle_partitions(spark), MIN_CELL_ROWS), MAX_CELL_ROWS
    )
    first_cell, n_cells = _assign_leaves_to_cells(leaf_sizes, cell_capacity)
    leaf_cells = local_frame(
        spark,
        zip(range(len(leaf_sizes)), first_cell.tolist(), n_cells.tolist()),
        {"leaf": "int", "first_cell": "bigint", "n_cells": "bigint"},
    )
    rows = assigned.join(F.broadcast(leaf_cells), "leaf").selectExpr(
        "vec_id",
        "vector",
        "leaf",
        "first_cell + pmod(xxhash64(vec_id), n_cells) AS cell",
    )
    return VectorIndex(tree, rows, leaf_sizes, first_cell, n_cells)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
) -> Search:
    """Find ``k`` approximate nearest neighbours per query (``vec_id, vector``), excluding its own id.

    Queries must have unique ids and vectors compatible with the index, such as a subset of its
    rows. Scores are exact double-precision distances, with ties broken by the smaller id. A query
    gets fewer than ``k`` neighbours only if the index has too few rows.
    """
    queries = queries.select("vec_id", "vector")
    n_queries = queries.count()
    sample_queries = _sample_vectors(queries, n_queries, CALIBRATION_QUERIES)
    leaf_visits, recall = _calibrate_leaf_visits(
        index, sample_queries, k, target_recall
    )
    routing_index = index._replace(rows=None)
    n_dims = index.tree.centroids.shape[1]

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, query in enumerate(_to_matrix(batch, n_dims)):
                leaves_by_cell = _plan_leaf_visits(
                    routing_index, query, leaf_visits, k + 1
                )
                copies = batch.take(np.full(len(leaves_by_cell), row_idx))
                copies = copies.append_column(
                    "cell", pa.array(list(leaves_by_cell), pa.int64())
                )
                leaves = pa.array(list(leaves_by_cell.values()), pa.list_(pa.int32()))
                yield copies.append_column("leaves", leaves)

    def search_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _nearest_rows(cell_queries, rows, n_dims, k)

    # Salt the queries into blocks so that a hot cell processes them one block at a time.
    n_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))
    routed = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cell bigint, leaves array<int>"
    )
    salted_queries = routed.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block"
    )
    replicated_rows = index.rows.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    cogrouped = salted_queries.groupBy("cell", "block").cogroup(
        replicated_rows.groupBy("cell", "block")
    )
    neighbours = _best(cogrouped.applyInArrow(search_cell, _FOUND_SCHEMA), k)
    return Search(
        neighbours.select("query_id", "rank", "vec_id", "score"), leaf_visits, recall
    )


def _calibrate_leaf_visits(
    index: VectorIndex, sample_queries: pa.Table, k: int, target: float
) -> tuple[int, float]:
    """Increase the number of leaf visits until recall on the sample queries reaches ``target``."""
    n_dims = index.tree.centroids.shape[1]

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_rows(
                sample_queries, pa.table(batch), n_dims, k
            ).to_batches()

    true_leaves = defaultdict(list)
    for row in _best(
        index.rows.mapInArrow(search_brute_force, _FOUND_SCHEMA), k
    ).collect():
        true_leaves[row.query_id].append(row.leaf)
    required_visits = []
    for query_id, query in zip(
        sample_queries["vec_id"].to_pylist(), _to_matrix(sample_queries, n_dims)
    ):
        leaf_ranks = np.argsort(list(index.tree.best_bins(query))) + 1
        required_visits += leaf_ranks[true_leaves[query_id]].tolist()
    required_visits = np.array(required_visits or [1])
    leaf_visits = 1
    while (recall := float(np.mean(required_visits <= leaf_visits))) < min(target, 1):
        leaf_visits = math.ceil(leaf_visits * 1.05)
    return leaf_visits, recall


def _sample_vectors(vectors: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample at most ``size`` rows deterministically by hashing their ids."""
    hashed = vectors.selectExpr(
        "*", "shiftrightunsigned(xxhash64(vec_id, 1), 1) AS draw"
    )
    candidates = hashed.filter(f"draw <= {1.25 * size / max(n_rows, 1) * 2**63}D")
    return candidates.orderBy("draw", "vector").limit(size).drop("draw").toArrow()


def _assign_leaves_to_cells(
    leaf_sizes: np.ndarray, cell_capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack small adjacent leaves into one cell and split large leaves across several."""
    n_cells = np.maximum(1, -(-leaf_sizes // cell_capacity))
    first_cell = np.empty_like(n_cells)
    next_cell = remaining_capacity = 0
    for leaf, size in enumerate(leaf_sizes.tolist()):
        if size > remaining_capacity or not leaf:
            start = next_cell
            remaining_capacity = cell_capacity
            next_cell += n_cells[leaf]
        first_cell[leaf], remaining_capacity = start, remaining_capacity - size
    return first_cell, n_cells


def _plan_leaf_visits(
    index: VectorIndex, query: np.ndarray, leaf_visits: int, min_rows: int
) -> dict[int, list[int]]:
    """Return the leaves to visit for a query, grouped by cell."""
    leaves_by_cell, n_rows = defaultdict(list), 0
    for n_visited, leaf in enumerate(index.tree.best_bins(query), 1):
        for cell in range(
            index.first_cell[leaf], index.first_cell[leaf] + index.n_cells[leaf]
        ):
            leaves_by_cell[cell].append(leaf)
        n_rows += index.leaf_sizes[leaf]
        if n_visited >= leaf_visits and n_rows >= min_rows:
            break
    return leaves_by_cell


def _nearest_rows(queries: pa.Table, rows: pa.Table, n_dims: int, k: int) -> pa.Table:
    """Find each query's top-``k`` candidates in its ``leaves``, or in all rows without that column."""
    rows = rows.sort_by("vec_id")
    query_vectors = _to_matrix(queries, n_dims)
    vectors = _to_matrix(rows, n_dims)
    query_ids, vec_ids, leaves = map(
        np.asarray, (queries["vec_id"], rows["vec_id"], rows["leaf"])
    )
    # Keep one extra candidate, since a self-match is only filtered out at the end.
    indices = np.full((len(query_vectors), k + 1), -1)
    scores = np.full((len(query_vectors), k + 1), np.nan)
    for query_indices, row_indices in _group_by_leaf(queries, leaves):
        n_chunks = math.ceil(
            len(query_indices) * len(row_indices) * n_dims / _DISTANCES_AT_ONCE
        )
        candidates = vectors[row_indices]
        for chunk in np.array_split(query_indices, min(n_chunks, len(query_indices))):
            distances = _compute_candidate_distances(
                query_vectors[chunk], candidates, k + 1
            )
            merged_scores = np.hstack([scores[chunk], distances])
            merged_indices = np.hstack(
                [indices[chunk], np.tile(row_indices, (len(chunk), 1))]
            )
            nearest = np.lexsort((merged_indices, merged_scores))[:, : k + 1]
            scores[chunk] = np.take_along_axis(merged_scores, nearest, axis=1)
            indices[chunk] = np.take_along_axis(merged_indices, nearest, axis=1)
    query_indices, ranks = np.nonzero(~np.isnan(scores))
    neighbour_indices = indices[query_indices, ranks]
    columns = {
        "query_id": query_ids[query_indices],
        "vec_id": vec_ids[neighbour_indices],
        "leaf": leaves[neighbour_indices],
        "score": scores[query_indices, ranks],
    }
    return pa.table(columns).filter(
        query_ids[query_indices] != vec_ids[neighbour_indices]
    )


def _group_by_leaf(
    queries: pa.Table, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and row indices of each group to compare."""
    if not len(queries) or not len(leaves):
        return
    if "leaves" not in queries.column_names:
        yield np.arange(len(queries)), np.arange(len(leaves))
        return
    query_leaves = Ragged.from_arrow(queries["leaves"])
    query_indices = query_leaves.owners()
    for leaf in np.intersect1d(query_leaves.values, leaves):
        yield query_indices[query_leaves.values == leaf], np.flatnonzero(leaves == leaf)


def _compute_candidate_distances(
    query_vectors: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return exact distances for each query's top-``k`` candidates, and NaN for all other pairs.

    Candidates are selected with a matrix product, allowing a margin for floating-point error.
    """
    squared_norms = np.square(vectors).sum(axis=1)
    approx_scores = squared_norms - 2 * query_vectors @ vectors.T
    kth = min(k, len(vectors)) - 1
    margin = 1e-9 * (squared_norms.max() + np.square(query_vectors).sum(axis=1))
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] + margin
    rows, columns = np.nonzero(~(approx_scores > threshold[:, None]))
    distances = np.full(approx_scores.shape, np.nan)
    distances[rows, columns] = np.sqrt(
        np.square(query_vectors[rows] - vectors[columns]).sum(axis=1)
    )
    return distances


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    return candidates.selectExpr("*", rank).filter(f"rank <= {k}")


def _to_matrix(rows: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    return (
        Ragged.from_arrow(rows["vector"]).values.astype(np.float64).reshape(-1, n_dims)
    )
