"""Exact top-k search by integer inner product, with block-max pruning.

Documents are split into blocks of consecutive ids. Each dimension is treated as two terms, one
positive and one negative, and each block stores its maximum per term. The query-weighted sum of
these maxima is an upper bound on every score in the block. A query visits blocks in descending
order of bound, scores each using its forward index, and stops once bounds drop below its kth score.

Document shards are cogrouped with query groups in a grid of bounded-size cells, so neither side is
broadcast or collected. Pruning is most effective when adjacent ids have similar vectors; on
unclustered data nearly every block is scored. Results are exact in both cases.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.llm.tasks import ship_library
from triplesift.llm.vectors import as_matrix, is_finite
from triplesift.plans.lineage import materialize, save_with_metrics
from triplesift.plans.ordering import top_k_per_group
from triplesift.plans.sizing import get_shuffle_partitions

# Approximate per-cell limits on rows and vector components. The tighter limit applies, to both
# documents and queries.
CELL_ROWS = 1 << 14
CELL_VALUES = 1 << 22

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_RESULT = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    scaled = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(is_finite(vector), scaled)


def top_k(
    queries_df: DataFrame,
    docs_df: DataFrame,
    k: int,
    *,
    skip_own: bool = False,
    block: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``(query_id, rank, vec_id, score)``.

    Both inputs have two columns: an integer id and an integer vector. Ties are broken by the
    smaller id. ``skip_own`` excludes documents with the same id as the query.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped, as are
    vectors with a norm of 2**31 or more, whose scores could overflow. Duplicate documents match
    once per row. Duplicate queries are deduplicated, and queries with the same id share a ranking.
    """
    if k < 1 or block < 1:
        raise ValueError("k and the block size must be positive")
    spark = docs_df.sparkSession
    ship_library(spark)
    metrics = {"rows": F.count("*"), "width": F.max(F.size("vector"))}
    queries_df, query_stats = save_with_metrics(
        materialize, _filter_valid_vectors(queries_df).distinct(), **metrics
    )
    docs_df, doc_stats = save_with_metrics(
        materialize, _filter_valid_vectors(docs_df), **metrics
    )
    dim = max(query_stats["width"] or 1, doc_stats["width"] or 1)
    rows_per_cell = max(block, min(CELL_ROWS, CELL_VALUES // dim))
    num_shards = max(1, math.ceil(doc_stats["rows"] / rows_per_cell))
    num_groups = max(1, math.ceil(query_stats["rows"] / rows_per_cell))
    # Smaller shards improve parallelism but prune less, since each must find its own kth score.
    num_shards = max(
        num_shards,
        min(
            get_shuffle_partitions(spark) // num_groups,
            doc_stats["rows"] // (8 * block),
        ),
    )

    def search_cell(query_table: pa.Table, doc_table: pa.Table) -> pa.Table:
        result_columns = np.zeros((3, 0), np.int64)
        if len(query_table) and len(doc_table):
            query_ids = query_table["id"].to_numpy()
            doc_vectors = as_matrix(doc_table["vector"], dim, np.int64)
            index = BlockMaxIndex(doc_table["id"].to_numpy(), doc_vectors, block)
            query_vectors = as_matrix(query_table["vector"], dim, np.int64)
            rows, *hits = index.search(
                query_vectors, k, query_ids if skip_own else None
            )
            result_columns = [query_ids[rows], *hits]
        return pa.table(list(result_columns), ["query_id", "vec_id", "score"])

    shard_id = F.pmod(F.xxhash64(F.floor(F.col("id") / block)), num_shards).cast("int")
    group_id = F.pmod(F.xxhash64("id"), num_groups).cast("int")
    query_cells_df = queries_df.withColumns(
        {"group": group_id, "shard": _explode_range(num_shards)}
    )
    doc_cells_df = docs_df.withColumns(
        {"group": _explode_range(num_groups), "shard": shard_id}
    )
    cogrouped = query_cells_df.groupBy("shard", "group").cogroup(
        doc_cells_df.groupBy("shard", "group")
    )
    hits_df = cogrouped.applyInArrow(search_cell, _RESULT)
    top_hits_df = top_k_per_group(hits_df, "query_id", [F.desc("score"), "vec_id"], k)
    return top_hits_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


class BlockMaxIndex:
    """Index of one shard's documents, sorted by id, with per-block term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block: int) -> None:
        order = np.argsort(ids, kind="stable")
        starts = np.arange(0, len(ids), block)
        self._ids = np.split(ids[order], starts[1:])
        self._forward = np.split(vectors[order], starts[1:])
        self._maxima = np.maximum.reduceat(
            np.hstack([vectors, -vectors])[order], starts
        )
        self.visits = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row indices, document ids and scores of each query's top ``k`` hits."""
        upper_bounds = (
            np.hstack([queries, -queries]).clip(min=0).astype(float) @ self._maxima.T
        )
        max_abs_score = float(np.abs(queries).sum(axis=1).max()) * float(
            self._maxima.max()
        )
        if max_abs_score < 2**53:
            queries = queries.astype(float)
        else:
            upper_bounds += max_abs_score * 2**-30
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), _LOWEST)
        ids = np.full((len(queries), k), _HIGHEST)

        # Process all queries in lockstep, doubling the number of blocks each round. Queries that
        # visit the same block are batched into one matrix multiplication.
        offset = 0
        while offset < block_order.shape[1]:
            to_visit = np.zeros(block_order.shape, bool)
            np.put_along_axis(
                to_visit,
                block_order[:, offset : (offset := 2 * offset + 1)],
                True,
                axis=1,
            )
            to_visit &= upper_bounds >= scores[:, -1:]
            if not to_visit.any():
                break
            for block in np.flatnonzero(to_visit.any(axis=0)):
                rows = np.flatnonzero(
                    to_visit[:, block] & (upper_bounds[:, block] >= scores[:, -1])
                )
                self.visits += len(rows)
                block_scores = (queries[rows] @ self._forward[block].T).astype(np.int64)
                if exclude_ids is not None:
                    block_scores[exclude_ids[rows, None] == self._ids[block]] = _LOWEST
                _merge_top_k(scores, ids, rows, block_scores, self._ids[block])
        rows, ranks = np.nonzero(scores > _LOWEST)
        return rows, ids[rows, ranks], scores[rows, ranks]


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    block_scores: np.ndarray,
    block_ids: np.ndarray,
) -> None:
    """Merge a block's scores into the sorted top-k hits of the given query rows, in place."""
    has_candidate = block_scores.max(axis=1) >= scores[rows, -1]
    rows = rows[has_candidate]
    block_scores = block_scores[has_candidate]
    all_scores = np.hstack([scores[rows], block_scores])
    all_ids = np.hstack([ids[rows], np.broadcast_to(block_ids, block_scores.shape)])
    top_idx = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    scores[rows] = np.take_along_axis(all_scores, top_idx, axis=1)
    ids[rows] = np.take_along_axis(all_ids, top_idx, axis=1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.toDF("id", "vector")
    rows = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(F.isnotnull("id") & (squared_norm < 2.0**62))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
