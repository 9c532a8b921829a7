"""Exact top-k inner product search with block-at-a-time pruning.

Uses block-max pruning (Mallia, Suel and Tonellotto, 2024), treating vector components as terms.
Items are grouped into blocks of adjacent ids, and each block stores every term's min and max. A
query uses these to compute an upper bound per block, scans the blocks in descending bound order,
and stops at the first bound below its k-th score. This prunes most blocks when vectors are sparse
or adjacent items are similar, and none when they are dense and uncorrelated.

Items are hash-partitioned into shards and queries into batches, both of bounded size. Each task
searches one shard for one batch, so neither side is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from glyphtide.functions.numeric import ColumnOrName, finite_or_null

_BIGINT = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 256


def quantise_vector(vector: ColumnOrName, scale: int) -> Column:
    """Map each component x to floor(scale * x), clamped to the bigint range; null if not finite."""
    return transform(vector, lambda x: floor(finite_or_null(x.cast("double")) * scale))


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = False,
    block_size: int = 32,
    shard_size: int = 16_384,
    batch_size: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` items per query: ``query_id``, 1-based ``rank``, ``item_id``, ``score``.

    Both inputs have a bigint ``id`` and an integer ``vector``. Ties go to the smaller item id, and
    queries with fewer than ``k`` candidates return all of them. ``exclude_self`` skips the item
    whose id matches the query's. The block, shard and batch sizes never affect the result.

    Rows with a null id, vector or component are dropped. Vectors may differ in length and are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Scores are exact, but clamped to the bigint range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(1, math.ceil(items.count() / shard_size))
    n_batches = max(1, math.ceil(queries.count() / batch_size))

    def replicate(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def hash_bucket(n_buckets: int, key: Column) -> Column:
        return pmod(xxhash64(key), lit(n_buckets)).cast("int")

    block_id = expr(f"id DIV {block_size}")
    shards = _clean_vectors(items).select(
        "*",
        hash_bucket(n_shards, block_id).alias("shard"),
        replicate(n_batches).alias("batch"),
    )
    batches = _clean_vectors(queries).select(
        "*",
        replicate(n_shards).alias("shard"),
        hash_bucket(n_batches, col("id")).alias("batch"),
    )

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(batch, shard.sort_by("id"), k, block_size, exclude_self)

    cogrouped = batches.groupBy("shard", "batch").cogroup(
        shards.groupBy("shard", "batch")
    )
    hits = cogrouped.applyInArrow(
        search, "query_id bigint, item_id bigint, score bigint"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    rank = row_number().over(rank_window).alias("rank")
    ranked = hits.select("query_id", rank, "item_id", "score")
    return ranked.filter(col("rank") <= k)


class BlockIndex:
    """A forward index over blocks of matrix rows, with each term's min and max per block."""

    def __init__(self, vectors: np.ndarray, block_size: int):
        self.n_rows = len(vectors)
        self.rows = np.arange(0, self.n_rows, block_size)[:, None] + np.arange(
            block_size
        )
        self.forward = vectors[np.minimum(self.rows, self.n_rows - 1)]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, skipping its ``excluded`` row.

        If there are fewer than ``k`` candidates, the row indices are padded with ``n_rows``.
        """
        bounds = _clip_to_int64(
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        best_rows = np.full((len(queries), k), self.n_rows)
        best_scores = np.full((len(queries), k), _BIGINT.min)

        def beats_kth(
            query_idx: np.ndarray, scores: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            kth_score = best_scores[query_idx, -1:]
            kth_row = best_rows[query_idx, -1:]
            return (
                (scores > kth_score) | (scores == kth_score) & (rows < kth_row)
            ).any(axis=1)

        active = np.arange(len(queries))
        for next_blocks in np.argsort(~bounds, axis=1, kind="stable").T:
            blocks = next_blocks[active]
            can_improve = beats_kth(
                active, bounds[active, blocks, None], self.rows[blocks, :1]
            )
            active = active[can_improve]
            blocks = blocks[can_improve]
            if not len(active):
                break
            self.blocks_scored += len(blocks)

            rows = self.rows[blocks]
            scores = _clip_to_int64(
                np.einsum("qrt,qt->qr", self.forward[blocks], queries[active])
            )
            is_masked = (rows >= self.n_rows) | (rows == excluded[active, None])
            rows[is_masked], scores[is_masked] = self.n_rows, _BIGINT.min

            improves = beats_kth(active, scores, rows)
            improved = active[improves]
            rows = np.hstack([best_rows[improved], rows[improves]])
            scores = np.hstack([best_scores[improved], scores[improves]])
            order = np.lexsort((rows, ~scores))[:, :k]
            best_rows[improved] = np.take_along_axis(rows, order, axis=1)
            best_scores[improved] = np.take_along_axis(scores, order, axis=1)
        return best_rows, best_scores


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid_df = typed_df.filter(
        isnotnull("id") & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    if values.dtype == np.int64:
        return values
    return np.clip(values, _BIGINT.min, _BIGINT.max).astype(np.int64)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_size: int, exclude_self: bool
) -> pa.Table:
    column_names = ["query_id", "item_id", "score"]
    if not batch.num_rows or not shard.num_rows:
        return pa.table([np.empty(0, np.int64)] * len(column_names), column_names)

    query_ids = batch["id"].to_numpy()
    item_ids = shard["id"].to_numpy()
    queries = _to_padded_matrix(batch["vector"])
    items = _to_padded_matrix(shard["vector"])
    queries, items = queries[:, : items.shape[1]], items[:, : queries.shape[1]]
    # Fall back to slower, arbitrary-precision Python integers if scores could overflow int64.
    if (
        np.abs(queries, dtype=float) @ np.abs(items, dtype=float).max(axis=0)
    ).max() >= 2.0**62:
        queries = queries.astype(object)
        items = items.astype(object)

    self_rows = np.searchsorted(item_ids, query_ids).clip(max=len(item_ids) - 1)
    excluded = np.where(
        exclude_self & (item_ids[self_rows] == query_ids), self_rows, -1
    )
    index, hits = BlockIndex(items, block_size), []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        rows, scores = index.search(queries[chunk], k, excluded[chunk])
        hit_idx = np.nonzero(rows < index.n_rows)
        columns = [
            query_ids[chunk][hit_idx[0]],
            item_ids[rows[hit_idx]],
            scores[hit_idx],
        ]
        hits.append(pa.table(columns, column_names))
    return pa.concat_tables(hits)
