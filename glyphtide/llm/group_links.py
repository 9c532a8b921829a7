"""Link matching members within arbitrarily large groups, without enumerating all pairs.

Comparisons run in tiles of one or two size-bounded blocks of members, and each tile emits at most
one edge per member. A group that spans several blocks takes two passes:

1. Compare each block internally and against a few pivots replicated to all blocks. A cluster of
   near duplicates ends up linked to one pivot, at a cost linear in its size.
2. Compare only the members outside the largest cluster against all other blocks.

Any two matching members are therefore connected, directly or transitively.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from glyphtide.functions.draws import DEFAULT_SEED, draw
from glyphtide.llm.arrays import groups
from glyphtide.llm.components import merge_roots
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.scratch import materialize

# Takes two arrays of member indices within a tile and returns their boolean match matrix.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], Comparison]

_PIVOTS = 8
_ROWS_PER_MERGE = 64


def spanning_links(
    members_df: DataFrame, payloads_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (``id``, ``peer``) with the same connectivity as all within-group matches.

    ``members_df`` has ``group``, ``id`` and ``weight``, the fraction of a block the member occupies.
    ``payloads_df`` has ``id`` and ``payload``. ``matcher`` prepares a tile's payloads for comparison.
    """
    aggregates = [F.count("*").alias("size"), ceil(F.sum("weight")).alias("blocks")]
    sized_df = materialize(
        _with_summary(members_df, members_df.groupBy("group").agg(*aggregates))
    )

    is_pivot = _drawn("pivot", col("size")) < _PIVOTS
    assigned_block = array(_drawn("block", col("blocks")))
    blocks = when(is_pivot, _index_range(col("blocks"))).otherwise(assigned_block)
    assignments_df = sized_df.select(
        "group", "id", is_pivot.alias("leads"), explode(blocks).alias("low")
    )
    edges_df = materialize(
        _compare_block_pairs(
            assignments_df.withColumn("high", col("low")), payloads_df, matcher
        )
    )

    multi_block_df = sized_df.filter(col("blocks") > 1)
    if multi_block_df.count():
        edges_df = edges_df.union(
            _compare_block_pairs(
                _assign_block_pairs(multi_block_df, edges_df), payloads_df, matcher
            )
        )
    return edges_df.select("id", "peer")


def _drawn(purpose: str, n_buckets: Column) -> Column:
    return pmod(draw(purpose, DEFAULT_SEED, "id"), n_buckets)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _with_summary(members_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    return join_group_summary(members_df, summary_df, ["group"], "size", "id")


def _assign_block_pairs(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Pair each block outside the largest cluster with every block in its group, including itself."""
    leaders_df = edges_df.groupBy("group", "id").agg(F.min("peer").alias("leader"))
    clustered_df = members_df.join(leaders_df, ["group", "id"], "left")
    leader = coalesce("leader", "id").alias("leader")
    clustered_df = materialize(clustered_df.select("group", "id", "weight", leader))

    cluster_stats_df = clustered_df.groupBy("group", "leader").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    summary_df = cluster_stats_df.groupBy("group").agg(
        F.sum("size").alias("size"),
        F.max(struct("weight", "leader"))["leader"].alias("crowd"),
        ceil(F.max("weight")).alias("crowd_blocks"),
        ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
    )
    unresolved_df = _with_summary(clustered_df, summary_df).filter(
        col("outer_blocks") > 0
    )

    in_largest_cluster = col("leader") == col("crowd")
    n_outer = col("outer_blocks")
    n_inner = col("crowd_blocks")
    block = when(in_largest_cluster, n_outer + _drawn("block", n_inner)).otherwise(
        _drawn("block", n_outer)
    )
    paired_blocks = _index_range(
        when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner)
    )
    paired_df = unresolved_df.select(
        "*", block.alias("own"), explode(paired_blocks).alias("other")
    )
    return paired_df.select(
        "group",
        "id",
        (col("own") <= col("other")).alias("leads"),
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    )


def _compare_block_pairs(
    assignments_df: DataFrame, payloads_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Find the edges in each (``low``, ``high``) tile, preferring ``leads`` members as roots."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            roots = _tile_components(tile, matcher(tile["payload"]))
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            if len(non_roots):
                ids = tile["id"].to_numpy()
                group = tile["group"][: len(non_roots)]
                peers = ids[roots[non_roots]]
                yield pa.record_batch(
                    {"group": group, "id": ids[non_roots], "peer": peers}
                )

    tiles_df = assignments_df.select(
        "group",
        "id",
        "leads",
        xxhash64("group", "low", "high").alias("tile"),
        (col("low") != col("high")).alias("two_sided"),
    )
    sorted_df = (
        tiles_df.join(payloads_df, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("leads"), "id")
    )
    return sorted_df.mapInArrow(find_edges, "group bigint, id bigint, peer bigint")


def _tile_components(tile: pa.RecordBatch, compare: Comparison) -> np.ndarray:
    """Return the smallest row index in each tile member's connected component."""
    indices = np.arange(tile.num_rows)
    roots = indices.copy()
    if tile["two_sided"][0].as_py():
        left, right = np.split(indices, [tile["leads"].true_count])
    else:
        # Members that match the first row are already connected, so skip comparing them pairwise.
        roots[compare(indices[:1], indices)[0]] = 0
        left, right = indices[roots != 0], indices[1:]
    if not len(left) or not len(right):
        return roots

    matches = compare(left, right)
    for start in range(0, len(left), _ROWS_PER_MERGE):
        rows, columns = np.nonzero(matches[start : start + _ROWS_PER_MERGE])
        roots = merge_roots(roots, np.stack([left[start + rows], right[columns]]))
    return roots
