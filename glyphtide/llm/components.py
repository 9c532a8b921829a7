"""Connected components of a graph represented as a DataFrame of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from glyphtide.llm.arrays import as_matrix, batch_by_size
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.scratch import materialize

_EDGE_SCHEMA = "id bigint, peer bigint"


def connected_components(
    input_edges_df: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Given edges (``id``, ``peer``), map each ``id`` to ``root``, the smallest id in its component.

    Root nodes are omitted. Each iteration has three steps, none of which changes the components or
    adds edges: contract bounded batches of edges into stars within each task, connect each node's
    smaller neighbours to the smallest of them, and apply pointer jumping. Path lengths shrink
    geometrically until only stars remain.
    """
    edges_df = materialize(
        input_edges_df.filter(col("id") != col("peer")).select("id", "peer").distinct()
    )
    n_tasks = max(1, math.ceil(edges_df.count() / edges_per_task))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, batch_by_size(batches, len, edges_per_task))

    while True:
        stars_df = materialize(
            edges_df["id", "peer"]
            .coalesce(n_tasks)
            .mapInArrow(contract_partition, _EDGE_SCHEMA)
        )
        edges_df = materialize(_pointer_jump(stars_df))
        if not edges_df.filter("moved").count():
            return edges_df.select("id", col("peer").alias("root"))


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component after adding ``edges`` (one per column)."""
    roots, edges = roots.copy(), roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Connect each node directly to the smallest node reachable through the given edges."""
    edges = as_matrix(batches)
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[merge_roots(np.arange(len(nodes)), node_indices.reshape(edges.shape))]
    return pa.record_batch({"id": nodes[roots != nodes], "peer": roots[roots != nodes]})


def _pointer_jump(edges_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping step on edges that point to smaller ids; ``moved`` flags changes."""
    parents_df = edges_df.groupBy("id").agg(F.min("peer").alias("parent"))
    siblings_df = edges_df.join(parents_df, "id").filter(col("peer") != col("parent"))
    parent_summary_df = (
        parents_df.groupBy("parent")
        .agg(count("*").alias("children"))
        .join(parents_df.toDF("parent", "grandparent"), "parent", "left")
    )
    ancestors_df = join_group_summary(
        parents_df, parent_summary_df, ["parent"], "children", "id"
    )
    next_edges_df = siblings_df.select("peer", "parent", lit(True)).union(
        ancestors_df.select(
            "id", coalesce("grandparent", "parent"), isnotnull("grandparent")
        )
    )
    return next_edges_df.toDF("id", "peer", "moved")
