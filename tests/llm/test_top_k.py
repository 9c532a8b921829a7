"""Tests for top-k search against brute-force scoring of all query-item pairs."""

import random

import numpy as np
import pytest

from glyphtide.llm.top_k import BlockIndex, quantise_vector, top_k
from glyphtide.sources.parquet import from_tuples
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = {"id": "bigint", "vector": "array<bigint>"}


def _brute_force(queries, items, k, exclude_self):
    def get_valid_vectors(rows):
        return dict(
            sorted(row for row in rows if None not in row and None not in row[1])
        )

    for query_id, query in get_valid_vectors(queries).items():
        scores = {
            item_id: max(
                -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, item)))
            )
            for item_id, item in get_valid_vectors(items).items()
            if not (exclude_self and item_id == query_id)
        }
        top_ids = sorted(scores, key=lambda item_id: (-scores[item_id], item_id))[:k]
        for rank, item_id in enumerate(top_ids, 1):
            yield query_id, rank, item_id, scores[item_id]


@pytest.mark.parametrize(
    ("k", "exclude_self", "sizes"),
    [
        (10, True, {}),
        (3, False, {"block_size": 2, "shard_size": 70, "batch_size": 9}),
        (500, True, {}),
    ],
)
def test_results_match_brute_force(spark, k, exclude_self, sizes):
    rng = random.Random(1)
    items = [(i, rng.choices(range(-2, 3), k=4)) for i in range(-100, 200)]
    edge_cases = [(300, None), (301, [1, None]), (None, [9]), (302, [])]
    edge_cases += [(303, [1] * 7), (303, [2]), items[0]]
    edge_cases += [(304, [2**62, -(2**62), 5]), (305, [-(2**63)])]
    queries, items = items[::10] + edge_cases, items + edge_cases
    vector_dfs = [from_tuples(spark, VECTORS_SCHEMA, rows) for rows in (queries, items)]
    input_dfs = [with_conflicting_columns(df, "shard") for df in vector_dfs]
    result_df = top_k(*input_dfs, k, exclude_self=exclude_self, **sizes)
    assert_same_rows(result_df, _brute_force(queries, items, k, exclude_self))


def test_most_blocks_are_pruned_when_items_are_clustered():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (50, 16))
    items = np.repeat(centroids, 64, axis=0) + rng.integers(-5, 5, (3200, 16))
    index = BlockIndex(items, block_size=32)
    top_indices, _ = index.search(centroids, 10, np.full(50, -1))
    assert np.array_equal(
        top_indices, np.argsort(-centroids @ items.T, axis=1, kind="stable")[:, :10]
    )
    assert index.blocks_scored < 0.05 * 50 * 100


def test_quantisation_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.5, -0.0001, np.nan, -np.inf, None, 3e38]
    vectors_df = from_tuples(spark, {"x": "array<float>"}, [(components,)])
    assert vectors_df.select(quantise_vector("x", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_empty_queries_or_items(spark):
    single_row_df = from_tuples(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = from_tuples(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(single_row_df, empty_df).collect()
        == top_k(empty_df, single_row_df).collect()
        == []
    )
    assert top_k(single_row_df, single_row_df, exclude_self=True).collect() == []
