"""Tests for data mixing: target sizes, sampling rates and document replication."""

from collections import Counter

import pytest

from glyphtide.llm import mixing
from glyphtide.sources import scratch
from glyphtide.sources.parquet import from_tuples
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "source": "string", "text": "string"}
SOURCES_SCHEMA = {
    "source": "string",
    "n_docs": "bigint",
    "source_size": "bigint",
    "weight": "double",
}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = [
        (1, None, "a b"),
        (2, "é", None),
        (3, "a", "x\xa0y"),
        (4, "B", "w " * 200_000),
    ]
    docs += [(5, "", "")]
    sources_df = mixing.source_sizes(
        from_tuples(spark, DOCUMENTS_SCHEMA, [*docs, docs[0]])
    )
    expected = [("", 1, 0, 1), ("B", 1, 200_000, 2), ("a", 1, 1, 3), ("é", 1, 0, 1)]
    expected += [(None, 2, 4, 2)]
    assert_same_rows(mixing.with_cyclic_weights(sources_df, (1, 2, 3)), expected)


@pytest.mark.parametrize(
    ("budget", "targets"), [(1.0, [30, 300, 670, 0, 0]), (9.0, [30, 300, 2370, 0, 0])]
)
def test_excess_budget_of_capped_sources_is_redistributed(spark, budget, targets):
    # The second source exceeds its cap only after receiving its share of the first source's excess.
    sources = [
        ("a", 1, 10, 2.0),
        ("b", 1, 100, 1.0),
        ("c", 1, 790, 1.0),
        ("d", 1, 0, 1.0),
    ]
    plan_df = mixing.plan_mix(
        from_tuples(spark, SOURCES_SCHEMA, [*sources, ("e", 1, 100, None)]), budget
    )
    assert [row.target for row in sorted(plan_df.collect())] == pytest.approx(targets)


def test_sampling_matches_rates_regardless_of_join_strategy_and_partitioning(
    spark, monkeypatch
):
    rates = {"thin": 0.25, "whole": 2.0, None: 2.6, "none": 0.0}
    rows = [
        (i, source, None)
        for source in [*rates, "unplanned"]
        for i in [*range(3999), None]
    ]
    docs_df = with_conflicting_columns(
        from_tuples(spark, DOCUMENTS_SCHEMA, rows), "rate", "doc", "copy_no", "_salt"
    )
    schema = {"source": "string", "rate": "double", "n_docs": "bigint"}
    plan_df = from_tuples(spark, schema, [(*entry, 4000) for entry in rates.items()])

    mixed_rows = mixing.mix(docs_df, plan_df).collect()
    assert {(row.rate, row.doc, row["_salt"]) for row in mixed_rows} == {("extra",) * 3}
    counts = Counter((row.source, row.copy_no) for row in mixed_rows)
    fractions = {key: count / 4000 for key, count in counts.items()}
    expected_exact = dict.fromkeys(
        [("whole", 1), ("whole", 2), (None, 1), (None, 2)], 1
    )
    probabilities = {("thin", 1): 0.25, (None, 3): 0.6}
    expected_approx = {
        key: pytest.approx(probability, abs=0.03)
        for key, probability in probabilities.items()
    }
    assert fractions == expected_exact | expected_approx

    assert set(mixing.mix(docs_df, plan_df, seed=1).collect()) != set(mixed_rows)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    assert Counter(mixing.mix(docs_df.repartition(7), plan_df).collect()) == Counter(
        mixed_rows
    )


def test_empty_input(spark):
    docs_df = from_tuples(spark, DOCUMENTS_SCHEMA, [])
    plan_df = mixing.plan_mix(
        mixing.with_cyclic_weights(mixing.source_sizes(docs_df), (1,))
    )
    assert mixing.mix(docs_df, plan_df).collect() == []
