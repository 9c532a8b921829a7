"""Tests that bitmap-based ID filtering matches Python set membership."""

import random

import pytest

from glyphtide.llm.id_sets import with_ids, without_ids
from glyphtide.session import default_settings
from glyphtide.sources import scratch
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, with_conflicting_columns


@pytest.mark.usefixtures("any_join_plan")
def test_filters_rows_by_exact_id_membership(spark):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40, 2**40 + 64, None, 63]
    selected_ids = [
        *random.Random(1).sample(range(-200, 200), 150),
        -(2**63),
        2**63 - 1,
        2**40,
        63,
        63,
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [(i, "") for i in ids]), "word_no", "bits"
    )
    selected_df = make_docs_df(spark, [(i, "") for i in [*selected_ids, None]])

    matched_df, unmatched_df = (
        filter_fn(docs, selected_df, "doc_id") for filter_fn in (with_ids, without_ids)
    )
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert_same_rows(
        matched_df.select("doc_id"), [(i,) for i in ids if i in selected_ids]
    )
    assert_same_rows(
        unmatched_df.select("doc_id"), [(i,) for i in ids if i not in selected_ids]
    )
    assert with_ids(docs, selected_df.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize(("step", "is_broadcast"), [(1, True), (64, False)])
def test_broadcast_depends_on_bitmap_size(spark, monkeypatch, step, is_broadcast):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = with_ids(
            spark.range(10**5), spark.range(0, 640 * step, step), "id"
        )
        assert len(matched_df.collect()) == 640
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == is_broadcast
