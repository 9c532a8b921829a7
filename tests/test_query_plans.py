"""Check that physical plans keep the optimizations needed for large tables."""

import re

import pytest

from glyphtide.operators import incremental, recovery
from glyphtide.operators.messages import (
    parse_records,
    add_ingest_metadata,
    validate_records,
)
from glyphtide.plans import analytics, datasets, inputs, monitoring
from glyphtide.session import FILE_IO_SETTINGS, WIDE_ROW_SETTINGS
from glyphtide.sources.sample_table import SampleTable
from tests.made_up import at


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ingest_parses_json_once_without_shuffles_or_python_udfs(
    spark, small_tables, plan_of
):
    records_df = inputs.image_topic(spark, small_tables).read()
    for df in (
        add_ingest_metadata(parse_records(records_df)),
        validate_records(records_df).filter("verdict = 'ok'"),
    ):
        plan = plan_of(df)
        assert plan.count("from_json(") == 1 and "EqualTo(topic,input_data)" in plan
        assert "Exchange" not in plan and "Python" not in plan


def test_watermark_filter_uses_partition_pruning_and_pushdown(
    spark, awkward_tables, tmp_path, plan_of
):
    table = SampleTable(spark, str(tmp_path / "samples"))
    recovery.rebuild(inputs.image_topic(spark, awkward_tables).read(), table)
    plan = plan_of(incremental.get_usable_rows_since(table.read(), at(3_600)))
    assert re.search(r"PartitionFilters: .*ingest_date#\d+ >= 2025-03-11", plan)
    assert "GreaterThan(ingest_timestamp," in plan


@pytest.mark.parametrize(
    "job",
    [
        monitoring.monitor_report,
        monitoring.ingest_window_throughput,
        monitoring.backlog_over_time,
        analytics.sql_label_summary,
        analytics.sql_label_hour_cube,
    ],
)
def test_time_and_label_reports_prune_pixel_columns(spark, small_tables, plan_of, job):
    plan = plan_of(job(spark, small_tables))
    assert "ReadSchema" in plan and "pixel_" not in plan and "msg_value" not in plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.sql_conflicting_labels,
        analytics.sql_daily_image_overlap,
        datasets.split_leakage_audit,
    ],
)
def test_images_are_grouped_without_shuffling_pixels(spark, small_tables, plan_of, job):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(job(spark, small_tables))
    )
    assert shuffle_inputs and not any("pixel" in columns for columns in shuffle_inputs)


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        analytics.sql_free_query(spark, small_tables)
    )
    assert "TakeOrderedAndProject" in plan_of(
        datasets.seeded_random_sample(spark, small_tables)
    )
    assert "20, Partial" in plan_of(
        analytics.sql_slowest_per_label(spark, small_tables)
    )


def test_jobs_tune_external_session_without_overriding_user_settings(
    spark, small_tables
):
    session = spark.newSession()
    user_key, unset_key, *_ = WIDE_ROW_SETTINGS
    session.conf.set(user_key, "77")
    monitoring.exact_row_latency(session, small_tables)

    assert (session.conf.get(user_key), session.conf.get(unset_key)) == (
        "77",
        WIDE_ROW_SETTINGS[unset_key],
    )
    assert all(session.conf.get(key, None) is None for key in FILE_IO_SETTINGS)
