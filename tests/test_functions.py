"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import unix_micros

from glyphtide.functions import numeric, pixels, times
from glyphtide.schemas import SAMPLES_SCHEMA
from glyphtide.sources.parquet import from_rows, from_tuples
from tests.compare import to_tuples
from tests.made_up import INF, NAN, sample


def test_safe_divide_and_clip_preserve_nulls_and_avoid_division_by_zero(spark):
    df = from_tuples(
        spark, {"a": "bigint", "b": "bigint"}, [(1, 4), (-1, 0), (None, -2)]
    )
    result_df = df.select(numeric.safe_divide("a", "b"), numeric.clip_at_zero("a"))
    assert to_tuples(result_df) == [(0.25, 1), (None, 0), (None, None)]


def test_invalid_fields_fail_only_expected_checks(spark):
    cases = [
        ({}, (True, True, True)),
        ({"pixel_63": None}, (False, False, False)),
        ({"pixel_0": NAN}, (False, False, False)),
        ({"pixel_1": INF, "pixel_2": -INF}, (False, True, False)),
        ({"pixel_1": 1e308, "pixel_2": 1e308}, (True, True, True)),
        ({"label": 10}, (True, True, False)),
        ({"label": None}, (True, False, False)),
        ({"latency_ms": NAN}, (True, False, False)),
        ({"produce_timestamp": INF}, (True, True, False)),
    ]
    df = from_rows(
        spark, SAMPLES_SCHEMA, [sample(0, **overrides) for overrides, _ in cases]
    )
    checks_df = df.select(pixels.has_image(), pixels.is_complete(), pixels.is_usable())
    assert to_tuples(checks_df) == [expected for _, expected in cases]


def test_message_fingerprint_distinguishes_nulls_and_their_positions(spark):
    distinct_cases = [
        {"pixel_0": None, "pixel_1": 5.0},
        {"pixel_0": 5.0, "pixel_1": None},
        *[{"pixel_0": value, "pixel_1": 5.0} for value in (-99.0, -98.0, NAN, 0.0)],
    ]
    duplicate_cases = [
        {"pixel_0": -0.0, "pixel_1": 5.0},
        {"pixel_0": NAN, "pixel_1": 5.0},
    ]
    rows = [sample(0, **fields) for fields in distinct_cases + duplicate_cases]
    actual = to_tuples(
        from_rows(spark, SAMPLES_SCHEMA, rows).select(*pixels.message_fingerprint())
    )
    assert (
        len(set(actual[: len(distinct_cases)]))
        == len(set(actual))
        == len(distinct_cases)
    )


def test_watermark_round_trips_and_invalid_strings_parse_to_null(spark):
    timestamps = [times.EPOCH, datetime(2025, 3, 9, 2, 30, 0, 1, tzinfo=UTC)]
    invalid = [
        "",
        "NaT",
        "2025-02-30 00:00:00",
        "2025-03-10T08:00:00",
        "2025-03-10 08:00:00Z",
    ]
    rows = [(text,) for text in [*map(times.format_watermark, timestamps), *invalid]]
    parsed_df = from_tuples(spark, {"text": "string"}, rows).select(
        times.parse_watermark("text")
    )
    assert [timestamp for (timestamp,) in to_tuples(parsed_df)] == timestamps + [
        None
    ] * len(invalid)


def test_hour_and_date_truncation_use_utc_before_epoch(spark):
    timestamp = times.instant(datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC))
    result_df = spark.range(1).select(
        times.floor_time(timestamp, times.HOUR), times.utc_date(timestamp)
    )
    assert to_tuples(result_df) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31))
    ]


def test_produce_time_rounds_to_nearest_microsecond(spark):
    df = from_tuples(
        spark, {"produce_timestamp": "double"}, [(1741564800.000001,), (0.9999996,)]
    )
    micros = to_tuples(df.select(unix_micros(times.produce_time())))
    assert micros == [(1_741_564_800_000_001,), (1_000_000,)]
