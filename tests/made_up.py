"""Synthetic test data generators, including deliberately malformed messages."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from glyphtide.schemas import PIXEL_COLUMNS, STAGES, TABLE_SCHEMAS, Schema

Rows = list[dict[str, Any]]

NAN, INF = math.nan, math.inf
NON_FINITE_VALUES = [None, NAN, INF, -INF]
START = datetime(2025, 3, 10, 23, 58, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(seconds: float) -> datetime:
    """Return a timestamp relative to ``START``, which is two minutes before midnight UTC."""
    return START + timedelta(seconds=seconds)


def image(image_no: int) -> list[float]:
    """Generate a deterministic random image seeded by ``image_no``."""
    return [
        float(value)
        for value in random.Random(image_no).choices(range(17), k=len(PIXEL_COLUMNS))
    ]


def make_message_fields(image_no: int = 0, **overrides: Any) -> dict[str, Any]:
    """Build the fields of a valid message, with optional overrides."""
    pixels = dict(zip(PIXEL_COLUMNS, image(image_no)))
    return (
        pixels
        | {"label": image_no % 10, "produce_timestamp": START.timestamp()}
        | overrides
    )


def message(image_no: int = 0, **overrides: Any) -> bytes:
    """Build a JSON-encoded message as a producer would serialize it."""
    return json.dumps(make_message_fields(image_no, **overrides)).encode()


def sample(
    sample_id: int, seconds: float = 0, image_no: int = 0, **overrides: Any
) -> dict:
    """Build a valid row of the samples table, with optional overrides."""
    metadata = {
        "sample_id": sample_id,
        "ingest_timestamp": at(seconds),
        "latency_ms": 100.0,
    }
    return make_message_fields(image_no) | metadata | overrides


def make_learnable_samples(count: int, first_id: int = 0, seconds: float = 0) -> Rows:
    """Generate valid samples, 100 per second, as noisy copies of one base image per digit."""
    rows = []
    for sample_id in range(first_id, first_id + count):
        row = sample(
            sample_id, seconds + (sample_id - first_id) // 100, image_no=sample_id % 10
        )
        noisy_columns = random.Random(sample_id).sample(PIXEL_COLUMNS, 12)
        rows.append(row | dict.fromkeys(noisy_columns, 8.0))
    return rows


def record(
    offset: int, value: bytes | None, seconds: float = 0, **overrides: Any
) -> dict:
    """Build a record in partition 0 of the image topic, with optional overrides."""
    position = {"topic": "input_data", "partition_id": 0, "msg_offset": offset}
    content = {"msg_value": value, "broker_timestamp": at(seconds), "timestamp_type": 1}
    return position | content | overrides


def write_parquet(path: Path, schema: Schema, rows: Rows) -> None:
    """Write rows to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_tables(data_dir: Path, tables: dict[str, Rows]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def awkward_tables(seed: int) -> dict[str, Rows]:
    """Generate random tables with low-cardinality values, so ties and boundary cases are common."""
    rng = random.Random(seed)
    samples = make_edge_case_samples(rng, 2_400)
    runs = _generate_edge_case_runs(rng)
    tables = {
        "digit_samples": samples,
        "topic_messages": _make_edge_case_records(rng, samples),
        "digit_images": _generate_edge_case_images(rng),
        "offset_polls": _generate_edge_case_polls(rng),
        "monitor_snapshots": _generate_edge_case_snapshots(rng),
        "training_runs": runs,
        **_generate_edge_case_registry(rng, runs),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_edge_case_samples(rng: random.Random, count: int) -> Rows:
    """Generate skewed samples: one ingest time and one image each cover about a third of rows."""
    gaps = [0.000001, 0.5, 0.5, 10, 10, 29.999999, 30, 60, 60.000001, 600]
    ingest_times = [0.0]
    for step in range(90):
        ingest_times.append(
            ingest_times[-1] + (200_000 if step == 70 else rng.choice(gaps))
        )
    rows = []
    for index in range(count):
        seconds = ingest_times[40] if rng.random() < 0.33 else rng.choice(ingest_times)
        delay = rng.choice([0, 0.25, 10, 20, 30, 30.000001, 60, 300, 600, -0.5, -45])
        row = sample(
            sample_id=index * 7_919 - 5_000,
            seconds=seconds,
            image_no=3 if rng.random() < 0.33 else rng.randrange(400),
            produce_timestamp=at(seconds - delay).timestamp(),
            latency_ms=delay * 1000 - rng.choice([0, 0, 250, rng.random() * 999]),
        )
        rows.append(row | (_random_invalid_fields(rng) if rng.random() < 0.2 else {}))
    return rows


def _random_invalid_fields(rng: random.Random) -> dict[str, Any]:
    return rng.choice(
        [
            dict.fromkeys([*make_message_fields(), "latency_ms"]),
            {
                rng.choice(["pixel_0", "pixel_1", "pixel_63"]): rng.choice(
                    NON_FINITE_VALUES
                )
            },
            {"pixel_2": INF, "pixel_3": -INF},
            {"pixel_5": rng.choice([0.0, -0.0, 0.1, 4e4, None, -99.0, -98.0])},
            {"label": rng.choice([None, -1, 2, 10, 2**31 - 1])},
            {
                "produce_timestamp": rng.choice(
                    [*NON_FINITE_VALUES, -1.0, 0.0, 4e9, 1.7e12, 1e300]
                )
            },
            {"latency_ms": rng.choice([*NON_FINITE_VALUES, 0.0, -0.0, 9e6])},
        ]
    )


def _make_edge_case_records(rng: random.Random, samples: Rows) -> Rows:
    edge_case_payloads = [
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"plain text",
        b"\xff\xfe\x00",
        message()[:-1],
        message() + b" trailing",
        message() + message(),
        b"[" + message() + b"]",
        message(pixel_7="NaN"),
        message(pixel_7="4.5", label="3"),
        message(pixel_7=True, label=3.0),
        message(label=5_000_000_000),
        message(produce_timestamp="Infinity"),
        message(Label=1, origin={"label": 2}, shape=[8, 8], note=None, größe="NaN")
        + b"\n",
    ]
    rows = []
    for topic, partition, count in [
        ("input_data", 0, 300),
        ("input_data", 5, 90),
        ("other", 0, 9),
    ]:
        offset = 60
        for _ in range(count):
            offset += rng.choice([1] * 9 + [2, 64])
            sample_row = rng.choice(samples)
            fields = {name: sample_row[name] for name in make_message_fields()}
            if rng.random() < 0.3:
                fields |= _random_invalid_fields(rng)
            value = (
                rng.choice(edge_case_payloads)
                if rng.random() < 0.2
                else json.dumps(fields).encode()
            )
            ingest_delay = timedelta(
                seconds=rng.choice([0, 1.5, 600, 600.000001, -0.000001])
            )
            position = {"topic": topic, "partition_id": partition}
            broker_time = sample_row["ingest_timestamp"] - ingest_delay
            rows.append(record(offset, value, broker_timestamp=broker_time, **position))
    return rows


def _generate_edge_case_images(rng: random.Random) -> Rows:
    invalid = [
        None,
        [],
        image(1)[1:],
        [*image(1), 1.0],
        [None, *image(1)[1:]],
        [NAN, *image(1)[1:]],
    ]
    return [
        {
            "image_id": index * 3,
            "pixels": (
                rng.choice(invalid)
                if rng.random() < 0.2
                else image(rng.randrange(300, 500))
            ),
            "label": rng.choice([None, 1, 2, 11]),
        }
        for index in range(150)
    ]


def _generate_edge_case_polls(rng: random.Random) -> Rows:
    rows = [
        {
            "poll_time": at(seconds),
            "topic": topic,
            "partition_id": partition,
            "end_offset": (
                None if rng.random() < 0.1 else rng.choice([0, 0, 150, 151, 400])
            ),
        }
        for seconds in [-5, 0, 0.000001, 0.5, 1, *range(10, 4_000, 30), 300_000]
        for topic, partition in [("input_data", 0), ("input_data", 1), ("other", 0)]
    ]
    return rows + rng.sample(rows, 40)


def _generate_edge_case_snapshots(rng: random.Random) -> Rows:
    rows = []
    for monitor_id, count in enumerate([1, 2, 30, 250]):
        tick, seconds, persisted = -3, 0.0, 0
        for _ in range(count):
            tick += rng.choice([1, 1, 1, 2, 50_000])
            seconds += rng.choice([10, 10.5, 0, -3])
            persisted = rng.choice([persisted, persisted, persisted + 7, 0])
            snapshot = {
                "monitor_id": monitor_id,
                "tick_no": tick,
                "snapshot_time": at(seconds),
                "produced": rng.choice(
                    [-1, 0, persisted, persisted + 5, persisted + 9]
                ),
                "persisted": -1 if rng.random() < 0.2 else persisted,
            }
            rows.append(snapshot)
    return rows + rng.sample(rows, 30)


def _generate_edge_case_runs(rng: random.Random) -> Rows:
    watermarks = [
        *["2025-03-10 23:58:00", "2025-03-11 00:10:00.5", "2025-03-11 00:40:00.000001"]
        * 4,
        *[
            None,
            "",
            "NaT",
            "2025-02-30 00:00:00",
            "2025-03-10 24:00:00",
            "2025-03-10 23:59:60",
        ],
        *[
            "2025-03-10T23:58:00",
            "2025-03-10 23:58:00\n",
            "2025-03-10 23:58:00.1234567",
        ],
        *[
            "1970-01-01 00:00:00",
            "2025-03-10",
            "9999-12-31 23:59:59",
            "0000-01-01 00:00:00",
        ],
    ]
    return [
        {
            "run_id": f"run-{index}",
            "model_name": rng.choice(
                ["hot", "hot", "hot", "digits", "Digits", "zähler ", "idle"]
            ),
            "started_at": at(rng.randrange(40)),
            "ended_at": rng.choice([None, at(50.25), at(-1)]),
            "run_status": rng.choice(["FINISHED"] * 5 + ["FAILED", "RUNNING"]),
            "forced": rng.choice([None, True] + [False] * 10),
            "resume_from": rng.choice(watermarks),
            "last_timestamp": watermarks[0] if index < 5 else rng.choice(watermarks),
            "accuracy": rng.choice(
                [None, NAN, INF, 0.01, *[0.5 + n / 200 for n in range(20)]]
            ),
            "new_samples_trained": rng.choice([None, 0, 100, 3_000]),
        }
        for index in range(300)
    ]


def _generate_edge_case_registry(rng: random.Random, runs: Rows) -> dict[str, Rows]:
    run_ids = [None, "unknown", *[run["run_id"] for run in runs[:60]]]
    versions = [
        ("digits", 1, "run-0", "Production", 0),
        ("digits", 2, "run-1", "Archived", 600),
        ("digits", 4, "run-2", "Production", 600),
        ("digits", 5, "run-3", "None", 700),
        ("digits", 6, "run-4", "None", 800),
        ("digits", 7, None, "Archived", 900),
        ("digits", 9, "run-1", "None", 1_000),
        ("retired", 3, "run-9", "Archived", 0),
        ("retired", 4, "run-9", "Archived", 0),
        *[
            (name, index * 2, rng.choice(run_ids), rng.choice(STAGES), rng.randrange(9))
            for name, count in [
                ("hot", 60),
                ("Digits", 5),
                *[(f"m{n}", 3) for n in range(20)],
            ]
            for index in range(count)
        ],
    ]
    columns = TABLE_SCHEMAS["model_versions"]
    changes = [
        {
            "change_id": index,
            "model_name": rng.choice(["hot", "hot", "Digits", "m1", "HOT"]),
            "version_no": rng.choice([0, 0, 0, 2, 4, 5]),
            "new_stage": rng.choice(
                [*STAGES, " production ", "ARCHIVED", "\tNone", "Gone", None]
            ),
            "changed_at": at(rng.randrange(25)),
        }
        for index in range(250)
    ]
    weight_vectors = [[rng.gauss(0, 0.2) for _ in range(2_778)] for _ in range(3)]
    weight_vectors += [weight_vectors[0][:-1], [NAN, *weight_vectors[0][1:]]]
    return {
        "model_versions": [
            dict(zip(columns, (*fields, at(seconds)))) for *fields, seconds in versions
        ],
        "stage_changes": changes + rng.sample(changes, 25),
        "model_weights": [
            {"run_id": f"run-{index}", "weights": weights}
            for index, weights in enumerate(weight_vectors)
        ],
    }
