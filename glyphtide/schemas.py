"""Column names and schemas for the pipeline's messages and tables.

A schema is a mapping from column name to Spark SQL type, so schemas can be merged with
``|`` and do not require an active SparkSession.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

IMAGE_TOPIC = "input_data"
MAIN_MODEL = "digits"

GRID_SIZE = 8
NUM_CLASSES = 10
# Nominal maximum pixel intensity (darkest value).
MAX_PIXEL_VALUE = 16
PIXEL_COLUMNS = tuple(f"pixel_{index}" for index in range(GRID_SIZE * GRID_SIZE))

# Lifecycle stages of a model version.
UNSTAGED, PRODUCTION, ARCHIVED = STAGES = ("None", "Production", "Archived")

MESSAGE_SCHEMA = dict.fromkeys(PIXEL_COLUMNS, "double") | {
    "label": "int",
    "produce_timestamp": "double",
}
RECORD_POSITION_SCHEMA = {"partition_id": "bigint", "msg_offset": "bigint"}
INGEST_METADATA_SCHEMA = {"ingest_timestamp": "timestamp", "latency_ms": "double"}

SAMPLES_SCHEMA = {"sample_id": "bigint"} | MESSAGE_SCHEMA | INGEST_METADATA_SCHEMA
INGESTED_SAMPLES_SCHEMA = SAMPLES_SCHEMA | RECORD_POSITION_SCHEMA
# Partition column of the sample table.
INGEST_DATE = "ingest_date"

RECORDS_SCHEMA = {
    "msg_offset": "bigint",
    "topic": "string",
    "partition_id": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "broker_timestamp": "timestamp",
    "timestamp_type": "int",
}
IMAGES_SCHEMA = {"image_id": "bigint", "pixels": "array<double>", "label": "int"}
OFFSET_POLLS_SCHEMA = {
    "poll_time": "timestamp",
    "topic": "string",
    "partition_id": "bigint",
    "end_offset": "bigint",
}
MONITOR_SNAPSHOTS_SCHEMA = {
    "monitor_id": "bigint",
    "tick_no": "bigint",
    "snapshot_time": "timestamp",
    "produced": "bigint",
    "persisted": "bigint",
    "avg_latency_all": "double",
    "avg_latency_recent": "double",
}
RUNS_SCHEMA = {
    "run_id": "string",
    "model_name": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "run_status": "string",
    "forced": "boolean",
    "framework": "string",
    "resume_from": "string",
    "last_timestamp": "string",
    "accuracy": "double",
    "new_samples_trained": "bigint",
}
VERSIONS_SCHEMA = {
    "model_name": "string",
    "version_no": "bigint",
    "run_id": "string",
    "stage": "string",
    "created_at": "timestamp",
}
VERSION_KEY = ["model_name", "version_no"]
STAGE_CHANGES_SCHEMA = {
    "change_id": "bigint",
    "model_name": "string",
    "version_no": "bigint",
    "new_stage": "string",
    "changed_at": "timestamp",
}
WEIGHTS_SCHEMA = {"run_id": "string", "weights": "array<double>"}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "digit_samples": SAMPLES_SCHEMA,
    "topic_messages": RECORDS_SCHEMA,
    "digit_images": IMAGES_SCHEMA,
    "offset_polls": OFFSET_POLLS_SCHEMA,
    "monitor_snapshots": MONITOR_SNAPSHOTS_SCHEMA,
    "training_runs": RUNS_SCHEMA,
    "model_versions": VERSIONS_SCHEMA,
    "stage_changes": STAGE_CHANGES_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
