"""Rebuild, reconcile and backfill the stored table from its source topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from glyphtide.functions.numeric import is_finite
from glyphtide.functions.pixels import FINGERPRINT_COLUMNS, message_fingerprint
from glyphtide.operators import ordered
from glyphtide.operators.messages import parse_records, add_ingest_metadata
from glyphtide.schemas import INGESTED_SAMPLES_SCHEMA, RECORD_POSITION_SCHEMA
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import materialize

# Ids above this leave room to subtract the sparse row ids of any number of tasks without underflow.
_ID_UNDERFLOW_THRESHOLD = -(2**62)


def rebuild(records: DataFrame, target: SampleTable) -> None:
    """Overwrite ``target`` with one row per record, using the broker timestamp as ingest time."""
    messages = parse_records(
        records, keep=[*RECORD_POSITION_SCHEMA, "broker_timestamp"]
    )
    target.replace(add_ingest_metadata(messages, col("broker_timestamp")))


def _get_stored_fingerprints(stored: DataFrame) -> DataFrame:
    return (
        stored.filter(is_finite("produce_timestamp"))
        .select(*message_fingerprint())
        .distinct()
    )


def _parse_timestamped_messages(records: DataFrame) -> DataFrame:
    """Parse records, keep those with a finite produce time and add ``FINGERPRINT_COLUMNS``.

    A message is identified by its 66 fields. Without a produce time, it is indistinguishable from
    other messages carrying the same image.
    """
    messages = parse_records(
        records, keep=[*RECORD_POSITION_SCHEMA, "broker_timestamp"]
    )
    return messages.filter(is_finite("produce_timestamp")).select(
        "*", *message_fingerprint()
    )


def find_stored_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the partition and offset of each timestamped record whose message is stored."""
    fingerprinted = _parse_timestamped_messages(records).select(
        *FINGERPRINT_COLUMNS, *RECORD_POSITION_SCHEMA
    )
    return fingerprinted.join(
        _get_stored_fingerprints(stored), FINGERPRINT_COLUMNS, "left_semi"
    ).select(*RECORD_POSITION_SCHEMA)


def compute_lag_by_partition(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count timestamped records missing from ``stored`` per partition, and report the earliest."""
    fingerprinted = _parse_timestamped_messages(records).select(
        *FINGERPRINT_COLUMNS, *RECORD_POSITION_SCHEMA, "broker_timestamp"
    )
    messages = fingerprinted.groupBy(*FINGERPRINT_COLUMNS, "partition_id").agg(
        count("*").alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.min("broker_timestamp").alias("appended"),
    )
    stored_fingerprints = _get_stored_fingerprints(stored).withColumn(
        "is_stored", lit(True)
    )

    def when_missing(name: str) -> Column:
        return when(col("is_stored").isNull(), col(name))

    return (
        messages.join(stored_fingerprints, FINGERPRINT_COLUMNS, "left")
        .groupBy("partition_id")
        .agg(
            F.sum("copies").alias("timed_records"),
            F.sum(when_missing("copies").otherwise(0)).alias("missing_records"),
            F.min(when_missing("first_offset")).alias("first_missing_offset"),
            F.min(when_missing("appended")).alias("waiting_since"),
        )
    )


def find_missing_messages(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest record of each timestamped message that is missing from ``stored``."""
    dedup_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy(
        "broker_timestamp", *RECORD_POSITION_SCHEMA
    )
    ranked = _parse_timestamped_messages(records).withColumn(
        "copy_no", row_number().over(dedup_window)
    )
    # Spark applies this limit in each task before the shuffle, so bulk duplicates aren't shuffled.
    deduplicated = ranked.filter("copy_no = 1")
    missing = deduplicated.join(
        _get_stored_fingerprints(stored), FINGERPRINT_COLUMNS, "left_anti"
    )
    return missing.drop(*FINGERPRINT_COLUMNS, "copy_no", "readable", "broker_timestamp")


def backfill(records: DataFrame, stored: DataFrame, target: SampleTable) -> DataFrame:
    """Overwrite ``target`` with ``stored`` plus the missing messages; return the inserted rows.

    ``target`` must be either a new table or the source table of ``stored`` with its ingestion
    stopped. Inserted rows get unused negative ids, so they can't collide with the non-negative ids
    assigned by later ingestion.
    """
    missing = _with_unused_ids(
        add_ingest_metadata(find_missing_messages(records, stored)), stored
    )
    # Checkpoint because the ids and ingest time would change if recomputed.
    inserted = materialize(missing.select(*INGESTED_SAMPLES_SCHEMA))
    target.replace(stored.unionByName(inserted, allowMissingColumns=True))
    return inserted


def _with_unused_ids(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign negative ids below all stored ids, or fill gaps below 0 if that could underflow."""
    used_ids = stored.select("sample_id").filter("sample_id < 0")
    min_id, used_count = used_ids.agg(
        coalesce(F.min("sample_id"), lit(0)), count("*")
    ).first()
    if min_id > _ID_UNDERFLOW_THRESHOLD:
        return df.withColumn("sample_id", min_id - 1 - monotonically_increasing_id())

    row_number_spec = {"place": ordered.row_number()}
    numbered_rows = ordered.with_running_aggregates(
        df.drop("sample_id"), row_number_spec, order=list(RECORD_POSITION_SCHEMA)
    )
    candidate_ids = df.sparkSession.range(
        -(numbered_rows.count() + used_count), 0
    ).toDF("sample_id")
    unused_ids = candidate_ids.join(used_ids, "sample_id", "left_anti")
    numbered_ids = ordered.with_running_aggregates(
        unused_ids, row_number_spec, order=["sample_id"]
    )
    return numbered_rows.join(numbered_ids, "place")
