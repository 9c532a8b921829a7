"""Parse and validate topic records, add ingest metadata, and profile message fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    get,
    inline,
    inline_outer,
    is_valid_utf8,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    unix_seconds,
    when,
    xxhash64,
)

from glyphtide.functions import strict_json
from glyphtide.functions.pixels import all_finite, has_digit_label, has_image
from glyphtide.schemas import MESSAGE_SCHEMA, RECORD_POSITION_SCHEMA, to_ddl

# A sample ID packs the offset into its low bits and the partition into its high bits.
_OFFSET_BITS = 48
_PARTITION_BITS = 63 - _OFFSET_BITS

# Matches a plain number that is the entire value of a field whose name ends in a word character.
_JSON_NUMBER_PATTERN = r'":(?<=\w":) ?-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])'


def parse_records(
    records: DataFrame,
    fields: Sequence[str] = tuple(MESSAGE_SCHEMA),
    keep: Sequence[str] = tuple(RECORD_POSITION_SCHEMA),
) -> DataFrame:
    """Parse each record into its ``keep`` columns, a ``readable`` flag and the message ``fields``.

    Field names are case-sensitive, and missing or mistyped fields are null. If the value is not
    exactly one complete JSON object, ``readable`` is false and all fields are null.
    """
    schema = {name: MESSAGE_SCHEMA[name] for name in fields} | {
        strict_json.END_MARKER: "boolean"
    }
    parsed = strict_json.parse_with_end_marker(
        col("msg_value"), f"struct<{to_ddl(schema)}>"
    )
    is_readable = strict_json.is_single_object(col("enclosed"))
    # Flatten with a generator to block predicate pushdown below the parse, where each field
    # reference in a downstream filter would parse the message again.
    flattened = inline_outer(when(is_readable, F.slice("enclosed", 1, 1)))
    return (
        records.select(*keep, parsed.alias("enclosed"))
        .select(*keep, is_readable.alias("readable"), flattened)
        .drop(strict_json.END_MARKER)
    )


def add_ingest_metadata(
    messages: DataFrame, ingest_time: Column | None = None
) -> DataFrame:
    """Add ``ingest_timestamp``, ``latency_ms`` and ``sample_id`` to parsed messages.

    The ingest time defaults to the processing time, which is constant within a micro-batch. By the
    table's convention, latency uses that time truncated to whole seconds; see
    ``latency.compute_exact_latency`` for full precision.
    """
    ingest_time = current_timestamp() if ingest_time is None else ingest_time
    return messages.withColumns(
        {
            "ingest_timestamp": ingest_time,
            "latency_ms": (unix_seconds(ingest_time) - col("produce_timestamp")) * 1000,
            "sample_id": _id_from_partition_offset(),
        }
    )


def _id_from_partition_offset() -> Column:
    """Derive a non-negative ID from the partition and offset, so replays produce the same ID.

    Values too large to pack, which no broker assigns in practice, are hashed instead.
    """
    partition = col("partition_id")
    offset = col("msg_offset")
    in_range = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2**_OFFSET_BITS - 1
    )
    packed = shiftleft(partition, _OFFSET_BITS).bitwiseOR(offset)
    return when(in_range, packed).otherwise(
        shiftrightunsigned(xxhash64(partition, offset), 1)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse records, keep all columns, and add a ``verdict``: the first failed check or ``ok``."""
    verdict = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "empty")
        .when(~col("readable"), "unreadable")
        .when(~has_image(), "bad_pixel")
        .when(~has_digit_label(), "bad_label")
        .when(~all_finite(["produce_timestamp"]), "bad_time")
        .otherwise("ok")
    )
    return parse_records(records, keep=records.columns).withColumn("verdict", verdict)


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per top-level field and JSON type.

    Most messages differ only in their numeric values. Replacing those with 0 lets identical shapes
    be aggregated before the shuffle, so parsing runs once per shape instead of once per record.
    """
    text = col("msg_value").cast("string")
    shape = when(is_valid_utf8(text), regexp_replace(text, _JSON_NUMBER_PATTERN, '":0'))
    shapes = records.groupBy(shape.alias("shape")).agg(
        count("*").alias("record_count"),
        F.min("broker_timestamp").alias("first_seen"),
        F.max("broker_timestamp").alias("last_seen"),
    )

    parsed = col("enclosed")
    entries = when(
        strict_json.is_single_object(parsed), _deduplicate_fields(get(parsed, 0))
    )
    fields = shapes.withColumn(
        "enclosed",
        strict_json.parse_with_end_marker(col("shape"), "map<string, variant>"),
    ).select("record_count", "first_seen", "last_seen", entries.alias("entries"))
    name = col("key")
    json_type = when(name.isNull(), "unreadable").otherwise(
        strict_json.json_type(col("value"))
    )
    placeholder = expr(
        "array(named_struct('key', string(NULL), 'value', NULL::variant))"
    )
    return (
        fields.select("*", inline(coalesce("entries", placeholder)))
        .groupBy(name.alias("field_name"), json_type.alias("json_type"))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "in_schema", col("field_name").isin(*MESSAGE_SCHEMA).eqNullSafe(True)
        )
        .select(
            "field_name",
            "json_type",
            "in_schema",
            "record_count",
            "first_seen",
            "last_seen",
        )
    )


def _deduplicate_fields(fields: Column) -> Column:
    """Return a parsed object's entries, keeping the last occurrence of each duplicate key."""
    names = map_keys(fields)
    entries = map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size(names)), entry["key"])

    has_duplicates = size(array_distinct(names)) < size(names)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
