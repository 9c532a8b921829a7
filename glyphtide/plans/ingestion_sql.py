"""DuckDB reference queries for the ingestion jobs."""

from glyphtide.plans.inputs_sql import PARSED_CTE, STORED_CTE, is_image

REBUILD_TABLE_FROM_TOPIC = f"""
WITH {PARSED_CTE}
SELECT partition_id * 281474976710656 + msg_offset AS sample_id,
       {", ".join(f"pixels[{index + 1}] AS pixel_{index}" for index in range(64))},
       label, produce_timestamp, broker_timestamp AS ingest_timestamp,
       (floor(epoch(broker_timestamp)) - produce_timestamp) * 1000 AS latency_ms,
       partition_id, msg_offset
FROM parsed
"""

INGEST_RESTART_AFTER_STOP = f"""
WITH {PARSED_CTE}
SELECT partition_id, msg_offset,
       CASE WHEN 2 * epoch_us(broker_timestamp)
                 <= epoch_us(min(broker_timestamp) OVER ())
                    + epoch_us(max(broker_timestamp) OVER ())
            THEN 1 ELSE 2 END AS start_no,
       label, produce_timestamp
FROM parsed
"""

INGEST_WITH_QUARANTINE = f"""
WITH {PARSED_CTE}
SELECT partition_id, msg_offset,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'unreadable'
            WHEN NOT {is_image("pixels")} THEN 'bad_pixel'
            WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 'bad_label'
            WHEN produce_timestamp IS NULL OR NOT isfinite(produce_timestamp) THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       octet_length(msg_value) AS value_bytes
FROM parsed
"""

INGEST_FROM_GIVEN_OFFSETS = f"""
WITH {PARSED_CTE}, starts AS (
  SELECT partition_id, arg_max(end_offset, poll_time) AS start_offset
  FROM offset_polls WHERE topic = 'input_data' AND end_offset IS NOT NULL
  GROUP BY partition_id
)
SELECT partition_id, msg_offset, start_offset, label, produce_timestamp
FROM parsed LEFT JOIN starts USING (partition_id)
WHERE start_offset IS NULL OR msg_offset >= start_offset
"""

BACKFILL_MISSING_MESSAGES = f"""
WITH {PARSED_CTE}, {STORED_CTE}
SELECT partition_id, msg_offset, label, produce_timestamp
FROM parsed m
ANTI JOIN stored s ON s.produce_timestamp = m.produce_timestamp
  AND s.label IS NOT DISTINCT FROM m.label AND s.pixels IS NOT DISTINCT FROM m.pixels
WHERE isfinite(produce_timestamp)
QUALIFY row_number() OVER (PARTITION BY pixels, label, produce_timestamp
                           ORDER BY broker_timestamp, partition_id, msg_offset) = 1
"""

PARTITION_INGEST_LAG = f"""
WITH {PARSED_CTE}, {STORED_CTE}, missing AS (
  SELECT partition_id, msg_offset, broker_timestamp
  FROM parsed m
  ANTI JOIN stored s ON s.produce_timestamp = m.produce_timestamp
    AND s.label IS NOT DISTINCT FROM m.label AND s.pixels IS NOT DISTINCT FROM m.pixels
)
SELECT partition_id, count(*) AS timed_records, count(missing.msg_offset) AS missing_records,
       min(missing.msg_offset) AS first_missing_offset,
       min(missing.broker_timestamp) AS waiting_since
FROM parsed LEFT JOIN missing USING (partition_id, msg_offset)
WHERE isfinite(produce_timestamp)
GROUP BY partition_id
"""

MESSAGE_FIELD_CENSUS = f"""
WITH {PARSED_CTE}, fields AS (
  SELECT broker_timestamp, f.key AS field_name, arg_max(f.type, f.id) AS kind
  FROM objects, json_each(object) f
  GROUP BY partition_id, msg_offset, broker_timestamp, f.key
  UNION ALL
  SELECT broker_timestamp, NULL, 'unreadable' FROM objects WHERE object IS NULL
)
SELECT field_name,
       CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       coalesce(list_contains(['pixel_' || i FOR i IN range(64)] || ['label', 'produce_timestamp'],
                              field_name), false) AS in_schema,
       count(*) AS record_count,
       min(broker_timestamp) AS first_seen,
       max(broker_timestamp) AS last_seen
FROM fields
GROUP BY 1, 2, 3
"""
