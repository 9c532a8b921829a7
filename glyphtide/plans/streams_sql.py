"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from glyphtide.plans.inputs_sql import (
    EPOCH,
    NETWORKS_CTE,
    PARSED_CTE,
    PLAUSIBLE_PRODUCE_TIME,
    SCORED_CTE,
    STORED_CTE,
    TIMES_CTE,
    VALID_CHANGES_CTE,
)

STREAM_MONITOR_SNAPSHOTS = f"""
WITH {TIMES_CTE}, minutes AS (
  SELECT max(ingest_timestamp) AS snapshot_time, count(*) AS new_records
  FROM times GROUP BY date_trunc('minute', ingest_timestamp)
)
SELECT snapshot_time, new_records, count(*) AS persisted, avg(latency) AS avg_latency_all,
       avg(latency) FILTER (produced >= epoch_us(snapshot_time) / 1e6 - 30) AS avg_latency_recent
FROM minutes JOIN times ON ingest_timestamp <= snapshot_time
GROUP BY snapshot_time, new_records
"""

STREAM_INGEST_WINDOWS = f"""
WITH {TIMES_CTE}
SELECT time_bucket(INTERVAL 10 SECONDS, ingest_timestamp) AS window_start, count(*) AS row_count,
       count(*) / 10 AS records_per_second,
       avg(latency) AS avg_latency_ms, max(latency) AS max_latency_ms
FROM times GROUP BY window_start
"""

STREAM_RECENT_LATENCY = f"""
SELECT to_timestamp(floor(produce_timestamp)::BIGINT // 10 * 10 - earlier) AS window_start,
       count(*) AS row_count, avg(latency_ms) AS avg_latency_ms
FROM digit_samples, unnest([0, 10, 20]) shifts(earlier)
WHERE isfinite(latency_ms) AND {PLAUSIBLE_PRODUCE_TIME}
GROUP BY window_start
"""

STREAM_INGEST_SESSIONS = f"""
WITH {TIMES_CTE}, batches AS (
  SELECT ingest_timestamp, count(*) AS size, max(latency) AS slowest,
         epoch_us(ingest_timestamp)
           - epoch_us(lag(ingest_timestamp) OVER (ORDER BY ingest_timestamp)) AS pause
  FROM times GROUP BY ingest_timestamp
), numbered AS (
  SELECT *, count(*) FILTER (pause > 60000000) OVER (ORDER BY ingest_timestamp) AS session_no
  FROM batches
)
SELECT min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest,
       sum(size)::BIGINT AS row_count, max(slowest) AS max_latency_ms
FROM numbered GROUP BY session_no
"""

STREAM_TRAINING_TRIGGER = f"""
WITH RECURSIVE {STORED_CTE}, totals AS MATERIALIZED (
  SELECT ingest_timestamp, sum(count(*)) OVER (ORDER BY ingest_timestamp)::BIGINT AS total
  FROM usable GROUP BY ingest_timestamp
), triggers AS (
  SELECT 0::BIGINT AS trigger_no, {EPOCH} AS resume_from, {EPOCH} AS last_timestamp,
         0::BIGINT AS new_samples, 0::BIGINT AS taken
  UNION ALL
  SELECT trigger_no + 1, last_timestamp, min(ingest_timestamp), min(total) - taken, min(total)
  FROM triggers JOIN totals ON total >= taken + 500
  GROUP BY trigger_no, last_timestamp, taken
)
SELECT trigger_no, resume_from, last_timestamp, new_samples FROM triggers WHERE trigger_no > 0
"""

STREAM_LABEL_COUNTS = f"""
WITH {PARSED_CTE}
SELECT label, count(*) AS record_count, max(broker_timestamp) AS last_seen
FROM parsed GROUP BY label
"""

STREAM_SCORE_MESSAGES = f"""
WITH {PARSED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT partition_id, msg_offset, pixels, label, version_no FROM parsed, champion
), {SCORED_CTE}
SELECT partition_id, msg_offset, version_no, label, prediction, prediction = label AS correct
FROM scored
"""

STREAM_DELIVERY_LEGS = f"""
WITH {PARSED_CTE}, {TIMES_CTE}
SELECT partition_id, msg_offset, sample_id,
       (epoch_us(broker_timestamp) - produced_us) / 1000 AS send_ms,
       (epoch_us(ingest_timestamp) - epoch_us(broker_timestamp)) / 1000 AS wait_ms
FROM parsed JOIN times USING (label, produce_timestamp)
WHERE produced_us IS NOT NULL AND wait_ms BETWEEN 0 AND 600000
"""

STREAM_CURRENT_CHAMPIONS = f"""
WITH {VALID_CHANGES_CTE}
SELECT model_name, max(version_no) FILTER (stage = 'Production') AS champion_version,
       count(*) FILTER (stage = 'Production') AS production_count
FROM merged GROUP BY model_name
"""
