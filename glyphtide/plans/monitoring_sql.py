"""DuckDB SQL equivalents of the monitoring jobs."""

from glyphtide.plans.inputs_sql import PLAUSIBLE_PRODUCE_TIME, STORED_CTE, TIMES_CTE

MONITOR_REPORT = f"""
WITH {TIMES_CTE}, clock AS (
  SELECT max(ingest_timestamp) AS now FROM times
), ends AS (
  SELECT max(msg_offset) + 1 AS end_offset
  FROM topic_messages WHERE topic = 'input_data' GROUP BY partition_id
)
SELECT (SELECT now FROM clock) AS report_time,
       (SELECT coalesce(sum(end_offset), 0)::BIGINT FROM ends) AS produced,
       count(*) AS persisted,
       count(*) / (SELECT sum(end_offset) FROM ends HAVING sum(end_offset) > 0) * 100
         AS sync_percent,
       avg(latency) AS avg_latency_all,
       avg(latency) FILTER (times.produced >= (SELECT epoch_us(now) / 1e6 - 30 FROM clock))
         AS avg_latency_recent
FROM times
"""

MONITOR_REPORT_HISTORY = f"""
WITH {TIMES_CTE}, polls AS (
  SELECT poll_time, CASE WHEN count(end_offset) = count(*) THEN sum(end_offset)::BIGINT END AS total
  FROM (SELECT DISTINCT * FROM offset_polls WHERE topic = 'input_data')
  GROUP BY poll_time
)
SELECT poll_time,
       total AS produced,
       count(sample_id) AS persisted,
       CASE WHEN total > 0 THEN persisted / total * 100 END AS sync_percent,
       persisted - lag(persisted) OVER by_time AS new_records,
       new_records / ((epoch_us(poll_time) - epoch_us(lag(poll_time) OVER by_time)) / 1e6)
         AS records_per_second,
       avg(latency) AS avg_latency_all,
       avg(latency) FILTER (times.produced >= epoch_us(poll_time) / 1e6 - 30) AS avg_latency_recent
FROM polls LEFT JOIN times ON ingest_timestamp <= poll_time
GROUP BY poll_time, total
WINDOW by_time AS (ORDER BY poll_time)
"""

TOPIC_PARTITION_ACCOUNTING = """
WITH steps AS (
  SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
              AS step
  FROM topic_messages
), partitions AS (
  SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
         count(*) AS retained, end_offset - first_offset - retained AS missing_offsets,
         count(*) FILTER (step > 1) AS gap_count,
         coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
  FROM steps GROUP BY topic, partition_id
)
SELECT *, CASE WHEN sum(end_offset) OVER whole > 0 THEN end_offset / sum(end_offset) OVER whole END
            AS produced_share
FROM partitions
WINDOW whole AS (PARTITION BY topic)
"""

PARTITION_PRODUCE_RATES = """
WITH intervals AS (
  SELECT topic, partition_id, poll_time,
         greatest(end_offset - lag(end_offset) OVER by_time, 0) AS growth,
         (epoch_us(poll_time) - epoch_us(lag(poll_time) OVER by_time)) / 1e6 AS seconds
  FROM (SELECT DISTINCT * FROM offset_polls WHERE end_offset IS NOT NULL)
  WINDOW by_time AS (PARTITION BY topic, partition_id ORDER BY poll_time)
)
SELECT topic, partition_id, date_trunc('hour', poll_time) AS hour_start, count(*) AS interval_count,
       sum(growth)::BIGINT AS messages, max(growth / seconds) AS peak_per_second
FROM intervals WHERE seconds IS NOT NULL
GROUP BY ALL
"""

SNAPSHOT_THROUGHPUT = """
SELECT monitor_id, tick_no,
       greatest(0, persisted - coalesce(
         lag(CASE WHEN persisted >= 0 THEN persisted END IGNORE NULLS) OVER ticks, 0))
         AS new_records,
       (epoch_us(snapshot_time) - epoch_us(lag(snapshot_time) OVER ticks)) / 1e6 AS elapsed_seconds,
       CASE WHEN elapsed_seconds <= 0 THEN 0 ELSE new_records / elapsed_seconds END
         AS records_per_second,
       CASE WHEN produced > 0 AND persisted >= 0 THEN persisted / produced * 100 END AS sync_percent
FROM (SELECT DISTINCT * FROM monitor_snapshots)
WINDOW ticks AS (PARTITION BY monitor_id ORDER BY tick_no)
"""

SNAPSHOT_STALL_EPISODES = """
WITH judged AS (
  SELECT *,
         coalesce(persisted = lag(persisted) OVER ticks AND produced > persisted, false) AS stalled,
         lead(tick_no) OVER ticks IS NULL AS is_last
  FROM (SELECT DISTINCT * FROM monitor_snapshots WHERE produced >= 0 AND persisted >= 0)
  WINDOW ticks AS (PARTITION BY monitor_id ORDER BY tick_no)
), numbered AS (
  SELECT *, count(*) FILTER (NOT stalled) OVER (PARTITION BY monitor_id ORDER BY tick_no) AS episode
  FROM judged
)
SELECT monitor_id, min(tick_no) AS first_tick, max(tick_no) AS last_tick, count(*) AS readings,
       arg_min(snapshot_time, tick_no) AS started_at, max(produced - persisted) AS max_backlog,
       bool_or(is_last) AS ongoing
FROM numbered WHERE stalled
GROUP BY monitor_id, episode
"""

INGEST_WINDOW_THROUGHPUT = f"""
WITH {TIMES_CTE}
SELECT time_bucket(INTERVAL 10 SECONDS, ingest_timestamp) AS window_start,
       count(*) AS row_count, count(*) / 10 AS records_per_second, avg(latency) AS avg_latency_ms,
       sum(count(*)) OVER (ORDER BY window_start)::BIGINT AS persisted
FROM times GROUP BY window_start
"""

MICRO_BATCH_PROFILE = f"""
WITH {TIMES_CTE}
SELECT ingest_timestamp, row_number() OVER by_time AS batch_no, count(*) AS row_count,
       (epoch_us(ingest_timestamp) - epoch_us(lag(ingest_timestamp) OVER by_time)) / 1e6
         AS gap_seconds,
       row_count / gap_seconds AS records_per_second,
       min(latency) AS min_latency_ms, max(latency) AS max_latency_ms
FROM times GROUP BY ingest_timestamp
WINDOW by_time AS (ORDER BY ingest_timestamp)
"""

BACKLOG_OVER_TIME = f"""
WITH timed AS (
  SELECT * FROM digit_samples WHERE {PLAUSIBLE_PRODUCE_TIME}
), moves AS (
  SELECT date_trunc('minute', to_timestamp(floor(produce_timestamp))) AS minute_start, 1 AS change
  FROM timed
  UNION ALL
  SELECT date_trunc('minute', ingest_timestamp), -1 FROM timed
)
SELECT minute_start, count(*) FILTER (change > 0) AS produced_rows,
       count(*) FILTER (change < 0) AS ingested_rows,
       sum(sum(change)) OVER (ORDER BY minute_start)::BIGINT AS backlog
FROM moves GROUP BY minute_start
"""

EXACT_ROW_LATENCY = f"""
WITH {TIMES_CTE}
SELECT sample_id, make_timestamptz(produced_us) AS produce_time,
       (epoch_us(ingest_timestamp) - produced_us) / 1000 AS exact_latency_ms,
       coalesce(latency_ms < 0 AND exact_latency_ms >= 0, false) AS falsely_negative
FROM times
"""

LATENCY_PERCENTILES_BY_HOUR = """
WITH hours AS (
  SELECT date_trunc('hour', ingest_timestamp) AS hour_start, count(*) AS row_count,
         list(latency_ms ORDER BY latency_ms) AS ascending
  FROM digit_samples WHERE isfinite(latency_ms) GROUP BY hour_start
)
SELECT hour_start, row_count,
       ascending[ceil(50 * row_count / 100)::BIGINT] AS p50_ms,
       ascending[ceil(95 * row_count / 100)::BIGINT] AS p95_ms,
       ascending[ceil(99 * row_count / 100)::BIGINT] AS p99_ms,
       ascending[row_count] AS max_ms
FROM hours
"""

LATE_ROW_AUDIT = f"""
WITH {TIMES_CTE}, judged AS (
  SELECT max(produced_us) OVER (
           ORDER BY ingest_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - produced_us
           AS lateness
  FROM times WHERE produced_us IS NOT NULL
)
SELECT allowed_seconds,
       (SELECT count(*) FROM judged) AS timed_rows,
       (SELECT count(*) FROM judged WHERE lateness > allowed_seconds * 1000000) AS late_rows,
       (SELECT avg(coalesce(lateness > allowed_seconds * 1000000, false)::INT) FROM judged)
         AS late_share
FROM unnest([0, 10, 30, 60, 300]) choices(allowed_seconds)
"""

COLUMN_NULL_AUDIT = f"""
WITH {STORED_CTE}, cells AS (
  SELECT ingest_timestamp, unnest(range(1, 69)) AS column_no,
         unnest(pixels || [label, produce_timestamp, epoch(ingest_timestamp), latency_ms]) AS value
  FROM packed
)
SELECT column_name, count(ingest_timestamp) AS row_count,
       count(ingest_timestamp) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       max(ingest_timestamp) FILTER (value IS NULL) AS last_null_at
FROM unnest(['pixel_' || i FOR i IN range(64)]
            || ['label', 'produce_timestamp', 'ingest_timestamp', 'latency_ms'])
     WITH ORDINALITY names(column_name, column_no)
LEFT JOIN cells USING (column_no)
GROUP BY column_name
"""

TRAINABLE_ROWS_BY_HOUR = f"""
WITH {STORED_CTE}
SELECT date_trunc('hour', ingest_timestamp) AS hour_start, count(*) AS stored_rows,
       count(*) FILTER (list_count(pixels || [label, produce_timestamp]) = 0) AS unparsed_rows,
       count(*) FILTER (isfinite(latency_ms)) AS timed_rows,
       count(*) FILTER (is_complete) AS complete_rows,
       count(*) FILTER (is_usable) AS usable_rows
FROM stored GROUP BY hour_start
"""
