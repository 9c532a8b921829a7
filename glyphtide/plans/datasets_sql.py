"""DuckDB reference queries for the dataset jobs."""

from glyphtide.plans.inputs_sql import (
    CHAMPIONS_CTE,
    STORED_CTE,
    percent_bucket,
    watermark,
)

SEEDED_RANDOM_SAMPLE = """
SELECT row_number() OVER (ORDER BY md5(sample_id || ':42'), sample_id)::INT AS place,
       sample_id, label, ingest_timestamp, latency_ms
FROM digit_samples
QUALIFY place <= 20
"""

STABLE_TRAIN_TEST_SPLIT = f"""
WITH {STORED_CTE}
SELECT sample_id, label, {percent_bucket("sample_id")} AS bucket,
       CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM usable
"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH {STORED_CTE}, trained AS (
  SELECT DISTINCT pixels FROM usable WHERE {percent_bucket("sample_id")} < 80
)
SELECT label, count(*) AS test_rows, count(trained.pixels) AS leaked_rows,
       leaked_rows / test_rows AS leaked_share
FROM usable LEFT JOIN trained ON trained.pixels = usable.pixels
WHERE {percent_bucket("sample_id")} >= 80
GROUP BY label
"""

TRAINING_MATRIX_EXPORT = f"""
WITH {STORED_CTE}
SELECT sample_id, pixels::FLOAT[] AS features, label::BIGINT AS target FROM stored WHERE is_complete
"""

TRAINING_READINESS = f"""
WITH {STORED_CTE}, {CHAMPIONS_CTE}, batches AS (
  SELECT ingest_timestamp, count(*) AS size FROM usable GROUP BY ingest_timestamp
)
SELECT model_name, watermark, coalesce(sum(size), 0)::BIGINT AS new_samples,
       CASE WHEN new_samples = 0 THEN 'no_data' WHEN new_samples < 500 THEN 'wait' ELSE 'train' END
         AS decision
FROM champions LEFT JOIN batches ON ingest_timestamp > watermark
GROUP BY model_name, watermark
"""

OLDEST_FIRST_TRAINING_BATCH = f"""
WITH {STORED_CTE}, {CHAMPIONS_CTE}, kept AS (
  SELECT sample_id, label, ingest_timestamp
  FROM usable
  WHERE epoch_us(ingest_timestamp)
        > coalesce((SELECT epoch_us(watermark) FROM champions WHERE model_name = 'digits'), 0)
  QUALIFY rank() OVER (ORDER BY ingest_timestamp) <= 3000
)
SELECT *, max(ingest_timestamp) OVER () AS new_watermark FROM kept
"""

_BATCHES_AND_RANGES = f"""
batches AS (
  SELECT ingest_timestamp, count(*) AS size FROM stored WHERE is_complete GROUP BY ingest_timestamp
), ranges AS (
  SELECT *, {watermark("resume_from")} AS since, {watermark("last_timestamp")} AS upto
  FROM training_runs WHERE run_status = 'FINISHED'
)"""

SKIPPED_ROWS_PER_RUN = f"""
WITH {STORED_CTE}, {_BATCHES_AND_RANGES}
SELECT run_id, model_name, coalesce(sum(size), 0)::BIGINT AS rows_in_range,
       CASE WHEN rows_in_range < new_samples_trained THEN 0
            ELSE rows_in_range - new_samples_trained END AS skipped_rows
FROM ranges LEFT JOIN batches ON ingest_timestamp > since AND ingest_timestamp <= upto
WHERE since IS NOT NULL AND upto IS NOT NULL
GROUP BY run_id, model_name, new_samples_trained
"""

REREAD_ROWS_PER_MODEL = f"""
WITH {STORED_CTE}, {_BATCHES_AND_RANGES}, reads AS (
  SELECT model_name, run_id, coalesce(size, 0) AS size,
         row_number() OVER (PARTITION BY model_name, ingest_timestamp) = 1 AS is_first
  FROM ranges LEFT JOIN batches ON ingest_timestamp > since AND ingest_timestamp <= upto
  WHERE since IS NOT NULL AND upto IS NOT NULL
)
SELECT model_name, count(DISTINCT run_id) AS run_count, sum(size)::BIGINT AS rows_in_ranges,
       sum(size * is_first::INT)::BIGINT AS distinct_rows,
       rows_in_ranges / nullif(distinct_rows, 0) AS reads_per_row
FROM reads GROUP BY model_name
"""
