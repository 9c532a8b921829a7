"""DuckDB SQL equivalents of the scoring jobs."""

from glyphtide.plans.inputs_sql import (
    CHAMPIONS_CTE,
    NETWORKS_CTE,
    SCORED_CTE,
    STORED_CTE,
)

SCORE_SAMPLES = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT stored.*, version_no FROM stored, champion
), {SCORED_CTE}
SELECT sample_id, version_no, logits, prediction, confidence FROM scored
"""

CHAMPION_CONFUSION_MATRIX = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT usable.*, version_no FROM usable, champion
), {SCORED_CTE}, cells AS (
  SELECT (cell // 10)::INT AS label, (cell % 10)::INT AS prediction
  FROM champion, unnest(range(100)) grid(cell)
)
SELECT label, prediction, count(sample_id) AS row_count,
       row_count / nullif(sum(row_count) OVER (PARTITION BY label), 0) AS share_of_label,
       row_count / nullif(sum(row_count) OVER (PARTITION BY prediction), 0) AS share_of_prediction
FROM cells LEFT JOIN scored USING (label, prediction)
GROUP BY label, prediction
"""

CHAMPION_ACCURACY_BY_HOUR = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT usable.*, version_no FROM usable, champion
), {SCORED_CTE}
SELECT date_trunc('hour', ingest_timestamp) AS hour_start, count(*) AS row_count,
       avg((prediction = label)::INT) AS accuracy, avg(loss) AS mean_loss
FROM scored GROUP BY hour_start
"""

CHAMPION_CALIBRATION = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT usable.*, version_no FROM usable, champion
), {SCORED_CTE}
SELECT (least(floor(confidence * 10), 9) * 10)::INT AS from_percent, count(*) AS row_count,
       avg(confidence) AS mean_confidence, avg((prediction = label)::INT) AS accuracy
FROM scored GROUP BY from_percent
"""

PIXEL_DRIFT_SINCE_TRAINING = f"""
WITH {STORED_CTE}, {CHAMPIONS_CTE}, cells AS (
  SELECT unnest(range(64)) AS pixel_no, unnest(pixels) AS value,
         epoch_us(ingest_timestamp) > coalesce(
           (SELECT epoch_us(watermark) FROM champions WHERE model_name = 'digits'), 0) AS is_new
  FROM packed
), levels AS (
  SELECT pixel_no, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new,
         old / nullif(sum(old) OVER (PARTITION BY pixel_no), 0) AS old_share,
         new / nullif(sum(new) OVER (PARTITION BY pixel_no), 0) AS new_share
  FROM cells WHERE isfinite(value)
  GROUP BY pixel_no, floor(least(greatest(value, 0), 16))
)
SELECT 'pixel_' || pixel_no AS pixel_name, sum(old)::BIGINT AS old_values,
       sum(new)::BIGINT AS new_values, sum(abs(old_share - new_share)) / 2 AS distance
FROM levels GROUP BY pixel_no
"""

VERSION_LEADERBOARD = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT pixels, label, version_no FROM usable, networks
), {SCORED_CTE}, ranked AS (
  SELECT version_no, avg((prediction = label)::INT) AS accuracy, avg(loss) AS mean_loss,
         row_number() OVER (ORDER BY accuracy DESC, version_no DESC)::INT AS place
  FROM scored GROUP BY version_no
)
SELECT version_no, stage, version_no IN (SELECT version_no FROM networks) AS loadable,
       accuracy, mean_loss, place
FROM model_versions LEFT JOIN ranked USING (version_no)
WHERE model_name = 'digits'
"""

CHAMPION_CHALLENGER_SAME_ROWS = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, rivals AS (
  SELECT * FROM leaders WHERE stage IN ('Production', 'None')
), to_score AS (
  SELECT usable.*, version_no, stage FROM usable, rivals
  WHERE ingest_timestamp > (SELECT max(created_at) FROM rivals)
), {SCORED_CTE}, outcomes AS (
  SELECT sample_id, version_no, stage, prediction = label AS hit FROM scored
)
SELECT old.version_no AS champion_version, new.version_no AS challenger_version,
       count(*) AS row_count,
       avg(old.hit::INT) AS champion_accuracy, avg(new.hit::INT) AS challenger_accuracy,
       count(*) FILTER (old.hit AND NOT new.hit) AS only_champion_right,
       count(*) FILTER (new.hit AND NOT old.hit) AS only_challenger_right,
       100 * (only_challenger_right - only_champion_right) > row_count AS promote
FROM outcomes old JOIN outcomes new USING (sample_id)
WHERE old.stage = 'Production' AND new.stage = 'None'
GROUP BY old.version_no, new.version_no
"""

NEWEST_VERSION_ACCURACY = f"""
WITH {STORED_CTE}, {NETWORKS_CTE}, to_score AS (
  SELECT usable.*, version_no
  FROM usable
  ASOF JOIN (SELECT created_at, max(version_no) AS version_no FROM networks GROUP BY created_at)
    ON ingest_timestamp >= created_at
), {SCORED_CTE}
SELECT version_no, count(*) AS row_count, count(*) FILTER (prediction = label) AS correct_rows,
       correct_rows / row_count AS accuracy,
       min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest
FROM scored GROUP BY version_no
"""
