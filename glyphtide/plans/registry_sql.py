"""DuckDB SQL equivalents of the registry jobs."""

from glyphtide.plans.inputs_sql import (
    CHAMPIONS_CTE,
    EPOCH,
    VALID_CHANGES_CTE,
    watermark,
)

TYPED_RUN_RECORDS = f"""
SELECT run_id, model_name,
       {watermark("resume_from")} AS resume_time,
       {watermark("last_timestamp")} AS last_time,
       CASE WHEN last_timestamp IS NULL THEN 'missing' WHEN last_time IS NULL THEN 'invalid'
            WHEN last_time < resume_time THEN 'backwards' ELSE 'ok' END AS watermark_state,
       CASE WHEN NOT isnan(accuracy) THEN accuracy END AS accuracy,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM training_runs
"""

LATEST_VERSION_PER_STAGE = """
SELECT model_name, stage, version_no, run_id, created_at, count(*) OVER staged AS version_count
FROM model_versions
WINDOW staged AS (PARTITION BY model_name, stage)
QUALIFY version_no = max(version_no) OVER staged
"""

CHAMPION_LOOKUP = f"WITH {CHAMPIONS_CTE} SELECT * FROM champions"

REGISTER_FINISHED_RUNS = """
SELECT model_name, version_no, run_id, stage, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
       (SELECT coalesce(max(version_no), 0) FROM model_versions v WHERE v.model_name = r.model_name)
         + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id),
       run_id, 'None', true
FROM training_runs r ANTI JOIN model_versions USING (run_id)
WHERE run_status = 'FINISHED'
"""

PROMOTE_CHALLENGERS = """
WITH leaders AS (
  SELECT v.model_name, version_no, stage, forced,
         CASE WHEN NOT isnan(accuracy) THEN accuracy ELSE 0 END AS accuracy
  FROM model_versions v LEFT JOIN training_runs USING (run_id)
  QUALIFY version_no = max(version_no) OVER (PARTITION BY v.model_name, stage)
)
SELECT new.model_name, new.version_no AS challenger_version, old.version_no AS champion_version,
       new.accuracy - coalesce(old.accuracy, 0) AS improvement,
       CASE WHEN improvement > 0.01 AND NOT isnan(improvement) THEN 'promoted'
            WHEN new.forced THEN 'forced' ELSE 'kept' END AS decision,
       CASE WHEN decision = 'kept' THEN 'None' ELSE 'Production' END AS challenger_stage,
       CASE WHEN old.version_no IS NULL THEN NULL
            WHEN decision = 'kept' THEN 'Production' ELSE 'Archived' END AS champion_stage
FROM leaders new
LEFT JOIN leaders old ON old.model_name = new.model_name AND old.stage = 'Production'
WHERE new.stage = 'None'
"""

MERGE_STAGE_CHANGES = f"WITH {VALID_CHANGES_CTE} SELECT * FROM merged"

STAGE_HISTORY = f"""
WITH {VALID_CHANGES_CTE}, events AS (
  SELECT model_name, version_no, stage FROM model_versions
  UNION ALL BY NAME
  SELECT * FROM valid_changes
), switches AS (
  SELECT * FROM events
  QUALIFY stage IS DISTINCT FROM lag(stage) OVER (
    PARTITION BY model_name, version_no ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT model_name, version_no, (row_number() OVER in_turn)::INT AS period_no, stage,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to
FROM switches
WINDOW in_turn AS (PARTITION BY model_name, version_no ORDER BY changed_at NULLS FIRST, change_id)
"""

PROMOTION_REPLAY = f"""
WITH RECURSIVE runs AS MATERIALIZED (
  SELECT run_id, model_name, accuracy, coalesce(forced, false) AS forced,
         coalesce({watermark("last_timestamp")}, {EPOCH}) AS reached,
         row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS turn
  FROM training_runs WHERE run_status = 'FINISHED' AND isfinite(accuracy)
), states AS (
  SELECT DISTINCT model_name, 1::BIGINT AS turn, NULL::VARCHAR AS champion_run_id,
         0::DOUBLE AS champion_accuracy, {EPOCH} AS watermark
  FROM runs
  UNION ALL
  SELECT model_name, turn + 1, if(wins, run_id, champion_run_id),
         if(wins, accuracy, champion_accuracy), if(wins, reached, watermark)
  FROM (SELECT *, forced OR accuracy - champion_accuracy > 0.01 AS wins
        FROM states JOIN runs USING (model_name, turn))
)
SELECT run_id, model_name, champion_run_id, champion_accuracy, watermark,
       forced OR accuracy - champion_accuracy > 0.01 AS promoted
FROM runs JOIN states USING (model_name, turn)
"""

REGISTRY_CONSISTENCY_AUDIT = """
WITH checked AS (
  SELECT v.model_name, version_no, [
    CASE WHEN run_status IS NULL THEN 'run_missing' END,
    CASE WHEN run_status <> 'FINISHED' THEN 'run_unfinished' END,
    CASE WHEN run_id IS NOT NULL
          AND version_no > min(version_no) OVER (PARTITION BY v.model_name, run_id)
         THEN 'run_reused' END,
    CASE WHEN stage = 'Production' AND version_no < max(version_no) OVER staged
         THEN 'extra_production' END,
    CASE WHEN stage = 'Archived' AND version_no = max(version_no) OVER staged
          AND NOT bool_or(stage = 'Production') OVER (PARTITION BY v.model_name)
         THEN 'no_successor' END
  ] AS problems
  FROM model_versions v LEFT JOIN training_runs USING (run_id)
  WINDOW staged AS (PARTITION BY v.model_name, stage)
)
SELECT model_name, version_no, problem
FROM checked, unnest(problems) found(problem)
WHERE problem IS NOT NULL
"""
