"""Common table expressions shared by the DuckDB queries in the other ``*_sql`` modules.

The queries expect each table to be registered as a view of the same name, and a UTC session.
"""

PIXEL_LIST = "list_value(*COLUMNS('^pixel_'))"
EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# Parquet statistics exclude NaN, so DuckDB may optimize away the range predicate unless NaN is
# filtered out explicitly.
PLAUSIBLE_PRODUCE_TIME = (
    "isfinite(produce_timestamp) AND produce_timestamp BETWEEN 0 AND 4e9"
)


def is_image(pixels: str) -> str:
    """Return a SQL predicate that checks whether a list holds exactly 64 finite numbers."""
    return f"(len({pixels}) = 64 AND len(list_filter({pixels}, lambda p: isfinite(p))) = 64)"


def watermark(text: str) -> str:
    """Return SQL that parses a watermark string to a timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
        f" THEN try_cast({text} || '+00' AS TIMESTAMPTZ) END"
    )


def percent_bucket(row_id: str) -> str:
    """Return SQL that hashes an ID into a bucket from 0 to 99 for split assignment."""
    return f"(('0x' || substr(md5({row_id}::VARCHAR), 1, 8))::BIGINT % 100)::INT"


STORED_CTE = f"""
packed AS (
  SELECT sample_id, {PIXEL_LIST} AS pixels, label, produce_timestamp, ingest_timestamp, latency_ms
  FROM digit_samples
), stored AS (
  SELECT *,
         {is_image("pixels")} AS has_image,
         label IS NOT NULL AND len(list_filter(
           pixels || [produce_timestamp, latency_ms], lambda v: NOT isnan(v))) = 66 AS is_complete,
         coalesce(has_image AND label BETWEEN 0 AND 9 AND isfinite(produce_timestamp)
                  AND isfinite(latency_ms), false) AS is_usable
  FROM packed
), usable AS (
  SELECT * FROM stored WHERE is_usable
)"""

TIMES_CTE = f"""
times AS (
  SELECT sample_id, label, produce_timestamp, ingest_timestamp, latency_ms,
         CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency,
         CASE WHEN isfinite(produce_timestamp) THEN produce_timestamp END AS produced,
         CASE WHEN {PLAUSIBLE_PRODUCE_TIME}
              THEN round(produce_timestamp * 1e6)::BIGINT END AS produced_us
  FROM digit_samples
)"""

PARSED_CTE = r"""
texts AS (
  SELECT *, try(decode(msg_value)) AS text FROM topic_messages WHERE topic = 'input_data'
), objects AS MATERIALIZED (
  SELECT *,
         CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
               AND NOT regexp_matches(text, ',\s*\}\s*$') THEN text END AS object
  FROM texts
), extracted AS (
  SELECT *,
         list_transform(
           list_zip(
             json_type(object, ['$.pixel_' || i FOR i IN range(64)] || ['$.produce_timestamp']),
             json_extract_string(
               object, ['$.pixel_' || i FOR i IN range(64)] || ['$.produce_timestamp'])),
           lambda f: CASE WHEN f[1] IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN f[2]::DOUBLE END
         ) AS numbers
  FROM objects
), parsed AS (
  SELECT partition_id, msg_offset, broker_timestamp, msg_value, object,
         [numbers[i + 1] FOR i IN range(64)] AS pixels,
         CASE WHEN json_type(object, '$.label') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(object ->> '$.label' AS INT) END AS label,
         numbers[65] AS produce_timestamp
  FROM extracted
)"""

CHAMPIONS_CTE = f"""
champions AS (
  SELECT m.model_name, v.version_no AS champion_version, v.run_id,
         CASE WHEN NOT isnan(r.accuracy) THEN r.accuracy ELSE 0 END AS accuracy,
         coalesce({watermark("r.last_timestamp")}, {EPOCH}) AS watermark
  FROM (SELECT model_name FROM training_runs UNION SELECT model_name FROM model_versions) m
  LEFT JOIN (
    SELECT * FROM model_versions WHERE stage = 'Production'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)
  ) v ON v.model_name = m.model_name
  LEFT JOIN training_runs r ON r.run_id = v.run_id
)"""

VALID_CHANGES_CTE = """
valid_changes AS (
  SELECT DISTINCT c.model_name, c.version_no, c.change_id, c.changed_at, s.stage
  FROM stage_changes c
  JOIN model_versions USING (model_name, version_no)
  JOIN (VALUES ('None'), ('Production'), ('Archived')) s(stage)
    ON lower(trim(c.new_stage, ' ')) = lower(s.stage) AND strlen(c.new_stage) = length(c.new_stage)
), merged AS (
  SELECT model_name, version_no, v.stage AS previous_stage,
         coalesce(last(c.stage ORDER BY changed_at, change_id), v.stage) AS stage,
         last(c.change_id ORDER BY changed_at, change_id) AS change_id,
         count(c.change_id) AS valid_changes
  FROM model_versions v LEFT JOIN valid_changes c USING (model_name, version_no)
  GROUP BY model_name, version_no, v.stage
)"""

NETWORKS_CTE = """
networks AS (
  SELECT version_no, stage, created_at, weights
  FROM model_versions JOIN model_weights USING (run_id)
  WHERE model_name = 'digits'
    AND len(weights) = 2778 AND len(list_filter(weights, lambda w: isfinite(w))) = 2778
), leaders AS (
  SELECT * FROM networks
  WHERE version_no IN (
    SELECT max(version_no) FROM model_versions WHERE model_name = 'digits' GROUP BY stage)
), champion AS (
  SELECT * FROM leaders WHERE stage = 'Production'
)"""


def _dense_layer_sql(
    source: str, offset: int, in_dim: int, out_dim: int, lower_bound: str
) -> str:
    row_offset = f"{offset} + unit * {in_dim}"
    return f"""
  SELECT version_no, image_no,
         list(greatest(list_dot_product(x, row_weights) + bias, {lower_bound}) ORDER BY unit) AS x
  FROM {source} JOIN (
    SELECT version_no, unit, weights[{row_offset} + 1 : {row_offset} + {in_dim}] AS row_weights,
           weights[{offset + in_dim * out_dim} + unit + 1] AS bias
    FROM networks, unnest(range({out_dim})) units(unit)
  ) USING (version_no)
  GROUP BY version_no, image_no"""


# Runs the forward pass over a preceding ``to_score`` CTE with ``version_no`` and ``pixels``.
SCORED_CTE = f"""
layer_0 AS MATERIALIZED (
  SELECT version_no, row_number() OVER () AS image_no, pixels AS x
  FROM (SELECT DISTINCT version_no, pixels FROM to_score WHERE {is_image("pixels")})
), layer_1 AS ({_dense_layer_sql("layer_0", 0, 64, 32, "0")}
), layer_2 AS ({_dense_layer_sql("layer_1", 2080, 32, 16, "0")}
), layer_3 AS ({_dense_layer_sql("layer_2", 2608, 16, 10, "'-Infinity'::DOUBLE")}
), outputs AS (
  SELECT version_no, layer_0.x AS pixels, layer_3.x AS logits, list_max(layer_3.x) AS top
  FROM layer_0 JOIN layer_3 USING (version_no, image_no)
), scored AS (
  SELECT to_score.*, logits,
         (list_position(logits, top) - 1)::INT AS prediction,
         1 / list_sum([exp(z - top) FOR z IN logits]) AS confidence,
         top - ln(confidence) - logits[label::BIGINT + 1] AS loss
  FROM to_score LEFT JOIN outputs USING (version_no, pixels)
)"""
