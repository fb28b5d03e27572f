"""Reference SQL (DuckDB dialect) for the run-to-failure jobs."""

from wearline.sources.cycle_text import CYCLE_FEATURES


def _number(i: int) -> str:
    v = f"TRY_CAST(tok[{i}] AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _integer(i: int) -> str:
    v = f"TRY_CAST(tok[{i}] AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) AND {v} = floor({v}) THEN CAST({v} AS BIGINT) END"


_FEATURE_EXPRS = ",\n       ".join(f"{_number(i + 3)} AS {name}" for i, name in enumerate(CYCLE_FEATURES))
_FEATURE_LIST = ", ".join(CYCLE_FEATURES)

# Parsed readings of every non-blank line, keyed by line_id.
CYCLE_READINGS = f"""
WITH t AS (SELECT line_id, source_file, regexp_extract_all(line, '[^ \\t]+') AS tok FROM cycle_lines)
SELECT line_id, source_file, {_integer(1)} AS unit, {_integer(2)} AS cycle,
       {_FEATURE_EXPRS}
FROM t WHERE len(tok) > 0
"""

INGEST_CYCLE_TEXT = f"""
SELECT source_file, unit AS vehicle_id, cycle AS time_step, {_FEATURE_LIST} FROM ({CYCLE_READINGS})
"""

# Readings with the composite asset key and its life length.
CYCLE_LIVES = f"""
WITH r AS (
  SELECT line_id, source_file || '_' || CAST(unit AS VARCHAR) AS vehicle_id, cycle AS time_step, {_FEATURE_LIST}
  FROM ({CYCLE_READINGS}) WHERE unit IS NOT NULL AND cycle IS NOT NULL)
SELECT *, max(time_step) OVER (PARTITION BY vehicle_id) AS length_of_study_time_step FROM r
"""

STUDY_LENGTH = f"SELECT line_id, vehicle_id, time_step, length_of_study_time_step FROM ({CYCLE_LIVES})"

RUN_TO_FAILURE_RUL = f"""
SELECT line_id, vehicle_id, time_step, CAST(length_of_study_time_step - time_step AS DOUBLE) AS RUL
FROM ({CYCLE_LIVES})
"""

MASK_EARLY_LIFE = f"""
WITH c AS (SELECT *, CAST(floor(length_of_study_time_step * 0.5) AS BIGINT) AS cutoff FROM ({CYCLE_LIVES}))
SELECT line_id, vehicle_id, time_step, cutoff,
       CASE WHEN time_step <= cutoff THEN CAST(-1 AS DOUBLE)
            ELSE CAST(length_of_study_time_step - time_step AS DOUBLE) END AS RUL
FROM c
"""

CYCLE_LABELED_TABLE = f"""
WITH c AS (SELECT *, CAST(floor(length_of_study_time_step * 0.5) AS BIGINT) AS cutoff FROM ({CYCLE_LIVES}))
SELECT line_id, vehicle_id, time_step, length_of_study_time_step, CAST(0 AS INTEGER) AS in_study_repair,
       CASE WHEN time_step <= cutoff THEN CAST(-1 AS DOUBLE)
            ELSE CAST(length_of_study_time_step - time_step AS DOUBLE) END AS RUL,
       {_FEATURE_LIST}
FROM c
"""

CYCLE_LABEL_DISTRIBUTION = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE RUL >= 0) AS n_labeled, count(*) FILTER (WHERE RUL = -1) AS n_unlabeled,
         count(*) AS n_total, count(*) FILTER (WHERE RUL = 0) AS n_zero
  FROM ({CYCLE_LABELED_TABLE}))
SELECT n_labeled, n_unlabeled, n_total - n_labeled - n_unlabeled AS n_neither, n_total,
       n_zero / n_total AS frac_rul_zero, n_unlabeled / n_total AS frac_unlabeled
FROM c
"""

BALANCED_SAMPLE = f"""
WITH lab AS ({CYCLE_LABELED_TABLE}),
k AS (SELECT least(count(*) FILTER (WHERE RUL >= 0), count(*) FILTER (WHERE RUL = -1)) AS k FROM lab),
a AS (SELECT line_id, row_number() OVER (ORDER BY line_id) AS r FROM lab WHERE RUL >= 0),
b AS (SELECT line_id, row_number() OVER (ORDER BY md5('42:balanced:' || line_id), line_id) AS r
      FROM lab WHERE RUL = -1)
SELECT line_id, 1 AS is_labeled FROM a, k WHERE a.r <= k.k
UNION ALL
SELECT line_id, 0 AS is_labeled FROM b, k WHERE b.r <= k.k
"""

CYCLE_LINE_AUDIT = """
WITH fields AS (
  SELECT source_file, line_id, regexp_extract_all(line, '[^ \\t]+') AS f FROM cycle_lines
), judged AS (
  SELECT source_file, line_id, CASE
    WHEN len(f) = 0 THEN 'blank' WHEN len(f) < 26 THEN 'short'
    WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')) THEN 'bad_key'
    WHEN len(list_filter(f[3:26], lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) < 24 THEN 'bad_value'
    END AS fault, TRY_CAST(f[1] AS BIGINT) AS unit, TRY_CAST(f[2] AS BIGINT) AS cycle
  FROM fields
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, fault, unit, cycle ORDER BY line_id) AS place FROM judged
)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (fault = 'blank') AS n_blank,
       count(*) FILTER (fault = 'short') AS n_short, count(*) FILTER (fault = 'bad_key') AS n_bad_key,
       count(*) FILTER (fault = 'bad_value') AS n_bad_value,
       count(*) FILTER (fault IS NULL AND place > 1) AS n_repeated,
       count(*) FILTER (fault IS NULL AND place = 1) AS n_accepted
FROM placed GROUP BY source_file
"""
