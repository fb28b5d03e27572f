"""Reference SQL (DuckDB dialect) for the alarm jobs on the alarm export's columns."""

# Alarm columns chosen on the export: per-code durations, then the grouped names present.
ALARM_COLUMNS = [
    "alwa_a12_duration", "alwa_a15_duration", "alwa_a31_duration", "alwa_b02_duration",
    "alwa_b07_duration", "alwa_c44_duration",
    "alwa_group_bypass_duration", "alwa_group_bypass_volume",
    "alwa_group_high_flow_duration", "alwa_group_high_flow_volume",
    "alwa_group_lamp_fault_duration", "alwa_group_lamp_fault_volume",
    "alwa_group_low_uvi_duration", "alwa_group_low_uvi_volume",
]
# The one alarm column stored as text.
TEXT_ALARMS = {"alwa_group_bypass_volume"}


def _coerce(c: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DOUBLE)" if c in TEXT_ALARMS else f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) THEN 0.0 ELSE {v} END"


_COERCED = ",\n         ".join(f"{_coerce(c)} AS {c}" for c in ALARM_COLUMNS)
_SCORE = " + ".join(f"CASE WHEN {c} > 0 THEN 1 ELSE 0 END" for c in ALARM_COLUMNS)

ALARM_KEYS = """
SELECT *, coalesce(CAST(machine_id AS VARCHAR), 'None') AS vehicle_id, event_time AS time FROM alarm_log
"""

COERCE_ALARM_VALUES = f"""
SELECT record_id,
         {_COERCED}
FROM alarm_log
"""

ALARM_SCORED = f"""
WITH k AS ({ALARM_KEYS}),
c AS (SELECT * REPLACE ({_COERCED}) FROM k)
SELECT *, CAST({_SCORE} AS INTEGER) AS raw_event_score, ({_SCORE}) >= 1 AS raw_event FROM c
"""

ALARM_SCORE = f"SELECT record_id, raw_event_score, raw_event FROM ({ALARM_SCORED})"


def _stepped(time_order: str) -> str:
    return f"""
SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY {time_order} record_id) AS time_step
FROM ({ALARM_SCORED})"""


def _episodes(stepped: str) -> str:
    return f"""
WITH s AS ({stepped}),
e AS (
  SELECT *, coalesce(count(*) OVER w3 = 3 AND sum(CAST(raw_event AS INTEGER)) OVER w3 = 3, false) AS degradation_event
  FROM s WINDOW w3 AS (PARTITION BY vehicle_id ORDER BY time_step ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT *, degradation_event AND NOT coalesce(lag(degradation_event) OVER
          (PARTITION BY vehicle_id ORDER BY time_step), false) AS degradation_event_start
FROM e"""


def _next(episodes: str) -> str:
    return f"""
SELECT *,
  min(CASE WHEN degradation_event_start THEN time_step END) OVER f AS next_event_step,
  min(CASE WHEN degradation_event_start THEN time END) OVER f AS next_event_time,
  max(time_step) OVER (PARTITION BY vehicle_id) AS length_of_study_time_step
FROM ({episodes})
WINDOW f AS (PARTITION BY vehicle_id ORDER BY time_step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def _finalize(value: str) -> str:
    return f"""CASE WHEN degradation_event THEN 0.0
            WHEN ({value}) IS NULL OR isnan({value}) OR isinf({value}) OR ({value}) < 0 THEN -1.0
            ELSE ({value}) END"""


ALARM_STEPPED = _stepped("time ASC NULLS LAST,")
ALARM_STEP_INDEX = f"SELECT vehicle_id, time_step, record_id, time FROM ({ALARM_STEPPED})"
ALARM_EPISODES_ALL = _episodes(ALARM_STEPPED)
ALARM_EPISODES = f"""
SELECT vehicle_id, time_step, raw_event, degradation_event, degradation_event_start FROM ({ALARM_EPISODES_ALL})
"""
ALARM_NEXT = _next(ALARM_EPISODES_ALL)
NEXT_EPISODE_START = f"SELECT vehicle_id, time_step, next_event_step, next_event_time FROM ({ALARM_NEXT})"

_HOURS = "(epoch_us(next_event_time) - epoch_us(time)) / 3.6e9"
ALARM_PRE_TOP_UP = f"""
SELECT *, CAST({_finalize(_HOURS)} AS DOUBLE) AS RUL FROM ({ALARM_NEXT})
"""

_STEPS_NEXT = _next(_episodes(_stepped("")))
EPISODE_RUL_STEPS = f"""
SELECT vehicle_id, time_step,
       CAST({_finalize("CAST(next_event_step - time_step AS DOUBLE)")} AS DOUBLE) AS RUL
FROM ({_STEPS_NEXT})
"""

ALARM_TOP_UP = f"""
WITH p AS ({ALARM_PRE_TOP_UP}),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE RUL = -1) AS u FROM p),
need AS (SELECT CASE WHEN CAST(u AS DOUBLE) / n < CAST(0.35 AS DOUBLE)
                     THEN CAST(ceil((CAST(0.35 AS DOUBLE) - CAST(u AS DOUBLE) / n) * n) AS BIGINT) ELSE 0 END AS need
         FROM c),
r AS (SELECT p.*, CASE WHEN RUL >= 0 THEN row_number() OVER (PARTITION BY RUL >= 0
                        ORDER BY RUL DESC, vehicle_id, time_step) END AS top FROM p)
SELECT r.* EXCLUDE (RUL, top), coalesce(top <= need, false) AS masked,
       CASE WHEN coalesce(top <= need, false) THEN CAST(-1 AS DOUBLE) ELSE RUL END AS RUL
FROM r, need
"""

TOP_UP_UNLABELED = f"SELECT vehicle_id, time_step, RUL, masked FROM ({ALARM_TOP_UP})"

ALARM_LABELED_TABLE = f"""
SELECT vehicle_id, time_step, length_of_study_time_step, CAST(0 AS INTEGER) AS in_study_repair, RUL,
       record_id, raw_event_score, degradation_event, degradation_event_start
FROM ({ALARM_TOP_UP})
"""

ALARM_LABEL_DISTRIBUTION = f"""
SELECT count(*) AS n_total, count(*) FILTER (WHERE degradation_event_start) AS n_starts,
       count(*) FILTER (WHERE RUL = 0) AS n_rul_zero,
       count(*) FILTER (WHERE RUL = -1 AND NOT masked) AS n_unlabeled_before,
       count(*) FILTER (WHERE masked) AS n_masked,
       count(*) FILTER (WHERE RUL = -1) AS n_unlabeled,
       count(*) FILTER (WHERE RUL >= 0) AS n_labeled,
       count(*) FILTER (WHERE RUL = -1) / count(*) AS frac_unlabeled
FROM ({ALARM_TOP_UP})
"""

ALARM_DEVICE_SUMMARY = f"""
SELECT vehicle_id, count(*) AS n_rows, count(*) FILTER (WHERE degradation_event_start) AS n_episodes,
       count(*) FILTER (WHERE degradation_event) / count(*) AS frac_in_episode,
       count(*) FILTER (WHERE RUL >= 0) AS n_labeled, min(time) AS first_time, max(time) AS last_time,
       avg(RUL) FILTER (WHERE RUL > 0) AS mean_hours_to_start
FROM ({ALARM_TOP_UP}) GROUP BY vehicle_id
"""

NORMALIZE_ALARM_KEYS = f"SELECT record_id, vehicle_id, time FROM ({ALARM_KEYS})"

ORDER_ALARM_READOUTS = f"""
SELECT row_number() OVER (ORDER BY vehicle_id, time ASC NULLS LAST, record_id) AS ord, vehicle_id, time, record_id
FROM ({ALARM_KEYS})
"""

NULLIFY_NONFINITE = """
SELECT record_id,
  CASE WHEN isfinite(flow_rate) THEN flow_rate END AS flow_rate,
  CASE WHEN isfinite(uvi_intensity) THEN uvi_intensity END AS uvi_intensity,
  CASE WHEN isfinite(lamp_power) THEN lamp_power END AS lamp_power,
  CASE WHEN isfinite(water_temp) THEN water_temp END AS water_temp
FROM alarm_log
"""

DESCRIBE_ALARM_RUL = f"""
SELECT count(RUL) AS n, avg(RUL) AS mean, stddev_samp(RUL) AS std, min(RUL) AS min,
       quantile_cont(RUL, 0.25) AS q25, quantile_cont(RUL, 0.5) AS q50, quantile_cont(RUL, 0.75) AS q75, max(RUL) AS max
FROM ({ALARM_TOP_UP})
"""

_ACTIVE = ", ".join(f"CASE WHEN max({c}) > 0 THEN '{c}' END" for c in ALARM_COLUMNS)
ALARM_EPISODE_LOG = f"""
WITH e AS (SELECT *, time_step - row_number() OVER (PARTITION BY vehicle_id ORDER BY time_step) AS episode
           FROM ({ALARM_EPISODES_ALL}) WHERE degradation_event)
SELECT vehicle_id, min(time_step) AS start_step, max(time_step) AS end_step, count(*) AS n_readings,
       min(time) AS start_time, max(time) AS end_time,
       list_filter([{_ACTIVE}], lambda x: x IS NOT NULL) AS active_alarms
FROM e GROUP BY vehicle_id, episode
"""
