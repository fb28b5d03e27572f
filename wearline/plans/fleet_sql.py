"""Reference SQL (DuckDB dialect) for the fleet jobs, over tables registered under
their own names. Tests compare each job with its statement."""

# Specification rows numbered per vehicle by Spec_0..Spec_7, nulls first.
RANKED_SPECS = """
SELECT *, CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY
    Spec_0 NULLS FIRST, Spec_1 NULLS FIRST, Spec_2 NULLS FIRST, Spec_3 NULLS FIRST,
    Spec_4 NULLS FIRST, Spec_5 NULLS FIRST, Spec_6 NULLS FIRST, Spec_7 NULLS FIRST) AS INTEGER) AS spec_rank
FROM fleet_specs
"""

FLEET_LABELED_TABLE = f"""
WITH specs AS ({RANKED_SPECS}),
joined AS (
  SELECT r.readout_id, CAST(coalesce(s.spec_rank, 1) AS INTEGER) AS spec_rank, r.vehicle_id, r.time_step,
         t.length_of_study_time_step, CAST(t.in_study_repair AS INTEGER) AS in_study_repair,
         CASE WHEN t.in_study_repair = 1 THEN t.length_of_study_time_step - r.time_step
              ELSE CAST(-1 AS DOUBLE) END AS RUL,
         s.Spec_0, s.Spec_1, s.Spec_2, s.Spec_3, s.Spec_4, s.Spec_5, s.Spec_6, s.Spec_7,
         r.* EXCLUDE (readout_id, vehicle_id, time_step)
  FROM fleet_readouts r
  LEFT JOIN specs s ON r.vehicle_id = s.vehicle_id
  LEFT JOIN fleet_tte t ON r.vehicle_id = t.vehicle_id
)
SELECT readout_id, spec_rank, vehicle_id, time_step, length_of_study_time_step, in_study_repair, RUL,
       CASE WHEN RUL >= 0 AND NOT isnan(RUL) THEN 'labeled' WHEN RUL = -1 THEN 'unlabeled'
            ELSE 'neither' END AS label_state,
       * EXCLUDE (readout_id, spec_rank, vehicle_id, time_step, length_of_study_time_step, in_study_repair, RUL)
FROM joined
"""

ATTACH_SPECIFICATIONS = f"""
WITH specs AS ({RANKED_SPECS})
SELECT r.readout_id, CAST(coalesce(s.spec_rank, 1) AS INTEGER) AS spec_rank, r.vehicle_id, r.time_step,
       s.Spec_0, s.Spec_1, s.Spec_2, s.Spec_3, s.Spec_4, s.Spec_5, s.Spec_6, s.Spec_7
FROM fleet_readouts r LEFT JOIN specs s ON r.vehicle_id = s.vehicle_id
"""

ATTACH_OUTCOMES = """
SELECT r.readout_id, r.vehicle_id, r.time_step, t.length_of_study_time_step,
       CAST(t.in_study_repair AS INTEGER) AS in_study_repair
FROM fleet_readouts r LEFT JOIN fleet_tte t ON r.vehicle_id = t.vehicle_id
"""

CENSORED_RUL = """
WITH o AS (
  SELECT r.readout_id, r.vehicle_id, r.time_step,
         CASE WHEN t.in_study_repair = 1 THEN t.length_of_study_time_step - r.time_step
              ELSE CAST(-1 AS DOUBLE) END AS RUL
  FROM fleet_readouts r LEFT JOIN fleet_tte t ON r.vehicle_id = t.vehicle_id)
SELECT *, CASE WHEN RUL >= 0 THEN 'labeled' WHEN RUL = -1 THEN 'unlabeled' ELSE 'neither' END AS label_state
FROM o
"""

LABELED_ROWS = f"SELECT * FROM ({FLEET_LABELED_TABLE}) WHERE RUL >= 0 AND NOT isnan(RUL)"

UNLABELED_ROWS = f"SELECT * FROM ({FLEET_LABELED_TABLE}) WHERE RUL = -1"

HEALTH_CLASS = f"""
SELECT readout_id, spec_rank, CAST(CASE WHEN RUL = -1 THEN 0 ELSE 1 END AS INTEGER) AS health
FROM ({FLEET_LABELED_TABLE})
"""

FLEET_LABEL_DISTRIBUTION = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE RUL >= 0) AS n_labeled, count(*) FILTER (WHERE RUL = -1) AS n_unlabeled,
         count(*) AS n_total, count(*) FILTER (WHERE RUL = 0) AS n_zero
  FROM ({FLEET_LABELED_TABLE}))
SELECT n_labeled, n_unlabeled, n_total - n_labeled - n_unlabeled AS n_neither, n_total,
       n_zero / n_total AS frac_rul_zero, n_unlabeled / n_total AS frac_unlabeled
FROM c
"""

DESCRIBE_FLEET_RUL = f"""
SELECT count(RUL) AS n, avg(RUL) AS mean, stddev_samp(RUL) AS std, min(RUL) AS min,
       quantile_cont(RUL, 0.25) AS q25, quantile_cont(RUL, 0.5) AS q50, quantile_cont(RUL, 0.75) AS q75,
       max(RUL) AS max
FROM ({FLEET_LABELED_TABLE})
"""

RUL_HISTOGRAM = f"""
WITH v AS (SELECT RUL AS v FROM ({FLEET_LABELED_TABLE}) WHERE RUL >= 0),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w FROM v),
binned AS (
  SELECT CASE WHEN b.w = 0 THEN 1
              ELSE least(30, CAST(floor((v.v - b.lo) / b.w) AS INTEGER) + 1) END AS raw, v.v, b.lo, b.w
  FROM v, b),
fixed AS (
  SELECT CASE WHEN w > 0 AND raw > 1 AND v < lo + (raw - 1) * w THEN raw - 1
              WHEN w > 0 AND raw < 30 AND v >= lo + raw * w THEN raw + 1 ELSE raw END AS bin
  FROM binned),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       CAST(count(f.bin) AS BIGINT) AS count
FROM grid g CROSS JOIN b LEFT JOIN fixed f ON f.bin = g.bin
GROUP BY g.bin, b.lo, b.w
"""

SENSOR_DENSITY_CURVE = """
WITH v AS (SELECT gauge_309 AS v FROM fleet_readouts
           WHERE gauge_309 IS NOT NULL AND NOT isnan(gauge_309) AND isfinite(gauge_309)),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT sd * pow(n, -0.2) AS h, n, lo, hi FROM s),
grid AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199 AS x FROM range(0, 200), p)
SELECT g.point, g.x,
       sum(exp(-0.5 * pow((g.x - v.v) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((g.x - v.v) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 30 AS scaled
FROM grid g CROSS JOIN p CROSS JOIN v
GROUP BY g.point, g.x, p.n, p.h, p.hi, p.lo
"""

PROFILE_FLEET_LABELED = None  # column-wise; checked by its own test

# Rank of every labeled row by its split tag; the split follows from the counts.
FLEET_SPLIT = f"""
WITH lab AS (SELECT * FROM ({FLEET_LABELED_TABLE}) WHERE RUL >= 0),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:split:' || readout_id || ':' || spec_rank),
                                   readout_id, spec_rank) AS rk,
             count(*) OVER () AS n FROM lab),
s AS (SELECT *, CAST(ceil(0.2 * n) AS BIGINT) AS n_test FROM r),
t AS (SELECT *, CAST(ceil(0.2 * (n - n_test)) AS BIGINT) AS n_val FROM s)
SELECT *, CASE WHEN rk <= n_test THEN 'test' WHEN rk <= n_test + n_val THEN 'validation'
               ELSE 'train' END AS split
FROM t
"""

ASSIGN_SPLIT = f"SELECT readout_id, spec_rank, split FROM ({FLEET_SPLIT})"

SPLIT_SIZES = f"SELECT split, CAST(count(*) AS BIGINT) AS n_rows FROM ({FLEET_SPLIT}) GROUP BY split"

ASSIGN_SPLIT_BY_ASSET = f"""
WITH lab AS (SELECT * FROM ({FLEET_LABELED_TABLE}) WHERE RUL >= 0),
v AS (SELECT DISTINCT vehicle_id FROM lab),
r AS (SELECT vehicle_id, row_number() OVER (ORDER BY md5('42:asset:' || vehicle_id), vehicle_id) AS rk,
             count(*) OVER () AS n FROM v),
s AS (SELECT *, CAST(ceil(0.2 * n) AS BIGINT) AS n_test FROM r),
t AS (SELECT *, CAST(ceil(0.2 * (n - n_test)) AS BIGINT) AS n_val FROM s)
SELECT lab.readout_id, lab.spec_rank, lab.vehicle_id,
       CASE WHEN rk <= n_test THEN 'test' WHEN rk <= n_test + n_val THEN 'validation' ELSE 'train' END AS split
FROM lab JOIN t ON lab.vehicle_id = t.vehicle_id
"""

PREVIEW_FLEET_LABELED = f"""
SELECT readout_id, spec_rank, vehicle_id, time_step, RUL, label_state
FROM ({FLEET_LABELED_TABLE}) ORDER BY readout_id, spec_rank LIMIT 5
"""

MEAN_BASELINE = f"""
WITH s AS ({FLEET_SPLIT}),
m AS (SELECT avg(RUL) AS train_mean, count(*) AS n_train FROM s WHERE split = 'train')
SELECT m.train_mean, avg(abs(s.RUL - m.train_mean)) AS test_mae, m.n_train, count(*) AS n_test
FROM s, m WHERE s.split = 'test' GROUP BY m.train_mean, m.n_train
"""

REGRESSION_METRICS = f"""
WITH s AS ({FLEET_SPLIT}),
m AS (SELECT avg(RUL) AS p FROM s WHERE split = 'train'),
e AS (SELECT split, m.p - RUL AS e FROM s, m)
SELECT split, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse,
       avg(CASE WHEN abs(e) <= 1 THEN 0.5 * e * e ELSE abs(e) - 0.5 END) AS huber
FROM e GROUP BY split
"""

VEHICLE_LIFE_SUMMARY = f"""
WITH lab AS ({FLEET_LABELED_TABLE})
SELECT vehicle_id, count(*) AS n_rows, count(DISTINCT readout_id) AS n_readouts,
       min(time_step) AS first_step, max(time_step) AS last_step,
       max(length_of_study_time_step) AS length_of_study_time_step, max(in_study_repair) AS in_study_repair,
       count(*) FILTER (WHERE label_state = 'labeled') AS n_labeled,
       count(*) FILTER (WHERE label_state = 'unlabeled') AS n_unlabeled,
       count(*) FILTER (WHERE label_state = 'neither') AS n_neither,
       count(*) FILTER (WHERE in_study_repair = 1 AND time_step > length_of_study_time_step) AS n_after_study,
       vehicle_id IN (SELECT vehicle_id FROM fleet_specs) AS has_specs
FROM lab GROUP BY vehicle_id
"""

FLEET_COVERAGE_REPORT = """
SELECT
  (SELECT count(*) FROM fleet_readouts WHERE vehicle_id NOT IN (SELECT vehicle_id FROM fleet_specs)) AS readouts_no_specs,
  (SELECT count(*) FROM fleet_readouts WHERE vehicle_id NOT IN (SELECT vehicle_id FROM fleet_tte)) AS readouts_no_outcome,
  (SELECT count(*) FROM (SELECT vehicle_id FROM fleet_specs UNION SELECT vehicle_id FROM fleet_tte) u
     WHERE vehicle_id NOT IN (SELECT vehicle_id FROM fleet_readouts)) AS vehicles_no_readouts,
  (SELECT count(*) FROM (SELECT vehicle_id FROM fleet_specs GROUP BY vehicle_id HAVING count(*) > 1)) AS spec_keys_repeated,
  (SELECT count(*) FROM fleet_readouts)
    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (readout_id) FROM fleet_readouts)) AS resent_readouts
"""

# Class quotas of a sample of at most 5000 rows: proportional with halves to even,
# cut to class sizes, shortfall to healthy first, then failed.
STRATIFIED_SAMPLE = f"""
WITH lab AS ({HEALTH_CLASS}),
c AS (SELECT count(*) FILTER (WHERE health = 0) AS h, count(*) FILTER (WHERE health = 1) AS f,
             count(*) AS n FROM lab),
q0 AS (SELECT h, f, n,
              CASE WHEN n <= 5000 THEN h ELSE least(CAST(round_even(5000.0 * h / n, 0) AS BIGINT), h) END AS qh,
              CASE WHEN n <= 5000 THEN f ELSE least(5000 - CAST(round_even(5000.0 * h / n, 0) AS BIGINT), f) END AS qf
       FROM c),
q1 AS (SELECT h, f, qh + least(CASE WHEN n <= 5000 THEN 0 ELSE 5000 - qh - qf END, h - qh) AS qh, qf,
              CASE WHEN n <= 5000 THEN 0 ELSE 5000 - qh - qf END AS short FROM q0),
q AS (SELECT qh, qf + least(short - (qh - (SELECT qh FROM q0)), f - qf) AS qf FROM q1),
ranked AS (
  SELECT readout_id, spec_rank, health,
         row_number() OVER (PARTITION BY health ORDER BY
             md5('42:sample:' || CAST(readout_id AS VARCHAR) || ':' || CAST(spec_rank AS VARCHAR)),
             readout_id, spec_rank) AS r
  FROM lab)
SELECT readout_id, spec_rank, health FROM ranked, q
WHERE r <= CASE WHEN health = 0 THEN q.qh ELSE q.qf END
"""

_SENSORS = ["ctr_171", "ctr_666", "ctr_427", "hist_397_0", "hist_397_1", "hist_397_2", "hist_397_3", "hist_397_4",
            "gauge_309", "gauge_837", "gauge_158", "gauge_835", "gauge_118"]
_SENSOR_CHECK = """
SELECT '{c}' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS n_missing,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND NOT coalesce(
         {c} BETWEEN (SELECT min({c}) FROM lab WHERE RUL >= 0 AND NOT isnan({c}))
                 AND (SELECT max({c}) FROM lab WHERE RUL >= 0 AND NOT isnan({c})), false)) AS n_unseen
FROM lab"""
_SPEC_CHECK = """
SELECT '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL),
       count(*) FILTER (WHERE coalesce({c}, 'Unknown') NOT IN
         (SELECT coalesce({c}, 'Unknown') FROM lab WHERE RUL >= 0))
FROM lab"""
FLEET_SCORING_CHECK = f"WITH lab AS ({FLEET_LABELED_TABLE})" + " UNION ALL ".join(
    [_SENSOR_CHECK.format(c=c) for c in _SENSORS] + [_SPEC_CHECK.format(c=f"Spec_{i}") for i in range(8)])

FLEET_SURVIVAL_CURVES = """
WITH lives AS (
  SELECT vehicle_id, length_of_study_time_step AS time_step, coalesce(in_study_repair = 1, false) AS repaired
  FROM fleet_tte WHERE isfinite(length_of_study_time_step)
), specs AS (
  SELECT vehicle_id, unnest(['Spec_0', 'Spec_1', 'Spec_2', 'Spec_3', 'Spec_4', 'Spec_5', 'Spec_6', 'Spec_7']) AS spec,
         unnest([Spec_0, Spec_1, Spec_2, Spec_3, Spec_4, Spec_5, Spec_6, Spec_7]) AS value
  FROM lives LEFT JOIN fleet_specs USING (vehicle_id)
), members AS (
  SELECT DISTINCT spec, coalesce(value, 'Unknown') AS value, vehicle_id FROM specs
  UNION ALL SELECT 'all', 'all', vehicle_id FROM lives
), ages AS (
  SELECT spec, value, time_step, count(*) FILTER (repaired) AS n_repaired, count(*) FILTER (NOT repaired) AS n_censored
  FROM members JOIN lives USING (vehicle_id) GROUP BY ALL
), risks AS (
  SELECT *, CAST(sum(n_repaired + n_censored) OVER (PARTITION BY spec, value ORDER BY time_step DESC) AS BIGINT) AS n_at_risk
  FROM ages
)
SELECT spec, value, time_step, n_at_risk, n_repaired, n_censored,
       product(1 - n_repaired / n_at_risk) OVER (PARTITION BY spec, value ORDER BY time_step) AS survival
FROM risks
"""
