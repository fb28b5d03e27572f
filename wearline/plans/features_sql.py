"""Reference SQL (DuckDB dialect) for the feature recipes, built per column from the
recipe's rules."""

from wearline.plans.alarm_sql import ALARM_TOP_UP
from wearline.plans.cycle_sql import CYCLE_LABELED_TABLE
from wearline.plans.fleet_sql import FLEET_LABELED_TABLE
from wearline.sources.cycle_text import CYCLE_FEATURES

# The fleet readouts' sensor columns, in table order.
FLEET_SENSORS = ["ctr_171", "ctr_666", "ctr_427", "hist_397_0", "hist_397_1", "hist_397_2", "hist_397_3",
                 "hist_397_4", "gauge_309", "gauge_837", "gauge_158", "gauge_835", "gauge_118"]
SPECS = [f"Spec_{i}" for i in range(8)]

_INF = "CAST('inf' AS DOUBLE)"


def _missing(c: str, nonfinite: bool = False) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END" if nonfinite else f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _clean(v: str) -> str:
    return (f"CASE WHEN ({v}) IS NULL OR isnan({v}) THEN 0.0 WHEN ({v}) = {_INF} THEN 1.0 "
            f"WHEN ({v}) = -{_INF} THEN 0.0 ELSE ({v}) END")


def _scaled(v: str, lo: str, hi: str) -> str:
    return f"(({v}) - {lo}) / CASE WHEN {hi} = {lo} THEN 1.0 ELSE {hi} - {lo} END"


def fleet_recipe_sql(sensors, kind: str, unseen: str = "error") -> str:
    """Features of a fleet recipe (ae, vae, plain, eda) as a statement."""
    base = f"SELECT * FROM ({FLEET_LABELED_TABLE})"
    if kind == "plain":
        base += " WHERE RUL >= 0"
    elif kind == "vae":
        base += " WHERE label_state IN ('labeled', 'unlabeled')"
    code_rows = "RUL = -1" if kind == "vae" else "TRUE"
    parts = [f"lab AS ({base})"]
    if kind == "eda":
        filled = [f"coalesce({_missing(c, True)}, 0.0) AS {c}" for c in sensors]
        parts.append(f"f AS (SELECT readout_id, spec_rank, RUL, label_state, {', '.join(filled)}, "
                     + ", ".join(f"coalesce({s}, 'Unknown') AS {s}" for s in SPECS) + " FROM lab)")
    elif kind == "vae":
        means = ", ".join(f"avg({_missing(c)}) AS m_{c}" for c in sensors)
        parts.append(f"m AS (SELECT label_state AS st, {means} FROM lab GROUP BY label_state)")
        filled = [f"coalesce({_missing(c)}, m.m_{c}) AS {c}" for c in sensors]
        parts.append(f"f AS (SELECT readout_id, spec_rank, RUL, label_state, {', '.join(filled)}, "
                     + ", ".join(f"coalesce({s}, 'Unknown') AS {s}" for s in SPECS)
                     + " FROM lab LEFT JOIN m ON lab.label_state = m.st)")
    else:
        means = ", ".join(f"avg({_missing(c)}) AS m_{c}" for c in sensors)
        parts.append(f"m AS (SELECT {means} FROM lab)")
        filled = [f"coalesce({_missing(c)}, m.m_{c}) AS {c}" for c in sensors]
        parts.append(f"f AS (SELECT readout_id, spec_rank, RUL, label_state, {', '.join(filled)}, "
                     + ", ".join(f"coalesce({s}, 'Unknown') AS {s}" for s in SPECS) + " FROM lab, m)")
    for s in SPECS:
        if kind == "eda":
            parts.append(f"c_{s} AS (SELECT v, CAST(row_number() OVER (ORDER BY k) - 1 AS DOUBLE) AS code "
                         f"FROM (SELECT {s} AS v, min(readout_id * 100000 + spec_rank) AS k FROM f GROUP BY {s}))")
        else:
            parts.append(f"c_{s} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code "
                         f"FROM (SELECT DISTINCT {s} AS v FROM f WHERE {code_rows}))")
    coded = []
    for s in SPECS:
        if unseen == "keep":
            coded.append(f"coalesce(c_{s}.code, (SELECT count(*) FROM c_{s})) AS {s}")
        else:
            coded.append(f"c_{s}.code AS {s}")
    joins = " ".join(f"LEFT JOIN c_{s} ON f.{s} = c_{s}.v" for s in SPECS)
    parts.append(f"e AS (SELECT f.readout_id, f.spec_rank, f.RUL, f.label_state, "
                 + ", ".join(f"f.{c}" for c in sensors) + ", " + ", ".join(coded) + f" FROM f {joins})")
    names = [*sensors, *SPECS]
    if kind == "eda":
        stats = ", ".join(f"avg({c}) AS lo_{c}, stddev_pop({c}) AS sd_{c}" for c in names)
        parts.append(f"b AS (SELECT {stats} FROM e)")
        vals = [f"(e.{c} - b.lo_{c}) / CASE WHEN b.sd_{c} = 0 THEN 1.0 ELSE b.sd_{c} END" for c in names]
    else:
        rows = "TRUE" if kind == "plain" else "RUL = -1"
        stats = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in names)
        parts.append(f"b AS (SELECT {stats} FROM e WHERE {rows})")
        vals = [_clean(_scaled(f"e.{c}", f"b.lo_{c}", f"b.hi_{c}")) for c in names]
    dtype = "DOUBLE" if kind in ("vae", "eda") else "FLOAT"
    arr = "[" + ", ".join(f"CAST({v} AS {dtype})" for v in vals) + "]"
    where = "" if kind in ("plain", "eda", "vae") else " WHERE e.label_state IN ('labeled', 'unlabeled')"
    return f"WITH {', '.join(parts)} SELECT e.readout_id, e.spec_rank, e.RUL, e.label_state, {arr} AS features FROM e, b{where}"


FEATURES_AE = fleet_recipe_sql(FLEET_SENSORS, "ae")
FEATURES_CONTRASTIVE = FEATURES_AE
FEATURES_VAE_KEEP = fleet_recipe_sql(FLEET_SENSORS, "vae", "keep")
FEATURES_PLAIN = fleet_recipe_sql(FLEET_SENSORS, "plain")
FEATURES_EDA = fleet_recipe_sql(FLEET_SENSORS, "eda")
ASSEMBLE_FEATURES = fleet_recipe_sql(FLEET_SENSORS, "ae").replace(
    " WHERE e.label_state IN ('labeled', 'unlabeled')", "")

def _impute_mean_sql(extra: str = "") -> str:
    return (f"WITH lab AS ({FLEET_LABELED_TABLE}), m AS (SELECT "
            + ", ".join(f"avg({_missing(c)}) AS m_{c}" for c in FLEET_SENSORS)
            + f" FROM lab) SELECT readout_id, spec_rank, {extra}"
            + ", ".join(f"coalesce({_missing(c)}, m.m_{c}) AS {c}" for c in FLEET_SENSORS) + " FROM lab, m")


IMPUTE_MEAN = _impute_mean_sql()

IMPUTE_MEAN_BY_STATE = (
    f"WITH lab AS (SELECT * FROM ({FLEET_LABELED_TABLE}) WHERE label_state IN ('labeled', 'unlabeled')), "
    "m AS (SELECT label_state AS st, " + ", ".join(f"avg({_missing(c)}) AS m_{c}" for c in FLEET_SENSORS)
    + " FROM lab GROUP BY label_state) SELECT readout_id, spec_rank, label_state, "
    + ", ".join(f"coalesce({_missing(c)}, m.m_{c}) AS {c}" for c in FLEET_SENSORS)
    + " FROM lab JOIN m ON lab.label_state = m.st")


def _spec_codes_sql(first_seen: bool) -> str:
    parts = [f"lab AS ({FLEET_LABELED_TABLE})"]
    for s in SPECS:
        if first_seen:
            parts.append(f"c_{s} AS (SELECT v, CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) AS code FROM "
                         f"(SELECT coalesce({s}, 'Unknown') AS v, min(readout_id * 100000 + spec_rank) AS k "
                         f"FROM lab GROUP BY 1))")
        else:
            parts.append(f"c_{s} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM "
                         f"(SELECT DISTINCT coalesce({s}, 'Unknown') AS v FROM lab))")
    joins = " ".join(f"LEFT JOIN c_{s} ON coalesce(lab.{s}, 'Unknown') = c_{s}.v" for s in SPECS)
    return (f"WITH {', '.join(parts)} SELECT readout_id, spec_rank, "
            + ", ".join(f"c_{s}.code AS {s}" for s in SPECS) + f" FROM lab {joins}")


ENCODE_SORTED_SPECS = _spec_codes_sql(False)
ENCODE_FIRST_SEEN = _spec_codes_sql(True)

SCALE_MINMAX = (
    f"WITH f AS ({_impute_mean_sql('RUL, ')}), "
    "b AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in FLEET_SENSORS)
    + " FROM f WHERE RUL = -1) SELECT readout_id, spec_rank, "
    + ", ".join(f"{_scaled('f.' + c, 'b.lo_' + c, 'b.hi_' + c)} AS {c}" for c in FLEET_SENSORS) + " FROM f, b")

SCALE_STANDARD = (
    f"WITH lab AS ({FLEET_LABELED_TABLE}), f AS (SELECT readout_id, spec_rank, "
    + ", ".join(f"coalesce({_missing(c)}, 0.0) AS {c}" for c in FLEET_SENSORS) + " FROM lab), "
    "b AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FLEET_SENSORS)
    + " FROM f) SELECT readout_id, spec_rank, "
    + ", ".join(f"(f.{c} - b.m_{c}) / CASE WHEN b.s_{c} = 0 THEN 1.0 ELSE b.s_{c} END AS {c}" for c in FLEET_SENSORS)
    + " FROM f, b")

FEATURES_LATENT_VIEW = (
    f"WITH lab AS ({CYCLE_LABELED_TABLE}), f AS (SELECT line_id, RUL, "
    + ", ".join(f"coalesce({_missing(c, True)}, 0.0) AS {c}" for c in CYCLE_FEATURES) + " FROM lab), "
    "b AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in CYCLE_FEATURES)
    + " FROM f) SELECT line_id, RUL >= 0 AS is_labeled, RUL, ["
    + ", ".join(f"CAST({_scaled('f.' + c, 'b.lo_' + c, 'b.hi_' + c)} AS FLOAT)" for c in CYCLE_FEATURES)
    + "] AS features FROM f, b WHERE RUL >= 0 OR RUL = -1")

# Alarm features in table order: text codes, numbers and the episode helper flags.
ALARM_TEXT = ["machine_id", "op_mode"]
ALARM_FEATURES = ["machine_id", "op_mode", "flow_rate", "uvi_intensity", "lamp_power", "water_temp",
                  "alwa_a12_duration", "alwa_a15_duration", "alwa_a31_duration", "alwa_b02_duration",
                  "alwa_b07_duration", "alwa_c44_duration", "alwa_a12_count", "alwa_b07_x_duration",
                  "alwa_z1_duration_avg", "alwa_group_bypass_duration", "alwa_group_bypass_volume",
                  "alwa_group_high_flow_duration", "alwa_group_high_flow_volume",
                  "alwa_group_lamp_fault_duration", "alwa_group_lamp_fault_volume",
                  "alwa_group_low_uvi_duration", "alwa_group_low_uvi_volume",
                  "raw_event_score", "raw_event", "degradation_event", "degradation_event_start"]


def _alarm_features_sql() -> str:
    nums = [c for c in ALARM_FEATURES if c not in ALARM_TEXT]
    conv = {c: f"CAST({c} AS DOUBLE)" if not c.startswith(("raw_event", "degradation")) or c == "raw_event_score"
            else f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" for c in nums}
    parts = [f"lab AS ({ALARM_TOP_UP})",
             "m AS (SELECT " + ", ".join(f"avg({_missing(conv[c], True)}) AS m_{c}" for c in nums) + " FROM lab)"]
    for t in ALARM_TEXT:
        parts.append(f"c_{t} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM "
                     f"(SELECT DISTINCT coalesce(CAST({t} AS VARCHAR), 'Unknown') AS v FROM lab))")
    vals = []
    for c in ALARM_FEATURES:
        if c in ALARM_TEXT:
            vals.append(f"c_{c}.code AS {c}")
        else:
            vals.append(f"coalesce(coalesce({_missing(conv[c], True)}, m.m_{c}), 0.0) AS {c}")
    joins = " ".join(f"LEFT JOIN c_{t} ON coalesce(CAST(lab.{t} AS VARCHAR), 'Unknown') = c_{t}.v"
                     for t in ALARM_TEXT)
    parts.append(f"e AS (SELECT lab.vehicle_id, lab.time_step, lab.RUL, {', '.join(vals)} FROM lab CROSS JOIN m {joins})")
    parts.append("b AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in ALARM_FEATURES)
                 + " FROM e WHERE RUL = -1)")
    arr = "[" + ", ".join(f"CAST({_scaled('e.' + c, 'b.lo_' + c, 'b.hi_' + c)} AS FLOAT)" for c in ALARM_FEATURES) + "]"
    return f"WITH {', '.join(parts)} SELECT e.vehicle_id, e.time_step, e.RUL, {arr} AS features FROM e, b"


FEATURES_ALARM = _alarm_features_sql()
