"""Feature tables for each model family, and the single preparation steps.

The recipes differ in which rows supply fill values, vocabularies and scaling
bounds; each is one ``RecipeSpec``. All keys (row identity, the five label
columns, the label state) are never features, and the target is never scaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.expressions import q
from wearline.operators import features as FE
from wearline.operators.labels import sensor_columns
from wearline.plans import alarm, cycle, fleet
from wearline.plans.alarm import KEYS, normalize_temporal
from wearline.sources.cycle_text import CYCLE_FEATURES
from wearline.sources.sinks import WorkTables, write_table
from wearline.sources.tables import read_table

FLEET_ID = ["readout_id", "spec_rank"]
SPECS = [f"Spec_{i}" for i in range(8)]
LABELED_OR_UNLABELED = "label_state IN ('labeled', 'unlabeled')"
FLEET_NON_FEATURES = {"readout_id", "spec_rank", "label_state", *KEYS}


def fleet_sensors(spark: SparkSession, folder: str) -> list[str]:
    return sensor_columns(read_table(spark, folder, "fleet_readouts"))


def fleet_recipe(kind: str, sensors: list[str], specs: list[str] = SPECS, unseen: str = "error") -> FE.RecipeSpec:
    """The fleet recipes: ae, contrastive, vae, plain and eda."""
    order = [*sensors, *specs]
    if kind in ("ae", "contrastive"):
        return FE.RecipeSpec(numeric=sensors, categorical=specs, order=order, fill="mean",
                             encode="sorted", scale="minmax", scale_rows="RUL = -1")
    if kind == "vae":
        return FE.RecipeSpec(numeric=sensors, categorical=specs, order=order, fill="mean_by_state",
                             fill_rows=LABELED_OR_UNLABELED, encode="sorted", code_rows="RUL = -1",
                             unseen=unseen, scale="minmax", scale_rows="RUL = -1", dtype="double")
    if kind == "plain":
        return FE.RecipeSpec(numeric=sensors, categorical=specs, order=order, fill="mean",
                             encode="sorted", unseen=unseen, scale="minmax")
    if kind == "eda":
        return FE.RecipeSpec(numeric=sensors, categorical=specs, order=order, nonfinite_to_missing=True,
                             fill=None, zero_after_fill=True, encode="first_seen",
                             first_seen_order=FLEET_ID, scale="standard", cleanup=False, dtype="double")
    raise ValueError(f"unknown recipe {kind!r}")


def contrastive_recipe(lab: DataFrame, specs: list[str] = SPECS) -> FE.RecipeSpec:
    """The ae recipe over discovered columns: timestamps dropped, intervals in seconds, and
    text columns besides Spec_* coded as well."""
    numeric, boolean, text = FE.feature_types(lab, FLEET_NON_FEATURES)
    cats = [*specs, *[t for t in text if t not in specs]]
    return FE.RecipeSpec(numeric=numeric + boolean, categorical=cats, order=[*numeric, *boolean, *cats],
                         fill="mean", encode="sorted", scale="minmax", scale_rows="RUL = -1")


def write_features(lab: DataFrame, spec: FE.RecipeSpec, keep: list[str], job: str, rows: str | None = None) -> DataFrame:
    """Features of ``lab`` by the recipe ``spec``, with the columns ``keep``; written.

    The table is stored once and fitted and transformed from there. ``rows`` names the
    rows that get features (None: all).
    """
    with WorkTables(lab.sparkSession) as work:
        stored = work.keep(lab)
        fitted = FE.fit_features(stored, spec, work.place())
        return write_table(FE.apply_features(stored if rows is None else stored.filter(rows), fitted, keep), job)


def fleet_features(spark: SparkSession, folder: str, kind: str, unseen: str = "error") -> DataFrame:
    """The feature table of a fleet recipe."""
    lab = fleet.labeled(spark, folder)
    if kind == "plain":
        lab = lab.filter("RUL >= 0")
    elif kind == "vae":
        lab = lab.filter(LABELED_OR_UNLABELED)
    if kind == "contrastive":
        lab = normalize_temporal(lab)
        spec = contrastive_recipe(lab)
    else:
        spec = fleet_recipe(kind, fleet_sensors(spark, folder), unseen=unseen)
    keep = [*FLEET_ID, "RUL"] + ([] if kind in ("plain", "eda") else ["label_state"])
    return write_features(lab, spec, keep, f"features_{kind}", LABELED_OR_UNLABELED if kind in ("ae", "contrastive") else None)


def features_ae(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_features(spark, folder, "ae")


def features_contrastive(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_features(spark, folder, "contrastive")


def features_vae(spark: SparkSession, folder: str, unseen: str = "error") -> DataFrame:
    return fleet_features(spark, folder, "vae", unseen)


def features_vae_keep(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_features(spark, folder, "vae", "keep")


def features_plain(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_features(spark, folder, "plain")


def features_eda(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_features(spark, folder, "eda")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ae features for every labeled-table row, neither rows included."""
    return write_features(fleet.labeled(spark, folder), fleet_recipe("ae", fleet_sensors(spark, folder)),
                          [*FLEET_ID, "RUL"], "features_assembled")


def _prepared(df: DataFrame, spec: FE.RecipeSpec, keep: list[str]) -> DataFrame:
    fill = FE.fit_fill(df, spec)
    codes = FE.fit_codes(df, spec)
    base, exprs = FE.prepared_columns(df, spec, fill, codes)
    return base.select(*[q(k) for k in keep], *[exprs[c].alias(c) for c in [*spec.numeric, *spec.categorical]])


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors filled with their mean over all labeled-table rows (NaN counts as missing)."""
    spec = FE.RecipeSpec(numeric=fleet_sensors(spark, folder), fill="mean")
    return _prepared(fleet.labeled(spark, folder), spec, FLEET_ID)


def impute_mean_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors filled with the mean of the row's own label state."""
    spec = FE.RecipeSpec(numeric=fleet_sensors(spark, folder), fill="mean_by_state")
    lab = fleet.labeled(spark, folder).filter(LABELED_OR_UNLABELED)
    return _prepared(lab, spec, [*FLEET_ID, "label_state"])


def _codes(spark: SparkSession, folder: str, encode: str) -> DataFrame:
    spec = FE.RecipeSpec(numeric=[], categorical=SPECS, fill=None, encode=encode, first_seen_order=FLEET_ID)
    out = _prepared(fleet.labeled(spark, folder), spec, FLEET_ID)
    return out.select(*FLEET_ID, *[F.col(c).cast("int").alias(c) for c in SPECS])


def encode_sorted_specs(spark: SparkSession, folder: str) -> DataFrame:
    return _codes(spark, folder, "sorted")


def encode_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return _codes(spark, folder, "first_seen")


def scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-filled sensors min-max scaled with bounds from unlabeled rows; unclipped, nulls kept."""
    sensors = fleet_sensors(spark, folder)
    spec = FE.RecipeSpec(numeric=sensors, fill="mean", scale="minmax", scale_rows="RUL = -1", cleanup=False,
                         dtype="double")
    lab = fleet.labeled(spark, folder)
    fitted = FE.fit_features(lab, spec)
    base, cols = FE.scaled_columns(lab, fitted)
    return base.select(*FLEET_ID, *[cols[c].alias(c) for c in sensors])


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors (NaN and null as 0) standardized with the population deviation over all rows."""
    sensors = fleet_sensors(spark, folder)
    spec = FE.RecipeSpec(numeric=sensors, fill="zero", scale="standard", cleanup=False, dtype="double")
    lab = fleet.labeled(spark, folder)
    fitted = FE.fit_features(lab, spec)
    base, cols = FE.scaled_columns(lab, fitted)
    return base.select(*FLEET_ID, *[cols[c].alias(c) for c in sensors])


ALARM_ID = ["vehicle_id", "time_step"]


def alarm_recipe(lab: DataFrame) -> FE.RecipeSpec:
    """Every non-key column except record_id, in table order, timestamps dropped."""
    table = normalize_temporal(lab)
    numeric, boolean, text = FE.feature_types(table, [*KEYS, "record_id"])
    chosen = set(numeric) | set(boolean) | set(text)
    order = [c for c in table.columns if c in chosen]
    return FE.RecipeSpec(numeric=numeric, boolean=boolean, categorical=text, order=order,
                         nonfinite_to_missing=True, fill="mean", zero_after_fill=True, encode="sorted",
                         scale="minmax", scale_rows="RUL = -1", scale_rows_fallback="RUL >= 0",
                         cleanup=False, dtype="float")


def features_alarm(spark: SparkSession, folder: str) -> DataFrame:
    lab = alarm.labeled(spark, folder)
    return write_features(normalize_temporal(lab), alarm_recipe(lab), [*ALARM_ID, "RUL"], "features_alarm",
                          "RUL >= 0 OR RUL = -1")


def features_alarm_no_helpers(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm features from the log's own readings only.

    The device and the alarm score, episode and start columns tell the label, so
    a model that sees them looks better than it is.
    """
    lab = normalize_temporal(alarm.labeled(spark, folder).drop("machine_id", *alarm.HELPERS))
    return write_features(lab, alarm_recipe(lab), [*ALARM_ID, "RUL"], "features_alarm_no_helpers")


def latent_view_recipe() -> FE.RecipeSpec:
    return FE.RecipeSpec(numeric=list(CYCLE_FEATURES), nonfinite_to_missing=True, fill="zero",
                         scale="minmax", cleanup=False, dtype="float")


def features_latent_view(spark: SparkSession, folder: str) -> DataFrame:
    lab = cycle.labeled(spark, folder).withColumn("is_labeled", F.col("RUL") >= 0)
    return write_features(lab, latent_view_recipe(), ["line_id", "is_labeled", "RUL"], "features_latent_view",
                          "RUL >= 0 OR RUL = -1")
