"""Fleet study jobs: label readouts from repair outcomes, report, split and baseline.

Each job takes a session and the folder holding the fleet tables
(``fleet_readouts``, ``fleet_specs``, ``fleet_tte`` as Parquet) and returns a
DataFrame. Jobs that the study writes (the labeled table, the split) write
under the session's shared checkpoint folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.expressions import finite_or_null, is_labeled, is_unlabeled, one_row, q
from wearline.operators import metrics, profile, sampling
from wearline.operators.joins import attach_outcomes, attach_specifications, spec_columns
from wearline.operators.labels import censored_rul, fleet_labeled, sensor_columns
from wearline.sources.sinks import WorkTables, write_table
from wearline.sources.tables import fleet_tables, read_table

ROW_ID = ("readout_id", "spec_rank")


def labeled(spark: SparkSession, folder: str) -> DataFrame:
    readouts, specs, tte = fleet_tables(spark, folder)
    return fleet_labeled(readouts, specs, tte)


def fleet_labeled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Readouts joined to specifications and outcomes, labeled with censored RUL; written."""
    return write_table(labeled(spark, folder), "fleet_labeled_table")


def attach_specifications_job(spark: SparkSession, folder: str) -> DataFrame:
    readouts, specs, _ = fleet_tables(spark, folder)
    return attach_specifications(readouts, specs)


def attach_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    readouts, _, tte = fleet_tables(spark, folder)
    return attach_outcomes(readouts, tte)


def censored_rul_job(spark: SparkSession, folder: str) -> DataFrame:
    readouts, _, tte = fleet_tables(spark, folder)
    return censored_rul(attach_outcomes(readouts, tte)).select(
        "readout_id", "vehicle_id", "time_step", "RUL", "label_state")


def labeled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows usable as supervised targets (RUL >= 0)."""
    return labeled(spark, folder).filter(is_labeled(F.col("RUL")))


def unlabeled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that feed unsupervised pretraining (RUL exactly -1)."""
    return labeled(spark, folder).filter(is_unlabeled(F.col("RUL")))


def health_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return labeled(spark, folder).select(*ROW_ID, sampling.health_class(F.col("RUL")).alias("health"))


def stratified_sample(spark: SparkSession, folder: str, cap: int = 5000, seed: int = 42) -> DataFrame:
    """Class-proportional sample of at most ``cap`` readouts by health class, for exploration
    views; the draw is fixed by ``seed`` and does not depend on partitioning."""
    return sampling.stratified_sample(health_class_job(spark, folder), list(ROW_ID), "health",
                                      cap=cap, seed=seed)


def fleet_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_distribution(labeled(spark, folder))


def describe_fleet_rul(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(labeled(spark, folder), "RUL")


def describe_fleet_rul_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(labeled(spark, folder), "RUL", approximate=True)


def profile_fleet_labeled(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_table(labeled(spark, folder))


def rul_histogram(spark: SparkSession, folder: str) -> DataFrame:
    lab = labeled(spark, folder).filter(is_labeled(F.col("RUL")))
    return profile.histogram(lab, "RUL", bins=30)


def sensor_density_curve(spark: SparkSession, folder: str, column: str = "gauge_309") -> DataFrame:
    return profile.density_curve(read_table(spark, folder, "fleet_readouts"), column, points=200)


def split_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The identity, RUL and split of every labeled row; written.

    The rows are joined and labeled once, then counted and ranked from a work table.
    """
    with WorkTables(spark) as work:
        lab = work.keep(labeled(spark, folder).filter(is_labeled(F.col("RUL"))).select(*ROW_ID, "RUL"))
        return write_table(sampling.assign_split(lab, ROW_ID, seed=42, test=0.2, validation=0.2), "fleet_split")


def assign_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible train/validation/test split of labeled rows; written."""
    return split_frame(spark, folder).select(*ROW_ID, "split")


def assign_split_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    lab = labeled(spark, folder).filter(is_labeled(F.col("RUL")))
    return sampling.assign_split_by_asset(lab, "vehicle_id").select(*ROW_ID, "vehicle_id", "split")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.split_sizes(split_frame(spark, folder))


def preview_fleet_labeled(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(labeled(spark, folder), ROW_ID, 5,
                           ["readout_id", "spec_rank", "vehicle_id", "time_step", "RUL", "label_state"])


def mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test MAE of the train-mean predictor: the floor every model must beat."""
    return metrics.mean_baseline(split_frame(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE and Huber per split for the train-mean prediction."""
    return metrics.regression_metrics(metrics.with_train_mean_prediction(split_frame(spark, folder)))


def vehicle_life_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: readouts, covered steps, outcome and label-state counts.

    Distinct readouts are counted from their two columns alone: beside the other sums, each
    readout would hold a set of all of them in memory.
    """
    readouts, specs, _ = fleet_tables(spark, folder)
    lab = labeled(spark, folder)
    state = F.col("label_state")
    after = (F.col("in_study_repair") == 1) & (F.col("time_step") > F.col("length_of_study_time_step"))
    per = lab.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("time_step").alias("first_step"), F.max("time_step").alias("last_step"),
        F.first("length_of_study_time_step", ignorenulls=True).alias("length_of_study_time_step"),
        F.first("in_study_repair", ignorenulls=True).alias("in_study_repair"),
        F.count_if(state == "labeled").alias("n_labeled"),
        F.count_if(state == "unlabeled").alias("n_unlabeled"),
        F.count_if(state == "neither").alias("n_neither"),
        F.count_if(F.coalesce(after, F.lit(False))).alias("n_after_study"))
    distinct = readouts.select("vehicle_id", "readout_id").distinct().groupBy(F.col("vehicle_id").alias("_vehicle")).agg(
        F.count("readout_id").alias("n_readouts"))
    with_specs = specs.select("vehicle_id").distinct().withColumn("has_specs", F.lit(True))
    return per.join(distinct, F.col("vehicle_id").eqNullSafe(F.col("_vehicle"))).join(with_specs, "vehicle_id", "left").select(
        "vehicle_id", "n_rows", "n_readouts", *per.columns[2:], F.coalesce(F.col("has_specs"), F.lit(False)).alias("has_specs"))


def fleet_scoring_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: readouts that miss it, and readouts with a value no labeled row has.

    Run it before scoring: many unseen values mean that the saved model guesses.
    """
    readouts, specs, _ = fleet_tables(spark, folder)
    return profile.unseen_values(labeled(spark, folder), sensor_columns(readouts), spec_columns(specs),
                                 is_labeled(F.col("RUL")))


def fleet_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts for the fleet join."""
    readouts, specs, tte = fleet_tables(spark, folder)
    spec_ids = specs.select("vehicle_id").distinct()
    tte_ids = tte.select("vehicle_id").distinct()
    no_specs = readouts.join(spec_ids, "vehicle_id", "left_anti").agg(
        F.count(F.lit(1)).alias("readouts_no_specs"))
    no_outcome = readouts.join(tte_ids, "vehicle_id", "left_anti").agg(
        F.count(F.lit(1)).alias("readouts_no_outcome"))
    seen = readouts.select("vehicle_id").distinct()
    orphans = spec_ids.union(tte_ids).distinct().join(seen, "vehicle_id", "left_anti").agg(
        F.count(F.lit(1)).alias("vehicles_no_readouts"))
    repeated = specs.groupBy("vehicle_id").count().filter(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("spec_keys_repeated"))
    # Grouping treats null as equal to null and NaN as equal to NaN.
    content = [c for c in readouts.columns if c != "readout_id"]
    resent = readouts.groupBy(*content).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("resent_readouts"))
    return one_row(spark, no_specs, no_outcome, orphans, repeated, resent)


def survival_curves(specs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of vehicles still without repair at each age: for all, and for every value of every specification.

    Product-limit estimate; vehicles without a repair leave the curve at their last age. A vehicle with several
    specification rows counts once for each of its values, one without a value as Unknown. Vehicles are counted per
    distinct age first, so the running product goes over ages, not vehicles.
    """
    length = F.col("length_of_study_time_step")
    lives = outcomes.where(finite_or_null(length).isNotNull()).select(
        "vehicle_id", length.alias("time_step"), F.coalesce(F.col("in_study_repair") == 1, F.lit(False)).alias("repaired"))
    names = [c for c in specs.columns if c != "vehicle_id"]
    pairs = [F.struct(F.lit(c).alias("spec"), F.coalesce(F.col(q(c)).cast("string"), F.lit("Unknown")).alias("value"))
             for c in names]
    groups = lives.join(specs, "vehicle_id", "left").select(
        "vehicle_id", "time_step", "repaired", F.explode(F.array(*pairs)).alias("of")).distinct().select(
        "of.spec", "of.value", "time_step", "repaired")
    everyone = lives.select(F.lit("all").alias("spec"), F.lit("all").alias("value"), "time_step", "repaired")
    ages = groups.unionByName(everyone).groupBy("spec", "value", "time_step").agg(
        F.count_if("repaired").alias("n_repaired"), F.count_if(~F.col("repaired")).alias("n_censored"))
    curve = Window.partitionBy("spec", "value").orderBy("time_step")
    later = Window.partitionBy("spec", "value").orderBy(F.col("time_step").desc())
    return (ages.withColumn("n_at_risk", F.sum(F.col("n_repaired") + F.col("n_censored")).over(later))
            .withColumn("survival", F.product(1 - F.col("n_repaired") / F.col("n_at_risk")).over(curve))
            .select("spec", "value", "time_step", "n_at_risk", "n_repaired", "n_censored", "survival"))


def fleet_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How long vehicles go without repair, by specification."""
    _, specs, outcomes = fleet_tables(spark, folder)
    return survival_curves(specs, outcomes)
