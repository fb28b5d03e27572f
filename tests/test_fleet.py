"""Fleet jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from wearline.plans import fleet, fleet_sql

CASES = [
    (fleet.fleet_labeled_table, fleet_sql.FLEET_LABELED_TABLE, None),
    (fleet.attach_specifications_job, fleet_sql.ATTACH_SPECIFICATIONS,
     ["readout_id", "spec_rank", "vehicle_id", "time_step"] + [f"Spec_{i}" for i in range(8)]),
    (fleet.attach_outcomes_job, fleet_sql.ATTACH_OUTCOMES,
     ["readout_id", "vehicle_id", "time_step", "length_of_study_time_step", "in_study_repair"]),
    (fleet.censored_rul_job, fleet_sql.CENSORED_RUL, None),
    (fleet.labeled_rows, fleet_sql.LABELED_ROWS, ["readout_id", "spec_rank", "vehicle_id", "time_step", "RUL"]),
    (fleet.unlabeled_rows, fleet_sql.UNLABELED_ROWS, ["readout_id", "spec_rank", "vehicle_id", "time_step", "RUL"]),
    (fleet.health_class_job, fleet_sql.HEALTH_CLASS, None),
    (fleet.fleet_label_distribution, fleet_sql.FLEET_LABEL_DISTRIBUTION, None),
    (fleet.describe_fleet_rul, fleet_sql.DESCRIBE_FLEET_RUL, None),
    (fleet.rul_histogram, fleet_sql.RUL_HISTOGRAM, None),
    (fleet.sensor_density_curve, fleet_sql.SENSOR_DENSITY_CURVE, None),
    (fleet.assign_split, fleet_sql.ASSIGN_SPLIT, None),
    (fleet.split_sizes, fleet_sql.SPLIT_SIZES, None),
    (fleet.assign_split_by_asset, fleet_sql.ASSIGN_SPLIT_BY_ASSET, None),
    (fleet.preview_fleet_labeled, fleet_sql.PREVIEW_FLEET_LABELED, None),
    (fleet.mean_baseline, fleet_sql.MEAN_BASELINE, None),
    (fleet.regression_metrics, fleet_sql.REGRESSION_METRICS, None),
    (fleet.vehicle_life_summary, fleet_sql.VEHICLE_LIFE_SUMMARY, None),
    (fleet.fleet_coverage_report, fleet_sql.FLEET_COVERAGE_REPORT, None),
    (fleet.fleet_survival_curves, fleet_sql.FLEET_SURVIVAL_CURVES, None),
    (fleet.fleet_scoring_check, fleet_sql.FLEET_SCORING_CHECK, None),
    (fleet.stratified_sample, fleet_sql.STRATIFIED_SAMPLE, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, cols):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    assert_same_rows(job(spark, folder), con.sql(sql), cols, rel=1e-7, abs_tol=1e-9)


def test_split_is_independent_of_partitioning(spark, small_dir):
    a = fleet.split_frame(spark, small_dir).select("readout_id", "spec_rank", "split")
    lab = fleet.labeled(spark, small_dir).filter(F.col("RUL") >= 0).repartition(7, "time_step")
    from wearline.operators.sampling import assign_split
    b = assign_split(lab, fleet.ROW_ID).select("readout_id", "spec_rank", "split")
    assert sorted(a.collect()) == sorted(b.collect())


def test_describe_approx_close_to_exact(spark, small_dir):
    exact = fleet.describe_fleet_rul(spark, small_dir).first()
    approx = fleet.describe_fleet_rul_approx(spark, small_dir).first()
    for k in ("n", "mean", "std", "min", "max"):
        assert exact[k] == pytest.approx(approx[k], rel=1e-9)


def test_profile_counts_nulls(spark, small_dir):
    prof = {r["column_name"]: r for r in fleet.profile_fleet_labeled(spark, small_dir).collect()}
    lab = fleet.labeled(spark, small_dir)
    assert list(prof) == lab.columns or sorted(prof) == sorted(lab.columns)
    assert prof["gauge_118"]["n_null"] == lab.filter(F.col("gauge_118").isNull()).count()
    assert prof["readout_id"]["position"] == 1


def test_stratified_sample_draws_quotas_on_mid_tables(spark, mid_dir):
    con = duck_for(mid_dir)
    assert_same_rows(fleet.stratified_sample(spark, mid_dir), con.sql(fleet_sql.STRATIFIED_SAMPLE), None)


@pytest.mark.parametrize("h,f,cap,want", [(5, 5, 5, (2, 3)), (7, 3, 5, (4, 1)), (3, 3, 10, (3, 3)),
                                          (1, 100, 10, (0, 10)), (100, 1, 10, (10, 0)), (100, 0, 10, (10, 0))])
def test_stratified_quotas(h, f, cap, want):
    from wearline.operators.sampling import stratified_quotas
    assert stratified_quotas(h, f, cap) == want


def test_survival_of_a_small_fleet(spark):
    """The running product over ages, with conflicting, repeated and missing specifications."""
    outcomes = spark.createDataFrame([(1, 2.0, 1), (2, 3.0, 0), (3, 5.0, 1), (4, float("nan"), 1), (5, None, 1)],
                                     "vehicle_id long, length_of_study_time_step double, in_study_repair int")
    specs = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, None)], "vehicle_id long, Spec_0 string")
    rows = {(r["value"], r["time_step"]): (r["n_at_risk"], round(r["survival"], 9))
            for r in fleet.survival_curves(specs, outcomes).collect()}
    assert rows == {("all", 2.0): (3, round(2 / 3, 9)), ("all", 3.0): (2, round(2 / 3, 9)), ("all", 5.0): (1, 0.0),
                    ("a", 2.0): (1, 0.0), ("b", 2.0): (1, 0.0), ("Unknown", 3.0): (2, 1.0), ("Unknown", 5.0): (1, 0.0)}
