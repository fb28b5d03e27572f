"""Alarm-log jobs: infer degradation episodes from persistent alarms and label each
reading with the time to the next episode start.

Input is the raw alarm export (``alarm_log`` Parquet) with column names as
stored. Labels look into the future, so they are batch work over whole device
histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.expressions import finite_or_null, is_labeled, q
from wearline.operators import alarm as A
from wearline.operators.episodes import DEFAULT_CHUNK_ROWS, next_episode, persistent_episodes, step_index
from wearline.operators import profile
from wearline.operators.labels import finalize_episode_rul, top_up_unlabeled
from wearline.operators.ranking import key_positions, range_rank
from wearline.session import checkpoint_root
from wearline.sources.sinks import write_lines, write_table
from wearline.sources.tables import ALARM_LOG, read_table

KEYS = ["vehicle_id", "time_step", "length_of_study_time_step", "in_study_repair", "RUL"]
HELPERS = ["raw_event_score", "raw_event", "degradation_event", "degradation_event_start"]


def raw_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALARM_LOG)


def scored(raw: DataFrame, keys: dict | None = None) -> DataFrame:
    """What the episode rules need of each reading: record, device, time and alarm score.

    ``keys`` names the device column, the time column and the format of text times, where they aren't found by name.
    """
    chosen = A.select_alarm_columns(raw.columns)
    rows = A.alarm_score(A.coerce_alarm_values(A.normalize_keys(raw, **keys or {}), chosen), chosen)
    return rows.select("record_id", "vehicle_id", "time", "raw_event_score", "raw_event")


def episode_table(raw: DataFrame, run: int = 3, ignore_time: bool = False,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS, keys: dict | None = None) -> DataFrame:
    """Score, step, episode and next start of each reading, by record id.

    Only these narrow columns are sorted and windowed; ``attach_readings`` adds the rest.
    """
    rows = scored(raw, keys)
    if ignore_time:
        rows = rows.withColumn("time", F.lit(None).cast("timestamp"))
    stepped = step_index(rows, "vehicle_id", "time", "record_id")
    return next_episode(persistent_episodes(stepped, run=run, chunk_rows=chunk_rows), chunk_rows=chunk_rows)


def has_any_time(df: DataFrame, time: str = "time") -> bool:
    return bool(df.filter(F.col(time).isNotNull()).limit(1).count())


def label_episodes(ep: DataFrame, time_mode: bool) -> DataFrame:
    """RUL before the top-up: hours (time mode) or steps to the next start; event rows 0;
    null or negative -1."""
    if time_mode:
        hours = (F.unix_micros(F.col("next_event_time")) - F.unix_micros(F.col("time"))) / F.lit(3.6e9)
    else:
        hours = (F.col("next_event_step") - F.col("time_step")).cast("double")
    out = ep.withColumn("RUL", finalize_episode_rul(hours, F.col("degradation_event")))
    helper = "next_event_step" if not time_mode else "next_event_time"
    drop = "next_event_time" if not time_mode else "next_event_step"
    out = out.drop(drop)
    return out.withColumn("in_study_repair", F.lit(0).cast("int")), helper


def label_alarms(raw: DataFrame, run: int = 3, target: float = 0.35,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, keys: dict | None = None) -> DataFrame:
    """Labels of each reading: episodes, time to next start, unlabeled top-up to ``target``.

    ``masked`` marks rows that the top-up turned unlabeled.
    """
    time_mode = has_any_time(A.normalize_keys(raw, **keys or {}))
    labels, helper = label_episodes(episode_table(raw, run=run, chunk_rows=chunk_rows, keys=keys), time_mode)
    labels = labels.select(*KEYS, "record_id", "time", *HELPERS, helper)
    checkpoint_root(raw.sparkSession)
    return top_up_unlabeled(labels.checkpoint(), target, ("vehicle_id", "time_step"))


def attach_readings(labels: DataFrame, raw: DataFrame) -> DataFrame:
    """``labels`` with the log's own columns after the keys, alarm columns as numbers.

    Rows of the log that repeat a record id are copies, so one of them serves all.
    """
    values = A.coerce_alarm_values(raw, A.select_alarm_columns(raw.columns)).dropDuplicates(["record_id"])
    own = [c for c in raw.columns if c.lower() not in ("vehicle_id", "time")]
    rest = [c for c in labels.columns if c not in (*KEYS, "record_id")]
    return labels.join(values.select(*[q(c) for c in own]), "record_id").select(*[q(c) for c in [*KEYS, *own, *rest]])


def labeled(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm labeled table: keys, the log's columns, time and the label helpers."""
    raw = raw_alarms(spark, folder)
    return attach_readings(label_alarms(raw).drop("masked"), raw)


def label_export(raw: DataFrame, device_col: str | None = None, time_col: str | None = None,
                 time_format: str | None = None) -> DataFrame:
    """The labeled table of an export whose device and time columns have names of their own; written.

    ``time_format`` is the pattern of times stored as text, such as ``dd.MM.yyyy HH:mm:ss``.
    """
    keys = {"device_col": device_col, "time_col": time_col, "time_format": time_format}
    return write_table(attach_readings(label_alarms(raw, keys=keys).drop("masked"), raw), "alarm_labeled_export")


def alarm_labeled_table(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm labeled table; written."""
    return write_table(labeled(spark, folder), "alarm_labeled_table")


def column_list(raw: DataFrame, write: bool = True) -> DataFrame:
    """The table's columns in order, with their Spark type and whether they are alarms;
    the names are also written as a text file, one per line."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), A.is_alarm_column(f.name))
            for i, f in enumerate(raw.schema.fields)]
    out = raw.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, is_alarm boolean")
    if write:
        write_lines(out.orderBy("position"), "column_name", "alarm_column_list")
    return out


def alarm_column_list(spark: SparkSession, folder: str) -> DataFrame:
    return column_list(raw_alarms(spark, folder))


def select_alarm_columns(spark: SparkSession, folder: str) -> DataFrame:
    chosen = A.select_alarm_columns(raw_alarms(spark, folder).columns)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(chosen)], "rank int, column_name string")


def normalize_alarm_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.normalize_keys(raw_alarms(spark, folder)).select("record_id", "vehicle_id", "time")


def coerce_alarm_values(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_alarms(spark, folder)
    chosen = A.select_alarm_columns(raw.columns)
    return A.coerce_alarm_values(raw, chosen).select("record_id", *[q(c) for c in chosen])


def alarm_score(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_alarms(spark, folder)
    chosen = A.select_alarm_columns(raw.columns)
    return A.alarm_score(A.coerce_alarm_values(raw, chosen), chosen).select(
        "record_id", "raw_event_score", "raw_event")


def alarm_step_index(spark: SparkSession, folder: str) -> DataFrame:
    keyed = A.normalize_keys(raw_alarms(spark, folder)).select("vehicle_id", "time", "record_id")
    return step_index(keyed, "vehicle_id", "time", "record_id").select(
        "vehicle_id", "time_step", "record_id", "time")


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    stepped = step_index(scored(raw_alarms(spark, folder)), "vehicle_id", "time", "record_id")
    return persistent_episodes(stepped).select(
        "vehicle_id", "time_step", "raw_event", "degradation_event", "degradation_event_start")


def episode_log(raw: DataFrame) -> DataFrame:
    """One row per episode: vehicle, first and last step, readings, time span and its active alarms.

    Within an episode the step less the reading's place among all episode readings of
    its unit stays the same, so that difference names the episode.
    """
    chosen = A.select_alarm_columns(raw.columns)
    rows = A.alarm_score(A.coerce_alarm_values(A.normalize_keys(raw), chosen), chosen)
    active = F.array_compact(F.array(*[F.when(F.col(q(c)) > 0, F.lit(i)) for i, c in enumerate(chosen)]))
    stepped = step_index(rows.select("record_id", "vehicle_id", "time", "raw_event", active.alias("active")))
    events = persistent_episodes(stepped).filter("degradation_event")
    placed = key_positions(events, "vehicle_id", [F.col("time_step")], "place")
    episodes = placed.groupBy("vehicle_id", (F.col("time_step") - F.col("place")).alias("episode")).agg(
        F.min("time_step").alias("start_step"), F.max("time_step").alias("end_step"),
        F.count(F.lit(1)).alias("n_readings"), F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        *[F.bool_or(F.array_contains("active", i)).alias(f"active_{i}") for i in range(len(chosen))])
    return episodes.select(
        "vehicle_id", "start_step", "end_step", "n_readings", "start_time", "end_time",
        F.array_compact(F.array(*[F.when(F.col(f"active_{i}"), F.lit(c)) for i, c in enumerate(chosen)]))
        .alias("active_alarms"))


def alarm_episode_log(spark: SparkSession, folder: str) -> DataFrame:
    """The degradation episodes of every unit, for maintenance reports; written."""
    return write_table(episode_log(raw_alarms(spark, folder)), "alarm_episode_log")


def next_episode_start(spark: SparkSession, folder: str) -> DataFrame:
    return episode_table(raw_alarms(spark, folder)).select(
        "vehicle_id", "time_step", "next_event_step", "next_event_time")


def episode_rul_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Step-based RUL, the labeling used when no reading has a time."""
    ep = episode_table(raw_alarms(spark, folder), ignore_time=True)
    out, _ = label_episodes(ep, time_mode=False)
    return out.select("vehicle_id", "time_step", "RUL")


def top_up_unlabeled_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_alarms(raw_alarms(spark, folder)).select("vehicle_id", "time_step", "RUL", "masked")


def alarm_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Labels before and after the top-up, with episode counts."""
    out = label_alarms(raw_alarms(spark, folder))
    r = F.col("RUL")
    return out.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("degradation_event_start")).alias("n_starts"),
        F.count_if(F.coalesce(r == 0, F.lit(False))).alias("n_rul_zero"),
        F.count_if(F.coalesce((r == -1) & ~F.col("masked"), F.lit(False))).alias("n_unlabeled_before"),
        F.count_if(F.col("masked")).alias("n_masked"),
        F.count_if(F.coalesce(r == -1, F.lit(False))).alias("n_unlabeled"),
        F.count_if(is_labeled(r)).alias("n_labeled"),
    ).withColumn("frac_unlabeled", F.try_divide(F.col("n_unlabeled").cast("double"), F.col("n_total")))


def alarm_device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit: readings, episodes, share in episodes, labeled rows, time span, mean hours to start."""
    lab = label_alarms(raw_alarms(spark, folder))
    r = F.col("RUL")
    return lab.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("degradation_event_start")).alias("n_episodes"),
        (F.count_if(F.col("degradation_event")) / F.count(F.lit(1))).alias("frac_in_episode"),
        F.count_if(is_labeled(r)).alias("n_labeled"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.avg(F.when(r > 0, r)).alias("mean_hours_to_start"))


def describe_alarm_rul(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the hours to the next episode, unlabeled rows (-1) included."""
    return profile.describe(label_alarms(raw_alarms(spark, folder)), "RUL")


def order_alarm_readouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading in report order (device text, time nulls last, record_id) with its position."""
    keyed = A.normalize_keys(raw_alarms(spark, folder)).select("vehicle_id", "time", "record_id")
    order = [F.col("vehicle_id").asc(), F.col("time").asc_nulls_last(), F.col("record_id").asc()]
    return range_rank(keyed, order, "ord").select("ord", "vehicle_id", "time", "record_id")


def nullify_nonfinite(spark: SparkSession, folder: str,
                      columns: tuple[str, ...] = ("flow_rate", "uvi_intensity", "lamp_power", "water_temp")) -> DataFrame:
    raw = raw_alarms(spark, folder)
    return raw.select("record_id", *[finite_or_null(F.col(q(c))).alias(c) for c in columns])


def normalize_temporal(df: DataFrame) -> DataFrame:
    """Drop timestamp columns and turn day-time intervals into seconds (double)."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            continue
        if isinstance(f.dataType, T.DayTimeIntervalType):
            out.append(F.col(q(f.name)).cast("interval second").cast("decimal(20,6)")
                       .cast("double").alias(f.name))
        else:
            out.append(F.col(q(f.name)))
    return df.select(*out)


def normalize_temporal_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_temporal(labeled(spark, folder))
