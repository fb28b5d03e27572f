"""Alarm-log preparation: device and time keys, alarm column choice, value coercion
and the per-reading alarm score."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.expressions import col, q, to_double_or_zero

# Candidate names for the device column, in order of preference.
DEVICE_CANDIDATES = ("machine_id", "device_id", "unit_id", "asset_id", "serial_number")
# Candidate names for the time column, in order of preference.
TIME_CANDIDATES = ("time", "timestamp", "datetime", "date", "event_time", "ts")
# Per-code alarm durations: one code between the prefix and the suffix.
ALARM_PATTERN = r"^alwa_[^_]+_duration$"
# Grouped alarm columns, used when present, in this order.
GROUP_ALARMS = (
    "alwa_group_bypass_duration", "alwa_group_bypass_volume",
    "alwa_group_high_flow_duration", "alwa_group_high_flow_volume",
    "alwa_group_lamp_fault_duration", "alwa_group_lamp_fault_volume",
    "alwa_group_low_uvi_duration", "alwa_group_low_uvi_volume",
    "alwa_group_no_cip_duration", "alwa_group_no_cip_volume",
)


def find_column(columns: Sequence[str], names: Sequence[str]) -> str | None:
    """The column that has the earliest of ``names``, in any case; None if there is none.

    Of columns that differ only in case, one spelled exactly like the name wins, then the leftmost.
    """
    place = {name.casefold(): i for i, name in enumerate(names)}
    matches = [(place[c.casefold()], c not in names, at) for at, c in enumerate(columns) if c.casefold() in place]
    return columns[min(matches)[-1]] if matches else None


def utc_time(df: DataFrame, name: str, time_format: str | None = None) -> F.Column:
    """The column as a UTC timestamp; unreadable values are null.

    Text is parsed per value, by ``time_format`` if it is given; numbers are epoch nanoseconds.
    """
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return c.cast("timestamp")
    if isinstance(dtype, T.StringType):
        return F.try_to_timestamp(c, F.lit(time_format)) if time_format else F.try_to_timestamp(c)
    if isinstance(dtype, T.IntegralType):
        return F.timestamp_micros(F.call_function("div", c - F.pmod(c, F.lit(1000)), F.lit(1000)))
    if isinstance(dtype, T.NumericType):
        return F.timestamp_micros(F.floor(c / 1000).cast("long"))
    return F.lit(None).cast("timestamp")


def normalize_keys(df: DataFrame, device_col: str | None = None, time_col: str | None = None,
                   time_format: str | None = None) -> DataFrame:
    """Add text ``vehicle_id`` (null as 'None'; 'device_0' with no device column) and UTC ``time``.

    The two columns are found by name unless they are given; a given one that is missing is an error.
    """
    if missing := [c for c in (device_col, time_col) if c and c not in df.columns]:
        raise ValueError(f"the alarm table has no column {', '.join(missing)}")
    device_col = device_col or find_column(df.columns, DEVICE_CANDIDATES)
    time_col = time_col or find_column(df.columns, TIME_CANDIDATES)
    device = (F.coalesce(col(device_col).cast("string"), F.lit("None")) if device_col
              else F.lit("device_0"))
    time = utc_time(df, time_col, time_format) if time_col else F.lit(None).cast("timestamp")
    rest = [q(c) for c in df.columns if c.lower() not in ("vehicle_id", "time")]
    return df.select(*rest, device.alias("vehicle_id"), time.alias("time"))


def select_alarm_columns(columns: Sequence[str], pattern: str = ALARM_PATTERN,
                         groups: Sequence[str] = GROUP_ALARMS) -> list[str]:
    """Per-code duration columns in table order, then the grouped names present.

    Case-sensitive; raises ValueError when nothing matches.
    """
    rx = re.compile(pattern)
    chosen = [c for c in columns if rx.match(c)]
    present = set(columns)
    for g in groups:
        if g in present and g not in chosen:
            chosen.append(g)
    if not chosen:
        raise ValueError("no alarm column found in the alarm table")
    return chosen


def is_alarm_column(name: str, pattern: str = ALARM_PATTERN, groups: Sequence[str] = GROUP_ALARMS) -> bool:
    return bool(re.match(pattern, name)) or name in groups


def coerce_alarm_values(df: DataFrame, alarm_cols: Sequence[str]) -> DataFrame:
    """Replace each alarm column by a double: numbers stay, text is parsed, and null,
    NaN and unreadable values become 0."""
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = set(alarm_cols)
    return df.select(*[
        to_double_or_zero(col(c), isinstance(types[c], T.StringType)).alias(c) if c in chosen else col(c)
        for c in df.columns])


def alarm_score(df: DataFrame, alarm_cols: Sequence[str]) -> DataFrame:
    """Add raw_event_score (alarm columns > 0) and raw_event (score >= 1)."""
    score = sum((F.when(col(c) > 0, 1).otherwise(0) for c in alarm_cols), F.lit(0))
    return df.withColumn("raw_event_score", score.cast("int")).withColumn(
        "raw_event", F.col("raw_event_score") >= 1)
