"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_COLUMNS = ("vehicle_id", "time_step", "length_of_study_time_step", "in_study_repair", "RUL")

INF = float("inf")


def q(name: str) -> str:
    """Backtick-quote a column name so dots and odd characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else null (NaN and +-inf become null)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; infinities stay."""
    return F.when(~F.isnan(c), c)


def clean_feature(c: Column) -> Column:
    """Feature cleanup after scaling: null and NaN to 0, +inf to 1, -inf to 0."""
    return (F.when(c.isNull() | F.isnan(c), F.lit(0.0))
            .when(c == F.lit(INF), F.lit(1.0))
            .when(c == F.lit(-INF), F.lit(0.0))
            .otherwise(c))


def md5_tag(seed: int, tag: str, *parts: Column) -> Column:
    """Lower-case hex md5 of '<seed>:<tag>:<part>[:<part>...]'.

    Used to seed every sample and split, so results do not depend on row
    order or partitioning.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(F.lit(f"{seed}:{tag}:"), *pieces))


def label_state(rul: Column) -> Column:
    """labeled when RUL >= 0, unlabeled when RUL == -1, neither otherwise (null included)."""
    return (F.when((rul >= 0) & ~F.isnan(rul), F.lit("labeled"))
            .when(rul == -1, F.lit("unlabeled"))
            .otherwise(F.lit("neither")))


def is_labeled(rul: Column) -> Column:
    return F.coalesce((rul >= 0) & ~F.isnan(rul), F.lit(False))


def is_unlabeled(rul: Column) -> Column:
    return F.coalesce(rul == -1, F.lit(False))


DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_or_null(text: Column) -> Column:
    """Text that is a decimal number as a double; anything else (``1d``, ``0x1p3``, ``NaN``) is null."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def to_double_or_zero(c: Column, is_text: bool) -> Column:
    """Alarm value coercion: numbers stay, text is trimmed of spaces and parsed as a
    decimal number; null, NaN and unreadable values become 0."""
    v = decimal_or_null(F.trim(c)) if is_text else c.cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def one_row(spark, *frames) -> "DataFrame":
    """Put the columns of several one-row aggregates side by side, as scalar subqueries."""
    cols = []
    for f in frames:
        for c in f.columns:
            cols.append(f.select(c).scalar().alias(c))
    return spark.range(1).select(*cols)
