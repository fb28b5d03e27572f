"""Feature preparation: fill, encode, scale and pack feature arrays.

A recipe (``RecipeSpec``) says which rows supply each statistic; fitting runs
one aggregate per statistic kind over all columns at once (means, category
codes, bounds), and applying is a single ``select`` of built-in expressions.
Category codes are ranked by Spark and kept as tables in the shared work
folder, one per column, because a device column has as many values as there
are devices; rows get their codes by a join. The rest of the fitted state
(``FittedFeatures``) is a few numbers per column. It is saved as JSON, with the
places of the code tables, so a scoring job can apply it without refitting.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.expressions import clean_feature, finite_or_null, nan_to_null, q
from wearline.operators.ranking import key_positions
from wearline.session import run_folder

UNKNOWN = "Unknown"


@dataclass
class RecipeSpec:
    """How to build features from a table.

    Row predicates are SQL expressions over the input (``None`` means all rows).
    """
    numeric: list[str]
    categorical: list[str] = field(default_factory=list)
    boolean: list[str] = field(default_factory=list)
    order: list[str] | None = None
    nonfinite_to_missing: bool = False
    fill: str | None = "mean"            # mean, mean_by_state, zero or None
    fill_rows: str | None = None
    state_col: str = "label_state"
    zero_after_fill: bool = False
    encode: str = "sorted"              # sorted or first_seen
    code_rows: str | None = None
    first_seen_order: list[str] = field(default_factory=list)
    unseen: str = "error"               # error or keep
    scale: str = "minmax"               # minmax or standard
    scale_rows: str | None = None
    scale_rows_fallback: str | None = None
    cleanup: bool = True
    dtype: str = "float"


@dataclass
class FittedFeatures:
    spec: dict
    order: list[str]
    fill: dict            # column -> mean, or state -> {column -> mean}
    codes: dict           # column -> number of values ("n") and the folder of its code table ("path")
    offset: dict          # column -> shift (min or mean)
    divisor: dict         # column -> divisor (range or std; 1 when zero)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> FittedFeatures:
        return FittedFeatures(**json.loads(text))

    @property
    def recipe(self) -> RecipeSpec:
        return RecipeSpec(**self.spec)


def _pred(expr: str | None) -> Column:
    return F.lit(True) if expr is None else F.coalesce(F.expr(expr), F.lit(False))


def _missing_to_null(c: Column, nonfinite: bool) -> Column:
    return finite_or_null(c) if nonfinite else nan_to_null(c)


def numeric_view(df: DataFrame, spec: RecipeSpec) -> dict[str, Column]:
    """Numeric and boolean inputs as doubles, NaN (and optionally infinities) as null."""
    out = {}
    for c in spec.numeric:
        out[c] = _missing_to_null(F.col(q(c)).cast("double"), spec.nonfinite_to_missing)
    for c in spec.boolean:
        out[c] = F.col(q(c)).cast("int").cast("double")
    return out


def fit_fill(df: DataFrame, spec: RecipeSpec) -> dict:
    cols = numeric_view(df, spec)
    if spec.fill not in ("mean", "mean_by_state"):
        return {}
    rows = df.filter(_pred(spec.fill_rows))
    aggs = [F.avg(v).alias(c) for c, v in cols.items()]
    if spec.fill == "mean":
        r = rows.agg(*aggs).first()
        return {c: r[c] for c in cols}
    out = {}
    for r in rows.groupBy(spec.state_col).agg(*aggs).collect():
        out[str(r[spec.state_col])] = {c: r[c] for c in cols}
    return out


def category_text(c: str) -> Column:
    return F.coalesce(F.col(q(c)).cast("string"), F.lit(UNKNOWN))


def fit_codes(df: DataFrame, spec: RecipeSpec, codes_path: str | None = None) -> dict:
    """Code table per category column: 0, 1, ... in binary string order or by first appearance.

    Returns where each table (``value``, ``code``) is written and how many values it has.
    They go to ``codes_path``, or to a new folder that stays.
    """
    if not spec.categorical:
        return {}
    rows = df.filter(_pred(spec.code_rows))
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("feature"), category_text(c).alias("value"))
                                for i, c in enumerate(spec.categorical)])).alias("p")
    if spec.encode == "sorted":
        values, order = rows.select(pairs).select("p.*").distinct(), [F.col("value")]
    else:
        first = F.struct(*[F.col(q(k)) for k in spec.first_seen_order]).alias("first")
        values = rows.select(first, pairs).groupBy("p.feature", "p.value").agg(F.min("first").alias("first"))
        order = [F.col("first"), F.col("value")]
    ranked = key_positions(values, "feature", order, "rank")
    sizes = {r["feature"]: r["n"] for r in ranked.groupBy("feature").agg(F.max("rank").alias("n")).collect()}
    path = codes_path or run_folder(df.sparkSession, "category_codes")
    ranked.select("feature", "value", (F.col("rank") - 1).cast("int").alias("code")).write.partitionBy(
        "feature").parquet(path)
    return {c: {"n": sizes.get(i, 0), "path": f"{path}/feature={i}"} for i, c in enumerate(spec.categorical)}


def _join_codes(df: DataFrame, c: str, codes: dict, unseen: str) -> tuple[DataFrame, Column]:
    """``df`` joined to the code table of ``c``, and the code of each row as a double."""
    if codes["n"]:
        table = df.sparkSession.read.schema("value string, code int").parquet(codes["path"])
    else:
        table = df.sparkSession.createDataFrame([], "value string, code int")
    value, name = f"_value_{len(df.columns)}", f"_code_{len(df.columns)}"
    coded = df.join(table.toDF(value, name), category_text(c) == F.col(value), "left").drop(value)
    code = F.col(name)
    if unseen == "keep":
        return coded, F.coalesce(code, F.lit(codes["n"])).cast("double")
    fail = F.raise_error(F.concat(F.lit(f"unseen category in {c}: "), category_text(c)))
    return coded, F.when(code.isNull(), fail).otherwise(code).cast("double")


def prepared_columns(df: DataFrame, spec: RecipeSpec, fill: dict, codes: dict) -> tuple[DataFrame, dict]:
    """Filled numeric and coded category values, before scaling, as named expressions."""
    cols = numeric_view(df, spec)
    out: dict[str, Column] = {}
    for c, v in cols.items():
        if spec.fill == "mean":
            m = fill.get(c)
            v = F.coalesce(v, F.lit(m)) if m is not None else v
        elif spec.fill == "mean_by_state":
            by = F.col(spec.state_col)
            means = {s: fill[s].get(c) for s in fill}
            expr = None
            for s, m in means.items():
                if m is None:
                    continue
                expr = (F.when(by == s, F.lit(m)) if expr is None else expr.when(by == s, F.lit(m)))
            v = F.coalesce(v, expr) if expr is not None else v
        elif spec.fill == "zero":
            v = F.coalesce(v, F.lit(0.0))
        if spec.zero_after_fill:
            v = F.coalesce(v, F.lit(0.0))
        out[c] = v
    base = df
    for c in spec.categorical:
        base, out[c] = _join_codes(base, c, codes[c], spec.unseen)
    return base, out


def fit_scale(prepared: DataFrame, names: Sequence[str], spec: RecipeSpec) -> tuple[dict, dict]:
    if spec.scale == "minmax":
        rows = prepared.filter(_pred(spec.scale_rows))
        if spec.scale_rows_fallback is not None and rows.limit(1).count() == 0:
            rows = prepared.filter(_pred(spec.scale_rows_fallback))
        r = rows.agg(*[F.min(q(c)).alias(f"lo{i}") for i, c in enumerate(names)],
                     *[F.max(q(c)).alias(f"hi{i}") for i, c in enumerate(names)]).first()
        offset = {c: r[f"lo{i}"] for i, c in enumerate(names)}
        divisor = {}
        for i, c in enumerate(names):
            lo, hi = r[f"lo{i}"], r[f"hi{i}"]
            divisor[c] = None if lo is None else ((hi - lo) if hi != lo else 1.0)
        return offset, divisor
    r = prepared.agg(*[F.avg(q(c)).alias(f"m{i}") for i, c in enumerate(names)],
                     *[F.stddev_pop(q(c)).alias(f"s{i}") for i, c in enumerate(names)]).first()
    offset = {c: r[f"m{i}"] for i, c in enumerate(names)}
    divisor = {c: (r[f"s{i}"] if r[f"s{i}"] else 1.0) if r[f"s{i}"] is not None else None
               for i, c in enumerate(names)}
    return offset, divisor


def fit_features(df: DataFrame, spec: RecipeSpec, codes_path: str | None = None) -> FittedFeatures:
    """Fit fill values, vocabularies and scaling on the rows each recipe names.

    ``df`` is read once for each of them, so it should be a stored table.
    ``codes_path`` is where the vocabularies go (see ``fit_codes``).
    """
    order = spec.order or [*spec.numeric, *spec.boolean, *spec.categorical]
    fill = fit_fill(df, spec)
    codes = fit_codes(df, spec, codes_path)
    base, exprs = prepared_columns(df, spec, fill, codes)
    keep = [c for c in base.columns if c not in exprs]
    prepared = base.select(*[q(c) for c in keep], *[exprs[c].alias(c) for c in order])
    offset, divisor = fit_scale(prepared, order, spec)
    return FittedFeatures(spec=asdict(spec), order=order, fill=fill, codes=codes,
                          offset=offset, divisor=divisor)


def scaled_columns(df: DataFrame, fitted: FittedFeatures) -> tuple[DataFrame, dict[str, Column]]:
    """Each feature after fill, coding and scaling (before cleanup), by name."""
    spec = fitted.recipe
    base, exprs = prepared_columns(df, spec, fitted.fill, fitted.codes)
    out = {}
    for c in fitted.order:
        lo, div = fitted.offset.get(c), fitted.divisor.get(c)
        if lo is None or div is None:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (exprs[c] - F.lit(float(lo))) / F.lit(float(div))
    return base, out


def apply_features(df: DataFrame, fitted: FittedFeatures, keep: Sequence[str],
                   output: str = "features") -> DataFrame:
    """``keep`` columns plus the packed feature array."""
    spec = fitted.recipe
    base, cols = scaled_columns(df, fitted)
    vals = []
    for c in fitted.order:
        v = cols[c]
        if spec.cleanup:
            v = clean_feature(v)
        vals.append(v.cast(spec.dtype))
    return base.select(*[q(k) for k in keep], F.array(*vals).alias(output))


def save_fitted(spark: SparkSession, fitted: FittedFeatures, path: str) -> str:
    """Write the fitted state as one JSON text file under ``path``."""
    spark.createDataFrame([(fitted.to_json(),)], "value string").coalesce(1).write.text(path)
    return path


def load_fitted(spark: SparkSession, path: str) -> FittedFeatures:
    return FittedFeatures.from_json(spark.read.text(path).first()["value"])


def feature_types(df: DataFrame, exclude: Sequence[str]) -> tuple[list[str], list[str], list[str]]:
    """Split the remaining columns into numeric, boolean and text, in table order.

    Timestamps are dropped, intervals become seconds elsewhere, and nested types
    are not features.
    """
    numeric, boolean, text = [], [], []
    skip = set(exclude)
    for f in df.schema.fields:
        if f.name in skip:
            continue
        t = f.dataType
        if isinstance(t, T.BooleanType):
            boolean.append(f.name)
        elif isinstance(t, (T.NumericType, T.DayTimeIntervalType)):
            numeric.append(f.name)
        elif isinstance(t, T.StringType):
            text.append(f.name)
    return numeric, boolean, text
