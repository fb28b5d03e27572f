"""Representation learning and RUL regression jobs, and the three experiments.

Each experiment labels its telemetry, splits the labeled rows (train,
validation, test), pretrains encoders on the unlabeled rows, fits regression
heads on the labeled train rows with early stopping on validation loss, and
compares test MAE with a plain network and the train-mean predictor. Trained
networks and feature state are saved, so scoring can run as a separate job.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.expressions import label_state
from wearline.models import networks as N
from wearline.models.scoring import encode_latent as score_latent
from wearline.models.scoring import predict_rul as score_rul
from wearline.models.store import load_model, save_model
from wearline.models.training import TrainConfig, train
from wearline.operators import features as FE
from wearline.operators import metrics, sampling
from wearline.operators.projection import fit_components, project
from wearline.operators.projection import project_pca as pca_scores
from wearline.operators.ranking import range_rank
from wearline.plans import alarm, cycle, fleet
from wearline.plans import features as P
from wearline.session import run_folder, side_by_side
from wearline.sources.cycle_text import CYCLE_FEATURES
from wearline.sources.sinks import write_table

SEED = 42
# Fewer labeled readings than this are too few to train and test alarm models.
MIN_ALARM_LABELS = 100


@dataclass
class Presets:
    """Training settings of one experiment (rates, epochs and patience per stage)."""
    latent: int
    mlp_hidden: tuple
    mlp: TrainConfig
    autoencoder: TrainConfig
    variational: TrainConfig | None
    noisy: TrainConfig | None
    contrastive: TrainConfig
    head: TrainConfig
    finetune_contrastive: TrainConfig | None
    finetune_variational: TrainConfig | None
    head_dropout: float = 0.0

    def changed(self, latent: int | None = None, epochs: int | None = None) -> Presets:
        """These settings with another latent size, or with at most ``epochs`` epochs in every stage."""
        stages = {} if epochs is None else {
            name: replace(cfg, epochs=min(epochs, cfg.epochs)) for name, cfg in vars(self).items() if isinstance(cfg, TrainConfig)}
        return replace(self, latent=latent or self.latent, **stages)


FLEET_PRESETS = Presets(
    latent=50, mlp_hidden=(128, 64, 32),
    mlp=TrainConfig(epochs=50, lr=1e-3, patience=3),
    autoencoder=TrainConfig(epochs=10, lr=1e-3, patience=3),
    variational=TrainConfig(epochs=10, lr=5e-4, patience=3),
    noisy=None,
    contrastive=TrainConfig(epochs=10, lr=1e-3, patience=3, monitor="train", min_batch=2),
    head=TrainConfig(epochs=50, lr=1e-3, patience=3, frozen=("enc",)),
    finetune_contrastive=TrainConfig(epochs=50, lr=1e-4, patience=5),
    finetune_variational=TrainConfig(epochs=50, lr=1e-4, patience=3),
)

# A predictor that is trained by itself learns more slowly than those that a study compares.
FLEET_MLP = replace(FLEET_PRESETS, mlp=TrainConfig(epochs=50, lr=1e-4, patience=3))

ALARM_PRESETS = Presets(
    latent=32, mlp_hidden=(256, 128, 64),
    mlp=TrainConfig(epochs=30, lr=1e-4, patience=5),
    autoencoder=TrainConfig(epochs=30, lr=1e-3, patience=3),
    variational=None,
    noisy=TrainConfig(epochs=30, lr=1e-3, patience=3),
    contrastive=TrainConfig(epochs=40, lr=1e-3, patience=None, monitor="train", min_batch=2),
    head=TrainConfig(epochs=30, lr=1e-4, patience=8, loss="huber", halve_after=3, frozen=("enc",)),
    finetune_contrastive=None, finetune_variational=None, head_dropout=0.25,
)


@dataclass
class Domain:
    """Where an experiment's rows come from and how they are identified."""
    name: str
    ids: list
    labeled: DataFrame            # the labeled table, with label_state
    recipe: callable              # kind -> RecipeSpec
    one_recipe: bool = False      # whether all models share the recipe, so that features are made once


@dataclass
class Experiment:
    """What an experiment leaves behind: test errors, and each encoder with the features it reads."""
    comparison: DataFrame
    encoders: dict
    feats: dict


def fleet_domain(spark: SparkSession, folder: str) -> Domain:
    lab = fleet.fleet_labeled_table(spark, folder)
    sensors = P.fleet_sensors(spark, folder)

    def recipe(kind, unseen="keep"):
        if kind == "contrastive":
            return P.contrastive_recipe(lab)
        return P.fleet_recipe(kind, sensors, unseen=unseen)
    return Domain("fleet", ["readout_id", "spec_rank"], lab, recipe)


def cycle_domain(spark: SparkSession, folder: str) -> Domain:
    lab = cycle.cycle_labeled_table(spark, folder).withColumn("label_state", label_state(F.col("RUL")))

    def recipe(kind, unseen="keep"):
        return P.fleet_recipe("ae" if kind == "contrastive" else kind, list(CYCLE_FEATURES), specs=[],
                              unseen=unseen)
    return Domain("cycle", ["line_id"], lab, recipe)


def alarm_domain(spark: SparkSession, folder: str) -> Domain:
    raw = alarm.raw_alarms(spark, folder)
    alarm.column_list(raw, write=True)
    lab = alarm.alarm_labeled_table(spark, folder)
    table = alarm.normalize_temporal(lab).withColumn("label_state", label_state(F.col("RUL")))
    spec = P.alarm_recipe(lab)

    def recipe(kind, unseen="keep"):
        return spec
    return Domain("alarm", ["vehicle_id", "time_step"], table, recipe, one_recipe=True)


def without_helpers(d: Domain) -> Domain:
    """The alarm domain without the device and the columns that the labels were made from."""
    table = d.labeled.drop("machine_id", *alarm.HELPERS)
    spec = P.alarm_recipe(table.drop("label_state"))
    return replace(d, name=f"{d.name}_no_helpers", labeled=table, recipe=lambda kind, unseen="keep": spec)


def split_table(d: Domain, min_rows: int = 0) -> DataFrame:
    labeled = d.labeled.filter("RUL >= 0")
    split = sampling.assign_split(labeled, d.ids, seed=SEED, min_rows=min_rows).select(*d.ids, "split")
    return write_table(split, f"{d.name}_split")


def feature_table(d: Domain, kind: str, split: DataFrame) -> tuple[DataFrame, FE.FittedFeatures]:
    """Features of a recipe with label_state and split (null for unlabeled rows), written; and what was fitted."""
    lab = d.labeled
    rows = lab
    if kind == "plain" and not d.one_recipe:
        rows = lab.filter("RUL >= 0")
    elif kind == "vae":
        rows = lab.filter("label_state IN ('labeled', 'unlabeled')")
    fitted = FE.fit_features(rows, d.recipe(kind))
    out = FE.apply_features(rows.filter("label_state IN ('labeled', 'unlabeled')"), fitted,
                            [*d.ids, "RUL", "label_state"])
    return write_table(out.join(split, d.ids, "left"), f"{d.name}_{kind}_features"), fitted


def _rows(feats: DataFrame, which: str) -> DataFrame:
    if which == "unlabeled":
        return feats.filter("label_state = 'unlabeled'")
    return feats.filter(F.col("split") == which)


def _history(spark: SparkSession, hist: list[dict], with_val: bool = True) -> DataFrame:
    if with_val:
        return spark.createDataFrame([(h["epoch"], float(h["train_loss"]), float(h["val_loss"])) for h in hist],
                                     "epoch int, train_loss double, val_loss double")
    return spark.createDataFrame([(h["epoch"], float(h["train_loss"])) for h in hist],
                                 "epoch int, train_loss double")


def width(feats: DataFrame) -> int:
    return len(feats.select("features").first()["features"])


def pretrain(d: Domain, kind: str, feats: DataFrame, presets: Presets, seed: int = SEED):
    """Train an encoder of ``kind`` on unlabeled rows (train rows if there are none)."""
    n_in = width(feats)
    unl = _rows(feats, "unlabeled")
    if unl.limit(1).count() == 0:
        unl = _rows(feats, "train")
    val = _rows(feats, "validation")
    cfg = {"autoencoder": presets.autoencoder, "variational": presets.variational,
           "noisy_autoencoder": presets.noisy, "contrastive": presets.contrastive}[kind]
    model = N.build(kind, n_in, seed=seed, latent=presets.latent)
    return train(model, unl, None if kind == "contrastive" else val, cfg, d.ids)


def start_at_mean(layers: list[N.Layer], feats: DataFrame) -> None:
    """Let a fresh regression output predict the mean RUL of the train rows."""
    layers[-1].b[:] = _rows(feats, "train").agg(F.avg("RUL")).first()[0] or 0.0


def fit_head(d: Domain, encoder: N.Model, feats: DataFrame, cfg: TrainConfig, presets: Presets,
             seed: int = SEED):
    """A regression head on ``encoder``, trained on train rows.

    With a frozen encoder (``cfg.frozen``) the rows are encoded once and only the head is trained.
    """
    model = N.with_head(encoder, seed=seed + 1, head_dropout=presets.head_dropout)
    start_at_mean(model.stacks["head"], feats)
    if "enc" not in cfg.frozen:
        return train(model, _rows(feats, "train"), _rows(feats, "validation"), cfg, d.ids, target="RUL")
    latents = score_latent(feats.filter("split IN ('train', 'validation')"), encoder, [*d.ids, "RUL", "split"])
    latents = latents.withColumnRenamed("latent", "features").checkpoint()
    head = N.Model("mlp", {"n_in": int(encoder.config["latent"])}, {"net": model.stacks["head"]})
    head, history = train(head, _rows(latents, "train"), _rows(latents, "validation"), replace(cfg, frozen=()),
                          d.ids, target="RUL")
    model.stacks["head"] = head.stacks["net"]
    return model, history


def fit_plain(d: Domain, feats: DataFrame, presets: Presets, seed: int = SEED, **resume):
    model = N.build("mlp", width(feats), seed=seed, hidden=presets.mlp_hidden)
    start_at_mean(model.stacks["net"], feats)
    return train(model, _rows(feats, "train"), _rows(feats, "validation"), presets.mlp, d.ids, target="RUL",
                 **resume)


def labeled_predictions(d: Domain, model: N.Model, feats: DataFrame) -> DataFrame:
    lab = feats.filter("RUL >= 0")
    return score_rul(lab, model, [*d.ids, "split", "RUL"])


def save(spark: SparkSession, model: N.Model, job: str) -> str:
    return save_model(spark, model, run_folder(spark, job))


def run_experiment(spark: SparkSession, d: Domain, presets: Presets, split: DataFrame) -> Experiment:
    """Pretrain encoders, fit heads and compare test MAE; every model and table is written.

    An encoder whose head was trained together with it ends up with the tuned weights.
    The models do not depend on each other and are trained side by side.
    """
    plans = {"contrastive": ("contrastive", presets.finetune_contrastive or presets.head),
             "autoencoder": ("ae", presets.head)}
    if presets.variational is not None:
        plans["variational"] = "vae", presets.finetune_variational
    if presets.noisy is not None:
        plans["noisy_autoencoder"] = "ae", presets.head
    recipe_of = {kind: "all" if d.one_recipe else recipe for kind, (recipe, _) in plans.items()}
    recipe_of["plain_mlp"] = "all" if d.one_recipe else "plain"
    recipes = list(dict.fromkeys(recipe_of.values()))
    tables = side_by_side(spark, [partial(feature_table, d, recipe, split) for recipe in recipes])
    by_recipe = {recipe: table for recipe, (table, _) in zip(recipes, tables)}
    feats = {kind: by_recipe[recipe] for kind, recipe in recipe_of.items()}

    def fit_encoder(kind: str) -> tuple[N.Model, N.Model]:
        encoder, _ = pretrain(d, kind, feats[kind], presets)
        head, _ = fit_head(d, encoder, feats[kind], plans[kind][1], presets)
        encoder = N.take_weights(encoder, head)
        save(spark, encoder, f"{d.name}_{kind}_encoder")
        save(spark, head, f"{d.name}_{kind}_head")
        return encoder, head

    def fit_mlp_alone() -> tuple[None, N.Model]:
        mlp, _ = fit_plain(d, feats["plain_mlp"], presets)
        save(spark, mlp, f"{d.name}_plain_mlp")
        return None, mlp

    models = dict(zip(feats, side_by_side(spark, [*(partial(fit_encoder, kind) for kind in plans), fit_mlp_alone])))
    results = [metrics.test_mae(labeled_predictions(d, model, feats[kind]), kind) for kind, (_, model) in models.items()]
    results.append(metrics.mean_predictor_row(d.labeled.filter("RUL >= 0").join(split, d.ids)))
    return Experiment(write_table(metrics.compare_models(results), f"{d.name}_comparison"),
                      {kind: models[kind][0] for kind in plans}, {kind: feats[kind] for kind in plans})


def latent_map(encoders: dict, feats: dict, keep: list) -> DataFrame:
    """Per encoder: the first two principal components of the latent of every row of its features.

    ``feats`` holds the features that each encoder was trained on; ``is_labeled`` is 1 for labeled rows.
    """
    def one_map(name: str, encoder: N.Model) -> DataFrame:
        rows = feats[name].withColumn("is_labeled", (F.col("RUL") >= 0).cast("int"))
        latents = score_latent(rows, encoder, [*keep, "is_labeled"], sample=(name == "variational"), seed=SEED)
        return pca_scores(latents, "latent", [*keep, "is_labeled"]).select(
            F.lit(name).alias("encoder"), *keep, "is_labeled", "pc1", "pc2")

    spark = next(iter(feats.values())).sparkSession
    return metrics.compare_models(side_by_side(spark, [partial(one_map, *named) for named in encoders.items()]))


def cycle_map(encoders: dict, feats: dict) -> DataFrame:
    """The latent map of a balanced sample of labeled and unlabeled cycle readings."""
    sampled = {name: sampling.balanced_sample(feats[name], "line_id", seed=SEED).drop("is_labeled") for name in encoders}
    return latent_map(encoders, sampled, ["line_id"]).withColumnRenamed("line_id", "row_id")


def fleet_experiment(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> Experiment:
    d = fleet_domain(spark, folder)
    return run_experiment(spark, d, presets, split_table(d))


def alarm_experiment(spark: SparkSession, folder: str, presets: Presets = ALARM_PRESETS) -> Experiment:
    d = alarm_domain(spark, folder)
    return run_experiment(spark, d, presets, split_table(d, min_rows=MIN_ALARM_LABELS))


def fleet_study(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> DataFrame:
    """The fleet experiment: five predictors' test MAE."""
    return fleet_experiment(spark, folder, presets).comparison


def cycle_study(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> DataFrame:
    """The run-to-failure experiment, with the readings and the latent map written alongside."""
    write_table(cycle.readings(spark, folder), "cycle_readings")
    d = cycle_domain(spark, folder)
    done = run_experiment(spark, d, presets, split_table(d))
    write_table(cycle_map(done.encoders, done.feats), "cycle_latent_map")
    return done.comparison


def alarm_study(spark: SparkSession, folder: str, presets: Presets = ALARM_PRESETS) -> DataFrame:
    """The alarm experiment; fails below 100 labeled rows."""
    return alarm_experiment(spark, folder, presets).comparison


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test errors of all three experiments, each beside its own mean predictor's; written."""
    studies = {"fleet": fleet_study, "cycle": cycle_study, "alarm": alarm_study}
    done = side_by_side(spark, [partial(run, spark, folder) for run in studies.values()])
    return write_table(metrics.compare_experiments(dict(zip(studies, done))), "model_comparison")


def alarm_leak_study(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm experiment with and without the columns that tell the label, on one split; written."""
    d = alarm_domain(spark, folder)
    split = split_table(d, min_rows=MIN_ALARM_LABELS)
    sets = {"with_helpers": d, "without_helpers": without_helpers(d)}
    done = side_by_side(spark, [partial(run_experiment, spark, domain, ALARM_PRESETS, split) for domain in sets.values()])
    return write_table(metrics.compare_models([
        experiment.comparison.select(F.lit(name).alias("feature_set"), "model", "test_mae", "n_test")
        for name, experiment in zip(sets, done)]), "alarm_leak_study")


def fleet_latent_map(spark: SparkSession, folder: str) -> DataFrame:
    """Where the fleet encoders place labeled and unlabeled readouts, in two dimensions; written."""
    done = fleet_experiment(spark, folder)
    return write_table(latent_map(done.encoders, done.feats, ["readout_id", "spec_rank"]), "fleet_latent_map")


def alarm_latent_map(spark: SparkSession, folder: str) -> DataFrame:
    """Where the alarm encoders place labeled and unlabeled readings, in two dimensions; written."""
    done = alarm_experiment(spark, folder)
    return write_table(latent_map(done.encoders, done.feats, ["vehicle_id", "time_step"]), "alarm_latent_map")


def cycle_latent_map(spark: SparkSession, folder: str) -> DataFrame:
    """Train the three cycle encoders and map their latents of a balanced sample to 2-D."""
    d = cycle_domain(spark, folder)
    split = split_table(d)

    def fit_encoder(kind: str, recipe: str) -> tuple[N.Model, DataFrame]:
        feats, _ = feature_table(d, recipe, split)
        return pretrain(d, kind, feats, FLEET_PRESETS)[0], feats

    recipes = {"autoencoder": "ae", "variational": "vae", "contrastive": "contrastive"}
    done = dict(zip(recipes, side_by_side(spark, [partial(fit_encoder, *named) for named in recipes.items()])))
    return write_table(cycle_map({kind: encoder for kind, (encoder, _) in done.items()},
                                 {kind: feats for kind, (_, feats) in done.items()}), "cycle_latent_map")


# Single stages on the fleet tables.

def _fleet_feats(spark, folder, recipe):
    d = fleet_domain(spark, folder)
    split = split_table(d)
    feats, fitted = feature_table(d, recipe, split)
    return d, feats, fitted


def fit_mlp(spark: SparkSession, folder: str, presets: Presets = FLEET_MLP) -> DataFrame:
    """The plain network on fleet train rows; predictions for every labeled row; model saved."""
    d, feats, _ = _fleet_feats(spark, folder, "plain")
    model, _ = fit_plain(d, feats, presets)
    save(spark, model, "fleet_plain_mlp")
    return labeled_predictions(d, model, feats).select(*d.ids, "split", "prediction")


def fleet_training_resume(spark: SparkSession, folder: str, stop_after: int = 3) -> DataFrame:
    """Validation losses of a training that ran through and of one that was interrupted and continued.

    The second goes on from its saved state alone, as another session would.
    """
    d, feats, _ = _fleet_feats(spark, folder, "plain")
    path = run_folder(spark, "fleet_plain_mlp_state")

    def in_two_parts() -> tuple[N.Model, list[dict]]:
        fit_plain(d, feats, FLEET_MLP, state_path=path, stop_after=stop_after)
        return fit_plain(d, feats, FLEET_MLP, state_path=path)

    (_, whole), (model, resumed) = side_by_side(spark, [partial(fit_plain, d, feats, FLEET_MLP), in_two_parts])
    save(spark, model, "fleet_plain_mlp")
    rows = [(epoch, *(h[epoch - 1]["val_loss"] if epoch <= len(h) else None for h in (whole, resumed)))
            for epoch in range(1, max(len(whole), len(resumed)) + 1)]
    return spark.createDataFrame(rows, "epoch int, val_loss double, resumed_val_loss double")


def fit_autoencoder(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> DataFrame:
    d, feats, _ = _fleet_feats(spark, folder, "ae")
    enc, hist = pretrain(d, "autoencoder", feats, presets)
    save(spark, enc, "fleet_autoencoder_encoder")
    return _history(spark, hist)


def fit_vae(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> DataFrame:
    d, feats, _ = _fleet_feats(spark, folder, "vae")
    enc, hist = pretrain(d, "variational", feats, presets)
    save(spark, enc, "fleet_variational_encoder")
    return _history(spark, hist)


def fit_contrastive(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> DataFrame:
    d, feats, _ = _fleet_feats(spark, folder, "contrastive")
    enc, hist = pretrain(d, "contrastive", feats, presets)
    save(spark, enc, "fleet_contrastive_encoder")
    return _history(spark, hist, with_val=False)


def fit_noisy_autoencoder(spark: SparkSession, folder: str, presets: Presets = ALARM_PRESETS) -> DataFrame:
    d = alarm_domain(spark, folder)
    split = split_table(d, min_rows=MIN_ALARM_LABELS)
    feats, _ = feature_table(d, "ae", split)
    enc, hist = pretrain(d, "noisy_autoencoder", feats, presets)
    save(spark, enc, "alarm_noisy_autoencoder_encoder")
    return _history(spark, hist)


def fit_frozen_head(spark: SparkSession, folder: str, presets: Presets = FLEET_PRESETS) -> DataFrame:
    """A head on the frozen, pretrained fleet autoencoder; predictions for every labeled row."""
    d, feats, _ = _fleet_feats(spark, folder, "ae")
    enc, _ = pretrain(d, "autoencoder", feats, presets)
    path = save(spark, enc, "fleet_autoencoder_encoder")
    head, _ = fit_head(d, load_model(spark, path), feats, presets.head, presets)
    save(spark, head, "fleet_autoencoder_head")
    return labeled_predictions(d, head, feats).select(*d.ids, "split", "prediction")


def fit_finetuned(spark: SparkSession, folder: str) -> DataFrame:
    """Heads trained together with the contrastive and the variational encoders."""
    d = fleet_domain(spark, folder)
    split = split_table(d)

    def fit(kind: str, recipe: str, cfg: TrainConfig) -> DataFrame:
        feats, _ = feature_table(d, recipe, split)
        enc, _ = pretrain(d, kind, feats, FLEET_PRESETS)
        head, _ = fit_head(d, enc, feats, cfg, FLEET_PRESETS)
        save(spark, head, f"fleet_{kind}_head")
        return labeled_predictions(d, head, feats).select(F.lit(kind).alias("encoder"), *d.ids, "split", "prediction")

    contrastive, variational = side_by_side(spark, [
        partial(fit, "contrastive", "contrastive", FLEET_PRESETS.finetune_contrastive),
        partial(fit, "variational", "vae", FLEET_PRESETS.finetune_variational)])
    return contrastive.unionByName(variational)


def encode_latent(spark: SparkSession, folder: str) -> DataFrame:
    """Latents of every fleet feature row from the saved autoencoder."""
    d, feats, _ = _fleet_feats(spark, folder, "ae")
    enc, _ = pretrain(d, "autoencoder", feats, FLEET_PRESETS)
    path = save(spark, enc, "fleet_autoencoder_encoder")
    return score_latent(feats, load_model(spark, path), d.ids)


def predict_rul(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for every plain-recipe feature row from the saved plain network."""
    d, feats, _ = _fleet_feats(spark, folder, "plain")
    model, _ = fit_plain(d, feats, FLEET_MLP)
    path = save(spark, model, "fleet_plain_mlp")
    return score_rul(feats, load_model(spark, path), d.ids)


def reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared reconstruction error of the trained autoencoder: unlabeled and validation rows."""
    d, feats, _ = _fleet_feats(spark, folder, "ae")
    enc, _ = pretrain(d, "autoencoder", feats, FLEET_PRESETS)
    return _set_losses(spark, enc, feats, d)


def variational_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped reconstruction error plus the divergence of the trained variational encoder."""
    d, feats, _ = _fleet_feats(spark, folder, "vae")
    enc, _ = pretrain(d, "variational", feats, FLEET_PRESETS)
    return _set_losses(spark, enc, feats, d)


def _set_losses(spark: SparkSession, model: N.Model, feats: DataFrame, d: Domain) -> DataFrame:
    from wearline.models.scoring import row_loss

    scored = row_loss(feats, model, [*d.ids, "label_state", "split"])
    sets = scored.withColumn("set", F.when(F.col("label_state") == "unlabeled", "unlabeled")
                             .when(F.col("split") == "validation", "validation"))
    return sets.filter(F.col("set").isNotNull()).groupBy("set").agg(
        F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mse"))


def augment_views(spark: SparkSession, folder: str, seed: int = SEED, std: float = 0.05) -> DataFrame:
    """Two noisy views of each unlabeled autoencoder-recipe row (built-in expressions only)."""
    d = fleet_domain(spark, folder)
    rows = d.labeled
    fitted = FE.fit_features(rows, d.recipe("ae"))
    feats = FE.apply_features(rows.filter("label_state = 'unlabeled'"), fitted, d.ids)
    return gaussian_views(feats, d.ids, seed, std)


def gaussian_views(feats: DataFrame, ids, seed: int, std: float) -> DataFrame:
    """Explode two views per row and add N(0, std) noise per element, hash-seeded (Box-Muller)."""
    views = feats.withColumn("view", F.explode(F.array(F.lit(1), F.lit(2))))
    scale = float(2 ** 53)

    def uniform(salt, i):
        h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in ids], F.col("view"), i)
        return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(scale)

    noisy = F.transform("features", lambda x, i: (
        x + F.lit(std) * F.sqrt(F.lit(-2.0) * F.log(uniform(1, i))) * F.cos(F.lit(2 * 3.141592653589793) * uniform(2, i))
    ).cast("float"))
    return views.select(*ids, F.col("view").cast("int").alias("view"), noisy.alias("features"))


def score_fleet_rul(spark: SparkSession, folder: str, unseen: str = "keep") -> DataFrame:
    """Batch scoring: saved plain-recipe state and network applied to every labeled-table row.

    Unlabeled readouts can carry specification values that never occur among the labeled
    rows the state was fitted on; by default they get the reserved code one past the saved
    vocabulary so every readout is scored. ``unseen="error"`` fails the job on them instead.
    """
    state_path, model_path = fit_scorer(spark, folder)
    return score_saved(spark, folder, state_path, model_path, unseen=unseen)


def fit_scorer(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Train the plain network; where its feature state and its weights are saved."""
    d, feats, fitted = _fleet_feats(spark, folder, "plain")
    model, _ = fit_plain(d, feats, FLEET_MLP)
    model_path = save(spark, model, "fleet_plain_mlp")
    return FE.save_fitted(spark, fitted, run_folder(spark, "fleet_plain_features")), model_path


def score_rows(rows: DataFrame, state_path: str, model_path: str, keep: list, unseen: str = "error") -> DataFrame:
    """``keep`` columns and the ``prediction`` of a saved network for rows of the fleet labeled table.

    Nothing is refitted. A category value outside the saved codes fails the job, or with
    ``unseen="keep"`` takes the reserved code one past the saved vocabulary.
    """
    fitted = FE.load_fitted(rows.sparkSession, state_path)
    fitted.spec = {**fitted.spec, "unseen": unseen}
    return score_rul(FE.apply_features(rows, fitted, keep), load_model(rows.sparkSession, model_path), keep)


def score_saved(spark: SparkSession, folder: str, state_path: str, model_path: str,
                unseen: str = "error") -> DataFrame:
    """Predictions of a saved network for all current fleet readouts; written."""
    keep = ["readout_id", "spec_rank", "label_state"]
    return write_table(score_rows(fleet.labeled(spark, folder), state_path, model_path, keep, unseen),
                       "fleet_rul_scores")


def newest_readouts(labeled: DataFrame) -> DataFrame:
    """The newest readout of each vehicle not yet repaired: largest time step, then largest id."""
    waiting = labeled.filter("spec_rank = 1 AND NOT (in_study_repair <=> 1)")
    row = F.max_by(F.struct("*"), F.struct("time_step", "readout_id"))
    return waiting.groupBy(F.col("vehicle_id").alias("_vehicle")).agg(row.alias("row")).select("row.*")


def maintenance_list(labeled: DataFrame, state_path: str, model_path: str) -> DataFrame:
    """Vehicles not yet repaired by the remaining life that a saved network predicts for their newest readout."""
    scored = score_rows(newest_readouts(labeled), state_path, model_path, ["vehicle_id", "readout_id", "time_step"],
                        unseen="keep")
    order = [F.col("prediction").asc(), F.col("vehicle_id").asc()]
    return range_rank(scored, order, "position").select("position", "vehicle_id", "readout_id", "time_step", "prediction")


def fleet_maintenance_list(spark: SparkSession, folder: str) -> DataFrame:
    """Which vehicles the workshop should expect next; written."""
    return write_table(maintenance_list(fleet.labeled(spark, folder), *fit_scorer(spark, folder)),
                       "fleet_maintenance_list")


def fleet_unseen_vehicle_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per test vehicle, the error of a network that never saw it beside the train mean's.

    Vehicles are split as a whole, and fills, codes and bounds come from train rows only.
    """
    d = fleet_domain(spark, folder)
    labeled = d.labeled.filter("RUL >= 0")
    rows = sampling.assign_split_by_asset(labeled, "vehicle_id", seed=SEED)
    train_rows = rows.filter("split = 'train'")
    if train_rows.isEmpty():
        raise ValueError("no labeled vehicle is left to train on")
    keep = [*d.ids, "vehicle_id", "RUL", "split"]
    feats = FE.apply_features(rows, FE.fit_features(train_rows, d.recipe("plain")), keep).checkpoint()
    model, _ = fit_plain(d, feats, FLEET_MLP)
    save(spark, model, "fleet_unseen_vehicle_mlp")
    mean = _rows(feats, "train").agg(F.avg("RUL")).first()[0]
    return score_rul(_rows(feats, "test"), model, keep).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(F.col("prediction") - F.col("RUL"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("RUL"))).alias("mean_predictor_mae"))


def project_pca(spark: SparkSession, folder: str) -> DataFrame:
    """First two principal component scores of the exploration features."""
    feats = P.features_eda(spark, folder)
    return pca_scores(feats, "features", ["readout_id", "spec_rank"])


def fleet_health_map(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy/failed class, a class-proportional sample of at most 5000 rows, and 2-D coordinates
    from principal components fitted on all rows."""
    feats = P.features_eda(spark, folder)
    mean, comps = fit_components(feats, "features")
    sample = sampling.stratified_sample(feats.withColumn("health", sampling.health_class(F.col("RUL"))),
                                        ["readout_id", "spec_rank"], "health", cap=5000, seed=SEED)
    return sample.select(F.col("readout_id").alias("row_id"), "spec_rank", "health",
                         *project(sample, "features", mean, comps, ("x", "y")))
