"""Model jobs: train, forecast, backtest, tune, log, select and score.

Models are fitted on the training weeks of a time split (labels of the
following week), never on a random split, so validation weeks are
always in the future of the rows a model learned from.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators import evaluation as ev
from weekcast.operators import features as feat
from weekcast.operators import forecast as fc
from weekcast.operators import models as mdl
from weekcast.operators import aggregation as agg
from weekcast.operators import split as spl
from weekcast.operators.aggregation import CATEGORY, CITY, CITY_KEYS, STATE, WEEK
from weekcast.plans import backtest, weekly
from weekcast.session import work_dir
from weekcast.sources import tables

LABEL = feat.target_name(1)
EXPERIMENT = "weekly_units_tuning"
SCORING_SPLIT = "2018-05-15"


def split_frame(spark: SparkSession, data_dir: str, split_date=weekly.DEFAULT_SPLIT) -> DataFrame:
    return weekly.training_frame(spark, data_dir, split_date).persist()


def train_on_split(spark: SparkSession, frame: DataFrame, **params):
    train = spl.train_rows(frame).drop("subset")
    roles = mdl.FeatureRoles.of(train)
    return mdl.train_model(train, LABEL, roles, **params)


def fit_and_save(spark: SparkSession, frame: DataFrame, path: str | None = None, **params):
    """Fit the global model on the frame's training rows and save it."""
    model, roles = train_on_split(spark, frame, **params)
    path = path or work_dir(spark, "models", fresh=True)
    mdl.save_model(spark, model, roles, path)
    return model, roles, path


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one global boosted-tree regressor; report its size."""
    frame = split_frame(spark, data_dir)
    model, roles, _ = fit_and_save(spark, frame)
    n = mdl.labelled(spl.train_rows(frame), LABEL).count()
    return spark.createDataFrame(
        [(n, len(roles.columns), mdl.MODEL_SEED)], "train_rows bigint, feature_count int, seed int"
    )


def model_forecasts(model, validation: DataFrame, keys=(CATEGORY, STATE, CITY), days: int = 7) -> DataFrame:
    """Rounded (half to even) model forecasts dated week + days."""
    scored = mdl.predict(model, validation, [WEEK, *keys])
    return scored.select(
        F.date_add(F.col(WEEK), days).alias(WEEK), *keys,
        mdl.round_half_even(F.col(mdl.PREDICTION)).alias("forecast"),
        F.lit(fc.MODEL).alias("method"),
    )


def model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = split_frame(spark, data_dir)
    model, _, _ = fit_and_save(spark, frame)
    return model_forecasts(model, spl.validation_rows(frame))


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baselines and the boosted-tree model scored per series."""
    frame = split_frame(spark, data_dir)
    model, _, _ = fit_and_save(spark, frame)
    val = spl.validation_rows(frame)
    forecasts = fc.stack_forecasts(
        fc.baseline_forecasts(val, backtest.KEYS), model_forecasts(model, val, backtest.KEYS)
    )
    pairs = fc.pair_with_actuals(forecasts, fc.actual_values(val, backtest.KEYS), backtest.KEYS)
    return ev.error_metrics(pairs, [*backtest.KEYS, "method"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = split_frame(spark, data_dir)
    model, roles, _ = fit_and_save(spark, frame)
    return spark.createDataFrame(mdl.feature_importance(model, roles), mdl.IMPORTANCE_SCHEMA)


def feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors (as arrays) of every split row, encoded with
    stages fitted on the training rows."""
    frame = split_frame(spark, data_dir)
    train = spl.train_rows(frame)
    roles = mdl.FeatureRoles.of(train.drop("subset"))
    encoder, _ = mdl.fit_encoder(mdl.labelled(train, LABEL), roles)
    from pyspark.ml.functions import vector_to_array

    return encoder.transform(frame).select(
        *CITY_KEYS, "subset", vector_to_array(F.col(mdl.FEATURES)).alias("features")
    )


TRIAL_SCHEMA = ("trial int, depth int, iterations int, min_data_in_leaf int")


def trial_scores(spark: SparkSession, frame: DataFrame, trials, parallelism: int | None = None):
    """Fit every trial; return the models and their validation pairs
    (one pair per validation row with a label, keyed by trial)."""
    train = spl.train_rows(frame).drop("subset")
    roles = mdl.FeatureRoles.of(train)
    parallelism = parallelism or min(len(trials), max(1, spark.sparkContext.defaultParallelism))
    models = mdl.fit_trials(train, LABEL, trials, roles, parallelism)
    # The trials share one fitted encoder: encode the validation rows
    # once and apply only each trial's tree ensemble to the vectors.
    encoder = PipelineModel(stages=models[0].stages[:-1])
    val = mdl.labelled(spl.validation_rows(frame), LABEL)
    encoded = encoder.transform(val).select(mdl.FEATURES, CATEGORY, LABEL).persist()
    scored = None
    for i, model in enumerate(models, start=1):
        s = model.stages[-1].transform(encoded).select(
            F.lit(i).alias("trial"), CATEGORY,
            mdl.round_half_even(F.col(mdl.PREDICTION)).alias("forecast"),
            F.when(F.col(LABEL) == 0, F.lit(0.1)).otherwise(F.col(LABEL)).alias("actual"),
        )
        scored = s if scored is None else scored.unionByName(s)
    return models, roles, scored


def run_search(spark: SparkSession, data_dir: str, n_trials: int = 15, seed: int = mdl.SEARCH_SEED,
               split_date=weekly.DEFAULT_SPLIT, parallelism: int | None = None):
    """``search_frame`` on the modelled segment's split."""
    return search_frame(spark, split_frame(spark, data_dir, split_date), n_trials, seed, parallelism)


def search_frame(spark: SparkSession, frame: DataFrame, n_trials: int = 15, seed: int = mdl.SEARCH_SEED,
                 parallelism: int | None = None):
    """Fit all trials, save each model, and return (settings, pairs).

    Trials are independent fits; by default as many run at once as the
    cluster has task slots, up to the number of trials. Each gets a new
    run id."""
    trials = mdl.draw_trials(n_trials, seed)
    models, roles, pairs = trial_scores(spark, frame, trials, parallelism)
    root = work_dir(spark, "tuning", fresh=True)
    paths = [f"{root}/trial_{i}" for i in range(1, len(models) + 1)]
    slots = parallelism or min(len(models), max(1, spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=slots) as pool:
        list(pool.map(lambda mp: mdl.save_model(spark, mp[0], roles, mp[1]), zip(models, paths)))
    settings = spark.createDataFrame(
        [(i, d, it, ml, paths[i - 1], uuid.uuid4().hex) for i, (d, it, ml) in enumerate(trials, start=1)],
        TRIAL_SCHEMA + ", model_uri string, run_id string",
    )
    return settings, pairs.persist()


def _pick_best(scores: DataFrame) -> DataFrame:
    w = Window.orderBy(F.asc_nulls_last("rmse"), F.asc("trial"))
    return scores.withColumn("is_best", F.row_number().over(w) == 1)


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 seeded trials; each trial's settings, hold-out RMSE and MAPE
    and the best one flagged. Every trial is logged to the run log."""
    settings, pairs = run_search(spark, data_dir)
    log_runs(spark, settings, pairs)
    overall = ev.error_metrics(pairs, ["trial"]).drop("count")
    scores = settings.join(overall, "trial", "left")
    return _pick_best(scores).select(
        "trial", "depth", "iterations", "min_data_in_leaf", "rmse", "mape", "is_best"
    )


def run_log_path(spark: SparkSession) -> str:
    return work_dir(spark, "run_log")


def log_runs(spark: SparkSession, settings: DataFrame, pairs: DataFrame,
             split_date=weekly.DEFAULT_SPLIT, path: str | None = None) -> DataFrame:
    """Append one row per (run, scope, metric) to the run log. Returns
    this call's rows."""
    path = path or run_log_path(spark)
    overall = ev.error_metrics(pairs, ["trial"]).withColumn("scope", F.lit("overall"))
    by_cat = ev.error_metrics(pairs, ["trial", CATEGORY]).withColumnRenamed(CATEGORY, "scope")
    metrics = overall.unionByName(by_cat).select(
        "trial", "scope",
        F.explode(F.array(
            F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
            F.struct(F.lit("mape").alias("metric"), F.col("mape").alias("value")),
        )).alias("m"),
    )
    rows = (
        metrics.join(settings, "trial")
        .select(
            "run_id", F.lit(spl.as_date(split_date)).alias("split_date"), "trial", "depth",
            "iterations", "min_data_in_leaf", "scope", F.col("m.metric").alias("metric"),
            F.col("m.value").cast("double").alias("value"),
        )
    )
    rows.write.mode("append").parquet(path)
    ids = [r["run_id"] for r in settings.select("run_id").collect()]
    return spark.read.parquet(path).where(F.col("run_id").isin(ids))


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    settings, pairs = run_search(spark, data_dir)
    return log_runs(spark, settings, pairs)


def best_of(runs: DataFrame, experiment: str, ties=("run_id",)) -> DataFrame:
    """The run of ``experiment`` with the lowest hold-out RMSE (ties to
    the smallest values of ``ties``): a bounded top-1."""
    return (
        runs.where((F.col("experiment_name") == experiment) & F.col("rmse").isNotNull())
        .orderBy(F.asc("rmse"), *ties)
        .limit(1)
        .select("run_id", "split_date", "rmse", "mape", "model_uri")
    )


def best_run(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    """The best run of ``experiment`` in the stored run log."""
    return best_of(tables.tuning_runs(spark, data_dir), experiment)


def score_table(spark: SparkSession, model_path: str, features: DataFrame, out_path: str) -> DataFrame:
    """Load a saved model, check the input, write unrounded predictions."""
    model, schema = mdl.load_model(spark, model_path)
    mdl.check_input(features, schema)
    mdl.predict(model, features, CITY_KEYS).write.parquet(out_path)
    return spark.read.parquet(out_path)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation rows of a later split with the saved model."""
    _, _, path = fit_and_save(spark, split_frame(spark, data_dir))
    rows = spl.validation_rows(weekly.training_frame(spark, data_dir, SCORING_SPLIT)).drop("subset")
    return score_table(spark, path, rows, work_dir(spark, "scores", fresh=True))


ALL_SERIES = [CATEGORY, STATE, CITY]


def all_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table for every category-state-city series."""
    lines = weekly.categorised(weekly.enriched_lines(spark, data_dir)).persist()
    try:
        out = work_dir(spark, "all_series", fresh=True)
        national = weekly.write_table(agg.national_weekly(lines), f"{out}/national_weekly")
        city = weekly.write_table(agg.all_cities_weekly(lines), f"{out}/city_weekly")
    finally:
        lines.unpersist()
    return feat.model_table(city, national, keys=ALL_SERIES, order=[WEEK])


def all_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week forecast for every series from one global model."""
    table = feat.add_targets(all_series_features(spark, data_dir), keys=ALL_SERIES, order=[WEEK]).persist()
    roles = mdl.FeatureRoles.of(table)
    model, roles = mdl.train_model(table, LABEL, roles)
    mdl.save_model(spark, model, roles, work_dir(spark, "models", fresh=True))
    last = Window.partitionBy(*ALL_SERIES).orderBy(F.desc(WEEK))
    latest = table.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1).drop("_rn")
    return mdl.predict(model, latest, [WEEK, *ALL_SERIES]).select(
        *ALL_SERIES, F.date_add(F.col(WEEK), 7).alias("forecast_week"),
        mdl.round_half_even(F.col(mdl.PREDICTION)).alias("forecast"),
    )

