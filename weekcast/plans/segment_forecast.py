"""From tuning to a forecast: tune, register the runs, load the best model, score.

Each tuning run of a segment is registered in one table with its split date,
settings, errors and the place of its saved model. A forecast never trains:
it looks up the best registered run of its segment and split date and loads
that run's model, in this session or any later one.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators import evaluation as ev
from weekcast.operators import features as feat
from weekcast.operators import models as mdl
from weekcast.operators import split as spl
from weekcast.operators.aggregation import WEEK
from weekcast.plans import modelling, profiling, weekly
from weekcast.plans.modelling import ALL_SERIES
from weekcast.session import work_dir


def runs_path(spark: SparkSession) -> str:
    return work_dir(spark, "runs")


def experiment_name(categories: list[str], cities: list[str]) -> str:
    """One name for the same lists in any order, so that only their runs compete."""
    lists = json.dumps([sorted(set(categories)), sorted(set(cities))])
    return f"{modelling.EXPERIMENT}/{hashlib.sha256(lists.encode()).hexdigest()}"


def register_runs(settings: DataFrame, pairs: DataFrame, experiment: str, split_date, path: str) -> None:
    """Append one row per run to the table of runs at ``path``."""
    errors = ev.error_metrics(pairs, ["trial"]).drop("count")
    settings.join(errors, "trial", "left").select(
        "run_id", F.lit(experiment).alias("experiment_name"), F.lit(spl.as_date(split_date)).alias("split_date"), "trial",
        F.struct("depth", "iterations", "min_data_in_leaf").alias("params"), "rmse", "mape", "model_uri",
    ).coalesce(1).write.mode("append").parquet(path)


def best_registered(spark: SparkSession, path: str, experiment: str, split_date):
    """The best run registered for an experiment and split date, ties to the lower trial."""
    runs = spark.read.parquet(path).where(F.col("split_date") == F.lit(spl.as_date(split_date)))
    best = modelling.best_of(runs, experiment, ties=("trial", "run_id")).first()
    if best is None:
        raise LookupError(f"no run with an error is registered for {experiment} and {split_date}")
    return best


def series_table(spark: SparkSession, data_dir: str, categories: list[str], cities: list[str]) -> DataFrame:
    """Model table with next-week targets for the series of the listed categories and cities, written."""
    national, city = weekly.weekly_tables(spark, data_dir, all_categories=False, categories=categories, cities=cities)
    table = feat.model_table(city, national, keys=ALL_SERIES, order=[WEEK])
    return weekly.write_table(feat.add_targets(table, keys=ALL_SERIES, order=[WEEK]), work_dir(spark, "segment_series", fresh=True))


def tune(spark: SparkSession, table: DataFrame, experiment: str, split_date=weekly.DEFAULT_SPLIT, n_trials: int = 15,
         path: str | None = None) -> None:
    """Tune on the table's time split, save every trial's model and register the runs."""
    settings, pairs = modelling.search_frame(spark, spl.temporal_split(table, split_date), n_trials)
    modelling.log_runs(spark, settings, pairs, split_date)
    register_runs(settings, pairs, experiment, split_date, path or runs_path(spark))
    pairs.unpersist()


def forecast_latest(spark: SparkSession, table: DataFrame, run) -> DataFrame:
    """Next week's units after each series' last row, by the saved model of ``run``."""
    model, schema = mdl.load_model(spark, run["model_uri"])
    mdl.check_input(table, schema)
    last = Window.partitionBy(*ALL_SERIES).orderBy(F.desc(WEEK))
    latest = table.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")
    return mdl.predict(model, latest, [WEEK, *ALL_SERIES]).select(
        *ALL_SERIES, F.date_add(F.col(WEEK), 7).alias("forecast_week"),
        mdl.round_half_even(F.col(mdl.PREDICTION)).alias("forecast"), F.lit(run["run_id"]).alias("run_id"))


def tuned_segment_forecast(spark: SparkSession, data_dir: str, categories: list[str] | None = None,
                           cities: list[str] | None = None, split_date=weekly.DEFAULT_SPLIT, n_trials: int = 15) -> DataFrame:
    """Tune for the listed categories and cities, then forecast each of
    their series' next week with the best run's saved model. Without lists
    the most frequent categories and cities are taken. A listed value
    without order lines gives no row."""
    if categories is None or cities is None:
        chosen = profiling.segment_selection(spark, data_dir).collect()
        categories = categories or [r["value"] for r in chosen if r["kind"] == "category"]
        cities = cities or [r["value"] for r in chosen if r["kind"] == "city"]
    table = series_table(spark, data_dir, categories, cities)
    experiment = experiment_name(categories, cities)
    tune(spark, table, experiment, split_date, n_trials)
    return forecast_latest(spark, table, best_registered(spark, runs_path(spark), experiment, split_date))
