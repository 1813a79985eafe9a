"""From tuning to a forecast with the registered model."""

import datetime

import pytest
from pyspark.sql import functions as F

from weekcast.operators import models
from weekcast.plans import segment_forecast as sf


def test_runs_of_other_lists_and_dates_never_compete(spark, tmp_path):
    name = sf.experiment_name(["toys", "games"], ["x"])
    assert name == sf.experiment_name(["games", "toys", "toys"], ["x"]) != sf.experiment_name(["games"], ["toys", "x"])
    settings = spark.createDataFrame([(1, 3, 10, 1, "m1", "r1"), (2, 4, 10, 1, "m2", "r0"), (3, 5, 10, 1, "m3", "r3")],
                                     "trial int, depth int, iterations int, min_data_in_leaf int, model_uri string, run_id string")
    pairs = spark.createDataFrame([(1, 4.0, 5.0), (2, 6.0, 5.0), (3, 9.0, 5.0)], "trial int, forecast double, actual double")
    path = str(tmp_path / "runs")
    sf.register_runs(settings, pairs, name, "2018-05-01", path)
    better = pairs.withColumn("forecast", F.col("actual"))
    sf.register_runs(settings, better, "another", "2018-05-01", path)
    sf.register_runs(settings, better, name, "2018-05-15", path)
    best = sf.best_registered(spark, path, name, "2018-05-01")
    assert (best.run_id, best.model_uri, best.rmse) == ("r1", "m1", 1.0)  # a tie with r0, which is a later trial
    with pytest.raises(LookupError):
        sf.best_registered(spark, path, name, "2018-06-01")


def test_forecast_comes_from_the_saved_model(spark, small_dir, monkeypatch):
    categories, cities = ["no such category"], ["no such city"]
    chosen = sf.profiling.segment_selection(spark, small_dir).collect()
    categories += [r.value for r in chosen if r.kind == "category"][:2]
    cities += [r.value for r in chosen if r.kind == "city"][:2]
    got = sf.tuned_segment_forecast(spark, small_dir, categories, cities, n_trials=2).collect()
    weekly = sf.profiling.all_series_frame(spark, small_dir).where(F.col("product_category_name").isin(categories) & F.col("customer_city").isin(cities))
    last = {tuple(r[:3]): r.last for r in weekly.groupBy(*sf.ALL_SERIES).agg(F.max("order_purchase_date").alias("last")).collect()}
    assert {tuple(r[:3]): r.forecast_week for r in got} == {k: d + datetime.timedelta(7) for k, d in last.items()}
    assert len(got) == len(last) > 1 and len({r.run_id for r in got}) == 1
    assert all(r.forecast == round(r.forecast) for r in got)

    # the same run scores again in a session that can't train
    monkeypatch.setattr(models, "regressor", None)
    run = sf.best_registered(spark, sf.runs_path(spark), sf.experiment_name(categories, cities), "2018-05-01")
    again = sf.forecast_latest(spark, sf.series_table(spark, small_dir, categories, cities), run)
    assert sorted(again.collect()) == sorted(got) and run.run_id == got[0].run_id
