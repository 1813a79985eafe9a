"""Boosted-tree model on a planted signal: learning, saving, scoring."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from weekcast.operators import models as mdl


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(3)
    rows = []
    for i in range(240):
        cat = ["a", "b", "c"][i % 3]
        x = rng.uniform(0, 10)
        y = 3 * x + (20 if cat == "b" else 0) + rng.gauss(0, 0.5)
        rows.append((dt.date(2018, 1, 1), cat, None if i % 11 == 0 else x, float(y)))
    return spark.createDataFrame(rows, "order_purchase_date date, cat string, x double, target_1_semana double")


def test_model_learns_planted_signal(spark, planted):
    model, roles = mdl.train_model(planted, "target_1_semana", iterations=20, depth=4)
    assert roles.categorical == ["cat"] and roles.numeric == ["x"]
    scored = mdl.predict(model, planted, ["target_1_semana"])
    mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("target_1_semana")))).first()[0]
    baseline = planted.agg(F.stddev_pop("target_1_semana")).first()[0]
    assert mae < 0.3 * baseline


def test_saved_model_scores_the_same_and_checks_input(spark, planted, tmp_path):
    model, roles = mdl.train_model(planted, "target_1_semana", iterations=5, depth=3)
    path = str(tmp_path / "model")
    mdl.save_model(spark, model, roles, path)
    loaded, schema = mdl.load_model(spark, path)
    mdl.check_input(planted, schema)
    a = sorted(r.prediction for r in mdl.predict(model, planted, []).collect())
    b = sorted(r.prediction for r in mdl.predict(loaded, planted, []).collect())
    assert a == b
    unseen = spark.createDataFrame([(dt.date(2018, 1, 1), "zzz", None, None)],
                                   "order_purchase_date date, cat string, x double, target_1_semana double")
    assert mdl.predict(loaded, unseen, []).first().prediction is not None
    with pytest.raises(ValueError):
        mdl.check_input(planted.drop("x"), schema)
    with pytest.raises(ValueError):
        mdl.check_input(planted.withColumn("x", F.col("x").cast("string")), schema)


def test_different_settings_give_different_models(spark, planted):
    models = mdl.fit_trials(planted, "target_1_semana", [(1, 10, 1), (4, 20, 2)], mdl.FeatureRoles.of(planted), 2)
    preds = [sorted(r.prediction for r in mdl.predict(m, planted, []).collect()) for m in models]
    assert preds[0] != preds[1]


def test_training_rows_get_no_more_partitions_than_cores(spark, planted):
    roles = mdl.FeatureRoles.of(planted)
    encoder, _ = mdl.fit_encoder(planted, roles)
    cached, sized = mdl.training_vectors(encoder, planted, "target_1_semana", rows_per_partition=1)
    assert sized.count() == planted.count() > spark.sparkContext.defaultParallelism
    assert sized.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    cached.unpersist()


def test_trials_are_seeded_and_in_range():
    a, b = mdl.draw_trials(15, 42), mdl.draw_trials(15, 42)
    assert a == b and len(a) == 15
    assert all(1 <= d <= 20 and 10 <= i <= 50 and 1 <= m <= 4 for d, i, m in a)


def test_trial_scores_equal_full_pipeline_predictions(spark, planted):
    from weekcast.plans import modelling

    frame = planted.withColumnRenamed("cat", "product_category_name").withColumn(
        "subset", F.when(F.col("x") < 5, "train").otherwise("validation"))
    models, roles, pairs = modelling.trial_scores(spark, frame, [(2, 10, 1), (3, 12, 2)], 2)
    val = frame.where((F.col("subset") == "validation") & F.col("target_1_semana").isNotNull())
    for i, model in enumerate(models, start=1):
        full = sorted(round(r.prediction) for r in mdl.predict(model, val, []).collect())
        got = sorted(r.forecast for r in pairs.where(F.col("trial") == i).collect())
        assert got == [float(v) for v in full]
