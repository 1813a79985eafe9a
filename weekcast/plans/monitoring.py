"""Monitoring: compare this week's validation snapshot with last week's.

The training-set job writes validation snapshots per split date. The
monitoring date's snapshot is the current side and the one seven days
earlier the reference side; each row carries the model columns, a
prediction and its label. Drift and quality reports run on these two
frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators import drift
from weekcast.operators import evaluation as ev
from weekcast.operators import features as feat
from weekcast.operators import forecast as fc
from weekcast.operators import models as mdl
from weekcast.operators import quality
from weekcast.operators import split as spl
from weekcast.operators.aggregation import CITY_KEYS, WEEK
from weekcast.plans import modelling, weekly
from weekcast.session import work_dir

CURRENT_DATE = "2018-05-15"
REFERENCE_DATE = "2018-05-08"
LABEL = feat.target_name(1)


def write_monitoring_snapshots(spark: SparkSession, data_dir: str, dates=(REFERENCE_DATE, CURRENT_DATE),
                               path: str | None = None) -> str:
    """Write the training-set snapshots of ``dates`` (model table built
    once) and return their folder."""
    path = path or work_dir(spark, "snapshots", fresh=True)
    model = weekly.build_features(spark, data_dir)
    for d in dates:
        spl.write_snapshot(weekly.training_frame(spark, data_dir, d, model=model), path, d)
    return path


def snapshot_pair(spark: SparkSession, data_dir: str, current=CURRENT_DATE,
                  dates=(REFERENCE_DATE, CURRENT_DATE)) -> DataFrame:
    path = write_monitoring_snapshots(spark, data_dir, dates)
    return spl.read_snapshot_pair(spark, path, current)


def snapshot_pair_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and reference validation rows as one table with a side
    column, read from only the two split dates' partitions of a folder
    that also holds an earlier split date."""
    pair = snapshot_pair(spark, data_dir, dates=(weekly.DEFAULT_SPLIT, REFERENCE_DATE, CURRENT_DATE))
    return pair.select(*CITY_KEYS, "side", LABEL)


def model_columns_of(df: DataFrame) -> list:
    return feat.model_columns(df, WEEK, exclude=("side", "split_date", "subset", "prediction", "target"))


def stand_in_frames(pair: DataFrame) -> DataFrame:
    """Model columns, side, a baseline prediction (three-row moving
    average of weekly units within each side's series) and the label
    as ``target``."""
    w = Window.partitionBy("side", *fc.FORECAST_KEYS).orderBy(WEEK, "customer_state").rowsBetween(-2, 0)
    cols = model_columns_of(pair)
    return pair.select(
        WEEK, *cols, "side",
        F.avg(F.col("sales_amount_sum")).over(w).cast("double").alias("prediction"),
        F.col(LABEL).cast("double").alias("target"),
    )


def validation_sides(spark: SparkSession, data_dir: str, reference=REFERENCE_DATE, current=CURRENT_DATE) -> DataFrame:
    """The rows of ``snapshot_pair`` straight from the model table, so that
    a report computes only the columns it reads."""
    labelled = feat.add_targets(weekly.build_features(spark, data_dir))
    sides = [F.when(spl.subset_column(day) == spl.VALIDATION, side) for day, side in ((reference, "reference"), (current, "current"))]
    return labelled.select("*", F.explode(F.array_compact(F.array(*sides))).alias("side"))


def monitoring_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference and current frames with a stand-in prediction."""
    return stand_in_frames(validation_sides(spark, data_dir))


def examined_columns(frames: DataFrame) -> list:
    return [*model_columns_of(frames), "prediction", "target"]


def drift_inputs(frames: DataFrame):
    """(counts, summary, reference row count) of the frames; the tests read
    the first two several times, so they are written."""
    cols = examined_columns(frames)
    types = dict(frames.dtypes)
    out = work_dir(frames.sparkSession, "drift_inputs", fresh=True)
    counts = weekly.write_table(drift.value_counts(frames, cols), f"{out}/counts")
    summary = weekly.write_table(drift.column_summary(counts, cols, {c: types[c] != "string" for c in cols}), f"{out}/summary")
    ref_rows = frames.select(F.count_if(F.col("side") == drift.REFERENCE)).scalar()
    return counts, summary, ref_rows


def _frames(spark, data_dir):
    return monitoring_frames(spark, data_dir)


def _written_frames(spark, data_dir):
    return weekly.write_table(_frames(spark, data_dir), work_dir(spark, "monitoring_frames", fresh=True))


def _predictions(spark, data_dir):
    """Predictions and targets alone, written for reports that read them several times."""
    frames = monitoring_frames(spark, data_dir).select("side", "prediction", "target")
    return weekly.write_table(frames, work_dir(spark, "predictions", fresh=True))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, ref_rows = drift_inputs(_written_frames(spark, data_dir))
    return drift.column_drift(counts, summary, ref_rows)


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, _ = drift_inputs(_written_frames(spark, data_dir))
    return drift.ks_test(counts, summary)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, _ = drift_inputs(_written_frames(spark, data_dir))
    return drift.chi_square_test(counts, summary)


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, _ = drift_inputs(_written_frames(spark, data_dir))
    return drift.z_test(counts, summary)


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, _ = drift_inputs(_written_frames(spark, data_dir))
    return drift.wasserstein_test(counts, summary)


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, _ = drift_inputs(_written_frames(spark, data_dir))
    return drift.jensen_shannon_test(counts, summary)


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, summary, ref_rows = drift_inputs(_written_frames(spark, data_dir))
    return drift.dataset_drift(drift.column_drift(counts, summary, ref_rows))


def regression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.regression_quality(_frames(spark, data_dir))


def error_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.error_over_time(_frames(spark, data_dir))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.error_distribution(_predictions(spark, data_dir))


def error_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.error_normality(_predictions(spark, data_dir))


def error_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.error_bias(_predictions(spark, data_dir))


def scored_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both snapshots scored by the saved global model: model columns,
    side, unrounded prediction and the row's own label as target."""
    _, _, path = modelling.fit_and_save(spark, modelling.split_frame(spark, data_dir))
    model, schema = mdl.load_model(spark, path)
    pair = snapshot_pair(spark, data_dir)
    mdl.check_input(pair, schema)
    cols = model_columns_of(pair)
    scored = model.transform(pair)
    return scored.select(
        WEEK, *cols, "side",
        F.col(mdl.PREDICTION).cast("double").alias("prediction"),
        F.col(LABEL).cast("double").alias("target"),
    )


def scored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_frames(spark, data_dir).select(*CITY_KEYS, "side", "prediction", "target")


def monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every examined column on the model-scored snapshots.

    The run's report (column drift, data-set drift, regression quality
    per side) is written together under one report folder.
    """
    frames = weekly.write_table(scored_frames(spark, data_dir), work_dir(spark, "monitor_frames", fresh=True))
    counts, summary, ref_rows = drift_inputs(frames)
    columns = drift.column_drift(counts, summary, ref_rows)
    out = work_dir(spark, "monitor_report", fresh=True)
    columns = weekly.write_table(columns, f"{out}/column_drift")
    drift.dataset_drift(columns).write.parquet(f"{out}/dataset_drift")
    quality.regression_quality(frames).write.parquet(f"{out}/regression_quality")
    return columns


def model_drift_alerts(spark: SparkSession, data_dir: str, split_date=weekly.DEFAULT_SPLIT) -> DataFrame:
    """Series and weeks in which the model's recent error exceeds a baseline's.

    One global model of all series is fitted on the weeks before the split
    date and forecasts the validation weeks.
    """
    series = modelling.ALL_SERIES
    labelled = feat.add_targets(modelling.all_series_features(spark, data_dir), keys=series, order=[WEEK])
    frame = weekly.write_table(spl.temporal_split(labelled, split_date), work_dir(spark, "all_series_split", fresh=True))
    model, _ = modelling.train_on_split(spark, frame)
    scored = mdl.predict(model, spl.validation_rows(frame), [*series, WEEK, feat.TARGET_SOURCE, LABEL])
    scored = scored.withColumn(mdl.PREDICTION, mdl.round_half_even(F.col(mdl.PREDICTION)))
    alerts = ev.rolling_alerts(scored, series, WEEK, feat.TARGET_SOURCE, LABEL, mdl.PREDICTION)
    return alerts.select(*series, F.date_add(WEEK, 7).alias("forecast_week"), "baseline", "weeks", "model_rmse", "baseline_rmse", "alert")
