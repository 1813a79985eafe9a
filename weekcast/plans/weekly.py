"""Raw orders to weekly tables, the model table and the training set.

Each job takes the folder holding the raw Parquet tables. Jobs that
publish tables write them below the session's checkpoint folder and
return the table read back, which also cuts the lineage for later
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import aggregation as agg
from weekcast.operators import features as feat
from weekcast.operators import preparation as prep
from weekcast.operators import split as spl
from weekcast.session import work_dir
from weekcast.sources import tables

DEFAULT_SPLIT = "2018-05-01"
N_CATEGORIES = 5
N_CITIES = 1


def enriched_lines(spark: SparkSession, data_dir: str, orders: DataFrame | None = None, **kwargs) -> DataFrame:
    """The order-lines table built from the raw tables in ``data_dir``,
    with ``orders`` in place of the stored order headers if given."""
    raw = tables.raw_tables(spark, data_dir)
    if orders is not None:
        raw["orders"] = orders
    return prep.order_lines_table(raw, tables.holidays(spark, data_dir), **kwargs)


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` non-NULL values of ``col`` with the most rows, ties by
    value; a bounded top-k (per-partition heaps, then one merge)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc(col))
        .limit(n)
    )


def segment_categories(lines: DataFrame, n_categories: int = N_CATEGORIES,
                       categories: list[str] | None = None) -> DataFrame:
    """Rows of the given categories, or else of the most frequent ones (a
    list of at most ``n`` values, broadcast into a semi join)."""
    if categories is not None:
        return lines.where(F.col(agg.CATEGORY).isin(categories))
    cats = top_values(lines, agg.CATEGORY, n_categories).select(agg.CATEGORY)
    return lines.join(F.broadcast(cats), agg.CATEGORY, "left_semi")


def segment_filter(lines: DataFrame, n_categories: int = N_CATEGORIES, n_cities: int = N_CITIES,
                   categories: list[str] | None = None, cities: list[str] | None = None) -> DataFrame:
    """Rows of the given categories and cities; without a list, of the
    most frequent ones.

    The chosen value lists have at most ``n`` rows each, so they are
    broadcast into semi joins.
    """
    chosen = segment_categories(lines, n_categories, categories)
    if cities is not None:
        return chosen.where(F.col(agg.CITY).isin(cities))
    top_cities = top_values(lines, agg.CITY, n_cities).select(agg.CITY)
    return chosen.join(F.broadcast(top_cities), agg.CITY, "left_semi")


def categorised(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(agg.CATEGORY).isNotNull())


def weekly_frames(lines: DataFrame, n_categories: int = N_CATEGORIES, n_cities: int = N_CITIES,
                  all_categories: bool = True, categories: list[str] | None = None,
                  cities: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(national weekly, segment city weekly) as lazy frames.

    ``all_categories=False`` computes national rows only for the
    segment's categories, which is all the model table joins; those rows
    are the same as in the full table, since the filter removes whole
    (week, category) groups.
    """
    lines = categorised(lines)
    national = agg.national_weekly(lines if all_categories else segment_categories(lines, n_categories, categories))
    city = agg.city_weekly(segment_filter(lines, n_categories, n_cities, categories, cities))
    return national, city


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder (an existing one is an error,
    never replaced) and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def weekly_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  all_categories: bool = True, categories: list[str] | None = None,
                  cities: list[str] | None = None, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Write the national and segment city weekly tables; return both.

    The order lines are persisted while both aggregates are computed, so
    the star join runs once.
    """
    out_dir = out_dir or work_dir(spark, "weekly", fresh=True)
    lines = enriched_lines(spark, data_dir, **kwargs).persist()
    try:
        national, city = weekly_frames(lines, all_categories=all_categories, categories=categories, cities=cities)
        national = write_table(national, f"{out_dir}/national_weekly")
        city = write_table(city, f"{out_dir}/city_weekly")
    finally:
        lines.unpersist()
    return national, city


def prepare_weekly(spark: SparkSession, data_dir: str, categories: list[str] | None = None,
                   cities: list[str] | None = None) -> DataFrame:
    """Raw orders to weekly statistics per category and city of the
    modelled segment (the national table is written beside it). The
    segment has the given categories and cities, by default the most
    frequent ones."""
    _, city = weekly_tables(spark, data_dir, categories=categories, cities=cities)
    return city


def national_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics per category over all places, written."""
    lines = categorised(enriched_lines(spark, data_dir))
    return write_table(agg.national_weekly(lines), work_dir(spark, "national_weekly", fresh=True))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 154-column model table of the segment."""
    national, city = weekly_tables(spark, data_dir, all_categories=False)
    return feat.model_table(city, national)


def training_frame(spark: SparkSession, data_dir: str, split_date=DEFAULT_SPLIT,
                   horizon: int = 1, model: DataFrame | None = None) -> DataFrame:
    """Model table with its target, tagged train / validation (lazy)."""
    model = model if model is not None else build_features(spark, data_dir)
    labelled = feat.add_targets(model, horizons=(horizon,))
    return spl.temporal_split(labelled, split_date, horizon)


def training_set(spark: SparkSession, data_dir: str, split_date=DEFAULT_SPLIT,
                 horizon: int = 1, snapshot_dir: str | None = None) -> DataFrame:
    """Model table with the next-week target, split by time and written
    as train and validation snapshots under the split date."""
    snapshot_dir = snapshot_dir or work_dir(spark, "snapshots", fresh=True)
    frame = training_frame(spark, data_dir, split_date, horizon)
    spl.write_snapshot(frame, snapshot_dir, split_date)
    return spark.read.parquet(snapshot_dir).where(F.col("split_date") == F.lit(spl.as_date(split_date)))


def multi_horizon_targets(spark: SparkSession, data_dir: str, split_date=DEFAULT_SPLIT,
                          horizons=(1, 2, 3, 4)) -> DataFrame:
    """Targets 1..4 weeks ahead, each with its own leakage-free split:
    validation starts ``7 * h`` days after the split date."""
    model = build_features(spark, data_dir).select(*agg.CITY_KEYS, feat.TARGET_SOURCE)
    labelled = feat.add_targets(model, horizons=horizons)
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(feat.target_name(h)).alias("target"),
                 spl.subset_column(split_date, h).alias("subset"))
        for h in horizons
    ]))
    return labelled.select(*agg.CITY_KEYS, per_h.alias("t")).select(
        *agg.CITY_KEYS, F.col("t.horizon").cast("int").alias("horizon"),
        F.col("t.target").cast("double").alias("target"), F.col("t.subset").alias("subset"),
    ).where(F.col("subset").isNotNull())


def filled_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table on gap-filled weeks: every segment series gets a
    row for every week (sales zero-filled), so lags and the next-week
    target count calendar weeks."""
    from weekcast.operators import grid

    national, city = weekly_tables(spark, data_dir, all_categories=False)
    filled = grid.gap_fill(grid.series_date_grid(city), city).select(*agg.CITY_KEYS, *agg.MEASURE_NAMES)
    return feat.add_targets(feat.model_table(filled, national), horizons=(1,))
