"""Boosted-tree forecasting models on Spark MLlib.

One global regressor is fitted across all series. The feature pipeline
is part of the saved model, so scoring needs only the model table:

* string columns are indexed (unseen values get their own index) and
  marked categorical, so trees split on category sets;
* numeric NULLs become a sentinel far below any real value, which lets
  a tree send missing values down their own branch;
* everything is assembled into one vector.

The model's input columns and types are saved beside it and checked
before scoring.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.operators.features import model_columns

MISSING_SENTINEL = -1.0e9
MODEL_SEED = 56
SEARCH_SEED = 42
FEATURES = "features"
PREDICTION = "prediction"

# Search space of the tuning trials, inclusive integer ranges.
DEPTH_RANGE = (1, 20)
ITERATIONS_RANGE = (10, 50)
MIN_LEAF_RANGE = (1, 4)


class FeatureRoles:
    """Which model columns are categorical and which numeric."""

    def __init__(self, df: DataFrame, columns):
        types = dict(df.dtypes)
        self.columns = list(columns)
        self.categorical = [c for c in self.columns if types[c] == "string"]
        self.numeric = [c for c in self.columns if types[c] != "string"]
        self.schema = [(c, types[c]) for c in self.columns]

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "order_purchase_date", exclude=()):
        return cls(df, model_columns(df, date_col, exclude))

    def assembled_names(self) -> list:
        """Model column behind each slot of the feature vector."""
        return self.categorical + self.numeric


def _idx(c: str) -> str:
    return f"{c}__idx"


def _num(c: str) -> str:
    return f"{c}__num"


def encoding_stages(roles: FeatureRoles):
    """Unfitted feature stages: indexer, NULL fill, assembler."""
    indexer = StringIndexer(
        inputCols=roles.categorical, outputCols=[_idx(c) for c in roles.categorical],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    fills = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_SENTINEL}) AS `{_num(c)}`" for c in roles.numeric
    )
    filler = SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[_idx(c) for c in roles.categorical] + [_num(c) for c in roles.numeric],
        outputCol=FEATURES, handleInvalid="keep",
    )
    return indexer, filler, assembler


def fit_encoder(train: DataFrame, roles: FeatureRoles) -> tuple[PipelineModel, int]:
    """Fit the feature stages on training rows; return them and the
    number of bins the trees need to hold every category."""
    indexer, filler, assembler = encoding_stages(roles)
    model = Pipeline(stages=[indexer, filler, assembler]).fit(train)
    labels = model.stages[0].labelsArray
    max_levels = max([len(lv) + 1 for lv in labels], default=2)
    return model, max(32, max_levels)


def regressor(label: str, max_bins: int, depth: int = 5, iterations: int = 20,
              min_leaf: int = 1, seed: int = MODEL_SEED) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, lossType="squared",
        seed=seed, maxBins=max_bins, maxDepth=depth, maxIter=iterations,
        minInstancesPerNode=min_leaf,
    )


def labelled(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull())


ROWS_PER_PARTITION = 50_000


def training_vectors(encoder: PipelineModel, rows: DataFrame, label: str,
                     rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, DataFrame]:
    """(cached, sized): encoded (features, label) rows, cached, and the
    same rows in as many partitions as their count needs. Each boosting iteration runs jobs over every
    partition, so a few hundred weekly rows spread over many partitions
    would cost far more in scheduling than in work; larger tables get
    one partition per ``rows_per_partition`` rows, up to one per core.
    Every partition shuffles a histogram per tree node in which each
    feature may have as many bins as there are cities, so partitions
    beyond the cores would only multiply what is shuffled."""
    encoded = encoder.transform(rows).select(FEATURES, F.col(label).cast("double").alias(label)).persist()
    n = encoded.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, min(cores, -(-n // rows_per_partition)))
    have = encoded.rdd.getNumPartitions()
    if wanted < have:
        return encoded, encoded.coalesce(wanted)
    if wanted > have:
        return encoded, encoded.repartition(wanted)
    return encoded, encoded


def train_model(train: DataFrame, label: str, roles: FeatureRoles | None = None,
                **params) -> tuple[PipelineModel, FeatureRoles]:
    """Fit encoder and regressor on rows with a label."""
    roles = roles or FeatureRoles.of(train)
    rows = labelled(train, label)
    encoder, bins = fit_encoder(rows, roles)
    cached, encoded = training_vectors(encoder, rows, label)
    try:
        gbt = regressor(label, bins, **params).fit(encoded)
    finally:
        cached.unpersist()
    return PipelineModel(stages=[*encoder.stages, gbt]), roles


def predict(model: PipelineModel, df: DataFrame, keep) -> DataFrame:
    """Unrounded predictions with the ``keep`` columns."""
    return model.transform(df).select(*keep, F.col(PREDICTION).cast("double").alias(PREDICTION))


def round_half_even(c) -> F.Column:
    return F.bround(c, 0)


def save_model(spark: SparkSession, model: PipelineModel, roles: FeatureRoles, path: str) -> None:
    """Save the pipeline and, beside it, its input columns and types, to
    a new folder (an existing model is never replaced)."""
    model.write().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(roles.schema),)], "schema string").coalesce(1).write.text(
        f"{path}/input_schema")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list]:
    model = PipelineModel.load(f"{path}/pipeline")
    schema = json.loads(spark.read.text(f"{path}/input_schema").first()[0])
    return model, [tuple(x) for x in schema]


def check_input(df: DataFrame, schema) -> None:
    """Fail unless ``df`` holds every model column with its type."""
    types = dict(df.dtypes)
    missing = [c for c, _ in schema if c not in types]
    wrong = [(c, t, types[c]) for c, t in schema if c in types and types[c] != t]
    if missing or wrong:
        raise ValueError(f"input does not match the model: missing {missing}, wrong types {wrong}")


def feature_importance(model: PipelineModel, roles: FeatureRoles, top: int = 10) -> list:
    """(rank, feature, importance) of the ``top`` features, importance
    scaled so all features sum to 100; ties by feature name."""
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = sorted(
        ((name, 100.0 * float(v) / total) for name, v in zip(roles.assembled_names(), imp)),
        key=lambda r: (-r[1], r[0]),
    )[:top]
    return [(i + 1, n, v) for i, (n, v) in enumerate(rows)]


IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])


def draw_trials(n: int = 15, seed: int = SEARCH_SEED) -> list:
    """``n`` seeded (depth, iterations, min_data_in_leaf) candidates."""
    rng = random.Random(seed)
    return [
        (rng.randint(*DEPTH_RANGE), rng.randint(*ITERATIONS_RANGE), rng.randint(*MIN_LEAF_RANGE))
        for _ in range(n)
    ]


def fit_trials(train: DataFrame, label: str, trials, roles: FeatureRoles, parallelism: int = 4):
    """Fit one regressor per (depth, iterations, min_leaf) on shared,
    cached feature vectors; independent fits run as concurrent jobs."""
    rows = labelled(train, label)
    encoder, bins = fit_encoder(rows, roles)
    cached, encoded = training_vectors(encoder, rows, label)
    try:
        def fit(params):
            depth, iterations, min_leaf = params
            gbt = regressor(label, bins, depth=depth, iterations=iterations, min_leaf=min_leaf).fit(encoded)
            return PipelineModel(stages=[*encoder.stages, gbt])

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(fit, trials))
    finally:
        cached.unpersist()
