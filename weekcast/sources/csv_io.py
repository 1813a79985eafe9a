"""Header CSV ingest of the raw order tables.

Raw extracts are CSV files with a header row and more columns than the
jobs use. They are read by header name (never by position), every field
as text, and the declared columns are cast to their types. Empty fields
are NULL; text is kept exactly as written (no trimming). A timestamp
that does not parse fails the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and Spark types of each raw table.
RAW_SCHEMAS = {
    "orders": [("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
               ("order_purchase_timestamp", "timestamp_ntz")],
    "items": [("order_id", "string"), ("product_id", "string"), ("price", "double"),
              ("freight_value", "double")],
    "products": [("product_id", "string"), ("product_category_name", "string"),
                 ("product_weight_g", "double")],
    "customers": [("customer_id", "string"), ("customer_state", "string"), ("customer_city", "string")],
}

DATA_TYPE_NAMES = {"string": "STRING", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP_NTZ"}


def _typed(raw, name: str, dtype: str):
    c = F.col(f"`{name}`")
    if dtype == "string":
        return c.alias(name)
    parsed = c.try_cast(dtype)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"malformed {dtype} in {name}: "), c))).otherwise(
        parsed).cast(dtype).alias(name)


def read_csv_table(spark: SparkSession, path: str, columns, multi_line: bool = False) -> DataFrame:
    """Read header CSV at ``path`` and return the declared ``columns``
    [(name, type)] typed; a missing header column is an error.

    Quotes inside a quoted field are doubled. ``multi_line`` allows line
    breaks in fields; such files can't be split among tasks."""
    raw = (
        spark.read.option("header", True).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"').option("multiLine", multi_line)
        .option("mode", "FAILFAST").csv(path)
    )
    missing = [n for n, _ in columns if n not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {missing}")
    return raw.select(*[_typed(raw, n, t) for n, t in columns])


def column_profile(df: DataFrame, table_name: str, columns) -> DataFrame:
    """(table_name, column_name, data_type, row_count, null_count)."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(n).isNull()).alias(f"_n{i}") for i, (n, _) in enumerate(columns)])
    items = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(DATA_TYPE_NAMES[t]).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, (n, t) in enumerate(columns)
    ]))
    return row.select(F.col("_rows").alias("row_count"), items.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "c.data_type",
        F.col("row_count").cast("bigint"), F.col("c.null_count").cast("bigint").alias("null_count"),
    )


def ingest_csv_tables(spark: SparkSession, csv_paths: dict, out_dir: str) -> DataFrame:
    """Read each raw CSV table, write it typed as Parquet under
    ``out_dir/<table>`` (new folders; existing ones are an error) and
    return the column profile of what was written."""
    profiles = []
    for table, path in csv_paths.items():
        columns = RAW_SCHEMAS[table]
        typed = read_csv_table(spark, path, columns)
        typed.write.parquet(f"{out_dir}/{table}")
        profiles.append(column_profile(spark.read.parquet(f"{out_dir}/{table}"), table, columns))
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV to a new folder (an existing folder is
    an error). NULL is written as an empty field and text as is, so
    ``read_csv_table`` with the same declared columns reads it back."""
    (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
