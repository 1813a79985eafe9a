"""Intake of delivered CSV files, each delivery taken or refused as a whole.

Shops send their order and item files month by month, and now and then one
is unusable. A delivery is refused if its header lacks a declared column or
a value doesn't fit its type. It then loads nothing, its files are kept
unchanged under its name, and the others load. The report of all deliveries,
the typed rows and the refused files are published together, so an
interrupted intake can simply run again. A delivery that was accepted is
never loaded twice; a refused one is looked at again and loads once mended.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.sources.csv_io import RAW_SCHEMAS
from weekcast.sources.versioned import VersionedStore

REPORT = "table_name string, delivery string, rows long, accepted boolean, reason string"
MISSING_COLUMN, BAD_VALUE = "missing_column", "bad_value"


class Delivery(NamedTuple):
    """CSV files with one header at ``path``, named within their table."""

    table: str
    name: str
    path: str


def _reader(spark: SparkSession):
    """Standard CSV: quotes within a field are doubled, and fields may hold line breaks."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("mode", "FAILFAST")


def _texts(spark: SparkSession, delivery: Delivery, header: list[str]) -> DataFrame:
    """The declared columns as text (NULL where the header lacks one); a file with another header is an error."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    raw = _reader(spark).schema(schema).option("enforceSchema", False).csv(delivery.path)
    return raw.select(F.lit(delivery.name).alias("delivery"),
                      *[(F.col(f"`{n}`") if n in header else F.lit(None).cast("string")).alias(n) for n, _ in RAW_SCHEMAS[delivery.table]])


def _bad(columns) -> Column:
    """Whether a non-empty value of the row doesn't fit its declared type."""
    return reduce(Column.__or__, [F.coalesce((F.col(n) != "") & F.col(n).try_cast(t).isNull(), F.lit(False)) for n, t in columns])


def _report(store: VersionedStore) -> dict[tuple[str, str], tuple]:
    if ("deliveries", "all") not in store.valid()[1]:
        return {}
    return {(r["table_name"], r["delivery"]): tuple(r) for r in store.read("deliveries").select("table_name", "delivery", "rows", "accepted", "reason").collect()}


def take_in(store: VersionedStore, deliveries: list[Delivery]) -> DataFrame:
    """Load the usable deliveries into the store's typed tables.

    Returns the report of all deliveries so far: their data records, whether
    they were accepted and, if not, the reason. Typed rows are in the table
    of their name (with a ``delivery`` column), refused files in ``refused``.
    """
    spark, known = store.spark, _report(store)
    open_ones = [d for d in deliveries if not known.get((d.table, d.name), (None,) * 5)[3]]
    with ThreadPoolExecutor(8) as pool:
        headers = dict(zip(open_ones, pool.map(lambda d: _reader(spark).csv(d.path).columns, open_ones), strict=True))
    found, published = dict(known), {}
    for table in sorted({d.table for d in open_ones}):
        columns, own = RAW_SCHEMAS[table], [d for d in open_ones if d.table == table]
        texts = {d: _texts(spark, d, headers[d]) for d in own}
        seen = reduce(DataFrame.unionByName, texts.values()).groupBy("delivery").agg(F.count(F.lit(1)).alias("rows"), F.max(_bad(columns)).alias("bad"))
        seen = {r["delivery"]: r for r in seen.collect()}
        for d in own:
            rows, bad = seen[d.name][1:] if d.name in seen else (0, False)
            lacks = any(n not in headers[d] for n, _ in columns)
            reason = MISSING_COLUMN if lacks else BAD_VALUE if bad else None
            found[table, d.name] = (table, d.name, rows, reason is None, reason)
        usable = [texts[d] for d in own if found[table, d.name][3]]
        if usable:
            typed = reduce(DataFrame.unionByName, usable).select("delivery", *[F.col(n).try_cast(t).alias(n) for n, t in columns])
            published[table] = (typed, "delivery")
    if found != known:
        refused = [d for d in open_ones if not found[d.table, d.name][3] and found[d.table, d.name] != known.get((d.table, d.name))]
        if refused:
            files = [spark.read.format("binaryFile").load(d.path).select(F.lit(f"{d.table}/{d.name}").alias("delivery"), "path", "content") for d in refused]
            published["refused"] = (reduce(DataFrame.unionByName, files), "delivery")
        published["deliveries"] = (spark.createDataFrame(list(found.values()), REPORT), F.lit("all"))
        store.publish(**published)
    return spark.createDataFrame(list(found.values()), REPORT)
