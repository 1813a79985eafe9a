"""Stored tables whose parts can be replaced while readers keep a whole view.

Every publication writes its rows to new folders and then appends one new
version to the list of valid folders. A reader takes the latest version, so
it sees all of a publication or nothing, also when a job dies halfway, and
running it again is safe. No published file is changed or removed. One job
at a time may publish to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import parquet_exists

_PART = "_part"


class VersionedStore:
    """Tables below ``path``, each made of named parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> str:
        return f"{self.path}/versions"

    def valid(self) -> tuple[int, dict[tuple[str, str], str]]:
        """The latest version (0: none) and the folder of each (table, part)."""
        if not parquet_exists(self.spark, self._versions()):
            return 0, {}
        versions = self.spark.read.parquet(self._versions())
        latest = versions.agg(F.max("version")).first()[0] or 0
        rows = versions.where(F.col("version") == latest).collect()
        return latest, {(r["table"], r["part"]): r["folder"] for r in rows}

    def read(self, table: str, parts=None) -> DataFrame:
        """The table's rows; with ``parts`` only theirs, read from their folders alone."""
        chosen = [f for (t, part), f in self.valid()[1].items() if t == table and (parts is None or part in parts)]
        if not chosen:
            raise LookupError(f"{self.path} has no such part of {table}")
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in sorted(chosen)])

    def publish(self, **tables: tuple[DataFrame, str | Column]) -> int:
        """Replace parts of several tables at once: ``table=(rows, part)``.

        ``part`` is the column or expression that names each row's part. All
        parts named in the rows are replaced, all others stay. NULL names
        the part "".
        """
        latest, folders = self.valid()
        for table, (rows, part) in tables.items():
            part = F.col(part) if isinstance(part, str) else part
            folder = f"data/{table}-{uuid.uuid4().hex}"
            safe = F.concat(F.lit("p"), F.hex(F.coalesce(part.cast("string"), F.lit(""))))  # any text makes a folder name
            rows.withColumn(_PART, safe).write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
            for r in self.spark.read.parquet(f"{self.path}/{folder}").select(_PART).distinct().collect():
                folders[table, bytes.fromhex(r[_PART][1:]).decode()] = f"{folder}/{_PART}={r[_PART]}"
        rows = [(latest + 1, table, part, folder) for (table, part), folder in folders.items()]
        self.spark.createDataFrame(rows, "version long, table string, part string, folder string").coalesce(1).write.mode("append").parquet(self._versions())
        return latest + 1
