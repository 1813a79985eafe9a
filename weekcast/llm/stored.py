"""Tables written between steps, so that a lost executor costs no earlier step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weekcast.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared folder and read it back."""
    path = work_dir(df.sparkSession, "corpus", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
