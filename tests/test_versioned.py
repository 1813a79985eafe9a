"""Replacing parts of stored tables."""

import pytest
from pyspark.sql import functions as F

from weekcast.operators import split
from weekcast.sources.versioned import VersionedStore


def frame(spark, *rows):
    return spark.createDataFrame(rows, "day string, n int")


def test_only_named_parts_are_replaced(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    with pytest.raises(LookupError):
        store.read("t")
    store.publish(t=(frame(spark, ("a/b c", 1), ("a/b c", 2), ("x", 3), (None, 4)), "day"), other=(frame(spark, ("x", 9)), F.lit(1)))
    before = store.read("t")
    store.publish(t=(frame(spark, ("x", 5), ("y", 6)), "day"))
    assert sorted(r.n for r in store.read("t").collect()) == [1, 2, 4, 5, 6]
    assert store.read("t").columns == ["day", "n"]
    assert [r.n for r in store.read("t", {"y"}).collect()] == [6]
    assert [r.n for r in store.read("other").collect()] == [9]
    assert sorted(r.n for r in before.collect()) == [1, 2, 3, 4]  # readers keep the version they began with


def test_a_failed_publication_changes_nothing(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    store.publish(t=(frame(spark, ("x", 1)), "day"))
    with pytest.raises(Exception):
        store.publish(t=(frame(spark, ("x", 2)), "day"), u=(frame(spark, ("x", 0)).select("day", F.raise_error(F.lit("broken")).alias("n")), "day"))
    assert [r.n for r in store.read("t").collect()] == [1]


def test_a_snapshot_is_replaced_and_others_stay(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    for day, n in (("2018-05-01", 1), ("2018-05-15", 2), ("2018-05-15", 3)):
        split.replace_snapshot(frame(spark, ("train", n)), store, day)
    assert sorted((str(r.split_date), r.n) for r in store.read("snapshots").collect()) == [("2018-05-01", 1), ("2018-05-15", 3)]
