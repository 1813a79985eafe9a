"""Streaming jobs on files landed in batches, with a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F

from weekcast.operators import drift
from weekcast.streaming import drift as stream_drift
from weekcast.streaming import batches, orders, weekly_units

TS = dt.datetime


def order_rows(ids, ts, status="delivered", customer="c1"):
    return [(i, customer, status, t, None, None, t) for i, t in zip(ids, ts)]


def land(spark, rows, path):
    spark.createDataFrame(rows, orders.ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_order_ingest_resumes_without_duplicates(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, order_rows(["a", "b"], [TS(2017, 3, 1, 10), TS(2017, 3, 2, 11)]), src)
    first = orders.run_order_ingest(spark, src, table, ckpt)
    assert first.count() == 2
    # the second file repeats order "a" and brings a late, canceled order
    land(spark, order_rows(["a", "c"], [TS(2017, 3, 1, 10), TS(2017, 1, 4, 9)], status="canceled"), src)
    land(spark, order_rows(["b"], [TS(2017, 3, 2, 11)]), src)
    out = orders.run_order_ingest(spark, src, table, ckpt)
    got = {r.order_id: (r.order_purchase_date, r.flag_approved_order) for r in out.collect()}
    assert out.count() == 3
    assert got["c"] == (dt.date(2017, 1, 2), 0) and got["a"][1] == 1
    again = orders.run_order_ingest(spark, src, table, ckpt)
    assert again.count() == 3


def test_weekly_units_equal_batch_result(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    lines = spark.createDataFrame(
        [("a", 1, "p1", 10.0, 1.0), ("a", 2, "p2", 5.0, 1.0), ("b", 1, "p1", None, 1.0), ("c", 1, "p2", 7.0, 1.0),
         ("d", 1, "p9", 7.0, 1.0)],
        "order_id string, order_item_id int, product_id string, price double, freight_value double")
    products = spark.createDataFrame([("p1", "toys", 1.0), ("p2", "toys", 2.0)],
                                     "product_id string, product_category_name string, product_weight_g double")
    customers = spark.createDataFrame([("c1", "SP", "x"), ("c2", None, "y")],
                                      "customer_id string, customer_state string, customer_city string")
    land(spark, order_rows(["a", "b"], [TS(2017, 3, 1), TS(2017, 3, 2)]), src)
    weekly_units.start_weekly_units(spark, src, lines.where("order_id <> 'c'"), products, customers, table, ckpt).awaitTermination()
    # the line of order "c" arrives between the starts; repeated "a", late "c" for the same week, "d" with an unknown product
    land(spark, order_rows(["a", "c", "d"], [TS(2017, 3, 1), TS(2017, 2, 28), TS(2017, 3, 1)]), src)
    weekly_units.start_weekly_units(spark, src, lines, products, customers, table, ckpt).awaitTermination()
    got = weekly_units.current_table(spark, table).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.order_purchase_date, r.orders, r.sales_amount_sum, r.sales_value_sum) == (
        dt.date(2017, 2, 27), 3, 3, 22.0)
    all_orders = spark.read.parquet(src)
    batch = weekly_units.weekly_units(all_orders, weekly_units.lines_by_order_category(lines, products), customers)
    assert sorted(batch.collect()) == sorted(weekly_units.current_table(spark, table).collect())


def test_interrupted_batches_are_replaced(spark, tmp_path):
    """A replayed batch lands once, whatever an interrupted attempt left behind."""
    table = str(tmp_path / "table")
    rows = spark.range(10)
    batches.write_batch(rows, table, 0)
    rows.limit(2).write.parquet(f"{table}/batches/1-half")  # written in part and never recorded
    (tmp_path / "table" / "batches" / "1-begun" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        batches.write_batch(rows, table, 1)
    assert batches.read_batches(spark, table).count() == 20


def test_recurring_drift_equals_batch(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    ref = spark.createDataFrame([(float(i % 7), "a" if i % 3 else "b") for i in range(50)], "x double, c string")
    cur = spark.createDataFrame([(float(i % 5) + 2, "a" if i % 2 else "b") for i in range(40)], "x double, c string")
    cur.limit(20).coalesce(1).write.mode("append").parquet(src)
    stream_drift.start_recurring_drift(spark, ref, src, ["x", "c"], out, ckpt).awaitTermination()
    cur.subtract(cur.limit(20)).union(cur.limit(20).where(F.lit(False))).coalesce(1).write.mode("append").parquet(src)
    stream_drift.start_recurring_drift(spark, ref, src, ["x", "c"], out, ckpt).awaitTermination()
    assert stream_drift.published(spark, out).select("batch_id").distinct().count() == 2
    got = stream_drift.latest_published(spark, out).first()
    received = spark.read.parquet(src)
    frames = ref.withColumn("side", F.lit("reference")).unionByName(received.withColumn("side", F.lit("current")))
    counts = drift.value_counts(frames, ["x", "c"])
    summary = drift.column_summary(counts, ["x", "c"], {"x": True, "c": False})
    want = drift.dataset_drift(drift.column_drift(counts, summary, 50)).first()
    assert got == want
