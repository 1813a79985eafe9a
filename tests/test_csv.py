"""Header CSV ingest: typed by name, exact text, failing on bad input."""

import pytest

from weekcast.sources import csv_io


def write(path, text):
    path.write_text(text)
    return str(path)


def test_reads_by_header_name_and_keeps_text(spark, tmp_path):
    p = write(tmp_path / "c.csv",
              "customer_zip_code_prefix,customer_city,customer_id,customer_state\n"
              "01001, são paulo ,c1,SP\n02002,,c2,\n")
    df = csv_io.read_csv_table(spark, p, csv_io.RAW_SCHEMAS["customers"])
    rows = {r.customer_id: r for r in df.collect()}
    assert df.columns == ["customer_id", "customer_state", "customer_city"]
    assert rows["c1"].customer_city == " são paulo " and rows["c2"].customer_city is None


def test_types_and_profile(spark, tmp_path):
    p = write(tmp_path / "o.csv",
              "order_id,customer_id,order_status,order_purchase_timestamp,extra\n"
              "o1,c1,delivered,2017-10-02 10:56:33,x\no2,c2,,2018-01-01T00:00:00,y\n")
    df = csv_io.read_csv_table(spark, p, csv_io.RAW_SCHEMAS["orders"])
    assert dict(df.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    prof = {r.column_name: r for r in csv_io.column_profile(df, "orders", csv_io.RAW_SCHEMAS["orders"]).collect()}
    assert prof["order_status"].null_count == 1 and prof["order_id"].row_count == 2
    assert prof["order_purchase_timestamp"].data_type == "TIMESTAMP_NTZ"


def test_malformed_timestamp_fails(spark, tmp_path):
    # made-up row with a deliberately broken timestamp
    p = write(tmp_path / "bad.csv", "order_id,customer_id,order_status,order_purchase_timestamp\n"
                                    "o1,c1,delivered,not a time\n")
    with pytest.raises(Exception, match="malformed"):
        csv_io.read_csv_table(spark, p, csv_io.RAW_SCHEMAS["orders"]).collect()


def test_missing_declared_column_fails(spark, tmp_path):
    p = write(tmp_path / "p.csv", "product_id,product_weight_g\np1,10\n")
    with pytest.raises(ValueError):
        csv_io.read_csv_table(spark, p, csv_io.RAW_SCHEMAS["products"])


def test_csv_sink_round_trip(spark, tmp_path):
    import datetime as dt

    # made-up orders, one with a status of blanks around it and one without
    rows = [("o1", "c1", " delivered ", dt.datetime(2017, 10, 2, 10, 56, 33)), ("o2", "c2", None, dt.datetime(2018, 1, 1))]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                                     "order_purchase_timestamp timestamp_ntz")
    path = str(tmp_path / "orders_csv")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_table(spark, path, csv_io.RAW_SCHEMAS["orders"])
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        csv_io.write_csv(df, path)


def test_quotes_line_breaks_and_microseconds_round_trip(spark, tmp_path):
    import datetime

    rows = [('a "b" c', datetime.datetime(2018, 1, 2, 3, 4, 5, 678901)), ("back\\slash, comma", None), ("two\nlines", None)]
    df = spark.createDataFrame(rows, "note string, at timestamp_ntz")
    csv_io.write_csv(df, f"{tmp_path}/notes")
    got = csv_io.read_csv_table(spark, f"{tmp_path}/notes", [("note", "string"), ("at", "timestamp_ntz")], multi_line=True)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
