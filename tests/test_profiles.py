"""Jobs without a SQL statement, checked against exact computations."""

import pytest
from pyspark.sql import functions as F

from compare import duck
from weekcast.operators import aggregation as agg
from weekcast.plans import monitoring, profiling, weekly


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_null_profile_counts_every_null(spark, tables_dir):
    con = duck(tables_dir)
    got = {(r.table_name, r.column_name): (r.null_count, r.row_count, r.column_count)
           for r in profiling.null_profile(spark, tables_dir).collect()}
    for table in ("shop_orders", "order_lines", "catalog_products", "shoppers"):
        cols = [d[0] for d in con.execute(f"SELECT * FROM {table} LIMIT 0").description]
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        for c in cols:
            nulls = con.execute(f'SELECT count(*) FROM {table} WHERE "{c}" IS NULL').fetchone()[0]
            if nulls:
                assert got[(table, c)] == (nulls, rows, len(cols))
            else:
                assert (table, c) not in got
    star = profiling.order_star_join(spark, tables_dir)
    n = star.count()
    for c in star.columns:
        nulls = star.where(F.col(c).isNull()).count()
        assert got.get(("joined", c)) == ((nulls, n, 12) if nulls else None)


def test_approx_distinct_within_five_percent(spark, tables_dir):
    con = duck(tables_dir)
    for r in profiling.approx_distinct_counts(spark, tables_dir).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchone()[0]
        assert abs(r.estimate - exact) <= 0.05 * exact


def test_approx_medians_within_rank_bound(spark, small_dir):
    lines = weekly.categorised(weekly.enriched_lines(spark, small_dir))
    for k in agg.CITY_KEYS:
        lines = lines.where(F.col(k).isNotNull())
    approx = agg.approx_medians(lines)
    values = lines.groupBy(*agg.CITY_KEYS).agg(
        *[F.sort_array(F.collect_list(c)).alias(c) for c in ("daytime_in_minutes", "sales_value", "freight")])
    for r in approx.join(values, agg.CITY_KEYS).collect():
        for c in ("daytime_in_minutes", "sales_value", "freight"):
            vals = [float(v) for v in r[c]]
            est = r[f"{c}_median"]
            if not vals:
                assert est is None
                continue
            assert est in vals
            mid = (len(vals) - 1) / 2
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert min(abs(i - mid) for i in ranks) <= max(1, 0.01 * len(vals))


def test_snapshot_pair_sides_start_at_their_validation_weeks(spark, small_dir):
    import datetime as dt

    pair = monitoring.snapshot_pair_scan(spark, small_dir)
    first = {"reference": dt.date(2018, 5, 15), "current": dt.date(2018, 5, 22)}
    for r in pair.groupBy("side").agg(F.min(agg.WEEK).alias("lo")).collect():
        assert r.lo >= first[r.side]


def test_holiday_calendar_covers_the_order_years(spark, small_dir):
    cal = profiling.holiday_calendar(spark, small_dir)
    years = spark.read.parquet(f"{small_dir}/shop_orders.parquet").select(
        F.year("order_purchase_timestamp").alias("y")).agg(F.min("y"), F.max("y")).first()
    expected_years = set(range(years[0], years[1] + 1))
    got = cal.collect()
    assert {r.year for r in got} == expected_years
    assert len(got) == 9 * len(expected_years)
    assert all(r.holiday_date.year == r.year for r in got)


def test_model_uses_every_model_column(spark, small_dir):
    from weekcast.plans import modelling

    r = modelling.gbt_train(spark, small_dir).first()
    assert (r.feature_count, r.seed) == (153, 56) and r.train_rows > 0
