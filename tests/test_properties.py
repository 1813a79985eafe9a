"""Properties: order and partitioning do not matter, features never look
ahead, splits are disjoint, gap filling keeps totals."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weekcast.operators import aggregation as agg
from weekcast.operators import features as feat
from weekcast.operators import grid
from weekcast.operators import split as spl

WEEKS = [dt.date(2018, 1, 1) + dt.timedelta(days=7 * i) for i in range(20)]

series_rows = st.lists(
    st.tuples(st.sampled_from(WEEKS), st.sampled_from(["a", "b"]), st.sampled_from(["S", "T"]),
              st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=40, unique_by=lambda r: r[:4],
)

SCHEMA = ("order_purchase_date date, product_category_name string, customer_state string, "
          "customer_city string, sales_amount_sum bigint")
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def weekly(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("*", *[F.lit(None).cast("double").alias(m) for m in agg.MEASURE_NAMES if m != "sales_amount_sum"])


def history(df):
    return feat.add_history_features(df, ["sales_amount_sum"])


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@FAST
@given(series_rows)
def test_features_do_not_depend_on_partitioning(spark, rows):
    df = weekly(spark, rows)
    cols = [*agg.CITY_KEYS, "sales_amount_sum_lag", "sales_amount_sum_lag12", "sales_amount_sum_historical_mean"]
    assert rows_of(history(df.repartition(5)), cols) == rows_of(history(df.coalesce(1)), cols)
    assert rows_of(history(weekly(spark, list(reversed(rows)))), cols) == rows_of(history(df), cols)


@FAST
@given(series_rows, st.sampled_from(WEEKS))
def test_future_rows_do_not_change_past_features(spark, rows, cut):
    past = [r for r in rows if r[0] < cut]
    if not past:
        return
    cols = [*agg.CITY_KEYS, "sales_amount_sum_lag", "sales_amount_sum_lag2", "sales_amount_sum_historical_mean",
            "sales_amount_sum_historical_diff"]
    full = history(weekly(spark, rows)).where(F.col(agg.WEEK) < F.lit(cut))
    assert rows_of(full, cols) == rows_of(history(weekly(spark, past)), cols)


@FAST
@given(series_rows, st.sampled_from(WEEKS), st.integers(1, 4))
def test_split_is_disjoint_and_leaves_the_gap(spark, rows, split_week, horizon):
    split_date = split_week + dt.timedelta(days=1)
    out = spl.temporal_split(weekly(spark, rows), split_date, horizon).select(agg.WEEK, "subset").collect()
    for r in out:
        if r.subset == "train":
            assert r.order_purchase_date < split_date
        else:
            assert r.order_purchase_date >= split_date + dt.timedelta(days=7 * horizon)
    kept = len([r for r in rows if r[0] < split_date or r[0] >= split_date + dt.timedelta(days=7 * horizon)])
    assert len(out) == kept


@FAST
@given(series_rows)
def test_gap_fill_keeps_totals_and_fills_every_week(spark, rows):
    df = weekly(spark, rows)
    filled = grid.gap_fill(grid.series_date_grid(df), df)
    total = df.agg(F.coalesce(F.sum("sales_amount_sum"), F.lit(0))).first()[0]
    assert filled.agg(F.coalesce(F.sum("sales_amount_sum"), F.lit(0))).first()[0] == total
    weeks = {r[0] for r in rows}
    span = (max(weeks) - min(weeks)).days // 7 + 1
    n_series = len({r[1:4] for r in rows})
    assert filled.count() == span * n_series
