"""Rolling comparison of a model with its baselines, worked by hand."""

import datetime

import pytest

from weekcast.operators import evaluation


def test_rolling_alerts_follow_recent_errors(spark):
    week = [datetime.date(2018, 5, 7) + datetime.timedelta(7 * i) for i in range(4)]
    rows = [("a", week[0], 4, 6.0, 6.0), ("a", week[1], 6, 0.0, 9.0), ("a", week[2], 0, None, 5.0), ("b", week[3], 3, 5.0, 3.0)]
    scored = spark.createDataFrame(rows, "series string, week date, units long, target double, forecast double")
    found = {(r["series"], r["week"], r["baseline"]): r for r in
             evaluation.rolling_alerts(scored, ["series"], "week", "units", "target", "forecast").collect()}
    assert len(found) == 6  # the last row of series a has no target yet

    first = found["a", week[0], "latest_value_forecast"]
    assert (first["weeks"], first["model_rmse"], first["baseline_rmse"], first["alert"]) == (1, 0.0, 2.0, False)
    second = found["a", week[1], "latest_value_forecast"]  # a target of 0 counts as 0.1
    assert second["weeks"] == 2 and second["alert"]
    assert second["model_rmse"] == pytest.approx((8.9 ** 2 / 2) ** 0.5)
    assert second["baseline_rmse"] == pytest.approx(((2 ** 2 + 5.9 ** 2) / 2) ** 0.5)
    assert found["a", week[1], "ma_forecast"]["baseline_rmse"] == pytest.approx(((2 ** 2 + 4.9 ** 2) / 2) ** 0.5)
    assert not found["b", week[3], "ma_forecast"]["alert"]  # equal errors give no alert
