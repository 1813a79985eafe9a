"""Each job equals its plain-SQL statement on the shop tables."""

import pytest

from compare import duck, mismatches
from weekcast.plans import backtest, modelling, profiling, weekly
from weekcast.plans import sql_definitions as sql

JOBS = [
    (profiling.item_rollup, sql.ITEM_ROLLUP),
    (profiling.order_star_join, sql.ORDER_STAR_JOIN),
    (profiling.order_lines_enriched, sql.ORDER_LINES_ENRICHED),
    (weekly.prepare_weekly, sql.CITY_WEEKLY),
    (weekly.national_weekly, sql.NATIONAL_WEEKLY),
    (profiling.daily_stats, sql.DAILY_STATS),
    (profiling.all_series_weekly, sql.ALL_SERIES_WEEKLY),
    (backtest.stack_forecasts, sql.STACK_FORECASTS),
    (backtest.baseline_backtest, sql.BASELINE_BACKTEST),
    (backtest.overall_metrics, sql.OVERALL_METRICS),
    (backtest.category_metrics, sql.CATEGORY_METRICS),
    (backtest.signed_error_by_date, sql.SIGNED_ERROR_BY_DATE),
    (backtest.cumulative_mape, sql.CUMULATIVE_MAPE),
    (backtest.rolling_backtest, sql.ROLLING_BACKTEST),
    (weekly.multi_horizon_targets, sql.MULTI_HORIZON_TARGETS),
    (backtest.all_series_baseline_forecast, sql.ALL_SERIES_BASELINE_FORECAST),
    (profiling.distinct_counts, sql.DISTINCT_COUNTS),
    (profiling.value_distribution, sql.VALUE_DISTRIBUTION),
    (profiling.top_values, sql.TOP_VALUES),
    (profiling.records_per_week, sql.RECORDS_PER_WEEK),
    (profiling.segment_selection, sql.SEGMENT_SELECTION),
    (profiling.series_profile, sql.SERIES_PROFILE),
    (profiling.date_bounds, sql.DATE_BOUNDS),
    (profiling.date_spine, sql.DATE_SPINE),
    (profiling.series_inventory, sql.SERIES_INVENTORY),
    (profiling.series_date_grid, sql.SERIES_DATE_GRID),
    (profiling.gap_fill, sql.GAP_FILL),
    (profiling.holiday_by_day, sql.HOLIDAY_BY_DAY),
    (profiling.new_client_by_person, sql.NEW_CLIENT_BY_PERSON),
    (modelling.best_run, sql.BEST_RUN),
    (backtest.horizon_backtest, sql.HORIZON_BACKTEST),
    (backtest.holiday_effect, sql.HOLIDAY_EFFECT),
    (backtest.forecast_ranges, sql.FORECAST_RANGES),
    (profiling.sales_reconciliation, sql.SALES_RECONCILIATION),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,statement", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables_dir, job, statement):
    con = duck(tables_dir)
    assert mismatches(job(spark, tables_dir), con, statement) == []
