"""Plain-SQL statements of what the jobs return (DuckDB dialect).

They restate each job's result over the raw tables, registered as views
under their own names, in the most direct SQL, without regard for scale.
Tests compare the Spark jobs with them; they are not used by the jobs.
"""

from __future__ import annotations

# Raw tables deduplicated, rolled up, joined and enriched; modelled
# months 2017-01 .. 2018-08.
_BASE = """
orders AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM shop_orders),
lines AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_lines),
rollup AS (
  SELECT order_id, product_id, count(price) AS sales_amount,
         CAST(coalesce(sum(price), 0) AS DOUBLE) AS sales_value,
         CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS freight
  FROM lines GROUP BY order_id, product_id),
star AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, r.product_id,
         r.sales_amount, r.sales_value, r.freight, p.product_category_name, p.product_weight_g,
         c.customer_state, c.customer_city
  FROM orders o
  LEFT JOIN rollup r ON o.order_id = r.order_id
  LEFT JOIN catalog_products p ON r.product_id = p.product_id
  LEFT JOIN shoppers c ON o.customer_id = c.customer_id),
calendar AS (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holiday_dates GROUP BY holiday_date),
dated AS (
  SELECT s.*,
    CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS order_purchase_date,
    CAST(order_purchase_timestamp AS DATE) AS order_purchase_original_date,
    CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_purchase_month,
    CAST(hour(order_purchase_timestamp) * 60 + minute(order_purchase_timestamp) AS INTEGER) AS daytime_in_minutes,
    CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
    CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
    CAST(day(order_purchase_timestamp) AS INTEGER) AS day_of_month,
    strftime(order_purchase_timestamp, '%A') AS weekday,
    CASE WHEN order_status IN ('canceled', 'unavailable') THEN 0 ELSE 1 END AS flag_approved_order
  FROM star s
  WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
    AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'),
holidayed AS (
  SELECT d.*, coalesce(c.holiday_name, 'missing') AS holiday,
         CASE WHEN c.holiday_name IS NULL THEN 0 ELSE 1 END AS flag_holiday
  FROM dated d LEFT JOIN calendar c ON d.order_purchase_date = c.holiday_date),
enriched AS (
  SELECT *,
    CASE WHEN customer_id IS NULL OR product_category_name IS NULL OR customer_state IS NULL
              OR customer_city IS NULL THEN 0
         WHEN row_number() OVER (PARTITION BY customer_id, product_category_name, customer_state, customer_city
                                 ORDER BY order_purchase_timestamp, order_id, product_id) = 1 THEN 1
         ELSE 0 END AS flag_new_client
  FROM holidayed),
categorised AS (SELECT * FROM enriched WHERE product_category_name IS NOT NULL),
top_categories AS (
  SELECT product_category_name FROM categorised GROUP BY product_category_name
  ORDER BY count(*) DESC, product_category_name LIMIT 5),
top_city AS (
  SELECT customer_city FROM categorised WHERE customer_city IS NOT NULL GROUP BY customer_city
  ORDER BY count(*) DESC, customer_city LIMIT 1),
segment AS (
  SELECT * FROM categorised
  WHERE product_category_name IN (SELECT product_category_name FROM top_categories)
    AND customer_city IN (SELECT customer_city FROM top_city))
"""

# The 26 measures of a group of order lines.
_MEASURES = """
  CAST(min(year) AS INTEGER) AS year_min,
  CAST(min(month) AS INTEGER) AS month_min,
  CAST(max(day_of_month) AS INTEGER) AS day_of_month_max,
  CAST(max(flag_holiday) AS INTEGER) AS flag_holiday_max,
  CAST(avg(flag_approved_order) AS DOUBLE) AS flag_approved_order_mean,
  CAST(avg(flag_new_client) AS DOUBLE) AS flag_new_client_mean,
  CAST(avg(daytime_in_minutes) AS DOUBLE) AS daytime_in_minutes_mean,
  median(CAST(daytime_in_minutes AS DOUBLE)) AS daytime_in_minutes_median,
  CAST(min(daytime_in_minutes) AS INTEGER) AS daytime_in_minutes_min,
  CAST(max(daytime_in_minutes) AS INTEGER) AS daytime_in_minutes_max,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount_sum,
  CAST(avg(sales_amount) AS DOUBLE) AS sales_amount_mean,
  median(CAST(sales_amount AS DOUBLE)) AS sales_amount_median,
  CAST(min(sales_amount) AS BIGINT) AS sales_amount_min,
  CAST(max(sales_amount) AS BIGINT) AS sales_amount_max,
  CAST(sum(sales_value) AS DOUBLE) AS sales_value_sum,
  CAST(avg(sales_value) AS DOUBLE) AS sales_value_mean,
  median(sales_value) AS sales_value_median,
  min(sales_value) AS sales_value_min,
  max(sales_value) AS sales_value_max,
  avg(freight) AS freight_mean,
  median(freight) AS freight_median,
  min(freight) AS freight_min,
  max(freight) AS freight_max,
  avg(product_weight_g) AS product_weight_g_mean,
  median(product_weight_g) AS product_weight_g_median
"""

_CITY_WEEKLY = f"""
city_weekly AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city, {_MEASURES}
  FROM segment WHERE customer_state IS NOT NULL
  GROUP BY order_purchase_date, product_category_name, customer_state, customer_city)
"""

# Next-week targets of the segment series and the baseline pairs of the
# validation weeks of the 2018-05-01 split.
_PAIRS = f"""
{_CITY_WEEKLY},
targets AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city, sales_amount_sum,
    CAST(lead(sales_amount_sum) OVER (PARTITION BY product_category_name, customer_city
         ORDER BY order_purchase_date, customer_state) AS DOUBLE) AS target_1_semana
  FROM city_weekly),
validation AS (SELECT * FROM targets WHERE order_purchase_date >= DATE '2018-05-08'),
forecasts AS (
  SELECT order_purchase_date + 7 AS d, product_category_name, customer_city,
         CAST(sales_amount_sum AS DOUBLE) AS forecast, 'latest_value_forecast' AS method
  FROM validation
  UNION ALL
  SELECT order_purchase_date + 7, product_category_name, customer_city,
         CAST(avg(sales_amount_sum) OVER (PARTITION BY product_category_name, customer_city
              ORDER BY order_purchase_date, customer_state ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE),
         'ma_forecast'
  FROM validation),
actuals AS (
  SELECT order_purchase_date + 7 AS d, product_category_name, customer_city,
         CASE WHEN target_1_semana = 0 THEN 0.1 ELSE target_1_semana END AS actual
  FROM validation),
pairs AS (
  SELECT f.d AS order_purchase_date, f.product_category_name, f.customer_city, f.method, a.actual, f.forecast
  FROM forecasts f JOIN actuals a
    ON f.d = a.d AND f.product_category_name = a.product_category_name AND f.customer_city = a.customer_city
  WHERE f.forecast IS NOT NULL AND a.actual IS NOT NULL)
"""

_METRICS = """
  sqrt(avg((actual - forecast) * (actual - forecast))) AS rmse,
  100 * avg(abs(actual - forecast) / actual) AS mape,
  count(*) AS count
"""

ITEM_ROLLUP = f"WITH {_BASE} SELECT * FROM rollup"

ORDER_STAR_JOIN = f"WITH {_BASE} SELECT * FROM star"

ORDER_LINES_ENRICHED = f"""WITH {_BASE}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, product_id, sales_amount, sales_value,
       freight, product_category_name, product_weight_g, customer_state, customer_city, order_purchase_date,
       order_purchase_original_date, order_purchase_month, daytime_in_minutes, year, month, day_of_month,
       weekday, flag_approved_order, holiday, flag_holiday, flag_new_client
FROM enriched"""

NATIONAL_WEEKLY = f"""WITH {_BASE}
SELECT order_purchase_date, product_category_name, {_MEASURES}
FROM categorised GROUP BY order_purchase_date, product_category_name"""

DAILY_STATS = f"""WITH {_BASE}
SELECT order_purchase_original_date, product_category_name, {_MEASURES}
FROM categorised GROUP BY order_purchase_original_date, product_category_name"""

CITY_WEEKLY = f"WITH {_BASE}, {_CITY_WEEKLY} SELECT * FROM city_weekly"

ALL_SERIES_WEEKLY = f"""WITH {_BASE}
SELECT order_purchase_date, product_category_name, customer_state, customer_city, {_MEASURES}
FROM categorised WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
GROUP BY order_purchase_date, product_category_name, customer_state, customer_city"""

BASELINE_BACKTEST = f"""WITH {_BASE}, {_PAIRS}
SELECT product_category_name, customer_city, method, {_METRICS}
FROM pairs GROUP BY product_category_name, customer_city, method"""

OVERALL_METRICS = f"""WITH {_BASE}, {_PAIRS}
SELECT method, {_METRICS} FROM pairs GROUP BY method"""

CATEGORY_METRICS = f"""WITH {_BASE}, {_PAIRS}
SELECT method, product_category_name, {_METRICS} FROM pairs GROUP BY method, product_category_name"""

SIGNED_ERROR_BY_DATE = f"""WITH {_BASE}, {_PAIRS}
SELECT order_purchase_date, product_category_name, customer_city, method, actual, forecast,
       (actual - forecast) / actual AS signed_error
FROM pairs"""

CUMULATIVE_MAPE = f"""WITH {_BASE}, {_PAIRS}
SELECT order_purchase_date, product_category_name, customer_city, method,
       avg(abs(actual - forecast) / actual) OVER (PARTITION BY product_category_name, customer_city, method
           ORDER BY order_purchase_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS historical_mape
FROM pairs"""

STACK_FORECASTS = f"""WITH {_BASE}, {_PAIRS}
SELECT d AS order_purchase_date, product_category_name, customer_city, forecast, method FROM forecasts
UNION ALL
SELECT order_purchase_date + 7, product_category_name, customer_city, target_1_semana, 'actual_value'
FROM validation"""

VALUE_COUNTS = f"""WITH {_BASE},
cells AS (
  SELECT 'order_status' AS column_name, order_status AS value FROM star
  UNION ALL SELECT 'product_category_name', product_category_name FROM star
  UNION ALL SELECT 'customer_state', customer_state FROM star
  UNION ALL SELECT 'customer_city', customer_city FROM star),
counts AS (SELECT column_name, value, count(*) AS count FROM cells WHERE value IS NOT NULL
           GROUP BY column_name, value)
"""

DISTINCT_COUNTS = f"""{VALUE_COUNTS}
SELECT column_name, count(*) AS distinct_count FROM counts GROUP BY column_name"""

VALUE_DISTRIBUTION = f"""{VALUE_COUNTS}
SELECT column_name, value, count,
       count / sum(count) OVER (PARTITION BY column_name) AS share
FROM counts"""

TOP_VALUES = f"""{VALUE_COUNTS},
shares AS (SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share
           FROM counts),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER)
                  AS rank FROM shares)
SELECT column_name, rank, value, count, share FROM ranked WHERE rank <= 10"""

RECORDS_PER_WEEK = f"""WITH {_BASE}
SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS order_purchase_date, count(*) AS records
FROM star GROUP BY 1"""

SEGMENT_SELECTION = f"""WITH {_BASE},
cat AS (SELECT 'category' AS kind, product_category_name AS value, count(*) AS rows FROM enriched
        WHERE product_category_name IS NOT NULL GROUP BY 2),
city AS (SELECT 'city' AS kind, customer_city AS value, count(*) AS rows FROM enriched
         WHERE customer_city IS NOT NULL GROUP BY 2),
ranked AS (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY rows DESC, value) AS INTEGER) AS rank,
         value, rows
  FROM (SELECT * FROM cat UNION ALL SELECT * FROM city))
SELECT * FROM ranked WHERE (kind = 'category' AND rank <= 5) OR (kind = 'city' AND rank <= 10)"""

SERIES_PROFILE = f"""WITH {_BASE}
SELECT product_category_name, customer_city, 'day' AS grain, order_purchase_original_date AS period,
       CAST(avg(sales_amount) AS DOUBLE) AS value
FROM segment GROUP BY product_category_name, customer_city, order_purchase_original_date
UNION ALL
SELECT product_category_name, customer_city, 'week', order_purchase_date, CAST(sum(sales_amount) AS DOUBLE)
FROM segment GROUP BY product_category_name, customer_city, order_purchase_date"""

DATE_BOUNDS = f"""WITH {_BASE}
SELECT min(order_purchase_original_date) AS min_date, max(order_purchase_original_date) AS max_date,
       CAST(max(order_purchase_original_date) - min(order_purchase_original_date) AS INTEGER) AS span_days
FROM segment"""

DATE_SPINE = f"""WITH {_BASE},
b AS (SELECT min(order_purchase_original_date) AS lo, max(order_purchase_original_date) AS hi FROM segment)
SELECT CAST(d AS DATE) AS day FROM b, range(lo, hi + 1, INTERVAL 1 DAY) t(d)"""

SERIES_INVENTORY = f"""WITH {_BASE}
SELECT product_category_name, customer_state, customer_city, min(order_purchase_date) AS first_week,
       max(order_purchase_date) AS last_week, count(DISTINCT order_purchase_date) AS active_weeks
FROM categorised WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
GROUP BY product_category_name, customer_state, customer_city"""

_GRID = f"""{_CITY_WEEKLY},
bounds AS (SELECT min(order_purchase_date) AS lo, max(order_purchase_date) AS hi FROM city_weekly),
series AS (SELECT DISTINCT product_category_name, customer_state, customer_city FROM city_weekly),
grid AS (
  SELECT CAST(w AS DATE) AS order_purchase_date, s.product_category_name, s.customer_state, s.customer_city
  FROM series s, bounds b, range(b.lo, b.hi + 1, INTERVAL 7 DAY) t(w))
"""

SERIES_DATE_GRID = f"WITH {_BASE}, {_GRID} SELECT * FROM grid"

GAP_FILL = f"""WITH {_BASE}, {_GRID}
SELECT g.order_purchase_date, g.product_category_name, g.customer_state, g.customer_city,
  c.year_min, c.month_min, c.day_of_month_max, c.flag_holiday_max, c.flag_approved_order_mean,
  c.flag_new_client_mean, c.daytime_in_minutes_mean, c.daytime_in_minutes_median, c.daytime_in_minutes_min,
  c.daytime_in_minutes_max,
  coalesce(c.sales_amount_sum, 0) AS sales_amount_sum, coalesce(c.sales_amount_mean, 0) AS sales_amount_mean,
  coalesce(c.sales_amount_median, 0) AS sales_amount_median, coalesce(c.sales_amount_min, 0) AS sales_amount_min,
  coalesce(c.sales_amount_max, 0) AS sales_amount_max, coalesce(c.sales_value_sum, 0) AS sales_value_sum,
  coalesce(c.sales_value_mean, 0) AS sales_value_mean, coalesce(c.sales_value_median, 0) AS sales_value_median,
  coalesce(c.sales_value_min, 0) AS sales_value_min, coalesce(c.sales_value_max, 0) AS sales_value_max,
  c.freight_mean, c.freight_median, c.freight_min, c.freight_max, c.product_weight_g_mean,
  c.product_weight_g_median
FROM grid g LEFT JOIN city_weekly c
  ON g.order_purchase_date = c.order_purchase_date AND g.product_category_name = c.product_category_name
 AND g.customer_state = c.customer_state AND g.customer_city = c.customer_city"""

HOLIDAY_BY_DAY = f"""WITH {_BASE}
SELECT o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_original_date,
       coalesce(c.holiday_name, 'missing') AS holiday,
       CASE WHEN c.holiday_name IS NULL THEN 0 ELSE 1 END AS flag_holiday
FROM orders o LEFT JOIN calendar c ON CAST(o.order_purchase_timestamp AS DATE) = c.holiday_date"""

NEW_CLIENT_BY_PERSON = f"""WITH {_BASE},
people AS (SELECT e.*, s.customer_unique_id FROM enriched e LEFT JOIN shoppers s ON e.customer_id = s.customer_id)
SELECT order_id, product_id, customer_unique_id,
  CASE WHEN customer_unique_id IS NULL OR product_category_name IS NULL OR customer_state IS NULL
            OR customer_city IS NULL THEN 0
       WHEN row_number() OVER (PARTITION BY customer_unique_id, product_category_name, customer_state, customer_city
                               ORDER BY order_purchase_timestamp, order_id, product_id) = 1 THEN 1
       ELSE 0 END AS flag_new_client
FROM people"""

ROLLING_BACKTEST = f"""WITH {_BASE}, {_CITY_WEEKLY},
targets AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city, sales_amount_sum,
    CAST(lead(sales_amount_sum) OVER (PARTITION BY product_category_name, customer_city
         ORDER BY order_purchase_date, customer_state) AS DOUBLE) AS target_1_semana
  FROM city_weekly),
splits AS (SELECT CAST(s AS DATE) AS split_date
           FROM range(DATE '2018-03-06', DATE '2018-07-31' + 1, INTERVAL 7 DAY) t(s)),
validation AS (SELECT s.split_date, t.* FROM targets t, splits s WHERE t.order_purchase_date >= s.split_date + 7),
forecasts AS (
  SELECT split_date, order_purchase_date + 7 AS d, product_category_name, customer_city,
         CAST(sales_amount_sum AS DOUBLE) AS forecast, 'latest_value_forecast' AS method
  FROM validation
  UNION ALL
  SELECT split_date, order_purchase_date + 7, product_category_name, customer_city,
         CAST(avg(sales_amount_sum) OVER (PARTITION BY split_date, product_category_name, customer_city
              ORDER BY order_purchase_date, customer_state ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE),
         'ma_forecast'
  FROM validation),
actuals AS (
  SELECT split_date, order_purchase_date + 7 AS d, product_category_name, customer_city,
         CASE WHEN target_1_semana = 0 THEN 0.1 ELSE target_1_semana END AS actual
  FROM validation),
pairs AS (
  SELECT f.split_date, f.product_category_name, f.customer_city, f.method, a.actual, f.forecast
  FROM forecasts f JOIN actuals a
    ON f.split_date = a.split_date AND f.d = a.d AND f.product_category_name = a.product_category_name
   AND f.customer_city = a.customer_city
  WHERE f.forecast IS NOT NULL AND a.actual IS NOT NULL)
SELECT split_date, product_category_name, customer_city, method, {_METRICS}
FROM pairs GROUP BY split_date, product_category_name, customer_city, method"""

MULTI_HORIZON_TARGETS = f"""WITH {_BASE}, {_CITY_WEEKLY},
leads AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city,
    lead(sales_amount_sum, 1) OVER w AS t1, lead(sales_amount_sum, 2) OVER w AS t2,
    lead(sales_amount_sum, 3) OVER w AS t3, lead(sales_amount_sum, 4) OVER w AS t4
  FROM city_weekly
  WINDOW w AS (PARTITION BY product_category_name, customer_city ORDER BY order_purchase_date, customer_state)),
long AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city, h AS horizon,
         CAST(CASE h WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 ELSE t4 END AS DOUBLE) AS target
  FROM leads, (SELECT unnest([1, 2, 3, 4]) AS h))
SELECT order_purchase_date, product_category_name, customer_state, customer_city,
       CAST(horizon AS INTEGER) AS horizon, target,
       CASE WHEN order_purchase_date < DATE '2018-05-01' THEN 'train' ELSE 'validation' END AS subset
FROM long
WHERE order_purchase_date < DATE '2018-05-01' OR order_purchase_date >= DATE '2018-05-01' + 7 * horizon"""

ALL_SERIES_BASELINE_FORECAST = f"""WITH {_BASE},
weekly AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city,
         CAST(sum(sales_amount) AS BIGINT) AS sales_amount_sum
  FROM categorised WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
  GROUP BY order_purchase_date, product_category_name, customer_state, customer_city),
latest AS (
  SELECT *, avg(sales_amount_sum) OVER (PARTITION BY product_category_name, customer_state, customer_city
              ORDER BY order_purchase_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma,
         row_number() OVER (PARTITION BY product_category_name, customer_state, customer_city
              ORDER BY order_purchase_date DESC) AS rn
  FROM weekly)
SELECT product_category_name, customer_state, customer_city, 'latest_value_forecast' AS method,
       order_purchase_date + 7 AS forecast_week, CAST(sales_amount_sum AS DOUBLE) AS forecast
FROM latest WHERE rn = 1
UNION ALL
SELECT product_category_name, customer_state, customer_city, 'ma_forecast', order_purchase_date + 7,
       CAST(ma AS DOUBLE)
FROM latest WHERE rn = 1"""

BEST_RUN = """
SELECT run_id, split_date, rmse, mape, model_uri FROM tuning_runs
WHERE experiment_name = 'weekly_units_tuning' AND rmse IS NOT NULL
ORDER BY rmse, run_id LIMIT 1"""

HORIZON_BACKTEST = f"""WITH {_BASE}, {_CITY_WEEKLY},
leads AS (
  SELECT order_purchase_date, product_category_name, customer_state, customer_city, sales_amount_sum,
    lead(sales_amount_sum, 1) OVER w AS t1, lead(sales_amount_sum, 2) OVER w AS t2,
    lead(sales_amount_sum, 3) OVER w AS t3, lead(sales_amount_sum, 4) OVER w AS t4
  FROM city_weekly
  WINDOW w AS (PARTITION BY product_category_name, customer_city ORDER BY order_purchase_date, customer_state)),
long AS (
  SELECT l.*, h AS horizon, CAST(CASE h WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 ELSE t4 END AS DOUBLE) AS target
  FROM leads l, (SELECT unnest([1, 2, 3, 4]) AS h)),
val AS (SELECT * FROM long WHERE order_purchase_date >= DATE '2018-05-01' + 7 * horizon),
pairs AS (
  SELECT horizon, 'latest_value_forecast' AS method, CAST(sales_amount_sum AS DOUBLE) AS forecast,
         CASE WHEN target = 0 THEN 0.1 ELSE target END AS actual
  FROM val
  UNION ALL
  SELECT horizon, 'ma_forecast', avg(sales_amount_sum) OVER (PARTITION BY horizon, product_category_name, customer_city
         ORDER BY order_purchase_date, customer_state ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         CASE WHEN target = 0 THEN 0.1 ELSE target END
  FROM val)
SELECT CAST(horizon AS INTEGER) AS horizon, method, {_METRICS}
FROM pairs WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY horizon, method"""

HOLIDAY_EFFECT = f"""WITH {_BASE},
national AS (
  SELECT order_purchase_date, product_category_name, CAST(max(flag_holiday) AS INTEGER) AS flag_holiday_max,
         CAST(sum(sales_amount) AS BIGINT) AS sales_amount_sum
  FROM categorised GROUP BY order_purchase_date, product_category_name),
by_kind AS (
  SELECT product_category_name,
    avg(CASE WHEN flag_holiday_max = 1 THEN sales_amount_sum END) AS holiday_mean_units,
    avg(CASE WHEN flag_holiday_max = 0 THEN sales_amount_sum END) AS other_mean_units,
    count(*) FILTER (WHERE flag_holiday_max = 1) AS holiday_weeks,
    count(*) FILTER (WHERE flag_holiday_max = 0) AS other_weeks
  FROM national GROUP BY product_category_name)
SELECT *, holiday_mean_units / nullif(other_mean_units, 0) AS lift FROM by_kind"""

SALES_RECONCILIATION = """WITH
orders AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders),
numbered AS (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS copy FROM order_lines),
judged AS (
  SELECT l.price, CASE
    WHEN copy > 1 THEN 'repeated'
    WHEN o.order_id IS NULL THEN 'no_order'
    WHEN NOT (order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND order_purchase_timestamp < TIMESTAMP '2018-09-01')
      THEN 'out_of_range'
    WHEN product_category_name IS NULL THEN 'no_category'
    WHEN customer_state IS NULL OR customer_city IS NULL THEN 'no_place'
    ELSE 'kept' END AS outcome
  FROM numbered l LEFT JOIN orders o USING (order_id) LEFT JOIN catalog_products USING (product_id)
  LEFT JOIN shoppers s ON o.customer_id = s.customer_id)
SELECT outcome, count(j.outcome) AS lines, count(price) AS units, coalesce(sum(price), 0) AS value
FROM (VALUES ('repeated'), ('no_order'), ('out_of_range'), ('no_category'), ('no_place'), ('kept')) AS all_outcomes(outcome)
LEFT JOIN judged j USING (outcome) GROUP BY outcome"""

FORECAST_RANGES = f"""WITH {_BASE},
weekly AS (
  SELECT order_purchase_date AS week, product_category_name, customer_state, customer_city,
         CAST(sum(sales_amount) AS BIGINT) AS units
  FROM categorised WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
  GROUP BY order_purchase_date, product_category_name, customer_state, customer_city),
forecasts AS (
  SELECT *, lead(units) OVER w AS next_units, avg(units) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean
  FROM weekly WINDOW w AS (PARTITION BY product_category_name, customer_state, customer_city ORDER BY week)),
methods AS (
  SELECT * EXCLUDE (mean, units), 'latest_value_forecast' AS method, CAST(units AS DOUBLE) AS forecast FROM forecasts
  UNION ALL SELECT * EXCLUDE (mean, units), 'ma_forecast', mean FROM forecasts),
ranked AS (
  SELECT *, next_units - forecast AS error,
         count(next_units) OVER (PARTITION BY product_category_name, customer_state, customer_city, method) AS errors,
         count(next_units) OVER (PARTITION BY product_category_name, customer_state, customer_city, method
                                 ORDER BY next_units - forecast) AS not_above
  FROM methods)
SELECT product_category_name, customer_state, customer_city, method, max(week) + 7 AS forecast_week,
       max_by(forecast, week) AS forecast, max(errors) AS errors,
       max_by(forecast, week) + min(error) FILTER (100 * not_above >= 5 * errors) AS low,
       max_by(forecast, week) + min(error) FILTER (100 * not_above >= 95 * errors) AS high
FROM ranked GROUP BY product_category_name, customer_state, customer_city, method"""
