"""Reference SQL of the exact reports, written for DuckDB over the raw tables as views.

Each constant states in plain SQL what one job returns. The test suite runs
them on DuckDB and compares with the Spark jobs. They are composed from the
shared steps below (valid reports, curated rows, the panel) so every
statement reads whole tables.
"""

from __future__ import annotations

from statistics import NormalDist

Z95 = NormalDist().inv_cdf(0.95)

VALID_DATE = "(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL)"

BASE_STEPS = f"""
valid AS (
    SELECT *, CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS ds
    FROM store_reports
    WHERE {VALID_DATE} AND Sales IS NOT NULL AND Sales >= 0
),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY Store, ds ORDER BY sent_at DESC, report_id DESC) = 1
),
curated AS (
    SELECT l.Store AS store, l.ds, CAST(l.DayOfWeek AS TINYINT) AS day_of_week,
           CAST(l.Sales AS DOUBLE) AS sales, CAST(l.Customers AS DOUBLE) AS customers,
           CAST(coalesce(l.Open, 1) AS TINYINT) AS open, CAST(l.Promo AS TINYINT) AS promo,
           CAST(CASE WHEN coalesce(l.StateHoliday, '0') = '0' THEN 0 ELSE 1 END AS TINYINT) AS state_holiday,
           CAST(l.SchoolHoliday AS TINYINT) AS school_holiday,
           m.StoreType AS store_type, m.Assortment AS assortment, m.CompetitionDistance AS competition_distance
    FROM latest l LEFT JOIN store_master m ON l.Store = m.Store
),
spans AS (
    SELECT store, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_rows FROM curated GROUP BY store
),
panel_days AS (
    SELECT store, CAST(unnest(generate_series(CAST(first_ds AS TIMESTAMP), CAST(last_ds AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS ds
    FROM spans
),
panel AS (
    SELECT d.store, d.ds, coalesce(c.sales, 0.0) AS y, CAST(coalesce(c.promo, 0) AS DOUBLE) AS promo,
           CAST(coalesce(c.school_holiday, 0) AS DOUBLE) AS school_holiday,
           CAST(coalesce(c.state_holiday, 0) AS DOUBLE) AS state_holiday
    FROM panel_days d LEFT JOIN curated c ON c.store = d.store AND c.ds = d.ds
),
stats AS (
    SELECT store,
           coalesce(avg(y) FILTER (WHERE y > 0), 0.0) AS avg_daily_demand,
           coalesce(stddev_samp(y) FILTER (WHERE y > 0), 0.0) AS demand_std,
           count(*) FILTER (WHERE y > 0) AS n_selling_days
    FROM (SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY store ORDER BY ds DESC) <= 90)
    GROUP BY store
),
daily_total AS (
    SELECT ds, sum(sales) AS y, avg(promo) AS promo, avg(school_holiday) AS school_holiday,
           CAST(max(state_holiday) AS DOUBLE) AS state_holiday
    FROM curated GROUP BY ds
),
total AS (
    SELECT d.ds, coalesce(t.y, 0.0) AS y, coalesce(t.promo, 0.0) AS promo,
           coalesce(t.school_holiday, 0.0) AS school_holiday, coalesce(t.state_holiday, 0.0) AS state_holiday
    FROM (SELECT CAST(unnest(generate_series(CAST(min(ds) AS TIMESTAMP), CAST(max(ds) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS ds
          FROM daily_total) d
    LEFT JOIN daily_total t ON t.ds = d.ds
),
positions AS (
    SELECT Store AS store, position_id, counted_at, on_hand, (on_hand IS NOT NULL AND on_hand >= 0) AS valid
    FROM stock_positions
    QUALIFY row_number() OVER (PARTITION BY Store ORDER BY counted_at DESC, position_id DESC) = 1
)"""


def _with(*extra: str) -> str:
    steps = BASE_STEPS + "".join(f",\n{e}" for e in extra)
    return f"WITH {steps}\n"


CURATED_SALES = _with() + "SELECT * FROM curated"

QUARANTINED_REPORTS = f"""
SELECT report_id, Store AS store, Date AS raw_date, Sales AS sales, sent_at,
       CASE WHEN NOT {VALID_DATE} THEN 'bad_date' WHEN Sales IS NULL THEN 'null_sales'
            WHEN Sales < 0 THEN 'negative_sales' END AS reason
FROM (SELECT DISTINCT * FROM store_reports)
WHERE NOT {VALID_DATE} OR Sales IS NULL OR Sales < 0
"""

CURRENT_TERMS = """
SELECT Store AS store, terms_id,
       coalesce(lead_time_days, 7.0) AS lead_time_days, coalesce(lead_time_std, 0.0) AS lead_time_std,
       coalesce(service_level, 0.95) AS service_level, coalesce(ordering_cost, 50.0) AS ordering_cost,
       coalesce(holding_cost, 1.0) AS holding_cost, effective_at,
       (coalesce(lead_time_days, 7.0) > 0 AND coalesce(lead_time_std, 0.0) >= 0
        AND coalesce(service_level, 0.95) >= 0.5 AND coalesce(service_level, 0.95) < 1
        AND coalesce(ordering_cost, 50.0) >= 0 AND coalesce(holding_cost, 1.0) > 0) AS valid
FROM supply_terms
WHERE effective_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'
QUALIFY row_number() OVER (PARTITION BY Store ORDER BY effective_at DESC, recorded_at DESC, terms_id DESC) = 1
"""

LATEST_POSITIONS = _with() + "SELECT * FROM positions"

HISTORY_VERDICTS = _with() + """
SELECT Store AS store, count(*) AS n_reports, count(DISTINCT ds) AS n_dates,
       CASE WHEN count(DISTINCT ds) < 2 THEN 'too_short'
            WHEN count(*) > count(DISTINCT ds) THEN 'duplicate_dates' ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT report_id, Store, ds FROM valid)
GROUP BY Store
"""

SERIES_SPANS = _with() + "SELECT store, first_ds, last_ds, n_rows FROM spans"

DEMAND_PANEL = _with() + "SELECT * FROM panel"

TOTAL_SERIES = _with() + "SELECT * FROM total"

SERIES_TAIL_90 = _with() + "SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY store ORDER BY ds DESC) <= 90"

RECENT_DEMAND_STATS = _with() + "SELECT * FROM stats"

WEEKDAY_MEANS = _with() + """
SELECT CAST(r.d AS TINYINT) AS day_of_week, coalesce(avg(c.sales), 0.0) AS avg_sales
FROM range(1, 8) r(d) LEFT JOIN curated c ON c.day_of_week = r.d
GROUP BY r.d
"""

TRAILING_TREND = _with() + """
SELECT store, ds, y, avg(y) OVER (PARTITION BY store ORDER BY ds ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS trend_30
FROM panel
"""

LAGGED_DEMAND = _with() + """
SELECT store, ds, y,
       lag(y, 1) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 28) OVER w AS lag_28
FROM panel WINDOW w AS (PARTITION BY store ORDER BY ds)
"""

_ROLL = ",\n       ".join(
    f"CASE WHEN count(y) OVER (PARTITION BY store ORDER BY ds ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
    f"THEN avg(y) OVER (PARTITION BY store ORDER BY ds ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS roll_{n}"
    for n in (7, 14, 28)
)

TRAILING_MEANS = _with() + f"SELECT store, ds, y,\n       {_ROLL}\nFROM panel"

_CALENDAR = """CAST(isodow(ds) - 1 AS INTEGER) AS dow, CAST(month(ds) AS INTEGER) AS month, CAST(day(ds) AS INTEGER) AS day,
       CAST(dayofyear(ds) AS INTEGER) AS doy, CAST(week(ds) AS INTEGER) AS week,
       CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend"""

CALENDAR_COLUMNS = _with() + f"SELECT store, ds, {_CALENDAR} FROM panel"

_FEATURES = f"""features AS (
    SELECT store, ds, y, {_CALENDAR},
           lag(y, 1) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 28) OVER w AS lag_28,
           {_ROLL},
           promo, school_holiday, state_holiday
    FROM panel WINDOW w AS (PARTITION BY store ORDER BY ds)
)"""

MODEL_FEATURES = _with(_FEATURES) + "SELECT * FROM features"

TRAINABLE_ROWS = _with(_FEATURES) + """
SELECT * FROM features
WHERE store IN (SELECT store FROM panel GROUP BY store HAVING count(*) >= 30)
  AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_28 IS NOT NULL
  AND roll_7 IS NOT NULL AND roll_14 IS NOT NULL AND roll_28 IS NOT NULL
  AND promo IS NOT NULL AND school_holiday IS NOT NULL AND state_holiday IS NOT NULL
"""

WEEKLY_RESIDUAL_STD = _with() + """
SELECT store, coalesce(stddev_samp(d), 0.0) AS residual_std, count(d) AS n_differences
FROM (SELECT store, y - lag(y, 7) OVER (PARTITION BY store ORDER BY ds) AS d FROM panel)
GROUP BY store
"""

FORECAST_DATES = _with() + """
SELECT store, CAST(h AS INTEGER) AS step, CAST(last_ds + CAST(h AS INTEGER) AS DATE) AS ds
FROM spans, range(1, 43) r(h)
"""

PLANNED_REGRESSORS = _with() + """
SELECT f.store, CAST(f.h AS INTEGER) AS step, f.ds,
       CAST(p.Promo AS DOUBLE) AS promo, CAST(p.SchoolHoliday AS DOUBLE) AS school_holiday,
       CASE WHEN p.Store IS NULL THEN NULL WHEN p.StateHoliday = '0' THEN 0.0 ELSE 1.0 END AS state_holiday,
       p.Store IS NOT NULL AS covered
FROM (SELECT store, h, CAST(last_ds + CAST(h AS INTEGER) AS DATE) AS ds FROM spans, range(1, 43) r(h)) f
LEFT JOIN (SELECT DISTINCT * FROM promo_calendar) p ON p.Store = f.store AND p.Date = f.ds
"""

REPLAYED_REGRESSORS = _with() + """
SELECT store, CAST(row_number() OVER (PARTITION BY store ORDER BY ds) AS INTEGER) AS step,
       CAST(last_ds + CAST(row_number() OVER (PARTITION BY store ORDER BY ds) AS INTEGER) AS DATE) AS ds,
       promo, school_holiday, state_holiday
FROM (SELECT p.*, s.last_ds FROM panel p JOIN spans s USING (store)
      QUALIFY row_number() OVER (PARTITION BY p.store ORDER BY p.ds DESC) <= 42)
"""


def seasonal_naive_steps(series: str, keys: list[str], season: int = 7, horizon: int = 42, z: float = 1.96) -> str:
    """Seasonal-naive forecast of every series in ``series`` (columns keys, ds, y) as SQL steps."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k}" if keys else ""
    on = " AND ".join(f"t.{c} = s.{c}" for c in keys) or "TRUE"
    using = f"USING ({k})" if keys else "ON TRUE"
    sel = ", ".join(f"s.{c}" for c in keys) + (", " if keys else "")
    return f"""
nv_state AS (
    SELECT {k}{', ' if keys else ''}count(*) AS n, max(ds) AS last_ds, least(count(*), {season}) AS len
    FROM {series} {'GROUP BY ' + k if keys else ''} HAVING count(*) >= 2
),
nv_res AS (
    SELECT {k}{', ' if keys else ''}coalesce(stddev_samp(d), 0.0) AS s
    FROM (SELECT *, y - lag(y, {season}) OVER ({part} ORDER BY ds) AS d FROM {series})
    {'GROUP BY ' + k if keys else ''}
),
nv_tail AS (
    SELECT *, row_number() OVER ({part} ORDER BY ds DESC) AS rn FROM {series}
),
nv_steps AS (
    SELECT {sel}s.last_ds, s.len, r.h FROM nv_state s, range(1, {horizon + 1}) r(h)
),
nv_forecast AS (
    SELECT {sel}CAST(s.h AS INTEGER) AS step, CAST(s.last_ds + CAST(s.h AS INTEGER) AS DATE) AS ds,
           t.y AS yhat, greatest(t.y - {z} * res.s, 0.0) AS yhat_lower, t.y + {z} * res.s AS yhat_upper
    FROM nv_steps s JOIN nv_res res {using.replace('USING (', 'USING (') if keys else 'ON TRUE'}
    JOIN nv_tail t ON {on} AND t.rn = s.len - least((s.len + s.h - 1) % {season}, s.len - 1)
)"""


NAIVE_FORECAST = _with(seasonal_naive_steps("panel", ["store"])) + \
    "SELECT store, 'seasonal_naive' AS model, step, ds, yhat, yhat_lower, yhat_upper FROM nv_forecast"

TOTAL_NAIVE_FORECAST = _with(seasonal_naive_steps("total", [])) + \
    "SELECT 'seasonal_naive' AS model, step, ds, yhat, yhat_lower, yhat_upper FROM nv_forecast"

FORECAST_TIMELINE = _with(seasonal_naive_steps("panel", ["store"])) + """
SELECT store, ds, 'actual' AS kind, y AS value, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM panel QUALIFY row_number() OVER (PARTITION BY store ORDER BY ds DESC) <= 180
UNION ALL
SELECT store, ds, 'forecast', yhat, yhat_lower, yhat_upper FROM nv_forecast
"""

FOLD_LAYOUT = _with() + """
SELECT store, CAST(k AS INTEGER) AS fold, n_rows - (4 - k) * 42 AS n_train,
       CAST(first_ds + CAST(n_rows - (4 - k) * 42 - 1 AS INTEGER) AS DATE) AS train_end_ds,
       CAST(first_ds + CAST(n_rows - (4 - k) * 42 AS INTEGER) AS DATE) AS test_start_ds,
       CAST(first_ds + CAST(n_rows - (4 - k) * 42 + 41 AS INTEGER) AS DATE) AS test_end_ds
FROM (SELECT store, min(ds) AS first_ds, count(*) AS n_rows FROM panel GROUP BY store HAVING count(*) >= 210), range(0, 4) r(k)
"""


def backtest_steps(series: str, keys: list[str], season: int = 7, folds: int = 4, horizon: int = 42, z: float = 1.96) -> str:
    """Per series and fold, seasonal-naive predictions from the training rows paired with actuals."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k}" if keys else ""
    kk = k + ", " if keys else ""
    join_on = " AND ".join([f"a.{c} = b.{c}" for c in keys] + ["TRUE"])
    return f"""
bt_rows AS (
    SELECT *, row_number() OVER ({part} ORDER BY ds) - 1 AS idx, count(*) OVER ({part}) AS n,
           y - lag(y, {season}) OVER ({part} ORDER BY ds) AS d
    FROM {series}
),
bt_folds AS (
    SELECT r.*, CAST(f.k AS INTEGER) AS fold, r.n - ({folds} - f.k) * {horizon} AS start
    FROM bt_rows r, range(0, {folds}) f(k) WHERE r.n >= {(folds + 1) * horizon}
),
bt_state AS (
    SELECT {kk}fold, start, least(start, {season}) AS len, coalesce(stddev_samp(d), 0.0) AS s
    FROM bt_folds WHERE idx < start GROUP BY {kk}fold, start
),
bt_pred AS (
    SELECT {', '.join('a.' + c for c in keys)}{', ' if keys else ''}a.fold, CAST(a.idx - a.start + 1 AS INTEGER) AS step, a.ds, a.y,
           b.y AS yhat, greatest(b.y - {z} * st.s, 0.0) AS yhat_lower, b.y + {z} * st.s AS yhat_upper
    FROM bt_folds a
    JOIN bt_state st ON {" AND ".join([f"st.{c} = a.{c}" for c in keys] + ["st.fold = a.fold"])}
    JOIN bt_rows b ON {join_on}
         AND b.idx = a.start - st.len + least((st.len + (a.idx - a.start + 1) - 1) % {season}, st.len - 1)
    WHERE a.idx >= a.start AND a.idx < a.start + {horizon}
)"""


METRIC_SELECT = """avg(abs(yhat - y)) AS mae, sqrt(avg((yhat - y) * (yhat - y))) AS rmse,
       100 * avg(CASE WHEN y <> 0 THEN abs(yhat - y) / abs(y) END) AS mape,
       coalesce(100 * avg(CASE WHEN NOT (y = 0 AND yhat = 0) THEN 2 * abs(yhat - y) / (abs(y) + abs(yhat)) END), 0.0) AS smape,
       100 * sum(abs(yhat - y)) / nullif(sum(abs(y)), 0) AS wape, avg(yhat - y) AS bias,
       100 * avg(yhat - y) / nullif(avg(y), 0) AS bias_pct, count(*) AS n"""

BACKTEST_PREDICTIONS = _with(backtest_steps("panel", ["store"])) + \
    "SELECT store, fold, step, ds, y, yhat, yhat_lower, yhat_upper FROM bt_pred"

BACKTEST_SCORES = _with(backtest_steps("panel", ["store"])) + \
    f"SELECT store, 'seasonal_naive' AS model, 4 AS folds, {METRIC_SELECT} FROM bt_pred GROUP BY store"

TOTAL_BACKTEST_SCORE = _with(backtest_steps("total", [])) + \
    f"SELECT 'seasonal_naive' AS model, 4 AS folds, {METRIC_SELECT} FROM bt_pred"

_SEASON_SCORES = []
for _m in (1, 7, 14):
    _SEASON_SCORES.append(
        f"SELECT * FROM (WITH {backtest_steps('panel', ['store'], season=_m)[1:]} "
        f"SELECT store, 'seasonal_naive_{_m}' AS model, {METRIC_SELECT} FROM bt_pred GROUP BY store)"
    )

SEASON_LEADERBOARD = _with() + f"""
SELECT store, model, CAST(row_number() OVER (PARTITION BY store ORDER BY wape ASC NULLS LAST, model) AS INTEGER) AS rank,
       wape, round_even(wape, 2) AS wape_2dp, mae, rmse, mape, smape, bias, bias_pct, n
FROM ({' UNION ALL '.join(_SEASON_SCORES)})
"""

STORE_TYPE_ACCURACY = _with(backtest_steps("panel", ["store"])) + f"""
SELECT coalesce(lower(trim(m.StoreType)), 'unknown') AS store_type, count(DISTINCT p.store) AS n_stores,
       {METRIC_SELECT}
FROM bt_pred p LEFT JOIN store_master m ON m.Store = p.store
GROUP BY 1
"""

_POLICY = f"""
       {Z95} * demand_std * sqrt(7.0) AS safety_stock,
       avg_daily_demand * 7.0 + {Z95} * demand_std * sqrt(7.0) AS reorder_point,
       sqrt(2 * 365 * avg_daily_demand * 50.0 / 1.0) AS order_quantity,
       avg_daily_demand * 7.0 + {Z95} * demand_std * sqrt(7.0) + 2 * sqrt(2 * 365 * avg_daily_demand * 50.0 / 1.0) AS overstock_threshold"""

DEFAULT_POLICIES = _with() + f"""
SELECT store, avg_daily_demand, demand_std, 7.0 AS lead_time_days, 0.95 AS service_level, {_POLICY}
FROM stats WHERE avg_daily_demand > 0
"""

_ALERTS = f"""alerts AS (
    SELECT p.*, pos.on_hand,
           CASE WHEN pos.on_hand >= 0 THEN pos.on_hand / p.avg_daily_demand END AS days_of_cover,
           CASE WHEN pos.on_hand IS NULL OR pos.on_hand < 0 THEN NULL WHEN pos.on_hand = 0 THEN 'stockout'
                WHEN pos.on_hand <= p.reorder_point THEN 'at_risk'
                WHEN pos.on_hand > p.overstock_threshold THEN 'overstock' ELSE 'healthy' END AS status
    FROM (SELECT store, avg_daily_demand, demand_std, {_POLICY}
          FROM stats WHERE avg_daily_demand > 0 AND store IN (
              SELECT store FROM curated GROUP BY store ORDER BY sum(sales) DESC, store LIMIT 50)) p
    LEFT JOIN positions pos ON pos.store = p.store
)"""

STOCK_ALERTS = _with(_ALERTS) + "SELECT * FROM alerts"

STATUS_COUNTS = _with(_ALERTS) + """
SELECT s.status, count(a.store) AS n_stores
FROM (VALUES ('stockout'), ('at_risk'), ('healthy'), ('overstock')) s(status)
LEFT JOIN alerts a ON a.status = s.status GROUP BY s.status
"""

AT_RISK_ALERTS = _with(_ALERTS) + """
SELECT store, round_even(avg_daily_demand, 0) AS avg_daily_demand, round_even(safety_stock, 0) AS safety_stock,
       round_even(reorder_point, 0) AS reorder_point, round_even(on_hand, 0) AS on_hand,
       round_even(days_of_cover, 1) AS days_of_cover, status
FROM alerts WHERE status = 'at_risk'
"""

TOP_STORES = _with() + """
SELECT store, sum(sales) AS total_sales, CAST(row_number() OVER (ORDER BY sum(sales) DESC, store) AS INTEGER) AS rank
FROM curated GROUP BY store ORDER BY total_sales DESC, store LIMIT 50
"""

NETWORK_KPIS = _with(_ALERTS) + """
SELECT (SELECT sum(y) FROM total) AS total_demand,
       (SELECT coalesce(avg(y) FILTER (WHERE y > 0), 0.0) FROM total) AS avg_daily_demand,
       (SELECT count(DISTINCT store) FROM curated) AS n_stores,
       (SELECT count(*) FILTER (WHERE status IN ('stockout', 'at_risk')) FROM alerts) AS n_alerting,
       (SELECT max(reorder_point) FROM alerts) AS max_reorder_point
"""

_GRID = ", ".join(f"({s}, {l}, {NormalDist().inv_cdf(s)!r})" for s in (0.90, 0.95, 0.98, 0.99) for l in (3.0, 7.0, 14.0))

SENSITIVITY_GRID = _with() + f"""
SELECT store, g.service_level, g.lead_time_days, g.z * demand_std * sqrt(g.lead_time_days) AS safety_stock,
       avg_daily_demand * g.lead_time_days + g.z * demand_std * sqrt(g.lead_time_days) AS reorder_point
FROM stats, (VALUES {_GRID}) g(service_level, lead_time_days, z)
WHERE avg_daily_demand > 0
"""

STOCKOUT_HORIZON = _with(seasonal_naive_steps("panel", ["store"])) + """
SELECT p.store, p.on_hand,
       CASE WHEN p.on_hand = 0 THEN 0 ELSE min(c.step) FILTER (WHERE c.cum >= p.on_hand) END AS days_to_stockout,
       CASE WHEN p.on_hand = 0 THEN NULL ELSE min(c.ds) FILTER (WHERE c.cum >= p.on_hand) END AS stockout_date
FROM positions p
JOIN (SELECT store, step, ds, sum(yhat) OVER (PARTITION BY store ORDER BY step) AS cum FROM nv_forecast) c ON c.store = p.store
WHERE p.valid
GROUP BY p.store, p.on_hand
"""

_VALID_SCENARIOS = "(SELECT name AS scenario, demand_multiplier AS m FROM scenarios WHERE demand_multiplier > 0)"

SCALED_FORECAST = _with(seasonal_naive_steps("panel", ["store"])) + f"""
SELECT f.store, s.scenario, f.step, f.ds, f.yhat * s.m AS yhat, f.yhat_lower * s.m AS yhat_lower, f.yhat_upper * s.m AS yhat_upper
FROM nv_forecast f, {_VALID_SCENARIOS} s
"""

PROJECTED_DEMAND = _with(seasonal_naive_steps("panel", ["store"])) + f"""
SELECT f.store, s.scenario, sum(f.yhat * s.m) AS projected_demand
FROM nv_forecast f, {_VALID_SCENARIOS} s GROUP BY f.store, s.scenario
"""

MONTHLY_ROLLUP = _with() + """
SELECT month, store_type, assortment,
       CAST(CASE grouping(month, store_type, assortment) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       sum(sales) AS sales, sum(customers) AS customers, count(*) AS store_days
FROM (SELECT *, strftime(ds, '%Y-%m') AS month FROM curated)
GROUP BY ROLLUP (month, store_type, assortment)
"""

PROMO_LIFT = _with() + """
SELECT store, count(*) FILTER (WHERE promo = 1) AS n_promo_days, count(*) FILTER (WHERE promo = 0) AS n_other_days,
       avg(sales) FILTER (WHERE promo = 1) AS avg_promo, avg(sales) FILTER (WHERE promo = 0) AS avg_other,
       100 * (avg(sales) FILTER (WHERE promo = 1) / nullif(avg(sales) FILTER (WHERE promo = 0), 0) - 1) AS lift_pct
FROM curated WHERE open = 1 AND sales > 0 GROUP BY store
"""

DEMAND_ANOMALIES = _with() + """
SELECT store, ds, sales, m AS baseline_mean, s AS baseline_std, (sales - m) / s AS z_score
FROM (SELECT store, ds, sales,
             count(sales) OVER w AS k, avg(sales) OVER w AS m, stddev_samp(sales) OVER w AS s
      FROM curated WHERE open = 1
      WINDOW w AS (PARTITION BY store ORDER BY ds ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE k = 28 AND s > 0 AND abs(sales - m) > 3 * s
"""

COMPLETENESS = _with() + """
SELECT store, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_rows,
       CAST(date_diff('day', min(ds), max(ds)) + 1 - count(*) AS BIGINT) AS n_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM (SELECT store, ds, date_diff('day', ds, lead(ds) OVER (PARTITION BY store ORDER BY ds)) - 1 AS gap FROM curated)
GROUP BY store
"""

YOY_WEEKLY = _with() + """
SELECT store, CAST(w AS INTEGER) AS iso_week, sum(sales) FILTER (WHERE y = 2024) AS sales,
       sum(sales) FILTER (WHERE y = 2023) AS sales_prior,
       100 * (sum(sales) FILTER (WHERE y = 2024) - sum(sales) FILTER (WHERE y = 2023))
           / nullif(sum(sales) FILTER (WHERE y = 2023), 0) AS growth_pct
FROM (SELECT store, sales, isoyear(ds) AS y, week(ds) AS w FROM curated)
WHERE y IN (2023, 2024)
GROUP BY store, w HAVING count(*) FILTER (WHERE y = 2024) > 0
"""

LATE_REPORT_AUDIT = _with() + """
SELECT strftime(ds, '%Y-%m') AS month, sum(n) AS n_reports, sum(late) AS n_late, count(*) AS n_store_days,
       count(*) FILTER (WHERE k > 1) AS n_restated
FROM (SELECT Store, ds, count(*) AS n,
             count(*) FILTER (WHERE sent_at >= CAST(ds + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late,
             count(DISTINCT Sales) AS k
      FROM (SELECT DISTINCT * FROM valid) GROUP BY Store, ds)
GROUP BY 1
"""

INTRADAY_HOURLY = _with() + """
SELECT store, ds, hour, n_reports, running_sales, running_customers FROM (
    SELECT Store AS store, ds, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour, count(*) OVER w AS n_reports,
           Sales AS running_sales, Customers AS running_customers,
           row_number() OVER (PARTITION BY Store, ds, date_trunc('hour', sent_at AT TIME ZONE 'UTC')
                              ORDER BY sent_at DESC, report_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM valid) WHERE CAST(sent_at AT TIME ZONE 'UTC' AS DATE) = ds
    WINDOW w AS (PARTITION BY Store, ds, date_trunc('hour', sent_at AT TIME ZONE 'UTC'))
) WHERE rn = 1
"""


def _poly_sql(coeffs: list[float], x: str) -> str:
    acc = repr(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = f"({acc} * {x} + {c!r})"
    return acc


def normal_quantile_sql(p: str) -> str:
    """The inverse standard normal CDF (AS 241) as a SQL expression of ``p``."""
    from demandflow.functions import normal as N

    q = f"(({p}) - 0.5)"
    r1 = f"(0.180625 - {q} * {q})"
    central = f"({q} * {_poly_sql(N._A, r1)} / {_poly_sql(N._B, r1)})"
    r2 = f"sqrt(-ln(least({p}, 1 - ({p}))))"
    near = f"({_poly_sql(N._C, f'({r2} - 1.6)')} / {_poly_sql(N._D, f'({r2} - 1.6)')})"
    far = f"({_poly_sql(N._E, f'({r2} - 5.0)')} / {_poly_sql(N._F, f'({r2} - 5.0)')})"
    tail = f"(CASE WHEN {r2} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"(CASE WHEN NOT (({p}) > 0 AND ({p}) < 1) THEN NULL WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")


_TERMS = f"""terms AS (
    SELECT s.store, s.avg_daily_demand, s.demand_std,
           coalesce(t.lead_time_days, 7.0) AS lead_time_days, coalesce(t.lead_time_std, 0.0) AS lead_time_std,
           coalesce(t.service_level, 0.95) AS service_level, coalesce(t.ordering_cost, 50.0) AS ordering_cost,
           coalesce(t.holding_cost, 1.0) AS holding_cost, coalesce(t.valid, TRUE) AS valid
    FROM stats s LEFT JOIN ({CURRENT_TERMS}) t ON t.store = s.store
    WHERE s.avg_daily_demand > 0
),
terms_policies AS (
    SELECT store, avg_daily_demand, demand_std, lead_time_days, lead_time_std, service_level,
           {normal_quantile_sql('service_level')} * sqrt(lead_time_days * demand_std * demand_std
               + avg_daily_demand * avg_daily_demand * lead_time_std * lead_time_std) AS safety_stock,
           sqrt(2 * 365 * avg_daily_demand * ordering_cost / holding_cost) AS order_quantity
    FROM terms WHERE valid
),
terms_full AS (
    SELECT *, avg_daily_demand * lead_time_days + safety_stock AS reorder_point,
           avg_daily_demand * lead_time_days + safety_stock + 2 * order_quantity AS overstock_threshold
    FROM terms_policies
)"""

TERMS_POLICIES = _with(_TERMS) + """
SELECT store, avg_daily_demand, demand_std, lead_time_days, lead_time_std, service_level,
       safety_stock, reorder_point, order_quantity, overstock_threshold
FROM terms_full
"""

TERMS_ALERTS = _with(_TERMS) + """
SELECT p.store, p.reorder_point, p.overstock_threshold, pos.on_hand,
       CASE WHEN pos.on_hand >= 0 THEN pos.on_hand / p.avg_daily_demand END AS days_of_cover,
       CASE WHEN pos.on_hand IS NULL OR pos.on_hand < 0 THEN NULL WHEN pos.on_hand = 0 THEN 'stockout'
            WHEN pos.on_hand <= p.reorder_point THEN 'at_risk'
            WHEN pos.on_hand > p.overstock_threshold THEN 'overstock' ELSE 'healthy' END AS status
FROM terms_full p LEFT JOIN positions pos ON pos.store = p.store
"""

_SCENARIO_ROWS = f"""scen AS (
    SELECT name AS scenario, demand_multiplier AS m, greatest(1.0, 7.0 + lead_time_delta_days) AS lead,
           coalesce(service_level, 0.95) AS sl, {normal_quantile_sql('coalesce(service_level, 0.95)')} AS z
    FROM scenarios WHERE demand_multiplier > 0
),
scen_policy AS (
    SELECT s.store, c.scenario, s.avg_daily_demand * c.m AS avg_daily_demand, s.demand_std * c.m AS demand_std,
           c.lead AS lead_time_days, c.sl AS service_level,
           c.z * s.demand_std * c.m * sqrt(c.lead) AS safety_stock,
           s.avg_daily_demand * c.m * c.lead + c.z * s.demand_std * c.m * sqrt(c.lead) AS reorder_point,
           sqrt(2 * 365 * s.avg_daily_demand * c.m * 50.0 / 1.0) AS order_quantity,
           c.z * s.demand_std * sqrt(7.0) AS base_ss,
           s.avg_daily_demand * 7.0 + c.z * s.demand_std * sqrt(7.0) AS base_rop
    FROM stats s, scen c WHERE s.avg_daily_demand > 0
)"""

SCENARIO_POLICIES = _with(_SCENARIO_ROWS) + """
SELECT store, scenario, avg_daily_demand, demand_std, lead_time_days, service_level, safety_stock,
       reorder_point, order_quantity, reorder_point + 2 * order_quantity AS overstock_threshold
FROM scen_policy
"""

SCENARIO_DELTAS = _with(seasonal_naive_steps("panel", ["store"]), _SCENARIO_ROWS) + """
SELECT p.store, p.scenario, p.safety_stock, p.reorder_point, d.projected_demand,
       100 * (p.safety_stock - p.base_ss) / nullif(p.base_ss, 0) AS safety_stock_pct,
       100 * (p.reorder_point - p.base_rop) / nullif(p.base_rop, 0) AS reorder_point_pct,
       100 * (d.projected_demand - d.base_demand) / nullif(d.base_demand, 0) AS projected_demand_pct
FROM scen_policy p
LEFT JOIN (SELECT f.store, c.scenario, sum(f.yhat * c.m) AS projected_demand, sum(f.yhat) AS base_demand
           FROM nv_forecast f, scen c GROUP BY f.store, c.scenario) d
  ON d.store = p.store AND d.scenario = p.scenario
"""

BAND_COVERAGE = _with(backtest_steps("panel", ["store"])) + """
SELECT store, 'seasonal_naive' AS model, count(*) AS n,
       avg(CASE WHEN y >= yhat_lower AND y <= yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(yhat_upper - yhat_lower) AS mean_width
FROM bt_pred GROUP BY store
"""

STATUS_HISTORY = _with(f"""moments AS (
    SELECT DISTINCT position_id, Store AS store, counted_at, on_hand FROM stock_positions WHERE on_hand >= 0
),
demand AS (
    SELECT m.position_id, avg(s.sales) AS mu, coalesce(stddev_samp(s.sales), 0) AS sd
    FROM moments m JOIN curated s ON s.store = m.store AND s.sales > 0
         AND s.ds BETWEEN CAST(m.counted_at AS DATE) - 90 AND CAST(m.counted_at AS DATE) - 1
    GROUP BY m.position_id
),
in_force AS (
    SELECT m.*, d.mu, d.sd, coalesce(t.lead_time_days, 7.0) AS lead, coalesce(t.lead_time_std, 0.0) AS lead_std,
           coalesce(t.service_level, 0.95) AS sl, coalesce(t.ordering_cost, 50.0) AS oc, coalesce(t.holding_cost, 1.0) AS hc
    FROM moments m JOIN demand d USING (position_id)
    LEFT JOIN supply_terms t ON t.Store = m.store AND t.effective_at <= m.counted_at
    QUALIFY row_number() OVER (PARTITION BY m.position_id ORDER BY t.effective_at DESC NULLS LAST, t.recorded_at DESC, t.terms_id DESC) = 1
),
sized AS (
    SELECT *, mu * lead + {normal_quantile_sql('sl')} * sqrt(lead * sd * sd + mu * mu * lead_std * lead_std) AS reorder_point,
           sqrt(2 * 365 * mu * oc / hc) AS order_quantity
    FROM in_force WHERE lead > 0 AND lead_std >= 0 AND sl >= 0.5 AND sl < 1 AND oc >= 0 AND hc > 0
),
judged AS (
    SELECT *, reorder_point + 2 * order_quantity AS overstock_threshold,
           CASE WHEN on_hand = 0 THEN 'stockout' WHEN on_hand <= reorder_point THEN 'at_risk'
                WHEN on_hand > reorder_point + 2 * order_quantity THEN 'overstock' ELSE 'healthy' END AS status
    FROM sized
)""") + """
SELECT position_id, store, counted_at, on_hand, reorder_point, overstock_threshold, status,
       lag(status) OVER w AS previous_status, coalesce(lag(status) OVER w <> status, false) AS changed
FROM judged WINDOW w AS (PARTITION BY store ORDER BY counted_at, position_id)
"""

LOW_STOCK_EPISODES = f"""
WITH history AS ({STATUS_HISTORY.replace("stock_positions", "stock_count_history")}),
runs AS (
    SELECT *, status IN ('stockout', 'at_risk') AS low, lead(counted_at) OVER w AS next_at,
           row_number() OVER w - row_number() OVER (PARTITION BY store, status IN ('stockout', 'at_risk') ORDER BY counted_at, position_id) AS run
    FROM history WINDOW w AS (PARTITION BY store ORDER BY counted_at, position_id)
)
SELECT arg_min(position_id, (counted_at, position_id)) AS first_position_id, store, min(counted_at) AS started_at,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at,
       count(*) AS n_counts, count(*) FILTER (WHERE status = 'stockout') AS n_stockouts, min(on_hand) AS lowest_on_hand
FROM runs WHERE low GROUP BY store, run
"""

TOTAL_REVISIONS = _with("""landings AS (
    SELECT DISTINCT CAST(sent_at AS DATE) AS landed_on, ds FROM valid
),
figures AS (
    SELECT l.landed_on, l.ds, v.Store,
           arg_max(v.Sales, (v.sent_at, v.report_id)) AS after_day,
           arg_max(v.Sales, (v.sent_at, v.report_id)) FILTER (WHERE CAST(v.sent_at AS DATE) < l.landed_on) AS before_day
    FROM landings l JOIN valid v ON v.ds = l.ds AND CAST(v.sent_at AS DATE) <= l.landed_on
    GROUP BY ALL
)""") + """
SELECT landed_on, ds, count(*) FILTER (WHERE after_day IS DISTINCT FROM before_day) AS n_stores,
       CAST(sum(before_day) AS BIGINT) AS total_before, CAST(sum(after_day) AS BIGINT) AS total_after
FROM figures GROUP BY landed_on, ds HAVING n_stores > 0
"""
