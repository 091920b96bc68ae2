"""Reference SQL (DuckDB dialect) for the meter jobs, over the raw ``meter_readings`` table.

Each constant states, in plain SQL, what the matching job in ``verdant.plans.meters``,
``verdant.plans.models`` or ``verdant.plans.loads`` returns. The test suite runs both and compares them.
The SQL is written for clarity, not speed; it is not used by the jobs.
"""

from __future__ import annotations

# Valid readings: trimmed time in an accepted layout rewritten to ISO, then cast
# (invalid calendar values fail the cast); value a finite decimal number.
VALID_CTE = r"""
valid_parsed AS (
  SELECT meter_id, upload_id,
         regexp_replace(reading_time, '^\s+|\s+$', '', 'g') AS rt,
         regexp_replace(kiloliters, '^\s+|\s+$', '', 'g') AS kl
  FROM meter_readings
),
valid_typed AS (
  SELECT meter_id, upload_id,
    TRY_CAST(CASE
      WHEN regexp_full_match(rt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN substr(rt, 1, 10) || ' ' || substr(rt, 12, 8)
      WHEN regexp_full_match(rt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN rt || ':00'
      WHEN regexp_full_match(rt, '\d{4}-\d{2}-\d{2}') THEN rt || ' 00:00:00'
      WHEN regexp_full_match(rt, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN substr(rt, 7, 4) || '-' || substr(rt, 1, 2) || '-' || substr(rt, 4, 2) || ' ' || substr(rt, 12, 8)
      WHEN regexp_full_match(rt, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN substr(rt, 7, 4) || '-' || substr(rt, 1, 2) || '-' || substr(rt, 4, 2) || ' ' || substr(rt, 12, 5) || ':00'
      WHEN regexp_full_match(rt, '\d{2}/\d{2}/\d{4}') THEN substr(rt, 7, 4) || '-' || substr(rt, 1, 2) || '-' || substr(rt, 4, 2) || ' 00:00:00'
    END AS TIMESTAMP) AS ts,
    CASE WHEN regexp_full_match(kl, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(kl AS DOUBLE) END AS v
  FROM valid_parsed
),
all_rows AS (
  SELECT meter_id, upload_id, ts, v,
         (ts IS NOT NULL AND v IS NOT NULL AND isfinite(v)) AS ok
  FROM valid_typed
),
valid AS (
  SELECT meter_id, ts, v AS consumption, upload_id FROM all_rows WHERE ok
)"""

MONTHLY_CTE = """
monthly AS (
  SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month_start,
         sum(consumption) AS total, count(*) AS readings
  FROM valid GROUP BY ALL
)"""

SPIKES_CTE = """
spike_prev AS (
  SELECT meter_id, month_start, total,
         lag(month_start) OVER w AS prev_month_start, lag(total) OVER w AS prev_total
  FROM monthly WINDOW w AS (PARTITION BY meter_id ORDER BY month_start)
),
spikes AS (
  SELECT meter_id, month_start, total, prev_month_start, prev_total,
         CASE WHEN prev_total <> 0 THEN (total / prev_total - 1) * 100 END AS change_pct
  FROM spike_prev WHERE prev_total IS NOT NULL AND total > 1.5 * prev_total
)"""

PATTERN_CTE = """
pattern_stats AS (
  SELECT meter_id, month_start, total, count(*) OVER p AS n,
         avg(total) OVER p + 2 * stddev_pop(total) OVER p AS threshold
  FROM monthly WINDOW p AS (PARTITION BY meter_id)
),
patterns AS (
  SELECT meter_id, list_sort(list(month_start) FILTER (WHERE total > threshold)) AS months,
         any_value(threshold) AS threshold
  FROM pattern_stats WHERE n >= 3 GROUP BY meter_id
  HAVING count(*) FILTER (WHERE total > threshold) >= 2
)"""

ALERTS_CTE = """
alerts AS (
  SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY kind, month) AS INTEGER) AS seq,
         alert_type, month, months, change_pct
  FROM (
    SELECT meter_id, 0 AS kind, 'Sudden Spike' AS alert_type, month_start AS month,
           CAST(NULL AS DATE[]) AS months, change_pct FROM spikes
    UNION ALL
    SELECT meter_id, 1, 'High Usage Pattern', NULL, months, CAST(NULL AS DOUBLE) FROM patterns
  )
)"""

# Statistical forecasts from the last three observed months (a, b, c oldest first).
FORECAST_CTE = """
recent AS (
  SELECT meter_id, month_start, total,
         row_number() OVER (PARTITION BY meter_id ORDER BY month_start DESC) AS recency,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM monthly
),
last3 AS (
  SELECT meter_id, max(n) AS n, max(month_start) AS last_month,
         max(total) FILTER (WHERE recency = 1) AS c,
         max(total) FILTER (WHERE recency = 2) AS b,
         max(total) FILTER (WHERE recency = 3) AS a
  FROM recent WHERE recency <= 3 GROUP BY meter_id
),
stat AS (
  SELECT meter_id, n, last_month, c AS last,
         CASE WHEN n >= 3 THEN 0.5 * a + 0.3 * b + 0.2 * c + 0.7 * (c - a) / 2 ELSE (b + c) / 2 END AS raw
  FROM last3 WHERE n >= 2
),
stat_value AS (
  SELECT *, least(greatest(raw, 0.7 * last), 1.3 * last) AS value FROM stat
),
forecasts AS (
  SELECT meter_id, 1 AS horizon, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS target_month,
         value, last, 0.75 AS confidence, 'Statistical method' AS method
  FROM stat_value
  UNION ALL
  SELECT meter_id, 2, CAST(last_month + INTERVAL 2 MONTH AS DATE),
         last + 0.7 * (value - last), last, 0.60, 'Statistical method'
  FROM stat_value WHERE n >= 3
)"""

DAY_FACTORS_CTE = """
dom_stats AS (
  SELECT meter_id, day(ts) AS day, avg(consumption) AS day_mean,
         sum(count(*)) OVER (PARTITION BY meter_id) AS n
  FROM valid GROUP BY meter_id, day(ts)
),
dom_mean AS (
  SELECT meter_id, avg(day_mean) AS m, max(n) AS n FROM dom_stats GROUP BY meter_id
),
day_factors AS (
  SELECT d.meter_id, CAST(g.day AS INTEGER) AS day,
         CASE WHEN d.n > 30 AND d.m <> 0 AND s.day_mean IS NOT NULL THEN s.day_mean / d.m ELSE 1.0 END AS factor
  FROM dom_mean d CROSS JOIN range(1, 32) g(day)
  LEFT JOIN dom_stats s ON s.meter_id = d.meter_id AND s.day = g.day
)"""

DAILY_FORECAST_CTE = """
daily_fc AS (
  SELECT f.meter_id, f.horizon, f.target_month, CAST(d.dt AS DATE) AS date,
         greatest(0, f.value / day(last_day(f.target_month)) * df.factor *
                  CASE WHEN isodow(d.dt) >= 6 THEN 1.1 ELSE 0.95 END) AS value
  FROM forecasts f
  CROSS JOIN LATERAL generate_series(CAST(f.target_month AS TIMESTAMP),
                                     CAST(last_day(f.target_month) AS TIMESTAMP), INTERVAL 1 DAY) d(dt)
  JOIN day_factors df ON df.meter_id = f.meter_id AND df.day = day(d.dt)
)"""

STANDARD_CTE = """
standard AS (
  SELECT meter_id, month_start, total, avg(total) OVER p AS mean,
         CASE WHEN stddev_pop(total) OVER p = 0 THEN 1.0 ELSE stddev_pop(total) OVER p END AS scale
  FROM monthly WINDOW p AS (PARTITION BY meter_id)
),
zs AS (SELECT *, (total - mean) / scale AS z FROM standard)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = _with(VALID_CTE, MONTHLY_CTE)

CLEAN_READINGS_SQL = _with(VALID_CTE) + "SELECT meter_id, ts, consumption, upload_id FROM valid"

CALENDAR_FEATURES_SQL = _with(VALID_CTE) + """
SELECT meter_id, ts, consumption, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
FROM valid"""

METER_HISTORY_SQL = _with(VALID_CTE) + """
SELECT upload_id, meter_id, ts, consumption, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
FROM valid"""

MONTHLY_TOTALS_SQL = _BASE + "SELECT meter_id, month_start, total, readings FROM monthly"

SPIKE_ALERTS_SQL = _with(VALID_CTE, MONTHLY_CTE, SPIKES_CTE) + "SELECT * FROM spikes"

HIGH_USAGE_ALERTS_SQL = _with(VALID_CTE, MONTHLY_CTE, PATTERN_CTE) + "SELECT * FROM patterns"

LEAKAGE_ALERTS_SQL = _with(VALID_CTE, MONTHLY_CTE, SPIKES_CTE, PATTERN_CTE, ALERTS_CTE) + "SELECT * FROM alerts"

ALERT_STATUS_SQL = _with(VALID_CTE, MONTHLY_CTE, SPIKES_CTE, PATTERN_CTE, ALERTS_CTE) + """
SELECT m.meter_id, count(a.seq) AS alert_count,
       CASE WHEN count(a.seq) = 0 THEN 'All Clear' WHEN count(a.seq) = 1 THEN '1 Alert'
            ELSE CAST(count(a.seq) AS VARCHAR) || ' Alerts' END AS status
FROM (SELECT DISTINCT meter_id FROM monthly) m LEFT JOIN alerts a USING (meter_id)
GROUP BY m.meter_id"""

CLEANING_REPORT_SQL = _with(VALID_CTE) + """
SELECT upload_id, CASE WHEN min(meter_id) = max(meter_id) THEN min(meter_id) END AS meter_id,
       count(*) AS rows_in, count(*) FILTER (WHERE ok) AS rows_kept,
       count(*) FILTER (WHERE ok) * 2 < count(*) AS warning
FROM all_rows GROUP BY upload_id"""

DATASET_SUMMARY_SQL = _with(VALID_CTE) + """
SELECT meter_id, count(*) AS rows, CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
       sum(consumption) AS total, sum(consumption) / count(*) AS mean,
       min(consumption) AS min_value, max(consumption) AS max_value
FROM valid GROUP BY meter_id"""

ORDERED_READINGS_SQL = _with(VALID_CTE) + """
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts, consumption) AS seq, ts, consumption
FROM valid"""

FILTER_MONTH_SQL = _with(VALID_CTE) + """
SELECT meter_id, ts, consumption FROM valid WHERE strftime(ts, '%Y-%m') = '2024-06'"""

FILTER_DATE_SQL = _with(VALID_CTE) + """
SELECT meter_id, ts, consumption FROM valid WHERE CAST(ts AS DATE) = DATE '2024-06-15'"""

DAILY_MEANS_SQL = _with(VALID_CTE) + """
SELECT meter_id, CAST(ts AS DATE) AS date, count(*) AS readings, avg(consumption) AS mean_consumption
FROM valid GROUP BY ALL"""

MONTH_SUMMARY_SQL = _with(VALID_CTE) + """
SELECT meter_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS total_days,
       avg(mean_consumption) AS avg_consumption
FROM (SELECT meter_id, CAST(ts AS DATE) AS date, avg(consumption) AS mean_consumption FROM valid GROUP BY ALL)
GROUP BY ALL"""

HOURLY_MEANS_SQL = _with(VALID_CTE) + """
SELECT meter_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
       avg(consumption) AS mean_consumption
FROM valid GROUP BY ALL"""

_PROFILE_CTE = """
hm AS (SELECT meter_id, CAST(ts AS DATE) AS date, hour(ts) AS hour, avg(consumption) AS m FROM valid GROUP BY ALL),
profile AS (
  SELECT d.meter_id, d.date, CAST(h.hour AS INTEGER) AS hour,
         CAST(d.date AS TIMESTAMP) + h.hour * INTERVAL 1 HOUR AS ts, coalesce(hm.m, 0.0) AS value
  FROM (SELECT DISTINCT meter_id, date FROM hm) d CROSS JOIN range(24) h(hour)
  LEFT JOIN hm ON hm.meter_id = d.meter_id AND hm.date = d.date AND hm.hour = h.hour
)"""

HOURLY_PROFILE_SQL = _with(VALID_CTE, _PROFILE_CTE) + "SELECT * FROM profile"

DAY_SUMMARY_SQL = _with(VALID_CTE, _PROFILE_CTE) + """
SELECT meter_id, date, sum(value) AS total_consumption,
       CAST(max(hour) FILTER (WHERE r = 1) AS INTEGER) AS peak_hour, max(value) FILTER (WHERE r = 1) AS peak_value
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, date ORDER BY value DESC, hour) AS r FROM profile)
GROUP BY meter_id, date"""

PERIOD_STATS_SQL = _with(VALID_CTE) + """
SELECT meter_id, 'month' AS level, CAST(date_trunc('month', ts) AS DATE) AS month_start, sum(consumption) AS total,
       CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date, count(*) AS readings
FROM valid GROUP BY ALL
UNION ALL
SELECT meter_id, 'all', NULL, sum(consumption), CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), count(*)
FROM valid GROUP BY meter_id"""

WATER_CO2_SQL = _with(VALID_CTE) + """
SELECT meter_id, sum(consumption) AS total_kl, sum(consumption) * 0.7 / 1000 AS co2_tonnes
FROM valid GROUP BY meter_id"""

MONTH_OVER_MONTH_SQL = _BASE + """
SELECT m.meter_id, m.month_start, m.total, p.total AS prev_total,
       CASE WHEN p.total <> 0 THEN (m.total - p.total) / p.total * 100 END AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.meter_id = m.meter_id AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)"""

PEAK_HOURS_SQL = _with(VALID_CTE) + """
SELECT meter_id, month_start, CAST(rank AS INTEGER) AS rank, CAST(hour AS INTEGER) AS hour, mean_consumption
FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, month_start ORDER BY mean_consumption DESC, hour) AS rank
  FROM (SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, hour(ts) AS hour,
               avg(consumption) AS mean_consumption FROM valid GROUP BY ALL)
) WHERE rank <= 3"""

MONTHLY_PROFILE_SQL = _BASE + """
SELECT meter_id, count(*) AS months, min(total) AS min_total, max(total) AS max_total,
       avg(total) AS mean_total, stddev_pop(total) AS std_total
FROM monthly GROUP BY meter_id"""

METER_MONTH_REPORT_SQL = _with(VALID_CTE, MONTHLY_CTE, SPIKES_CTE) + """,
days AS (
  SELECT meter_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS total_days,
         avg(m) AS avg_consumption
  FROM (SELECT meter_id, CAST(ts AS DATE) AS date, avg(consumption) AS m FROM valid GROUP BY ALL) GROUP BY ALL
),
top AS (
  SELECT meter_id, month_start, hour AS peak_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, month_start ORDER BY m DESC, hour) AS r
    FROM (SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, hour(ts) AS hour,
                 avg(consumption) AS m FROM valid GROUP BY ALL)
  ) WHERE r = 1
)
SELECT m.meter_id, m.month_start, m.total, m.readings, d.total_days, d.avg_consumption,
       CASE WHEN p.total <> 0 THEN (m.total - p.total) / p.total * 100 END AS change_pct,
       s.meter_id IS NOT NULL AS spike, CAST(t.peak_hour AS INTEGER) AS peak_hour, m.total * 0.7 / 1000 AS co2_tonnes
FROM monthly m
LEFT JOIN days d USING (meter_id, month_start)
LEFT JOIN monthly p ON p.meter_id = m.meter_id AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
LEFT JOIN spikes s ON s.meter_id = m.meter_id AND s.month_start = m.month_start
LEFT JOIN top t ON t.meter_id = m.meter_id AND t.month_start = m.month_start"""

RECENT_MONTHS_SQL = _BASE + """
SELECT meter_id, CAST(recency AS INTEGER) AS recency, month_start, total FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY month_start DESC) AS recency FROM monthly
) WHERE recency <= 6"""

HISTORY_ELIGIBILITY_SQL = _BASE + """
SELECT meter_id, count(*) AS months, count(*) >= 2 AS next_month_ok, count(*) >= 3 AS month_after_next_ok,
       count(*) >= 6 AS train_ok
FROM monthly GROUP BY meter_id"""

STATISTICAL_FORECAST_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE) + """
SELECT meter_id, raw, value, last, CAST(0.75 AS DOUBLE) AS confidence, 'Statistical method' AS method
FROM stat_value"""

NEXT_MONTH_FORECAST_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE) + """
SELECT meter_id, target_month, value, last,
       CASE WHEN last = 0 THEN 0.0 ELSE (value - last) / last * 100 END AS change_pct,
       CAST(confidence AS DOUBLE) AS confidence, method
FROM forecasts WHERE horizon = 1"""

MONTH_AFTER_NEXT_FORECAST_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE) + """
SELECT meter_id, target_month, value, last, CAST(confidence AS DOUBLE) AS confidence, method
FROM forecasts WHERE horizon = 2"""

ACTUAL_AND_FORECAST_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE) + """
SELECT meter_id, month_start, total, false AS is_forecast, 0 AS horizon FROM monthly
UNION ALL
SELECT meter_id, target_month, value, true, horizon FROM forecasts"""

DAY_OF_MONTH_FACTORS_SQL = _with(VALID_CTE, DAY_FACTORS_CTE) + "SELECT * FROM day_factors"

DAILY_FORECAST_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE, DAY_FACTORS_CTE, DAILY_FORECAST_CTE) + """
SELECT meter_id, horizon, target_month, date, value FROM daily_fc"""

HOURLY_FORECAST_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE, DAY_FACTORS_CTE, DAILY_FORECAST_CTE) + """
SELECT meter_id, horizon, CAST(date AS TIMESTAMP) + h.hour * INTERVAL 1 HOUR AS ts,
       value / 24 * CASE WHEN h.hour BETWEEN 6 AND 9 OR h.hour BETWEEN 18 AND 22 THEN 1.4
                         WHEN h.hour = 23 OR h.hour <= 5 THEN 0.3 ELSE 1.0 END AS value
FROM daily_fc CROSS JOIN range(24) h(hour)"""

FORECAST_SUMMARY_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE, DAY_FACTORS_CTE, DAILY_FORECAST_CTE) + """
SELECT d.meter_id, d.horizon, d.target_month, sum(d.value) AS total, sum(d.value) / count(*) AS daily_avg,
       CAST(count(*) AS INTEGER) AS days, CAST(count(*) * 24 AS INTEGER) AS hours,
       CAST(any_value(f.confidence) AS DOUBLE) AS confidence, any_value(f.method) AS method
FROM daily_fc d JOIN forecasts f USING (meter_id, horizon)
GROUP BY d.meter_id, d.horizon, d.target_month"""

FORECAST_BAND_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE) + """
SELECT meter_id, horizon, target_month, value,
       value - value * (1 - round(confidence * 100) / 100) * 0.5 AS lower,
       value + value * (1 - round(confidence * 100) / 100) * 0.5 AS upper
FROM forecasts"""

TREND_RESIDUALS_SQL = _with(VALID_CTE, MONTHLY_CTE, FORECAST_CTE) + """,
indexed AS (
  SELECT meter_id, month_start, total, row_number() OVER (PARTITION BY meter_id ORDER BY month_start) - 1 AS idx,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM monthly
),
fit AS (
  SELECT meter_id, max(n) AS n, regr_slope(total, idx) AS slope, regr_intercept(total, idx) AS intercept
  FROM indexed GROUP BY meter_id HAVING count(*) >= 2
)
SELECT i.meter_id, 0 AS horizon, CAST(i.idx AS INTEGER) AS idx, i.month_start, i.total,
       f.intercept + f.slope * i.idx AS fitted, i.total - (f.intercept + f.slope * i.idx) AS residual,
       f.slope, f.intercept
FROM indexed i JOIN fit f USING (meter_id)
UNION ALL
SELECT f.meter_id, fc.horizon, CAST(f.n AS INTEGER), fc.target_month, fc.value,
       f.intercept + f.slope * f.n, fc.value - (f.intercept + f.slope * f.n), f.slope, f.intercept
FROM fit f JOIN forecasts fc USING (meter_id)"""

STANDARDIZE_MONTHLY_SQL = _with(VALID_CTE, MONTHLY_CTE, STANDARD_CTE) + """
SELECT meter_id, month_start, total, mean, scale, z FROM zs"""

TRAINING_SEQUENCES_SQL = _with(VALID_CTE, MONTHLY_CTE, STANDARD_CTE) + """
SELECT meter_id, month_start, x1, x2, x3, label FROM (
  SELECT meter_id, month_start, lag(z, 3) OVER w AS x1, lag(z, 2) OVER w AS x2, lag(z, 1) OVER w AS x3, z AS label
  FROM zs WINDOW w AS (PARTITION BY meter_id ORDER BY month_start)
) WHERE x1 IS NOT NULL"""

LATEST_SEQUENCE_SQL = _with(VALID_CTE, MONTHLY_CTE, STANDARD_CTE) + """
SELECT meter_id, month_start AS last_month, coalesce(l2, z) AS s1, coalesce(l1, z) AS s2, z AS s3 FROM (
  SELECT meter_id, month_start, z, lag(z, 1) OVER w AS l1, lag(z, 2) OVER w AS l2,
         row_number() OVER (PARTITION BY meter_id ORDER BY month_start DESC) AS r
  FROM zs WINDOW w AS (PARTITION BY meter_id ORDER BY month_start)
) WHERE r = 1"""

TRAINING_SPLIT_SQL = _with(VALID_CTE, MONTHLY_CTE, STANDARD_CTE) + """,
samples AS (
  SELECT meter_id, month_start FROM (
    SELECT meter_id, month_start, lag(z, 3) OVER (PARTITION BY meter_id ORDER BY month_start) AS x1 FROM zs
  ) WHERE x1 IS NOT NULL
)
SELECT meter_id, month_start,
       CASE WHEN n <= 5 OR r <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY month_start) AS r,
             count(*) OVER (PARTITION BY meter_id) AS n FROM samples)"""

METER_GAP_REPORT_SQL = _BASE + """,
spans AS (
  SELECT meter_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*) AS observed_months
  FROM monthly GROUP BY meter_id
),
grid AS (
  SELECT s.meter_id, CAST(g.m AS DATE) AS month_start
  FROM spans s, LATERAL generate_series(CAST(s.first_month AS TIMESTAMP), CAST(s.last_month AS TIMESTAMP),
                                        INTERVAL 1 MONTH) g(m)
),
gaps AS (
  SELECT g.meter_id, list_sort(list(g.month_start)) AS missing
  FROM grid g ANTI JOIN monthly m ON m.meter_id = g.meter_id AND m.month_start = g.month_start
  GROUP BY g.meter_id
)
SELECT s.meter_id, s.first_month, s.last_month, s.observed_months,
       CAST(coalesce(len(gp.missing), 0) AS BIGINT) AS missing_count,
       coalesce(gp.missing, CAST([] AS DATE[])) AS missing_months
FROM spans s LEFT JOIN gaps gp USING (meter_id)"""

METER_WEEK_PROFILE_SQL = _with(VALID_CTE) + """
SELECT meter_id, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS readings, avg(consumption) AS mean_consumption
FROM valid GROUP BY ALL"""

METER_ANOMALY_DAYS_SQL = _with(VALID_CTE) + """
SELECT meter_id, date, total, usual, threshold
FROM (SELECT meter_id, CAST(ts AS DATE) AS date, sum(consumption) AS total FROM valid GROUP BY ALL) days
JOIN (SELECT meter_id, quantile_disc(total, 0.5) AS usual, quantile_disc(total, 0.95) AS threshold
      FROM (SELECT meter_id, CAST(ts AS DATE) AS date, sum(consumption) AS total FROM valid GROUP BY ALL)
      GROUP BY meter_id) limits USING (meter_id)
WHERE total - threshold > 1e-9 * abs(threshold)"""

METER_MONTH_REVISIONS_SQL = _with(VALID_CTE) + """,
batches AS (SELECT upload_id, max(loaded_at) AS loaded_at FROM meter_readings GROUP BY upload_id),
added AS (
  SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, upload_id, loaded_at,
         count(*) AS readings, sum(consumption) AS added
  FROM valid JOIN batches USING (upload_id) GROUP BY ALL)
SELECT meter_id, month_start, CAST(row_number() OVER w AS INTEGER) AS revision, upload_id, loaded_at, readings, added,
       sum(added) OVER w AS total
FROM added
WINDOW w AS (PARTITION BY meter_id, month_start ORDER BY loaded_at, upload_id)"""
