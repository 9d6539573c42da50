"""DuckDB SQL reference implementations of the time series jobs, mostly simple self-joins, used in parity tests."""

from sitelabels.plans.core.duckdb_sql import (
    DAILY_ROWS_SQL,
    SCREENED_ROWS_SQL,
    SERIES_KEYS_SQL,
    cast_doubles_sql,
    scaled_integer_sql,
)

MONITORING_GAPS_SQL = f"""
WITH visits AS (
    SELECT facility_id, sys_loc_code, sample_day AS last_day, bool_or(exceeds) AS was_exceeding
    FROM ({SCREENED_ROWS_SQL}) WHERE sys_loc_code IS NOT NULL AND sample_day IS NOT NULL GROUP BY ALL
)
SELECT facility_id, sys_loc_code, last_day,
       lead(last_day) OVER (PARTITION BY facility_id, sys_loc_code ORDER BY last_day) AS next_day,
       (coalesce(next_day, max(last_day) OVER ()) - last_day)::INT AS gap_days, was_exceeding
FROM visits QUALIFY gap_days > 365
"""

CHANGES_SINCE_LAST_VISIT_SQL = f"""
WITH days AS ({DAILY_ROWS_SQL})
SELECT {SERIES_KEYS_SQL}, d.sample_day, d.result_value::DOUBLE AS result_value, max(e.sample_day) AS previous_day,
       arg_max(e.result_value, e.sample_day)::DOUBLE AS previous_value,
       d.detected AND NOT bool_or(e.detected) AS first_detection,
       d.detected AND coalesce(bool_and(d.result_value > e.result_value) FILTER (e.detected), false) AS new_maximum,
       d.exceeds AND NOT arg_max(e.exceeds, e.sample_day) AS became_exceeding,
       NOT d.exceeds AND arg_max(e.exceeds, e.sample_day) AS stopped_exceeding
FROM days d JOIN days e USING ({SERIES_KEYS_SQL})
WHERE e.sample_day < d.sample_day
GROUP BY {SERIES_KEYS_SQL}, d.sample_day, d.result_value, d.detected, d.exceeds
HAVING first_detection OR new_maximum OR became_exceeding OR stopped_exceeding
"""

EXCEEDANCE_EPISODES_SQL = f"""
WITH days AS (
    SELECT *, row_number() OVER by_day AS day_no, count(*) OVER (PARTITION BY {SERIES_KEYS_SQL}) AS day_total,
           lead(sample_day) OVER by_day AS next_day, count(*) FILTER (NOT exceeds) OVER by_day AS days_below
    FROM ({DAILY_ROWS_SQL}) WINDOW by_day AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY sample_day)
),
episodes AS (
    SELECT {SERIES_KEYS_SQL}, min(sample_day) AS first_day, max(sample_day) AS last_day, count(*) AS day_count,
           max(result_value)::DOUBLE AS peak_value, last(next_day ORDER BY sample_day) AS ended_day,
           min(day_no) AS first_no, day_total
    FROM days WHERE exceeds GROUP BY {SERIES_KEYS_SQL}, days_below, day_total
)
SELECT * EXCLUDE (first_no, day_total),
       coalesce(lead(first_no) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY first_no), day_total + 1) - first_no - day_count
           AS days_below_after
FROM episodes
"""

RUNNING_ANNUAL_AVERAGE_SQL = f"""
WITH days AS (SELECT *, {scaled_integer_sql("result_value")} * (1 + detected::INT) AS doubled FROM ({DAILY_ROWS_SQL}))
SELECT {SERIES_KEYS_SQL}, d.sample_day, count(*) AS window_count, sum(e.doubled) / 2e17 / count(*) AS annual_average,
       d.action_level::DOUBLE AS action_level,
       coalesce(bool_or(e.detected) AND sum(e.doubled) >= 2 * count(*) * {scaled_integer_sql("d.action_level")}, false)
           AS average_exceeds
FROM days d JOIN days e USING ({SERIES_KEYS_SQL})
WHERE d.sample_day - e.sample_day BETWEEN 0 AND 364
GROUP BY {SERIES_KEYS_SQL}, d.sample_day, d.action_level
"""

CONCENTRATION_TRENDS_SQL = f"""
WITH points AS (
    SELECT *, CASE WHEN detected THEN result_value ELSE 0 END AS amount FROM ({DAILY_ROWS_SQL})
    QUALIFY sample_day = max(sample_day) OVER (PARTITION BY {SERIES_KEYS_SQL}, year(sample_day), quarter(sample_day))
),
counts AS (
    SELECT {SERIES_KEYS_SQL}, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties, bool_or(found) AS found
    FROM (SELECT {SERIES_KEYS_SQL}, count(*) AS t, bool_or(detected) AS found FROM points GROUP BY {SERIES_KEYS_SQL}, amount)
    GROUP BY ALL
),
pairs AS (
    SELECT {SERIES_KEYS_SQL}, sum(sign(b.amount - a.amount))::BIGINT AS s,
           median((b.amount - a.amount)::DOUBLE * 365.25 / (b.sample_day - a.sample_day)) AS sen_slope
    FROM points a JOIN points b USING ({SERIES_KEYS_SQL}) WHERE a.sample_day < b.sample_day GROUP BY ALL
)
SELECT {SERIES_KEYS_SQL}, n AS point_count, s AS s_statistic,
       CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) END AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'increasing' WHEN z_score <= -1.96 THEN 'decreasing' ELSE 'none' END AS trend,
       sen_slope
FROM counts JOIN pairs USING ({SERIES_KEYS_SQL}) WHERE n >= 4 AND found
"""

ATTENUATION_RATES_SQL = f"""
SELECT {SERIES_KEYS_SQL}, point_count, decay_per_year, fitted_last,
       CASE WHEN decay_per_year > 0 THEN ln(2) / decay_per_year END AS half_life_years,
       CASE WHEN coalesce(action_level, 0) <= 0 THEN NULL WHEN fitted_last <= action_level THEN 0
            WHEN decay_per_year > 0 THEN ln(fitted_last / action_level) / decay_per_year END AS years_to_level
FROM (
    SELECT {SERIES_KEYS_SQL}, {cast_doubles_sql("action_level")}, count(*) AS point_count,
           CASE WHEN abs(regr_slope(y, t)) <= 1e-9 THEN 0 ELSE -regr_slope(y, t) END AS decay_per_year,
           exp(regr_intercept(y, t) + regr_slope(y, t) * max(t)) AS fitted_last
    FROM (
        SELECT *, ln(result_value::DOUBLE) AS y, (sample_day - DATE '2020-01-01') / 365.25::DOUBLE AS t
        FROM ({DAILY_ROWS_SQL}) WHERE detected AND result_value > 0
    )
    GROUP BY ALL HAVING count(*) >= 4 AND count(DISTINCT result_value) >= 2
)
"""

RELEASE_CONTROL_CHARTS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT {SERIES_KEYS_SQL}, sample_day, detected, {scaled_integer_sql("result_value")} * (1 + detected::INT) AS doubled,
           doubled / 2e17 AS chart_value, row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY sample_day) AS day_no
    FROM ({DAILY_ROWS_SQL}) WHERE result_value > 0
),
charts AS (
    SELECT {SERIES_KEYS_SQL}, 8::BIGINT AS day_no, avg(chart_value) AS baseline_mean,
           stddev_samp(chart_value) AS baseline_sd, avg(chart_value) AS cusum
    FROM days WHERE days.day_no <= 8 GROUP BY {SERIES_KEYS_SQL} HAVING bool_or(detected) AND min(doubled) < max(doubled)
    UNION ALL
    SELECT {SERIES_KEYS_SQL}, d.day_no, baseline_mean, baseline_sd,
           greatest(baseline_mean, cusum + chart_value - baseline_mean - baseline_sd)
    FROM charts c JOIN days d USING ({SERIES_KEYS_SQL}) WHERE d.day_no = c.day_no + 1
)
SELECT {SERIES_KEYS_SQL}, sample_day, chart_value, baseline_mean, baseline_sd, cusum,
       baseline_mean + 5 * baseline_sd AS control_limit,
       CASE WHEN NOT detected THEN 'none' WHEN chart_value > control_limit * (1 + 1e-9) THEN 'jump'
            WHEN cusum > control_limit * (1 + 1e-9) THEN 'drift' ELSE 'none' END AS signal
FROM charts JOIN days USING ({SERIES_KEYS_SQL}, day_no) WHERE day_no > 8
"""
