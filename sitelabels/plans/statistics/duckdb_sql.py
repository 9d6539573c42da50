"""DuckDB reference queries for testing the statistics that have a closed form."""

from sitelabels.plans.core.duckdb_sql import DAILY_ROWS_SQL

_GROUP_KEYS = "facility_id, cas_rn, match_fraction"

CENSORED_MEANS_SQL = f"""
WITH days AS (SELECT *, count(*) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY result_value) AS n FROM ({DAILY_ROWS_SQL})),
steps AS (SELECT {_GROUP_KEYS}, result_value AS x, n, count(*) AS d FROM days WHERE detected GROUP BY ALL),
curve AS (
    SELECT *, coalesce(product((n - d) / n) OVER (
        PARTITION BY {_GROUP_KEYS} ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS f
    FROM steps
),
masses AS (SELECT *, f - lag(f, 1, 0) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY x) AS mass FROM curve)
SELECT {_GROUP_KEYS}, count(*) AS value_count, count(*) FILTER (detected) AS detect_count, km_mean,
       avg(result_value::DOUBLE * (1 + detected::INT) / 2) AS half_limit_mean
FROM days JOIN (SELECT {_GROUP_KEYS}, sum(x::DOUBLE * mass) AS km_mean FROM masses GROUP BY ALL) USING ({_GROUP_KEYS})
GROUP BY ALL
"""

BACKGROUND_THRESHOLDS_SQL = f"""
WITH RECURSIVE trims AS (
    SELECT {_GROUP_KEYS}, count(*) AS value_count, 0 AS round_count, list(ln(result_value::DOUBLE)) AS logs
    FROM ({DAILY_ROWS_SQL}) WHERE detected AND result_value > 0 GROUP BY {_GROUP_KEYS} HAVING count(*) >= 8
    UNION ALL
    SELECT {_GROUP_KEYS}, value_count, round_count + 1, [x FOR x IN logs IF x <= cutoff]
    FROM (SELECT *, list_avg(logs) + 2 * list_stddev_samp(logs) + 1e-9 AS cutoff FROM trims)
    WHERE list_max(logs) > cutoff
)
SELECT {_GROUP_KEYS}, value_count, len(logs) AS kept_count, round_count, exp(list_avg(logs)) AS geometric_mean,
       exp(list_avg(logs) + 2 * list_stddev_samp(logs)) AS background_threshold
FROM trims QUALIFY round_count = max(round_count) OVER (PARTITION BY {_GROUP_KEYS})
"""

ANALYTE_CORRELATIONS_SQL = f"""
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id, cas_rn) AS visits
    FROM ({DAILY_ROWS_SQL}) WHERE detected AND match_fraction = 'T' AND result_value > 0
)
SELECT facility_id, a.cas_rn AS cas_a, b.cas_rn AS cas_b, count(*) AS both_count,
       a.visits + b.visits - count(*) AS either_count, both_count / either_count AS jaccard,
       CASE WHEN count(DISTINCT a.result_value) > 1 AND count(DISTINCT b.result_value) > 1
           THEN corr(ln(a.result_value::DOUBLE), ln(b.result_value::DOUBLE)) END AS log_correlation
FROM found a JOIN found b USING (facility_id, sys_loc_code, sample_day)
WHERE a.cas_rn < b.cas_rn
GROUP BY facility_id, a.cas_rn, b.cas_rn, a.visits, b.visits HAVING count(*) >= 5
"""
