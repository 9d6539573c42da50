"""DuckDB SQL reference implementations of the quality checks, used as test oracles."""

from sitelabels.plans.core.duckdb_sql import (
    GOVERNING_ORDER_SQL,
    GROUP_MEMBERS_SQL,
    SCREENED_ROWS_SQL,
    SERIES_KEYS_SQL,
    cast_doubles_sql,
    flat_results_sql,
    scaled_integer_sql,
)

_COMPARABLE_RESULTS_SQL = f"""
SELECT *, {scaled_integer_sql("result_value")} AS amount FROM ({SCREENED_ROWS_SQL})
WHERE detect_flag IN ('Y', 'N') AND result_value > 0 AND result_unit = 'ug/l'
QUALIFY row_number() OVER (PARTITION BY sample_id, cas_rn, match_fraction ORDER BY {GOVERNING_ORDER_SQL}) = 1
"""

FIELD_DUPLICATE_PRECISION_SQL = f"""
WITH kept AS ({_COMPARABLE_RESULTS_SQL})
SELECT d.sample_id AS duplicate_sample_id, cas_rn, match_fraction, facility_id, p.sample_id AS primary_sample_id,
       p.result_value::DOUBLE AS primary_value, d.result_value::DOUBLE AS duplicate_value,
       CASE WHEN p.detected AND d.detected THEN 200 * abs(p.amount - d.amount) / (p.amount + d.amount) END
           AS percent_difference,
       CASE WHEN p.detected != d.detected THEN 'one_sided'
            WHEN 200 * abs(p.amount - d.amount) > 30 * (p.amount + d.amount) THEN 'fail' ELSE 'pass' END AS outcome
FROM kept d JOIN kept p USING (facility_id, cas_rn, match_fraction)
WHERE d.sample_type_code = 'FD' AND p.sample_type_code = 'N' AND p.sys_sample_code = d.parent_sample_code
    AND (p.detected OR d.detected)
"""

DISSOLVED_ABOVE_TOTAL_SQL = f"""
WITH kept AS ({_COMPARABLE_RESULTS_SQL})
SELECT sample_id, cas_rn, facility_id, d.result_value::DOUBLE AS dissolved_value, t.result_value::DOUBLE AS total_value,
       t.detected AS total_detected, d.amount / t.amount AS dissolved_ratio, 5 * d.amount > 6 * t.amount AS implausible
FROM kept d JOIN kept t USING (sample_id, cas_rn, facility_id)
WHERE d.match_fraction = 'D' AND d.detected AND t.match_fraction = 'T'
"""

BLANK_CONTAMINATION_SQL = f"""
WITH hits AS (
    SELECT facility_id, cas_rn, sample_date::DATE AS sample_day, max(result_value) AS blank_value,
           first(result_id ORDER BY result_value DESC, result_id) AS blank_result_id
    FROM ({flat_results_sql()})
    WHERE sample_type_code IN ('TB', 'EB') AND result_type_code = 'TRG' AND reportable_result = 'YES'
        AND detect_flag = 'Y' AND result_value > 0 AND result_unit = 'ug/l'
    GROUP BY ALL
)
SELECT result_id, facility_id, sample_id, cas_rn, sample_day, {cast_doubles_sql("result_value")}, blank_result_id,
       {cast_doubles_sql("blank_value")}, {scaled_integer_sql("r.result_value")} <= 5 * {scaled_integer_sql("hits.blank_value")} AS suspect
FROM ({SCREENED_ROWS_SQL}) r JOIN hits USING (facility_id, cas_rn, sample_day)
WHERE detected AND result_value IS NOT NULL AND result_unit = 'ug/l'
"""

COMPETING_RESULTS_SQL = f"""
SELECT sample_id, cas_rn, match_fraction, facility_id, count(*) AS result_count, count(DISTINCT test_id) AS test_count,
       count(DISTINCT analytic_method) AS method_count,
       CASE WHEN method_count > 1 THEN 'several_methods' WHEN test_count > 1 THEN 'rerun' ELSE 'reloaded' END AS cause,
       count(DISTINCT (detect_flag, result_unit, result_value)) = 1 AS agree,
       count(DISTINCT exceeds) = 2 AS flag_conflict, last(result_id ORDER BY loaded_at, result_id) AS newest_result_id
FROM ({SCREENED_ROWS_SQL}) GROUP BY sample_id, cas_rn, match_fraction, facility_id HAVING count(*) > 1
"""

SUSPECT_RESULTS_SQL = f"""
WITH detects AS (
    SELECT *, {scaled_integer_sql("result_value")} AS amount FROM ({SCREENED_ROWS_SQL})
    WHERE detected AND sys_loc_code IS NOT NULL AND result_value > 0 AND result_unit = 'ug/l'
),
medians AS (
    SELECT {SERIES_KEYS_SQL}, len(amounts) AS detect_count,
           amounts[(len(amounts) + 1) // 2] + amounts[len(amounts) // 2 + 1] AS twice_median
    FROM (SELECT {SERIES_KEYS_SQL}, list(amount ORDER BY amount) AS amounts FROM detects GROUP BY ALL)
)
SELECT result_id, {SERIES_KEYS_SQL}, {cast_doubles_sql("result_value")}, twice_median / 2e17 AS median_value, detect_count,
       CASE WHEN amount >= 50 * twice_median THEN 'high' ELSE 'low' END AS direction
FROM detects JOIN medians USING ({SERIES_KEYS_SQL})
WHERE detect_count >= 5 AND (amount >= 50 * twice_median OR 200 * amount <= twice_median)
"""

LIMITS_ABOVE_LEVEL_SQL = f"""
SELECT sample_id, facility_id, sys_loc_code, count(*) AS blind_count,
       string_agg(DISTINCT cas_rn, '|' ORDER BY cas_rn) AS blind_analytes,
       max(result_value::DOUBLE / action_level::DOUBLE) AS worst_ratio,
       count(DISTINCT cas_rn) FILTER (resolved IS NOT TRUE) AS unresolved_count, NOT any_detect AS looks_clean
FROM (
    SELECT *, bool_or(detected) OVER (PARTITION BY sample_id) AS any_detect,
           bool_or(detected OR (detect_flag = 'N' AND result_value <= action_level))
               OVER (PARTITION BY sample_id, cas_rn) AS resolved
    FROM ({SCREENED_ROWS_SQL})
)
WHERE detect_flag = 'N' AND action_level > 0 AND result_value > action_level
GROUP BY ALL
"""

MISSING_GROUP_MEMBERS_SQL = f"""
WITH reported AS (
    SELECT DISTINCT sample_id, analytic_method, match_fraction, facility_id, task_code, cas_rn, true AS present
    FROM ({SCREENED_ROWS_SQL})
)
SELECT sample_id, analytic_method, match_fraction, facility_id, task_code, count(*) AS expected_count,
       count(present) AS reported_count,
       string_agg(cas_rn, '|' ORDER BY cas_rn) FILTER (present IS NULL) AS missing_analytes
FROM (SELECT DISTINCT * EXCLUDE (cas_rn, present) FROM reported)
JOIN (FROM ({GROUP_MEMBERS_SQL}) WHERE grp_name = 'WATER') USING (analytic_method, match_fraction)
LEFT JOIN reported USING (sample_id, analytic_method, match_fraction, facility_id, task_code, cas_rn)
GROUP BY ALL HAVING count(present) < count(*)
"""

VALIDATION_BACKLOG_SQL = f"""
SELECT facility_id, task_code, count(*) AS result_count, count(*) FILTER (pending) AS pending_count,
       count(*) FILTER (pending AND exceeds) AS pending_exceedances,
       count(DISTINCT sample_id) FILTER (pending) AS pending_samples,
       ((SELECT max(loaded_at) FROM results)::DATE - (min(loaded_at) FILTER (pending))::DATE)::INT
           AS oldest_pending_days,
       NOT bool_or(pending) AS releasable
FROM (SELECT *, validated_yn IS DISTINCT FROM 'Y' AS pending FROM ({SCREENED_ROWS_SQL}))
GROUP BY facility_id, task_code
"""
