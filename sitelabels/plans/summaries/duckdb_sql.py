"""DuckDB reference queries for testing the summary jobs."""

from sitelabels.plans.core.duckdb_sql import (
    GOVERNING_ORDER_SQL,
    SCREENED_ROWS_SQL,
    cast_doubles_sql,
    action_levels_sql,
    screened_rows_sql,
    scaled_integer_sql,
)

_AMOUNT = scaled_integer_sql("result_value")
_LEVEL = scaled_integer_sql("action_level")

CLASSIFIED_LOCATIONS_SQL = f"""
SELECT facility_id, sys_loc_code,
       CASE WHEN bool_or(exceeds) THEN 'exceeding' WHEN bool_or(detected) THEN 'detected' ELSE 'clean' END AS status,
       max(millionths) / 1e6 AS peak_ratio,
       first(cas_rn ORDER BY millionths DESC, cas_rn) FILTER (millionths IS NOT NULL) AS driver_cas_rn,
       count(DISTINCT sample_id) AS sample_count, max(sample_day) AS last_day, x_coord, y_coord
FROM (
    SELECT *, CASE WHEN detected AND action_level > 0
        THEN sign(result_value) * ((2000000 * abs({_AMOUNT}) + {_LEVEL}) // (2 * {_LEVEL})) END AS millionths
    FROM ({SCREENED_ROWS_SQL}) WHERE sys_loc_code IS NOT NULL
)
GROUP BY ALL
"""

LOCATION_STATUS_SQL = f"SELECT * REPLACE ({cast_doubles_sql('x_coord', 'y_coord')}) FROM ({CLASSIFIED_LOCATIONS_SQL})"

TOP_EXCEEDANCE_LOCATIONS_SQL = f"""
SELECT facility_id, cas_rn,
       row_number() OVER (PARTITION BY facility_id, cas_rn ORDER BY peaks.result_value DESC, sys_loc_code)::INT
           AS place,
       sys_loc_code, result_id, {cast_doubles_sql("result_value", "action_level")}, sample_day, exceed_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY facility_id, cas_rn, sys_loc_code) AS exceed_count
    FROM ({SCREENED_ROWS_SQL}) WHERE exceeds AND result_unit = 'ug/l' AND sys_loc_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id, cas_rn, sys_loc_code ORDER BY result_value DESC, result_id) = 1
) peaks
QUALIFY place <= 5
"""

AREA_ROLLUP_SQL = f"""
SELECT CASE grouping(facility_id, subfacility_code, task_code)
           WHEN 0 THEN 'task' WHEN 1 THEN 'area' WHEN 3 THEN 'facility' ELSE 'all' END AS total_level,
       facility_id, subfacility_code, task_code, count(*) AS result_count, count(*) FILTER (exceeds) AS exceed_count,
       count(DISTINCT sample_id) AS sample_count, count(DISTINCT sample_id) FILTER (detected) AS detected_samples,
       count(DISTINCT place) AS location_count, count(DISTINCT place) FILTER (exceeds) AS exceeding_locations
FROM (SELECT *, facility_id || '/' || sys_loc_code AS place FROM ({SCREENED_ROWS_SQL}))
GROUP BY ROLLUP (facility_id, subfacility_code, task_code) HAVING count(*) > 0
"""

ANALYTE_SUMMARY_SQL = f"""
SELECT facility_id, cas_rn, match_fraction, result_unit, count(*) AS result_count,
       count(*) FILTER (detected) AS detect_count, count(*) FILTER (exceeds) AS exceed_count,
       count(DISTINCT sys_loc_code) AS location_count, avg(detected::INT) AS detect_frequency,
       min(found)::DOUBLE AS min_detect, median(found::DOUBLE) AS median_detect, avg(found::DOUBLE) AS mean_detect,
       max(found)::DOUBLE AS max_detect,
       first(sys_loc_code ORDER BY found DESC, result_id) FILTER (found IS NOT NULL) AS max_location,
       (min(result_value) FILTER (detect_flag = 'N'))::DOUBLE AS min_limit,
       (max(result_value) FILTER (detect_flag = 'N'))::DOUBLE AS max_limit
FROM (SELECT *, CASE WHEN detected THEN result_value END AS found FROM ({SCREENED_ROWS_SQL}))
GROUP BY ALL
"""

TOXIC_EQUIVALENTS_SQL = f"""
SELECT sample_id, facility_id, sys_loc_code, count(*) AS analyte_count, count(*) FILTER (detected) AS detect_count,
       sum(weighted * detected::INT) AS equivalent_zero, sum(weighted * (1 + detected::INT) / 2) AS equivalent_half,
       sum(weighted) AS equivalent_full
FROM (
    SELECT *, equivalence_factor::DOUBLE * result_value::DOUBLE AS weighted
    FROM ({screened_rows_sql("SOILS", report_unit="ug/kg")})
    WHERE detect_flag IN ('Y', 'N') AND result_unit = 'ug/kg' AND weighted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sample_id, cas_rn ORDER BY {GOVERNING_ORDER_SQL}) = 1
)
GROUP BY ALL
"""

ALL_LEVEL_SETS_SCREENING_SQL = f"""
SELECT facility_id, action_level_code, cas_rn, count(*) AS compared_count, count(*) FILTER (reaches) AS exceed_count,
       count(DISTINCT sample_id) FILTER (reaches) AS exceeding_samples,
       count(DISTINCT sys_loc_code) FILTER (reaches) AS exceeding_locations
FROM (
    SELECT r.*, action_level_code, detected AND result_value >= l.action_level AS reaches
    FROM ({SCREENED_ROWS_SQL}) r JOIN ({action_levels_sql()}) l USING (cas_rn, result_unit)
    WHERE result_value IS NOT NULL AND l.action_level IS NOT NULL
)
GROUP BY ALL
"""

LEVEL_SET_CHANGE_IMPACT_SQL = f"""
SELECT result_id, n.facility_id, n.sys_loc_code, n.cas_rn, n.result_value::DOUBLE AS result_value,
       o.action_level::DOUBLE AS old_level, n.action_level::DOUBLE AS new_level,
       CASE WHEN n.exceeds THEN 'newly_exceeding' ELSE 'no_longer_exceeding' END AS change_kind,
       n.sys_loc_code IS NOT NULL AND bool_or(o.exceeds) OVER place != bool_or(n.exceeds) OVER place AS location_changes
FROM ({screened_rows_sql(level_set="WATER-2016")}) o JOIN ({SCREENED_ROWS_SQL}) n USING (result_id)
WINDOW place AS (PARTITION BY n.facility_id, n.sys_loc_code, n.cas_rn)
QUALIFY o.exceeds != n.exceeds
"""

FREQUENT_EXCEEDANCES_SQL = f"""
SELECT *, sum(approx_count) OVER ()::BIGINT AS total_count
FROM (
    SELECT facility_id, sys_loc_code, cas_rn, count(*) AS approx_count
    FROM ({SCREENED_ROWS_SQL}) WHERE exceeds AND sys_loc_code IS NOT NULL GROUP BY ALL
)
QUALIFY 1000 * approx_count >= total_count
"""
