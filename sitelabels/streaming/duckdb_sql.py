"""DuckDB reference queries that tests use to verify each stream's output after all input is processed."""

from sitelabels.plans.core.duckdb_sql import (
    SCREENED_ROWS_SQL,
    code,
    cast_doubles_sql,
    labelled_rows_sql,
)
from sitelabels.plans.loading.duckdb_sql import LATEST_REVISIONS_SQL
from sitelabels.plans.reports.duckdb_sql import DETECTS_REPORT_SQL

STREAM_EXCEEDANCE_ALERTS_SQL = f"""
SELECT result_id, facility_id, sys_loc_code, sys_sample_code, chemical_name, result_label, result_unit,
       {cast_doubles_sql("action_level")}, loaded_at, (loaded_at::DATE - sample_day)::INT AS delay_days
FROM ({labelled_rows_sql(SCREENED_ROWS_SQL)}) WHERE exceeds
"""

STREAM_SAMPLE_STATUS_SQL = f"""
SELECT sample_id, facility_id,
       CASE WHEN bool_or(exceeds) THEN 'exceeding' WHEN bool_or(detected) THEN 'detected'
            WHEN bool_or(detect_flag = 'N') THEN 'clean' ELSE 'unknown' END AS status,
       count(*) AS result_count, count(*) FILTER (detected) AS detect_count, count(*) FILTER (exceeds) AS exceed_count,
       count(*) FILTER (validated_yn IS DISTINCT FROM 'Y') AS pending_count, max(loaded_at) AS last_loaded_at
FROM ({SCREENED_ROWS_SQL}) GROUP BY ALL
"""

STREAM_LABEL_TABLE_SQL = DETECTS_REPORT_SQL

STREAM_LATEST_REVISIONS_SQL = f"""
SELECT result_id, revision_id, facility_id, {code("change_type")} = 'DELETE' AS is_deleted, result_text, result_unit,
       detect_flag, validated_yn, revised_at, revision_count
FROM ({LATEST_REVISIONS_SQL})
JOIN (SELECT result_id, count(DISTINCT revision_id) AS revision_count FROM result_revisions GROUP BY ALL)
    USING (result_id)
"""

STREAM_REVISION_ACTIVITY_SQL = f"""
SELECT facility_id, date_trunc('week', revised_at)::DATE AS week_start, count(*) AS revision_count,
       count(*) FILTER ({code("change_type")} = 'DELETE') AS delete_count,
       count(*) FILTER ({code("change_type")} != 'DELETE' AND {code("validated_yn")} = 'Y') AS validated_count,
       count(*) FILTER (received_at > revised_at + INTERVAL 168 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM result_revisions) GROUP BY ALL
"""

STREAM_VALIDATION_LAG_SQL = f"""
SELECT DISTINCT revision_id, result_id, facility_id, (revised_at::DATE - loaded_at::DATE)::INT AS lag_days,
       {code("v.detect_flag")} IS DISTINCT FROM {code("r.detect_flag")} AS flag_changed,
       v.result_text IS DISTINCT FROM r.result_text AS text_changed
FROM result_revisions v JOIN results r USING (result_id, facility_id)
WHERE {code("change_type")} = 'PUT' AND {code("v.validated_yn")} = 'Y' AND {code("r.validated_yn")} IS DISTINCT FROM 'Y'
    AND revised_at BETWEEN loaded_at AND loaded_at + INTERVAL 2160 HOURS
"""
