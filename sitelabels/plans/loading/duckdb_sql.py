"""DuckDB reference queries for the output of the loading jobs, used in tests."""

from sitelabels.plans.core.duckdb_sql import code, number, unit
from sitelabels.plans.reports.duckdb_sql import DETECTS_REPORT_SQL, detects_table_sql


def _stored_counts_sql(table: str, code_columns: str, unit_columns: str = "") -> str:
    change_conditions = [
        f"{column} != {code(column)}" for column in code_columns.split()
    ]
    change_conditions += [
        f"{column} != {unit(column)}" for column in unit_columns.split()
    ]
    return f"""
SELECT '{table}' AS table_name, facility_id, count(*) AS stored_rows,
       count(*) FILTER ({" OR ".join(change_conditions)}) AS respelled_rows
FROM {table} GROUP BY facility_id
"""


LOAD_FACILITY_STORE_SQL = "UNION ALL".join(
    [
        _stored_counts_sql(
            "samples",
            "sys_sample_code sys_loc_code task_code sample_type_code parent_sample_code matrix_code",
            "depth_unit",
        ),
        _stored_counts_sql("tests", "analytic_method fraction"),
        _stored_counts_sql(
            "results",
            "cas_rn detect_flag reportable_result result_type_code validated_yn",
            "result_unit",
        ),
        _stored_counts_sql("locations", "sys_loc_code subfacility_code"),
        _stored_counts_sql("coordinates", "sys_loc_code coord_type_code"),
    ]
)

_RESULT_PROBLEMS_SQL = f"""
SELECT result_id, facility_id, result_text, concat_ws('|',
    CASE WHEN NOT EXISTS (FROM tests t WHERE t.test_id = r.test_id AND t.facility_id = r.facility_id)
        THEN 'no_test' END,
    CASE WHEN NOT EXISTS (FROM analytes a WHERE {code("a.cas_rn")} = {code("r.cas_rn")}) THEN 'unknown_analyte' END,
    CASE WHEN {number("result_text")} IS NULL THEN 'bad_number' END,
    CASE WHEN {number("result_text")} < 0 THEN 'negative_value' END,
    CASE WHEN result_unit IS NULL OR {code("result_unit")} NOT IN (
        SELECT '%' UNION SELECT {code("from_unit")} FROM unit_factors UNION SELECT {code("to_unit")} FROM unit_factors
    ) THEN 'unknown_unit' END,
    CASE WHEN detect_flag IS NULL OR {code("detect_flag")} NOT IN ('Y', 'N') THEN 'bad_detect_flag' END,
    CASE WHEN {code("reportable_result")} LIKE 'Y%' AND {code("reportable_result")} != 'YES'
        THEN 'ambiguous_reportable' END) AS problems
FROM results r
"""

VALIDATE_RESULTS_SQL = f"SELECT * FROM ({_RESULT_PROBLEMS_SQL}) WHERE problems != ''"

_RESULT_FIELDS = """result_id, facility_id, test_id, cas_rn, result_text, result_unit, detect_flag, reportable_result,
                    result_type_code, validated_yn, reporting_qualifier, interpreted_qualifiers"""

LATEST_REVISIONS_SQL = """
FROM result_revisions QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC, revision_id DESC) = 1
"""

MERGE_RESULT_REVISIONS_SQL = f"""
SELECT {_RESULT_FIELDS}, revision_id, revised_at AS changed_at
FROM ({LATEST_REVISIONS_SQL}) WHERE {code("change_type")} != 'DELETE'
UNION ALL
SELECT {_RESULT_FIELDS}, NULL, loaded_at FROM results ANTI JOIN result_revisions USING (result_id)
"""

RESULT_HISTORY_SQL = f"""
SELECT result_id, row_number() OVER versions::INT AS version_no, revision_id, valid_from,
       lead(valid_from) OVER versions AS valid_to, is_deleted, result_text, result_unit, detect_flag, validated_yn
FROM (
    SELECT DISTINCT *, revised_at AS valid_from, {code("change_type")} = 'DELETE' AS is_deleted FROM result_revisions
    UNION ALL BY NAME
    SELECT *, loaded_at AS valid_from, false AS is_deleted FROM results SEMI JOIN result_revisions USING (result_id)
)
WINDOW versions AS (PARTITION BY result_id ORDER BY revised_at NULLS FIRST, revision_id)
"""

_RESULTS_AT_YEAR_END_SQL = f"""(
FROM (
    FROM (
        SELECT *, 'PUT' AS change_type FROM results WHERE loaded_at < '2024-01-01'
        UNION ALL BY NAME
        FROM result_revisions WHERE received_at < '2024-01-01'
    )
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
WHERE {code("change_type")} != 'DELETE'
)"""

DETECTS_REPORT_AS_OF_SQL = detects_table_sql(results=_RESULTS_AT_YEAR_END_SQL)

_REVISED_RESULTS_SQL = (
    f"(SELECT *, changed_at AS loaded_at FROM ({MERGE_RESULT_REVISIONS_SQL}))"
)

_OCCUPIED_SLOTS_SQL = """[
    (i, chem_cells[i], label_cells[i], value_cells[i], level_cells[i], detect_cells[i], exceed_cells[i])
    FOR i IN range(1, len(chem_cells) + 1) IF detect_cells[i] != ''
]"""

REFRESH_LABEL_TABLE_SQL = f"""
WITH earlier AS (SELECT *, {_OCCUPIED_SLOTS_SQL} AS held FROM ({DETECTS_REPORT_SQL})),
later AS (SELECT *, {_OCCUPIED_SLOTS_SQL} AS held FROM ({detects_table_sql(results=_REVISED_RESULTS_SQL)}))
SELECT coalesce(e.sample_id, l.sample_id) AS sample_id, coalesce(e.units, l.units) AS units,
       coalesce(e.facility_id, l.facility_id) AS facility_id, coalesce(e.sys_loc_code, l.sys_loc_code) AS sys_loc_code,
       CASE WHEN e.held IS NULL THEN 'added' WHEN l.held IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       len(e.held)::INT AS old_results, len(l.held)::INT AS new_results
FROM earlier e FULL JOIN later l ON e.sample_id = l.sample_id AND e.units IS NOT DISTINCT FROM l.units
WHERE e.held IS DISTINCT FROM l.held
"""
