"""Batch processing of saved report requests.

Requests are joined to the data rather than looped over, so one scan of the results serves hundreds of
them. Only the final write runs per request, because the number of columns varies by report.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitelabels.concurrency import run_concurrently
from sitelabels.keys import LOCATION_KEYS, MEMBER_KEYS
from sitelabels.operators.layout import add_location_widths, required_slot_count
from sitelabels.operators.results import (
    cast_coordinates,
    convert_results,
    join_location_details,
)
from sitelabels.operators.screening import (
    flag_exceedances,
    join_screening_levels,
    convert_action_levels,
)
from sitelabels.operators.selection import (
    join_display_names,
    filter_fraction,
    filter_sample_types,
    is_reportable,
)
from sitelabels.plans.core import stages
from sitelabels.plans.reports.depth import DEPTH_STYLE, build_depth_label_rows
from sitelabels.plans.reports.detects import (
    DETECTS_STYLE,
    build_detects_label_rows,
    add_detect_entries,
)
from sitelabels.plans.reports.fraction import (
    FRACTION_STYLE,
    build_fraction_label_rows,
    build_fraction_samples,
)
from sitelabels.plans.reports.report import SAMPLE_HEADER, LabelReport
from sitelabels.plans.reports.subfacility import (
    SUBFACILITY_STYLE,
    build_subfacility_label_rows,
    add_subfacility_location_names,
)
from sitelabels.plans.requests.parameters import (
    REPORT_KINDS,
    join_requests,
    resolve_members,
)
from sitelabels.sources import files
from sitelabels.sources.label_tables import write_label_table
from sitelabels.sources.stored import repartition_for_write
from sitelabels.sources.tables import (
    LabTables,
    Source,
    collect_lookup_rows,
    open_tables,
)
from sitelabels.sources.workspace import new_temp_path

# Method group and action level rows are duplicated per request, so this bounds the size of those lookups.
REQUESTS_PER_BATCH = 200

# Reports up to this size are sorted and written by a single task to avoid a shuffle.
MAX_SINGLE_FILE_ROWS = 20_000

# Staged rows grow many times larger when expanded into cells; small row groups let many tasks do that in parallel.
_STAGED_ROW_GROUP_BYTES = 2 * 1024**2

_SCOPE_KEYS = ["request_id"]
_STYLES_BY_KIND = dict(
    zip(
        REPORT_KINDS,
        (DETECTS_STYLE, SUBFACILITY_STYLE, FRACTION_STYLE, DEPTH_STYLE),
        strict=True,
    )
)
_EMPTY_REPORT_COUNTS = {
    "report_rows": 0,
    "placeholder_rows": 0,
    "result_cells": 0,
    "exceeding_cells": 0,
    "slot_count": 1,
}
_COUNTS_SCHEMA = ", ".join(
    f"{name} long" for name in ("request_id", "counted_at", *_EMPTY_REPORT_COUNTS)
)
_SCREENED_COLUMNS = [
    *_SCOPE_KEYS,
    *("report_kind", "t_or_d", "show_detects_only"),
    *SAMPLE_HEADER,
    *("matrix_code", "start_depth", "end_depth"),
    *MEMBER_KEYS,
    *(
        "result_id",
        "fraction",
        "chemical_name",
        "result_text",
        "result_value",
        "result_unit",
        "converted",
    ),
    *("reporting_qualifier", "interpreted_qualifiers", "detect_flag", "validated_yn"),
    *("action_level", "detected", "exceeds"),
]


def report_path(output_dir: str, request_id: int) -> str:
    """Return the output path of a request's flat label table."""
    return f"{output_dir}/request_{request_id}"


def requested_reports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build and write the report for every saved request, and return one row of counts per request.

    A report's directory appears only once it is complete, and rerunning with the same `output_dir` skips completed
    reports. Requests with an unknown kind, a null facility or a null group are rejected without failing the others.
    """
    output_dir = output_dir or new_temp_path(spark, "requested-reports")
    tables = open_tables(spark, source)
    completed_paths = {
        f"{output_dir}/{name}"
        for name in files.list_matching_names(spark, f"{output_dir}/request_*")
    }
    runnable = collect_lookup_rows(
        tables.read("report_requests").filter(_is_runnable())
    )
    pending = [
        request
        for request in runnable
        if report_path(output_dir, request.request_id) not in completed_paths
    ]
    # Sort by facility so that each batch reads only a few facilities.
    for batch in batched(
        sorted(pending, key=attrgetter("facility_id")), REQUESTS_PER_BATCH
    ):
        _process_request_batch(tables, batch, output_dir)

    counts_history = spark.read.schema(_COUNTS_SCHEMA).json(
        [_counts_path(output_dir)] if runnable else []
    )
    latest_counts = counts_history.groupBy("request_id").agg(
        F.max(F.struct("counted_at", *_EMPTY_REPORT_COUNTS)).alias("counts")
    )
    requests_with_counts = tables.read("report_requests").join(
        latest_counts, "request_id", "left"
    )
    status = F.when(_is_runnable(), "done").otherwise("rejected").alias("status")
    count_columns = (
        F.when(_is_runnable(), F.col("counts")[name]).alias(name)
        for name in _EMPTY_REPORT_COUNTS
    )
    return requests_with_counts.select("request_id", status, *count_columns).withColumn(
        "slot_count", F.col("slot_count").cast("int")
    )


def _is_runnable() -> Column:
    return F.col("report_kind").isin(*REPORT_KINDS) & F.expr(
        "facility_id IS NOT NULL AND grp_name IS NOT NULL"
    )


def _counts_path(output_dir: str) -> str:
    return f"{output_dir}/report_counts"


def _process_request_batch(
    tables: LabTables, batch: Sequence[Row], output_dir: str
) -> None:
    """Screen the results once for the whole batch, then build and write the reports of each kind."""
    tables = replace(tables, facility_ids={request.facility_id for request in batch})
    requests = tables.lookup("report_requests").filter(
        F.col("request_id").isin([row.request_id for row in batch])
    )
    members = tables.broadcast_if_small(
        resolve_members(tables, requests), "method_groups", copies=len(batch)
    )
    screened = _stage_partitioned_by(
        "report_kind",
        _screen_request_results(tables, requests, members, len(batch)).select(
            *_SCREENED_COLUMNS
        ),
    )

    def write_reports_for_kind(kind: str) -> None:
        kind_filter = F.col("report_kind") == kind
        label_rows, locations = _build_label_rows(
            kind,
            screened.filter(kind_filter),
            tables,
            requests.filter(kind_filter),
            members,
        )
        aligned = _stage_partitioned_by(
            "request_id",
            repartition_for_write(
                add_location_widths(label_rows, locations, _SCOPE_KEYS), "request_id"
            ),
        )
        kind_requests = [request for request in batch if request.report_kind == kind]
        counts = {
            request.request_id: _EMPTY_REPORT_COUNTS for request in kind_requests
        } | _count_cells(aligned)
        _write_counts(tables.spark, counts, output_dir)
        write_tasks = [
            partial(
                _write_report, request, aligned, counts[request.request_id], output_dir
            )
            for request in kind_requests
        ]
        run_concurrently(tables.spark, write_tasks)

    run_concurrently(
        tables.spark,
        [
            partial(write_reports_for_kind, kind)
            for kind in {request.report_kind for request in batch}
        ],
    )


def _build_label_rows(
    kind: str,
    screened: DataFrame,
    tables: LabTables,
    requests: DataFrame,
    members: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the label rows for one report kind and the locations to join to them (None if already joined)."""
    coordinates = tables.read("coordinates").join(
        requests, ["facility_id", "coord_type_code"]
    )
    locations = cast_coordinates(
        coordinates.select(*_SCOPE_KEYS, *LOCATION_KEYS, "x_coord", "y_coord")
    )
    if kind == "DETECTS":
        return (
            build_detects_label_rows(add_detect_entries(screened), _SCOPE_KEYS),
            locations,
        )
    if kind == "SUBFACILITY":
        results_with_names = join_display_names(
            filter_fraction(screened, F.col("t_or_d")), members, _SCOPE_KEYS
        )
        location_details = tables.read("locations").join(
            requests.select(*_SCOPE_KEYS, "facility_id"), "facility_id"
        )
        locations = add_subfacility_location_names(
            join_location_details(locations, location_details, _SCOPE_KEYS), tables
        )
        return (
            build_subfacility_label_rows(results_with_names, scope=_SCOPE_KEYS),
            locations,
        )
    if kind == "FRACTION":
        detects_only = F.expr("NOT show_detects_only <=> 'N'")
        return (
            build_fraction_label_rows(
                build_fraction_samples(screened, locations, detects_only, _SCOPE_KEYS)
            ),
            None,
        )
    return build_depth_label_rows(screened, _SCOPE_KEYS), locations


def _screen_request_results(
    tables: LabTables, requests: DataFrame, members: DataFrame, request_count: int
) -> DataFrame:
    """Return one row per request and matching result, screened using that request's parameters."""
    unit_factors = tables.lookup("unit_factors")
    samples = join_requests(filter_sample_types(tables.read("samples")), requests)
    results = stages.get_member_results(tables, samples, members, "prefix", _SCOPE_KEYS)
    results = results.join(
        requests.select(
            "request_id", "report_kind", "units", "t_or_d", "show_detects_only"
        ),
        "request_id",
    )
    results = results.filter(
        F.col("report_kind").isin("FRACTION", "DEPTH") | is_reportable("exact")
    )

    level_sets = tables.read("action_levels").join(requests, "action_level_code")
    levels = convert_action_levels(level_sets, unit_factors, F.col("units"))
    levels = levels.select(*_SCOPE_KEYS, "cas_rn", "result_unit", "action_level")
    levels = tables.broadcast_if_small(levels, "action_levels", copies=request_count)
    return flag_exceedances(
        join_screening_levels(
            convert_results(results, unit_factors, F.col("units")), levels, _SCOPE_KEYS
        )
    )


def _stage_partitioned_by(partition_column: str, df: DataFrame) -> DataFrame:
    """Stage `df` as partitioned Parquet in shared storage and read it back, so later filters can prune partitions."""
    spark = df.sparkSession
    staging_path = new_temp_path(df.sparkSession, "staged")
    df.write.option("parquet.block.size", _STAGED_ROW_GROUP_BYTES).partitionBy(
        partition_column
    ).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


def _write_counts(
    spark: SparkSession, counts: dict[int, dict[str, int]], output_dir: str
) -> None:
    """Append timestamped counts before the reports are written, so every completed report has them; the latest are used."""
    counted_at = time.time_ns()
    records = [
        {"request_id": request_id, "counted_at": counted_at, **report_counts}
        for request_id, report_counts in counts.items()
    ]
    files.write_text_atomically(
        spark,
        f"{_counts_path(output_dir)}/{uuid.uuid4().hex}.json",
        "\n".join(map(json.dumps, records)),
    )


def _count_cells(label_rows: DataFrame) -> dict[int, dict[str, int]]:
    counts = label_rows.groupBy("request_id").agg(
        F.count("*").alias("report_rows"),
        F.expr("count_if(size(slots) = 0) AS placeholder_rows"),
        F.expr("sum(size(array_compact(slots.exceeds))) AS result_cells"),
        F.expr(
            "sum(size(filter(slots.exceeds, exceeds -> exceeds))) AS exceeding_cells"
        ),
        required_slot_count().alias("slot_count"),
    )
    return {
        row.request_id: {name: row[name] for name in _EMPTY_REPORT_COUNTS}
        for row in counts.collect()
    }


def _write_report(
    request: Row, aligned: DataFrame, counts: dict[str, int], output_dir: str
) -> None:
    report_rows = aligned.filter(F.col("request_id") == request.request_id)
    if counts["report_rows"] <= MAX_SINGLE_FILE_ROWS:
        report_rows = report_rows.coalesce(1)
    report = LabelReport(
        report_rows,
        _STYLES_BY_KIND[request.report_kind],
        request.grp_name,
        counts["slot_count"],
    )
    write_label_table(report.flat(), report_path(output_dir, request.request_id))
