"""Check that jobs match their DuckDB reference SQL, where it exists, and that every job handles empty input."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.util import find_spec

import pyarrow as pa
import pytest

from sitelabels.jobs import Job, discover_jobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.lab import Lab

# Exclude load_revision_files because it reads exported files rather than the input tables.
JOBS = {
    name: job for name, job in discover_jobs().items() if name != "load_revision_files"
}


def get_reference_sql(job: Job) -> str | None:
    module_name = job.__module__.rpartition(".")[0] + ".duckdb_sql"
    return (
        getattr(
            importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
        )
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def folders(small_data, awkward_data, tmp_path_factory) -> dict[str, str]:
    return {
        "monitoring": small_data,
        "awkward": awkward_data,
        "empty": Lab(tmp_path_factory.mktemp("empty")).write(),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for the selected tests concurrently, since a single job leaves most cores idle."""
    session = spark.newSession()
    # Keep even tiny shuffles spread over several partitions, as they would be on large data.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")

    def run_job(name: str, data: str) -> pa.Table:
        return JOBS[name](session, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["monitoring", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(runs, folders, name, data):
    expected = run_sql(get_reference_sql(JOBS[name]), folders[data])
    assert_same_rows(runs[name, data].result(), expected)
    if data == "awkward":
        assert (
            len(expected) > 0
        ), "the awkward tables must give every job something to return"


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(runs, name, data):
    assert len(runs[name, data].result()) == 0
