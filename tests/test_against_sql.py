"""Check that every job with a DuckDB reference query matches it on the original, fuzzed and empty tables."""

from __future__ import annotations

import pytest

from tests.build import append_to_tables
from tests.compare import assert_matches_sql
from tests.together import run_cases_concurrently
from watchtally.jobs import all_jobs, job_modules
from watchtally.sources.tables import SCHEMAS

JOBS = all_jobs()
REFERENCE_QUERIES = {
    name.removesuffix("_SQL").lower(): sql
    for module in job_modules()
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, rough_dir, tmp_path_factory):
    empty_dir = append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    input_dirs = {"given": data_dir, "rough": rough_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, input_dirs[tables]),
            REFERENCE_QUERIES[name],
            input_dirs[tables],
        )

    yield from run_cases_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["given", "rough", "empty"])
@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_job_matches_reference_sql(comparisons, name, tables):
    n_rows = comparisons[name, tables].result()
    assert n_rows > 0 or tables != "given"
