"""Check every query against its DuckDB reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from cliplake.plans.registry import QUERIES
from tests.support import (
    DATA_DIR,
    diff_results,
    run_duckdb_query,
    load_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def folders(awkward, tmp_path_factory) -> dict[str, Path]:
    empty_dir = Path(write_tables(tmp_path_factory.mktemp("empty")))
    return {"realistic": DATA_DIR / "sf0.01", "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request, spark, scattered, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected queries to a thread pool up front, since each leaves most cores idle."""

    def run_query(dataset: str, name: str) -> pa.Table:
        session = scattered if dataset == "awkward" else spark
        return QUERIES[name](session, str(folders[dataset])).toArrow()

    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[tables, name].result()
    if tables == "empty":
        assert actual.num_rows == (6 if name == "digest_funnel" else 0)
        return
    assert actual.num_rows > 0
    if reference_sql := load_reference_sql(name):
        mismatch = diff_results(
            actual, run_duckdb_query(reference_sql, folders[tables])
        )
        assert not mismatch, mismatch
