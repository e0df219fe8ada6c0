"""Named tables shuffle rows only when necessary."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cliplake.functions.times import DAY_MS, ingest_date_column
from cliplake.sinks import named_tables
from cliplake.sinks.named_tables import NamedTable
from cliplake.sinks.tables import AppendTable
from cliplake.sources.catalog import Catalog
from cliplake.storage import write_table
from cliplake.streaming.catalog_lake import CatalogLake
from tests.support import (
    NOON,
    with_read_counter,
    make_df,
    get_physical_plan,
    normalize_rows,
    write_rows,
    write_tables,
)

COLUMNS = {"id": "string", "note": "string", "_timestamp": "bigint"}


def notes(spark, *rows: tuple) -> DataFrame:
    return make_df(
        spark, "id string, note string, _timestamp bigint, msg_no bigint", rows
    )


def test_only_duplicate_candidates_are_shuffled(scattered, tmp_path, monkeypatch):
    plans = []

    def with_plan_capture(write):
        def capture_plan(writer, *args):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args)

        return capture_plan

    for name in ("insertInto", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    table = NamedTable(scattered, "default", str(tmp_path), "unmoved", COLUMNS)
    table.start_with(notes(scattered, ("a", "x", 0), ("a", "x", 0), ("b", "y", 0)))
    assert table.read().count() == 3
    table.remove_copies()
    table.add(notes(scattered, ("c", "z", 0, 1)), "job")

    assert normalize_rows(table.read_files().select("id", "note")) == [
        ("a", "x"),
        ("b", "y"),
        ("c", "z"),
    ]
    plan_nodes = [(plan, node) for plan in plans for node in plan.split("\n\n")]
    shuffle_plans = [
        plan for plan, node in plan_nodes if ") Exchange\n" in node and "note#" in node
    ]
    assert len(shuffle_plans) == 1
    assert "BroadcastHashJoin LeftSemi" in shuffle_plans[0]


@pytest.mark.parametrize("trouble", ["many_hashes", "equal_hashes"])
def test_deduplication_removes_only_exact_duplicates(
    spark, tmp_path, monkeypatch, trouble
):
    if trouble == "many_hashes":
        monkeypatch.setattr(named_tables, "SMALL_BATCH_ROWS", 2)
    else:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: length("id").cast("bigint"))
    base_rows = [
        (i, None, day * DAY_MS)
        for day, ids in enumerate(["a", "b", "cde"])
        for i in ids
    ]
    table = NamedTable(spark, "default", str(tmp_path), trouble, COLUMNS)
    table.start_with(notes(spark, *base_rows * 3, ("a", "x", 0)))
    added_rows = [("a", None, 0), ("c", None, 2 * DAY_MS)] * 2
    table.add(notes(spark, *added_rows), "job")
    table.remove_copies()
    for df in (table.read(), table.read_files()):
        assert Counter(normalize_rows(df.select(*COLUMNS))) == Counter(
            [*base_rows, ("a", "x", 0), *added_rows]
        )


def test_loading_long_unsorted_history_writes_one_file_per_partition(spark, tmp_path):
    df = notes(
        spark, *[(str(n), None, n % 40 * DAY_MS) for n in range(800)]
    ).repartition(3)
    table = NamedTable(spark, "default", str(tmp_path), "history", COLUMNS)
    table.start_with(write_table(df, f"{tmp_path}/source"))
    assert (len(table.read_files().inputFiles()), table.read().count()) == (40, 800)


def test_deduplication_scans_key_columns_and_reads_journal_only_to_insert(
    spark, tmp_path, monkeypatch
):
    similar_rows = [
        ("a", "x", 0),
        ("a", None, 0),
        (None, "a", 0),
        (None, None, 0),
        ("a", "x", None),
    ]
    table = NamedTable(spark, "default", str(tmp_path), "sought", COLUMNS)
    table.start_with(notes(spark, *similar_rows * 2))
    plans = []
    original_collect = type(table.read()).collect

    def capture_plan(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(table.read()), "collect", capture_plan)
    table.remove_copies()
    assert Counter(normalize_rows(table.read_files().select(*COLUMNS))) == Counter(
        similar_rows
    )
    (scan_plan,) = plans
    assert "ReadSchema: struct<id:string,_timestamp:bigint,origin:string>" in scan_plan


@pytest.mark.parametrize(
    ("known", "passes"), [({}, 2), ({"days": [date(1970, 1, 1)]}, 1)]
)
def test_add_scans_input_for_partition_dates_at_most_once(
    spark, tmp_path, known, passes
):
    table = NamedTable(spark, "default", str(tmp_path), f"passes_{passes}", COLUMNS)
    df, read_counter = with_read_counter(
        notes(spark, ("a", "x", 0, 1), ("b", "y", 0, 2))
    )
    table.add(df, "job", **known)
    assert (table.read().count(), read_counter.value) == (2, 2 * passes)


def test_edge_case_batches_are_fully_added_using_their_partition_dates(spark, tmp_path):
    columns = COLUMNS | {"msg_no": "bigint", "ingest_date": "date"}
    job_table = AppendTable(spark, f"{tmp_path}/job", columns, ["ingest_date"])
    table = NamedTable(spark, "default", str(tmp_path), "odd_batches", COLUMNS)
    batches = {
        "empty": [],
        "undated": [("a", "x", None)],
        "repeated": [(None, None, DAY_MS)] * 2,
    }
    for tag, rows in batches.items():
        batch_df = job_table.append(
            notes(spark, *rows).select("*", ingest_date_column()), tag
        )
        table.add(batch_df, "job", job_table.nullable_days(tag))
    assert Counter(normalize_rows(table.read().select(*COLUMNS))) == Counter(
        sum(batches.values(), [])
    )


def test_new_page_replaces_only_its_search_summary(spark, tmp_path):
    def make_page(search_id: str, page_no: int) -> dict:
        items = [{"id": {"videoId": f"v{page_no}"}, "snippet": {"thumbnails": {}}}]
        page_key = {"search_id": search_id, "keyword_id": "1", "page_no": page_no}
        return page_key | {"fetched_at": NOON, "body": json.dumps({"items": items})}

    keywords = [{"keyword_id": "1", "keyword": "rain"}]
    data_dir = tmp_path / "data"
    write_tables(
        data_dir,
        search_keywords=keywords,
        search_pages=[make_page("s", 1), make_page("t", 1)] * 2,
    )
    lake = CatalogLake(
        Catalog(spark, str(data_dir)), "grown_searches", f"{tmp_path}/lake"
    )
    lake._add_searches()
    write_rows(data_dir, "search_pages", [make_page("s", 2)])
    lake._add_searches()
    assert normalize_rows(lake.tables["searches"].read().select("id", "pages")) == [
        ("s", 2),
        ("t", 1),
    ]
    assert lake.tables["videos"].read_files().count() == 3
