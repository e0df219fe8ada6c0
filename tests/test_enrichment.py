"""Tests that writes within a batch reuse cached messages, hits and responses."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from cliplake.sinks.tables import AppendTable
from cliplake.sources.catalog import Catalog
from cliplake.streaming.enrichment import MetadataJob
from tests.support import NOON, message, get_physical_plan, normalize_rows, write_tables


def make_edge_case_catalog(spark, data_dir) -> Catalog:
    # The malformed payloads and the truncated body are synthetic test data.
    malformed_messages = [
        {"msg_no": 7, "payload": None},
        {"msg_no": 8, "payload": "{"},
        message(9, None),
    ]
    bodies = {
        "good": json.dumps({"items": [{"status": {}}]}),
        "cut": '{"items"',
        "blank": None,
    }
    hits = [
        message(n, hit_id, video_id=f"v{n}")
        for n, hit_id in enumerate([*bodies, "lost", "good"])
    ]
    pages = [
        {"hit_id": hit_id, "fetched_at": NOON, "body": body}
        for hit_id, body in bodies.items()
    ]
    return Catalog(
        spark,
        write_tables(
            data_dir, hit_events=hits + malformed_messages, detail_pages=pages * 2
        ),
    )


def test_one_write_materializes_each_cache_before_other_writes_start(
    spark, tmp_path, monkeypatch
):
    catalog = make_edge_case_catalog(spark, tmp_path)
    completed_writes = []
    prior_writes = {}
    original_append = AppendTable.append

    def append_and_record_order(
        table: AppendTable, df: DataFrame, tag: str
    ) -> DataFrame:
        table_name = table.path.rpartition("/")[2]
        prior_writes[table_name] = set(completed_writes)
        written_df = original_append(table, df, tag)
        completed_writes.append(table_name)
        return written_df

    monkeypatch.setattr(AppendTable, "append", append_and_record_order)
    job = MetadataJob(spark, f"{tmp_path}/job", lambda hits_df: catalog["detail_pages"])
    job.process(catalog["hit_events"], "only")
    assert prior_writes["hits"] == {"messages"}
    first_part_tables = [
        table_name
        for table_name in prior_writes
        if prior_writes[table_name] == {"messages", "hits"}
    ]
    assert first_part_tables == ["video_content_details"]


def test_edge_case_and_empty_batches_are_enriched_from_cached_hits(spark, tmp_path):
    catalog = make_edge_case_catalog(spark, tmp_path)
    plans = []

    def get_responses(hits_df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(hits_df))
        return catalog["detail_pages"]

    job = MetadataJob(spark, f"{tmp_path}/job", get_responses)
    job.process(catalog["hit_events"], "odd")
    job.process(catalog["hit_events"].limit(0), "empty")
    assert normalize_rows(job.table("video_status").select("id", "video_id")) == [
        ("good", "v0")
    ]
    rejected_df = job.rejects.read().filter("part_name = 'all'").select("id", "reason")
    assert normalize_rows(rejected_df) == [
        ("blank", "bad_body"),
        ("cut", "bad_body"),
        ("lost", "no_response"),
    ]
    assert normalize_rows(job.bad_messages.read().select("msg_no")) == [
        (7,),
        (8,),
        (9,),
    ]
    assert all("InMemoryTableScan" in plan for plan in plans)
