"""Check the physical plan properties that determine performance on a large cluster."""

from __future__ import annotations

import re
from datetime import date

from cliplake.analytics import discussion
from cliplake.plans import images, metadata, videos
from cliplake.ranking.digest import DigestTables, digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.sinks.tables import AppendTable
from cliplake.sources.catalog import Catalog
from cliplake.storage import materialize
from tests.support import DATA_DIR, configured, get_physical_plan

DATASET_DIR = str(DATA_DIR / "sf0.001")


def find_plan_operators(plan: str, name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.DOTALL | re.MULTILINE)


def test_digest_pushes_down_time_filter_and_shuffles_lake_once(spark):
    window = PreviousDayWindow(date(2024, 1, 31))
    plan = get_physical_plan(
        digest(DigestTables.of(Catalog(spark, DATASET_DIR)), window)
    )
    assert plan.count(f"GreaterThanOrEqual(_timestamp,{window.start_ms})") == 3
    assert plan.count("hashpartitioning(video_id") == 1
    assert "partial_max" in plan and "TakeOrderedAndProject" in plan
    assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan


def test_each_json_document_is_parsed_once_in_the_jvm(spark):
    plan = get_physical_plan(metadata.metadata_statistics(spark, DATASET_DIR))
    assert plan.count("parseJson") == 2
    assert "Python" not in plan


def test_all_batch_outputs_reuse_cached_parse(spark, monkeypatch):
    plans, original_append = {}, AppendTable.append

    def capture_plan(table: AppendTable, df, tag: str):
        plans[table.path.rpartition("/")[2]] = get_physical_plan(df)
        return original_append(table, df, tag)

    monkeypatch.setattr(AppendTable, "append", capture_plan)
    metadata.stream_metadata(spark, DATASET_DIR)
    assert len(plans) == 9
    assert [
        name for name, plan in plans.items() if "InMemoryTableScan" not in plan
    ] == []


def test_image_bytes_are_not_shuffled_for_reports(spark):
    for query in (
        images.reused_thumbnails,
        images.image_store_audit,
        images.thumbnail_candidates,
    ):
        shuffles = find_plan_operators(
            get_physical_plan(query(spark, DATASET_DIR)), "Exchange"
        )
        assert shuffles and not any("content#" in shuffle for shuffle in shuffles)


def test_report_scan_prunes_unused_columns(spark):
    (scan,) = find_plan_operators(
        get_physical_plan(videos.daily_view_series(spark, DATASET_DIR)), "Scan"
    )
    assert "struct<video_id:string,created_at:string,view_count:string>" in scan


def test_only_duplicate_comment_texts_are_shuffled(scattered, monkeypatch):
    plans = []

    def capture_plan(df, label: str):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(discussion, "materialize", capture_plan)
    duplicates_df = discussion.find_duplicate_texts(
        Catalog(scattered, str(DATA_DIR / "sf0.01"))["video_comments"]
    )
    shuffles = "".join(find_plan_operators(plans[0], "Exchange"))
    assert "digest#" in shuffles and "text" not in shuffles
    assert "PushedFilters: [In(comment_id" in get_physical_plan(duplicates_df)


def test_only_new_image_bytes_are_shuffled(scattered, monkeypatch):
    plans, original_append = [], AppendTable.append

    def capture_plan(table: AppendTable, df, tag: str):
        plans.append(get_physical_plan(df))
        return original_append(table, df, tag)

    monkeypatch.setattr(AppendTable, "append", capture_plan)
    with configured(scattered, {"spark.sql.maxMetadataStringLength": "100000"}):
        added_count = (
            images.image_store_merge(scattered, DATASET_DIR).filter("added").count()
        )
    (plan,) = plans
    assert (
        len(
            [
                shuffle
                for shuffle in find_plan_operators(plan, "Exchange")
                if "content#" in shuffle
            ]
        )
        == 1
    )
    (pushed_hit_ids,) = re.findall(
        r"PushedFilters: \[In\(hit_id, \[(.*?)\].*\n.*content:binary", plan
    )
    assert 0 < len(pushed_hit_ids.split(",")) <= added_count
