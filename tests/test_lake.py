"""Maintenance jobs preserve the lake's query results and are idempotent."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest

from cliplake.functions.times import DAY_MS
from cliplake.lake import upkeep
from cliplake.lake.collected import UnionCatalog
from cliplake.plans import images, lake
from cliplake.plans.digest_sql import DAILY_DIGEST
from cliplake.plans.images_sql import IMAGE_STORE_MERGE
from cliplake.plans.lake_sql import LAKE_TOPIC_REPLAY, SNAPSHOT_RETENTION
from cliplake.ranking.digest import DIGEST_FIELDS, DigestTables, digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.sinks.named_tables import NamedTable
from cliplake.sources.catalog import Catalog, Source
from cliplake.streaming.enrichment import MetadataJob
from cliplake.streaming.intake import LandingJob
from tests.support import (
    NOON,
    assert_matches_sql,
    make_df,
    message,
    get_physical_plan,
    load_reference_sql,
    normalize_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def test_compaction_preserves_distinct_rows_and_enables_partition_pruning(
    spark, awkward, tmp_path
):
    lake.lake_compaction(spark, str(awkward), str(tmp_path))
    files_before = set(tmp_path.rglob("part-*"))
    day = date(2024, 1, 29)
    report_df = lake.lake_compaction(spark, str(awkward), str(tmp_path), day, day)
    assert {row.ingest_date for row in report_df.collect()} == {day}
    changed_files = files_before ^ set(tmp_path.rglob("part-*"))
    assert {path.parent.name for path in changed_files} == {f"ingest_date={day}"}

    source_overrides = {"ignored_topics": Source(f"{awkward}/ignored_topics.parquet")}
    compacted = Catalog(spark, str(tmp_path), source_overrides)
    for name, df in Catalog(spark, str(awkward)).lake().items():
        assert normalize_rows(compacted[name].drop("ingest_date")) == normalize_rows(
            df.distinct()
        )
    ranking_df = digest(
        DigestTables.of(compacted), PreviousDayWindow(date(2024, 1, 31))
    )
    assert (
        get_physical_plan(ranking_df).count("PartitionFilters: [isnotnull(ingest_date")
        == 3
    )
    assert_matches_sql(ranking_df.select(*DIGEST_FIELDS), DAILY_DIGEST, awkward)
    streamed_df = lake.stream_hit_statistics_join(spark, str(tmp_path))
    assert_matches_sql(
        streamed_df, load_reference_sql("stream_hit_statistics_join"), awkward
    )


def test_union_catalog_reads_job_output_without_history(spark, awkward, tmp_path):
    job = LandingJob(spark, str(tmp_path))
    job.process(Catalog(spark, str(awkward))["hit_events"], "only")
    catalog = UnionCatalog(spark, f"{tmp_path}/no-history", job_folders=[str(tmp_path)])
    assert (
        normalize_rows(catalog["videos"])
        == normalize_rows(job.landed().drop("extra"))
        != []
    )
    assert catalog["video_statistics"].isEmpty()


def test_snapshot_retention_is_idempotent_and_never_overwrites_source(
    spark, awkward, tmp_path
):
    lake.snapshot_retention(spark, str(awkward), str(tmp_path))
    assert_matches_sql(
        lake.snapshot_retention(spark, str(tmp_path)), SNAPSHOT_RETENTION, awkward
    )
    with pytest.raises(ValueError, match="is a source of this job"):
        lake.snapshot_retention(spark, str(tmp_path), str(tmp_path))


def test_purge_preserves_other_rows_including_duplicates(spark, awkward, tmp_path):
    lake.removed_video_purge(spark, str(awkward), str(tmp_path))
    removed_ids = [
        row.video_id
        for row in spark.read.parquet(f"{tmp_path}/gone_videos.parquet").collect()
    ]
    assert removed_ids
    for name, df in Catalog(spark, str(awkward)).lake().items():
        purged_df = Catalog(spark, str(tmp_path))[name].drop("ingest_date")
        assert normalize_rows(purged_df) == normalize_rows(
            df.filter(~df.video_id.isin(removed_ids))
        )


def test_maintenance_preserves_all_columns_and_is_idempotent(spark, tmp_path):
    counts = dict.fromkeys(
        ["viewCount", "likeCount", "commentCount", "favoriteCount"], "7"
    )
    body = json.dumps({"items": [{"statistics": counts | {"shareCount": 2}}]})
    page = {"hit_id": "h", "video_id": "v", "fetched_at": NOON, "body": body}
    data_dir = write_tables(
        tmp_path / "data", hit_events=[message(1, "h")], detail_pages=[page]
    )
    catalog = Catalog(spark, data_dir)
    job = MetadataJob(spark, f"{tmp_path}/job", lambda hits: catalog["detail_pages"])
    job.process(catalog["hit_events"], "only")
    removed_df = upkeep.gone_videos(catalog["detail_pages"])
    name = "video_statistics"

    source = UnionCatalog(spark, data_dir, job_folders=[job.folder])
    for step, rewrite in enumerate(
        [
            lambda df, output_dir: upkeep.compact({name: df}, output_dir),
            lambda df, output_dir: upkeep.downsample_snapshots(
                df, NOON.replace(2025), f"{output_dir}/{name}.parquet"
            ),
            lambda df, output_dir: upkeep.purge({name: df}, removed_df, output_dir),
        ]
    ):
        for _ in range(2):
            rewrite(source.whole(name), f"{tmp_path}/{step}")
        source = Catalog(spark, f"{tmp_path}/{step}")
        result_df = source.whole(name).select("view_count_num", "extra")
        assert normalize_rows(result_df) == [(7, '{"share_count":2}')]
        assert (tmp_path / f"{step}/{name}.parquet/ingest_date=2024-01-30").is_dir()


def test_upsert_merges_changed_day_with_same_row_count(spark, tmp_path):
    def make_hit(video_id: str) -> dict:
        return {"video_id": video_id, "id": video_id, "_timestamp": 1}

    for run, videos in enumerate(
        [[make_hit("a"), make_hit("a")], [make_hit("a"), make_hit("b")]]
    ):
        data_dir = write_tables(tmp_path / str(run), videos=videos)
        current_df = lake.current_video_upsert(spark, data_dir, f"{tmp_path}/out")
    assert normalize_rows(current_df.select("video_id")) == [("a",), ("b",)]


def test_named_table_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    def open_table(**extra_columns: str) -> NamedTable:
        columns = {
            "id": "string",
            "note": "string",
            "_timestamp": "bigint",
            **extra_columns,
        }
        return NamedTable(spark, "default", str(tmp_path), "notes", columns)

    def make_notes_df(*rows: tuple):
        return make_df(
            spark, "id string, note string, _timestamp bigint, msg_no bigint", rows
        )

    def interrupt(*args, **kwargs) -> None:
        raise KeyboardInterrupt

    open_table().start_with(
        make_notes_df(
            ("a", None, 0), ("a", None, 0), ("a", "x", 0), ("b", None, DAY_MS)
        )
    )
    unaffected_files = set(tmp_path.glob("notes/ingest_date=1970-01-02/*"))
    failing_table = open_table()
    failing_table._insert = interrupt
    with pytest.raises(KeyboardInterrupt):
        failing_table.remove_copies()

    table = open_table(added_later="string")
    for _ in range(2):
        table.add(make_notes_df(("c", None, 2 * DAY_MS, 5), ("a", None, 0, 6)), "job")
    table.withdraw(make_df(spark, "msg_no bigint", [(5,)]), "job")
    expected = {
        ("a", None, None),
        ("a", "x", None),
        ("b", None, None),
        ("a", None, "job"),
    }
    for df in (table.read(), spark.read.parquet(f"{tmp_path}/notes")):
        assert Counter(normalize_rows(df.select("id", "note", "origin"))) == Counter(
            expected
        )
    assert set(tmp_path.glob("notes/ingest_date=1970-01-02/*")) == unaffected_files
    assert "added_later" in table.read().columns


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (images.image_store_merge, IMAGE_STORE_MERGE),
        (lake.lake_topic_replay, LAKE_TOPIC_REPLAY),
    ],
    ids=["image store", "topics"],
)
def test_rerun_is_idempotent(spark, awkward, tmp_path, query, statement):
    query(spark, str(awkward), str(tmp_path))
    assert_matches_sql(query(spark, str(awkward), str(tmp_path)), statement, awkward)
