"""Test that streaming results are independent of batch boundaries, input order and restarts."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cliplake.plans.registry import QUERIES
from cliplake.settings import Settings
from cliplake.sinks.image_store import ImageStore
from cliplake.sinks.tables import AppendTable
from cliplake.sinks.topics import Outbox
from cliplake.sources.catalog import Catalog, Source
from cliplake.sources.recorded import RecordedResponses
from cliplake.sources.schemas import TABLES
from cliplake.streaming.enrichment import CommentJob, ThumbnailJob
from cliplake.streaming.intake import LandingJob, ValidationJob
from tests.support import (
    diff_results,
    make_df,
    message,
    run_duckdb_query,
    load_reference_sql,
    read_parquet_as_text,
    write_rows,
    write_tables,
)

STREAMED_TABLES = {
    "hit_event_validation": ["hit_events"],
    "stream_lake_append": ["hit_events"],
    "stream_forward": ["hit_events"],
    "stream_first_sightings": ["hit_events"],
    "stream_keyword_windows": ["hit_events"],
    "stream_metadata": ["hit_events"],
    "stream_comments": ["hit_events"],
    "stream_thumbnails": ["hit_events"],
    "backlog_to_digest": ["hit_events"],
    "lake_catalog_tables": ["hit_events"],
    "stream_view_milestones": ["video_statistics"],
    "stream_comment_bursts": ["video_comments"],
    "current_comment_upsert": ["video_comments"],
    "stream_hit_statistics_join": ["videos", "video_statistics"],
    "stream_daily_digest": ["videos", "video_statistics", "video_topic_details"],
    "current_video_upsert": ["videos", "video_statistics", "video_topic_details"],
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="module")
def stops() -> Iterator[dict[str, int]]:
    """Yield a mapping of path prefix to the number of appends allowed before a simulated crash."""
    remaining_appends: dict[str, int] = {}
    original_append = AppendTable.append

    def append_or_crash(table: AppendTable, rows, tag: str):
        prefix = next(
            (p for p in list(remaining_appends) if table.path.startswith(p)), None
        )
        if prefix is None:
            return original_append(table, rows, tag)
        remaining_appends[prefix] -= 1
        remaining = remaining_appends[prefix]
        result = original_append(table, rows, tag) if remaining >= 0 else None
        if remaining <= 0:
            raise SimulatedCrash("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", append_or_crash)
        # Shorten the epoch so that the third batch already reads compacted data.
        patch.setattr(AppendTable, "EPOCH_APPENDS", 2)
        yield remaining_appends


@pytest.fixture(scope="module")
def interrupted(
    request, spark, awkward, stops, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run each selected job on three shuffled batches, injecting a crash during the second."""

    def run_with_crash(name: str, work_dir: Path) -> pa.Table:
        data_dir = work_dir / "data"
        output_dir = str(work_dir / "out")
        tables = {
            table: pq.read_table(awkward / f"{table}.parquet") for table in TABLES
        }
        for batch_index in range(3):
            for table, rows in tables.items():
                if table in STREAMED_TABLES[name]:
                    shuffled_indices = random.Random(table).sample(
                        range(len(rows)), len(rows)
                    )
                    write_rows(
                        data_dir, table, rows.take(shuffled_indices[batch_index::3])
                    )
                elif batch_index == 0:
                    write_rows(data_dir, table, rows)
            if batch_index == 1:
                stops[output_dir] = (
                    3
                    if name
                    in (
                        "stream_metadata",
                        "stream_comments",
                        "stream_thumbnails",
                    )
                    else 1
                )
                with pytest.raises(
                    (SimulatedCrash, StreamingQueryException),
                    match="stopped on purpose",
                ):
                    QUERIES[name](spark, str(data_dir), output_dir)
                del stops[output_dir]
            else:
                result_df = QUERIES[name](spark, str(data_dir), output_dir)
        return result_df.toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_with_crash, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_batching_order_and_restarts(
    interrupted, awkward, name
):
    diff = diff_results(
        interrupted[name].result(), run_duckdb_query(load_reference_sql(name), awkward)
    )
    assert not diff, diff


def test_deduplication_keeps_lowest_message_number_across_batches(spark, tmp_path):
    for msg_no in (5, 3, 4, 1):
        write_rows(
            tmp_path, "hit_events", [message(msg_no, "h", video_id=f"v{msg_no}")]
        )
    source = Source(
        f"{tmp_path}/hit_events.parquet", options={"maxFilesPerTrigger": "1"}
    )
    stream_df = Catalog(spark, "", {"hit_events": source}).stream("hit_events")
    job = ValidationJob(spark, f"{tmp_path}/out").run(stream_df)
    assert len(job.quarantine.tags()) == 4
    verdicts = sorted(job.verdicts().select("msg_no", "verdict", "video_id").collect())
    assert verdicts == [
        (1, "ok", "v1"),
        (3, "repeat", "v3"),
        (4, "repeat", "v4"),
        (5, "repeat", "v5"),
    ]


def test_landing_preserves_undeclared_fields_and_replay_is_idempotent(spark, tmp_path):
    sponsor_note = {"paidPlacement": True, "share": 0.5}
    events = [
        message(1, "new", sponsor_note=sponsor_note),
        message(2, "old"),
        message(3, None),
    ]
    catalog = Catalog(
        spark, write_tables(tmp_path, hit_events=events, videos=[{"id": "old"}])
    )
    job = LandingJob(spark, f"{tmp_path}/out", catalog["videos"])
    job.run(catalog.stream("hit_events"))
    assert job.bad_messages.read().select("payload", "fault").collect() == [
        (events[2]["payload"], "no_id")
    ]

    job.run(catalog.stream("hit_events"), checkpoint=f"{tmp_path}/another-checkpoint")
    (landed_row,) = job.landed().collect()
    assert (landed_row.id, json.loads(landed_row.extra)) == (
        "new",
        {"sponsor_note": sponsor_note},
    )
    assert len(list(tmp_path.glob("out/videos/*/*/ingest_date=2024-01-30"))) == 1


def test_comment_job_output_contains_no_channel_ids(spark, awkward, tmp_path):
    catalog = Catalog(spark, str(awkward))
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    comment_responses = RecordedResponses(catalog, "comment_pages", str(tmp_path))
    job = CommentJob(spark, str(tmp_path), comment_responses, outbox=outbox)
    job.run(catalog.stream("hit_events"))
    assert "secret-channel" in read_parquet_as_text(awkward)
    assert "secret-channel" not in read_parquet_as_text(tmp_path)
    assert job.rejects.read().filter("raw LIKE '%textDisplay%'").count() > 0

    id_field_by_topic = {"video_comments": "id", "video_comment_threads": "thread_id"}
    published = [
        (row.topic, row.key, json.loads(row.value))
        for row in outbox.messages().collect()
    ]
    assert len(published) == sum(job.table(name).count() for name in id_field_by_topic)
    for topic, key, value in published:
        assert key == "|".join(
            value[field]
            for field in ("search_id", "content_id", id_field_by_topic[topic])
        )
    assert any(value.get("quoted_by") == [{"n": 1}] for _, _, value in published)


def test_images_are_written_before_index_rows(spark, awkward, stops, tmp_path):
    catalog = Catalog(spark, str(awkward))
    settings = Settings(store_root=f"{tmp_path}/files/", image_files=True)
    store = ImageStore(spark, f"{tmp_path}/images", settings=settings)
    responses = RecordedResponses(catalog, "image_fetches", str(tmp_path))
    job = ThumbnailJob(
        spark, str(tmp_path), responses, store, ["mqdefault"], settings=settings
    )
    stops[f"{tmp_path}/images"] = 0
    with pytest.raises(SimulatedCrash):
        job.process(catalog["hit_events"].filter("msg_no < 500"), "first")
    assert job.table("video_thumbnails").isEmpty()

    del stops[f"{tmp_path}/images"]
    job.process(catalog["hit_events"].filter("msg_no < 500"), "first")
    job.process(catalog["hit_events"].filter("msg_no >= 500"), "second")
    image_paths = {row.image_path for row in job.table("video_thumbnails").collect()}
    images = [
        (settings.store_root + row.object_key, row.content)
        for row in store.read().collect()
    ]
    assert sorted((path, Path(path).read_bytes()) for path in image_paths) == sorted(
        images
    )


@pytest.mark.parametrize("history", [1, 20])
def test_batch_reads_only_response_files_with_matching_hit_ids(
    spark, tmp_path, history
):
    data_dir = tmp_path / "odd name 100%"

    def write_responses(*hit_ids: str) -> None:
        write_rows(
            data_dir,
            "detail_pages",
            [{"hit_id": hit_id, "body": "{}"} for hit_id in hit_ids],
        )

    def get_hit_ids_and_file_count() -> tuple[list[str], int]:
        responses = RecordedResponses(
            Catalog(spark, str(data_dir)), "detail_pages", f"{tmp_path}/job"
        )
        pages_df = responses(make_df(spark, "hit_id string", [("early",), ("late",)]))
        return sorted({row.hit_id for row in pages_df.collect()} - {"beside"}), len(
            pages_df.inputFiles()
        )

    write_responses("early", "beside")
    for file_index in range(history):
        write_responses(*[f"other-{file_index}-{n}" for n in range(50)])
    assert get_hit_ids_and_file_count() == (["early"], 1)
    write_responses("late")
    assert get_hit_ids_and_file_count() == (["early", "late"], 2)
