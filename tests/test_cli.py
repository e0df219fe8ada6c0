"""Tests that the CLI dispatches each job with the given options."""

from __future__ import annotations

import json
from functools import partial

import pytest

from cliplake import cli
from cliplake.plans.digest_sql import BACKLOG_TO_DIGEST, ENGAGEMENT_SCORES
from cliplake.plans.registry import QUERIES
from cliplake.sinks.topics import Outbox
from cliplake.sources.platform import HttpPlatform
from cliplake.storage import exists, new_scratch_path
from tests.stand_ins import API_KEY, FakeSender, FakeUrlOpener
from tests.support import DATA_DIR, assert_matches_sql, read_parquet_as_text

DATASET_DIR = str(DATA_DIR / "sf0.001")


@pytest.fixture
def run(spark, tmp_path):
    def run_job(command: str, *options: str) -> None:
        args = cli.parse_arguments(
            [command, "--data", DATASET_DIR, "--out", f"{tmp_path}/out", *options]
        )
        getattr(cli.Commands(spark, args), command)()

    return run_job


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_saves_result_and_removes_scratch_tables(spark, tmp_path):
    cli.main(
        [
            "query",
            "engagement_scores",
            "--data",
            DATASET_DIR,
            "--save",
            f"{tmp_path}/scores",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/scores"), ENGAGEMENT_SCORES, DATASET_DIR
    )
    assert not exists(spark, new_scratch_path(spark, "next").rpartition("/")[0])


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("search --keyword-id 0", "outbox/messages/*/*/topic=videos"),
        ("thumbnails --sizes mqdefault", "video_thumbnails/*/*/ingest_date=*"),
        ("backlog --date 2024-01-31", "outbox/messages/*/*/topic=digest"),
        ("backfill --first 2024-01-30 --top-n 3", "digests/run_date=2024-01-31"),
        ("compact --first 2024-01-30", "videos.parquet/ingest_date=2024-01-30"),
        ("thin --before 2024-01-24", "video_statistics.parquet/ingest_date=2024-01-30"),
        ("purge", "video_comments.parquet/ingest_date=2024-01-30"),
        ("lake --namespace newsroom", "video_status/ingest_date=*"),
    ],
)
def test_job_writes_expected_output(run, tmp_path, command, written):
    run(*command.split())
    assert list((tmp_path / "out").glob(written))


def test_digest_ranks_streaming_job_output(spark, run, tmp_path):
    landing_dir = f"{tmp_path}/landed"
    enriched_dir = f"{tmp_path}/enriched"
    run("land", "--out", landing_dir)
    run("metadata", "--out", enriched_dir, "--publish")
    assert (
        Outbox(spark, f"{enriched_dir}/outbox")
        .messages()
        .select("topic")
        .distinct()
        .count()
        == 6
    )

    run("digest", "--date", "2024-01-31", "--collected", landing_dir, enriched_dir)
    id_schema = {"video_id": "string", "id": "string"}
    published_df = (
        Outbox(spark, f"{tmp_path}/out/outbox")
        .decoded("digest", id_schema)
        .select("fields.*")
    )
    assert_matches_sql(
        published_df, f"SELECT video_id, id FROM ({BACKLOG_TO_DIGEST})", DATASET_DIR
    )


def test_sends_documents_to_receiver_with_api_key(run, tmp_path, monkeypatch, capsys):
    sender = FakeSender(tmp_path / "calls")
    monkeypatch.setattr(cli, "HttpSender", lambda url: sender)
    monkeypatch.setenv("RECEIVER_KEY", API_KEY)
    receiver_args = [
        "--receiver",
        "https://receiver.example",
        "--receiver-key-env",
        "RECEIVER_KEY",
    ]
    run("digest", "--date", "2024-01-31", "--top-n", "3", *receiver_args)
    assert json.loads(capsys.readouterr().out)["sent"] == len(sender.calls()) == 3
    run("forward", *receiver_args)
    assert {(doc["keyword_id"], key) for doc, key in sender.calls()[3:]} == {
        ("1", API_KEY)
    }


@pytest.fixture
def platform(tmp_path, monkeypatch) -> list[str]:
    monkeypatch.setattr(
        cli,
        "HttpPlatform",
        partial(HttpPlatform, opener=FakeUrlOpener(tmp_path / "calls")),
    )
    monkeypatch.setenv("PLATFORM_KEY", API_KEY)
    return ["--platform", "https://api.example", "--platform-key-env", "PLATFORM_KEY"]


@pytest.mark.parametrize(
    ("command", "table", "fetched"),
    [
        ("comments", "video_comments", "made up for the test"),
        ("enrich", "comments/video_comments", "made up for the test"),
        ("thumbnails", "images", "b'picture'"),
    ],
)
def test_streaming_job_fetches_from_platform(
    run, platform, tmp_path, command, table, fetched
):
    run(command, *platform)
    assert fetched in read_parquet_as_text(tmp_path / "out" / table)


def test_collect_uses_platform_and_config_file(spark, run, platform, tmp_path):
    (tmp_path / "config.json").write_text('{"settings": {"owner": "newsroom"}}')
    run(
        "collect", *platform, "--keyword-id", "3", "--config", f"{tmp_path}/config.json"
    )
    assert (
        Outbox(spark, f"{tmp_path}/out/outbox")
        .messages()
        .filter("topic = 'videos'")
        .count()
        == 3
    )
    assert "'data_owner': 'newsroom'" in read_parquet_as_text(
        tmp_path / "out" / "comments"
    )
