"""Tests for digest ranking rules and job reruns, using handcrafted data."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from cliplake.lake.days import DayRange
from cliplake.ranking.digest import DIGEST_FIELDS, RANKED_TABLES, DigestTables, digest
from cliplake.ranking.publishing import backfill_digests, publish_digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import Settings, Weights
from cliplake.sources.catalog import Catalog
from tests.stand_ins import API_KEY, FakeSender
from tests.support import normalize_rows, write_tables

DIGEST_WINDOW = PreviousDayWindow(date(2024, 1, 31))
MUSIC = "https://wiki.example/wiki/Music"
LAW = "https://wiki.example/wiki/Law"


def landing(
    video_id: str, timestamp_ms: int = DIGEST_WINDOW.start_ms, **overrides
) -> dict:
    """Build a row compatible with all three ranking input tables."""
    defaults = {
        "id": f"hit-{video_id}",
        "search_id": "s",
        "created_at": "a",
        "topic_categories": [LAW],
    }
    return {**defaults, "video_id": video_id, "_timestamp": timestamp_ms, **overrides}


@pytest.fixture
def lake(spark, tmp_path_factory):
    def build_tables(*rows: dict, **table_overrides: list[dict]) -> DigestTables:
        tables = dict.fromkeys(RANKED_TABLES, rows) | table_overrides
        lake_dir = tmp_path_factory.mktemp("lake")
        return DigestTables.of(
            Catalog(
                spark,
                write_tables(lake_dir, ignored_topics=[{"entry": "Music"}], **tables),
            )
        )

    return build_tables


def get_ranked_video_ids(*args, **kwargs) -> list[str]:
    return [row.video_id for row in digest(*args, **kwargs).orderBy("place").collect()]


def test_window_boundaries_and_options(lake):
    tables = lake(
        landing("early", DIGEST_WINDOW.start_ms - 1),
        landing("first"),
        landing("last", DIGEST_WINDOW.end_ms),
        landing("late", DIGEST_WINDOW.end_ms + 1),
        landing("returns"),
        landing("returns", DIGEST_WINDOW.end_ms + 1000),
    )
    assert get_ranked_video_ids(tables, DIGEST_WINDOW) == ["first", "last"]
    assert get_ranked_video_ids(tables, replace(DIGEST_WINDOW, full_day=True)) == [
        "first",
        "last",
        "late",
    ]
    assert get_ranked_video_ids(tables, replace(DIGEST_WINDOW, as_of=True)) == [
        "first",
        "last",
        "returns",
    ]
    assert get_ranked_video_ids(
        tables, replace(DIGEST_WINDOW, time_zone="Europe/Rome")
    ) == ["early", "first"]


def test_window_handles_dst_and_defaults_to_yesterday():
    dst_window = PreviousDayWindow(date(2024, 4, 1), "Europe/Paris")
    assert dst_window.end_ms - dst_window.start_ms == 23 * 3_600_000 - 1000
    assert (
        datetime.now(UTC).date()
        <= PreviousDayWindow.of().run_date
        <= datetime.now(UTC).date()
    )


def test_relevance_requires_one_non_ignored_category_in_latest_records(lake):
    tables = lake(
        landing("ignored", topic_categories=[MUSIC, None]),
        landing("empty", topic_categories=[]),
        landing("unknown", topic_categories=None),
        landing("changed"),
        landing("changed", DIGEST_WINDOW.start_ms + 1, topic_categories=[MUSIC]),
        landing("mixed", topic_categories=[MUSIC, LAW]),
        landing("slashed", topic_categories=[MUSIC + "/"]),
        landing("tied"),
        landing("tied", id="later", created_at="b", topic_categories=[MUSIC]),
    )
    assert get_ranked_video_ids(tables, DIGEST_WINDOW) == ["mixed", "slashed", "tied"]


def test_video_requires_rows_in_all_three_tables_within_window(lake):
    statistics = [landing("whole"), landing("stale", DIGEST_WINDOW.start_ms - 1)]
    tables = lake(
        landing("whole"), landing("stale"), landing("none"), video_statistics=statistics
    )
    assert get_ranked_video_ids(tables, DIGEST_WINDOW) == ["whole"]


def test_ranking_applies_weights_and_breaks_ties_by_lowest_id(lake):
    tables = lake(
        landing("b", view_count="10"),
        landing("a", view_count="9.9", comment_count="1", like_count="junk"),
        landing("liked", like_count="3", favorite_count="1000"),
    )
    assert get_ranked_video_ids(tables, DIGEST_WINDOW, 2) == ["a", "b"]
    assert get_ranked_video_ids(
        tables, DIGEST_WINDOW, 1, Settings(weights=Weights(likes=5))
    ) == ["liked"]


def test_daily_job_publishes_and_forwards_once_and_reports_stage_counts(lake, tmp_path):
    tables = lake(
        landing("a", view_count="3", title="poison"),
        landing("b", view_count="2", topic="Water Supply", relevance_language="Fr"),
        landing("c"),
        landing("d", topic_categories=[MUSIC]),
    )
    sender = FakeSender(tmp_path / "calls")
    for _ in range(2):
        run = publish_digest(
            tables, f"{tmp_path}/out", DIGEST_WINDOW, 2, sender=sender, api_key=API_KEY
        )
    stage_counts = {
        "categorized": 4,
        "relevant": 3,
        "with_statistics": 3,
        "fetched": 4,
        "joined": 3,
    }
    assert run.counts() == {**stage_counts, "sent": 2}
    assert normalize_rows(run.receipts.select("video_id", "delivered")) == [
        ("a", False),
        ("b", True),
    ]

    published = {row.key: json.loads(row.value) for row in run.messages.collect()}
    assert run.messages.count() == len(sender.calls()) == 2
    for document, api_key in sender.calls():
        assert (tuple(document), api_key) == (DIGEST_FIELDS, API_KEY)
        assert published[document["id"]] == document | {
            "id": f"hit-{document['video_id']}"
        }
    expected_fields = {
        "topic": "Water_Supply",
        "relevance_language": "FR",
        "view_count": 2,
        "title": None,
    }
    assert expected_fields.items() <= published["s|hit-b"].items()


def test_rerun_after_late_arriving_row_reports_only_current_digest(lake, tmp_path):
    sender = FakeSender(tmp_path / "calls")
    initial_row = landing("a", view_count="3")
    for rows in (
        [initial_row],
        [initial_row, landing("a", DIGEST_WINDOW.start_ms + 1, view_count="4")],
    ):
        run = publish_digest(
            lake(*rows), f"{tmp_path}/out", DIGEST_WINDOW, sender=sender
        )
    (message,), (receipt,) = run.messages.collect(), run.receipts.collect()
    assert [
        json.loads(payload)["view_count"]
        for payload in (message.value, receipt.document)
    ] == [4, 4]
    assert [document["view_count"] for document, _ in sender.calls()] == [3, 4]


def test_backfill_overwrites_only_requested_dates(lake, tmp_path):
    def make_daily_tables(video_id: str, *day_offsets: int) -> DigestTables:
        return lake(
            *[
                landing(video_id, DIGEST_WINDOW.start_ms + n * 86_400_000)
                for n in day_offsets
            ]
        )

    backfill_digests(make_daily_tables("old", -3, -2, -1, 0), str(tmp_path))
    backfill_range = DayRange(date(2024, 1, 29), date(2024, 1, 30))
    digests_df = backfill_digests(
        make_daily_tables("new", -3, -2, 0), str(tmp_path), backfill_range
    )
    assert normalize_rows(digests_df.selectExpr("day(run_date)", "video_id")) == [
        (28, "old"),
        (29, "new"),
        (31, "old"),
    ]
