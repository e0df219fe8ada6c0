"""Check reports against hand-computed results on small tables. All rows are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta

import pytest

from cliplake.functions.times import DAY_MS
from cliplake.plans.registry import QUERIES
from tests.support import NOON, normalize_rows, write_tables

WIKI = "https://wiki.example/wiki/"
NOON_MS = int(NOON.timestamp()) * 1000


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        name: str, options: dict | None = None, **tables: list[dict]
    ) -> set[tuple]:
        result_rows = normalize_rows(
            QUERIES[name](spark, write_tables(tmp_path, **tables), **(options or {}))
        )
        assert len(result_rows) == len(set(result_rows))
        return set(result_rows)

    return run_report


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def day(day_of_month: int, second: int = 0) -> str:
    return f"2024-01-{day_of_month:02d}T00:00:{second:02d}Z"


def test_missing_comment_is_in_range_only_if_next_fetch_paged_past_its_thread(report):
    comments = rows(
        "video_id content_id created_at comment_id thread_id parent_id published_at",
        ("v", "h1", day(20), "old", "old", None, day(1)),
        ("v", "h1", day(20), "late reply", "old", "old", day(9)),
        ("v", "h1", day(20), "deleted", "deleted", None, day(5)),
        ("v", "h1", day(20), "returns", "returns", None, day(6)),
        ("v", "h2", day(21), "deleted", "deleted", None, day(5)),
        ("v", "h2", day(21), "stays", "stays", None, day(3)),
        ("v", "h3", day(22), "stays", "stays", None, day(3)),
        ("v", "h3", day(22), "returns", "returns", None, day(6)),
    )
    assert report("vanished_comments", video_comments=comments * 2) == {
        ("v", "old", "old", day(20), day(21), 1, False),
        ("v", "late reply", "old", day(20), day(21), 1, False),
        ("v", "deleted", "deleted", day(21), day(22), 2, True),
    }


def test_coverage_uses_latest_valid_count_as_of_collection_time(report):
    comments = rows(
        "content_id video_id comment_id _timestamp",
        *[("early", "v", "a", 5), ("zero", "v", "a", 15)],
        *[("h", "v", "a", 29), ("h", "v", "a", 30), ("h", "v", "b", 30)],
    )
    statistics = rows(
        "video_id _timestamp comment_count",
        *[("v", 10, "0"), ("v", 20, "8"), ("v", 30, "n/a"), ("v", 31, "2")],
    )
    assert report(
        "comment_coverage", video_comments=comments, video_statistics=statistics
    ) == {
        ("early", "v", 1, 5, None, None, None),
        ("zero", "v", 1, 15, 0, 10, None),
        ("h", "v", 2, 30, 8, 20, 0.25),
    }


def test_churn_compares_consecutive_searches(report):
    results = {("s9", day(1)): "abc", ("s2", day(2)): "bcdde", ("s3", day(3)): "a"}
    hits = rows(
        "keyword_id search_id created_at video_id",
        *[
            ("1", *search, video_id)
            for search, video_ids in results.items()
            for video_id in video_ids
        ],
        ("2", "s4", day(2), "a"),
    )
    assert report("search_result_churn", videos=hits) == {
        ("1", "s9", day(1), None, 3, 3, 0, 0),
        ("1", "s2", day(2), "s9", 4, 2, 2, 1),
        ("1", "s3", day(3), "s2", 1, 1, 0, 4),
        ("2", "s4", day(2), None, 1, 1, 0, 0),
    }


def test_category_report_counts_videos_solely_included_or_excluded_by_category(report):
    music, law, food = (WIKI + name for name in ("Music", "Law", "Food"))
    topics = rows(
        "video_id _timestamp topic_categories",
        ("song", 1, [law]),
        ("song", 2, [music, music, None]),
        ("trial", 1, [music, law]),
        ("recall", 1, [law, food]),
    )
    ignored = [{"entry": "Music"}]
    assert report(
        "category_report", video_topic_details=topics, ignored_topics=ignored
    ) == {
        (music, True, 2, 1, 0),
        (law, False, 2, 0, 1),
        (food, False, 1, 0, 0),
    }


def test_reverted_thumbnail_is_flagged_as_seen_before(report):
    responses = [
        (200, b"a"),
        (200, b"a"),
        (404, b"x"),
        (200, b"b"),
        (200, b""),
        (200, b"a"),
    ]
    fetches = rows(
        "video_id image_url hit_id fetched_at status content",
        *[
            ("v", "u", f"h{n}", NOON + timedelta(hours=n), *response)
            for n, response in enumerate(responses)
        ],
    )
    hash_a, hash_b = (
        f"sha256:{hashlib.sha256(content).hexdigest()}" for content in (b"a", b"b")
    )
    assert report("thumbnail_changes", image_fetches=fetches * 2) == {
        ("v", "u", 1, datetime(2024, 1, 30, 15), hash_a, hash_b, False),
        ("v", "u", 2, datetime(2024, 1, 30, 17), hash_b, hash_a, True),
    }


def test_spread_is_measured_from_the_first_language(report):
    hits = rows(
        "video_id relevance_language created_at",
        *[("a", "en", day(1)), ("a", "FR", day(1, 10)), ("a", "fr", day(2))],
        *[("b", "En", day(1)), ("b", "fr", day(1, 15))],
        *[
            ("c", "en", day(2)),
            ("c", "pt", day(1)),
            ("d", "en", day(1)),
            ("d", "de", "junk"),
        ],
        *[("tie", "fr", day(1)), ("tie", "de", day(1))],
    )
    assert report("cross_language_spread", videos=hits) == {
        ("EN", "FR", 2, 0.5, 12.5),
        ("DE", "FR", 1, 1.0, 0.0),
    }


def test_each_excluded_video_gets_first_matching_reason(report):
    video_ids = ["best", "second", "song", "bare", "uncounted", "again"]
    hits = rows(
        "video_id _timestamp",
        *[(v, NOON_MS) for v in video_ids],
        ("again", NOON_MS + DAY_MS),
    )
    views = {"best": "9", "second": "8", "song": "70", "bare": "60", "again": "50"}
    categories = {
        v: [WIKI + ("Music" if v == "song" else "Law")]
        for v in video_ids
        if v != "bare"
    }
    assert report(
        "digest_exclusions",
        {"top_n": 1},
        videos=hits,
        video_statistics=rows(
            "video_id view_count _timestamp",
            *[(*pair, NOON_MS) for pair in views.items()],
        ),
        video_topic_details=rows(
            "video_id topic_categories _timestamp",
            *[(*c, NOON_MS) for c in categories.items()],
        ),
        ignored_topics=[{"entry": "Music"}],
    ) == {
        ("second", "outranked", 8),
        ("song", "ignored", 70),
        ("bare", "no_categories", 60),
        ("uncounted", "no_statistics", None),
        ("again", "seen_again", 50),
    }


def test_digest_streak_resets_after_missed_day(report):
    views = [
        ("a", -3, "5"),
        ("a", -2, "5"),
        ("b", -2, "6"),
        ("b", -1, "6"),
        ("a", 0, "5"),
    ]
    records = rows(
        "video_id _timestamp view_count topic_categories",
        *[
            (video_id, NOON_MS + days * DAY_MS, count, [WIKI])
            for video_id, days, count in views
        ],
    )
    tables = dict.fromkeys(
        ["videos", "video_statistics", "video_topic_details"], records
    )
    assert report("digest_streaks", **tables) == {
        (date(2024, 1, 28), "a", 1, None, 1),
        (date(2024, 1, 29), "b", 1, None, 1),
        (date(2024, 1, 29), "a", 2, 1, 2),
        (date(2024, 1, 30), "b", 1, 1, 2),
        (date(2024, 1, 31), "a", 1, None, 1),
    }


def test_scrub_retains_page_with_deeply_nested_channel_id(report):
    body = (
        '{"items":[{"authorChannelId":'
        + "[" * 200
        + '"secret"'
        + "]" * 200
        + ',"n":1}]}'
    )
    pages = rows(
        "hit_id page_no body", ("h", 1, body), ("h", 2, body[:-1]), ("h", 3, None)
    )
    assert report("comment_page_scrub", comment_pages=pages) == {
        ("h", 1, "kept", 1, '{"items":[{"n":1}]}'),
        ("h", 2, "unreadable", 0, None),
        ("h", 3, "no_body", 0, None),
    }
