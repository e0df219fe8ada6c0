"""Tests for search, pagination, resumption and end-to-end collection against a fake platform."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cliplake.collection.fetching import Fetcher, Quota, DailyVideoRequester
from cliplake.collection.ingest import PageLog
from cliplake.collection.search import publish_searches
from cliplake.plans.collection import live_collection
from cliplake.ranking.digest import digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.sources.catalog import Catalog, Source, kafka_to_hit_events
from cliplake.sources.pages import LivePageSource, RecordedPageSource
from cliplake.sources.platform import HttpPlatform
from cliplake.streaming.carryover import PendingHitJob
from cliplake.streaming.collector import Collector
from cliplake.streaming.enrichment import MetadataJob
from cliplake.streaming.intake import LandingJob
from tests.stand_ins import API_KEY, CallLog, FakeSender, FakeUrlOpener
from tests.support import (
    DATA_DIR,
    NOON,
    make_df,
    message,
    read_parquet_as_text,
    normalize_rows,
    write_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

KEYWORDS = [
    {"keyword_id": "1", "keyword": "rain", "region_code": "DE", "max_results": 5},
    {"keyword_id": "2", "keyword": "rent"},
]


def page(next_token: str | None = None, items=(1,)) -> str:
    return json.dumps({"items": list(items), "nextPageToken": next_token})


def test_catalog_reads_json_table_and_builtin_sources(spark, tmp_path):
    (tmp_path / "keywords.json").write_text(
        '{"keyword_id": 3, "keyword": "rain", "unknown": 1}'
    )
    spark.sql("SELECT 7 AS entry, 8 AS other").createOrReplaceTempView("ignore_list")
    sources = {
        "search_keywords": Source(f"{tmp_path}/keywords.json", "json"),
        "ignored_topics": Source("ignore_list", "table"),
    }
    catalog = Catalog(spark, "unused", sources)
    assert normalize_rows(catalog["search_keywords"]) == [
        ("3", "rain", None, None, None, None, None)
    ]
    assert normalize_rows(catalog["ignored_topics"]) == [("7",)]
    builtin_catalog = Catalog(
        spark, "unused", {"ignored_topics": Source(format="builtin")}
    )
    assert len(set(normalize_rows(builtin_catalog["ignored_topics"]))) == 50


def test_kafka_records_get_unique_message_numbers_in_offset_order(spark):
    partition_offsets = [(1, 0), (0, 1), (1, 1)]
    schema = (
        "partition int, offset bigint, key binary, value binary, timestamp timestamp"
    )
    events_df = kafka_to_hit_events(
        make_df(
            spark, schema, [(*p, b"k", "é".encode(), NOON) for p in partition_offsets]
        )
    )
    message_numbers, keys, payloads, _ = zip(*events_df.collect())
    assert (list(message_numbers), keys[0], payloads[0]) == (
        sorted(set(message_numbers)),
        "k",
        "é",
    )


def test_search_job_passes_fields_through_and_is_idempotent(spark, tmp_path):
    snippet = {
        "thumbnails": {},
        "liveBroadcastContent": "no",
        "sponsorNote": {"isPaid": True},
        "kind": None,
    }
    items = [
        {
            "id": {"videoId": "v", "kind": "video", "playlistId": "p"},
            "snippet": snippet,
        },
        {"id": {}},
    ]
    pages = [
        {
            "search_id": f"s{k}",
            "keyword_id": k,
            "page_no": 1,
            "fetched_at": NOON,
            "body": page(items=items),
        }
        for k in "12"
    ]
    catalog = Catalog(
        spark, write_tables(tmp_path, search_keywords=KEYWORDS, search_pages=pages)
    )

    def run_search_job(keyword_id: int | None) -> list:
        job_args = (
            catalog["search_keywords"],
            catalog["search_pages"],
            f"{tmp_path}/out",
            keyword_id,
        )
        return sorted(publish_searches(*job_args).messages().collect())

    summary, hit = run_search_job(2)
    assert (
        summary.topic,
        summary.key,
        json.loads(summary.value)["responses"],
    ) == ("searches", "s2|2", 2)
    payload = json.loads(hit.value)
    assert hit.key == f"s2|{payload['id']}"
    assert payload == payload | {
        "playlist_id": "p",
        "sponsor_note": {"isPaid": True},
        "kind": None,
        "title": None,
    }
    assert not {"thumbnails", "live_broadcast_content"} & set(payload)

    assert len(run_search_job(0)) == len(run_search_job(None)) == 4
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "search_id", "reason", "raw"
    )
    assert normalize_rows(quarantine_df) == [
        (search_id, "no_video_id", '{"id":{}}') for search_id in ("s1", "s2")
    ]

    outbox_catalog = Catalog(
        spark, "", {"hit_events": Source(f"{tmp_path}/out/outbox", "outbox")}
    )
    landing_job = LandingJob(spark, f"{tmp_path}/landing").run(
        outbox_catalog.stream("hit_events")
    )
    assert normalize_rows(landing_job.landed().select("search_id", "video_id")) == [
        ("s1", "v"),
        ("s2", "v"),
    ]


def test_live_and_recorded_pagination_match_and_rerun_is_idempotent(
    spark, awkward, tmp_path
):
    pages_df = Catalog(spark, str(awkward))["comment_pages"]
    rows = pages_df.orderBy(pages_df.page_no.desc()).collect()
    responses = {(row.hit_id, row.page_token): (row.body, row.error) for row in rows}

    def fetch(request: dict, token: str | None) -> str:
        if (request["request_id"], token) not in responses:
            raise OSError("no such page")
        body, error = responses[request["request_id"], token]
        if error is not None:
            raise OSError("a failure that does not stop the other chains")
        return body

    requests_df = pages_df.selectExpr("hit_id AS request_id").distinct()
    live_log = PageLog(spark, f"{tmp_path}/live")
    recorded_log = PageLog(spark, f"{tmp_path}/recorded")
    live_log.collect(requests_df, LivePageSource(fetch, connections=2))
    for _ in range(2):
        recorded_log.collect(requests_df, RecordedPageSource(pages_df, "hit_id"))
    columns = ["request_id", "step", "page_token", "item_count", "next_token"]
    answered_df = live_log.attempts().filter("NOT error <=> 'no such page'")
    assert normalize_rows(answered_df.select(columns)) == normalize_rows(
        recorded_log.attempts().select(columns)
    )


def test_rerun_resumes_only_requests_interrupted_by_quota(spark, tmp_path):
    call_log = CallLog(tmp_path / "calls")
    page_log = PageLog(spark, f"{tmp_path}/log")
    requests_df = make_df(
        spark, "request_id string", [("short",), ("broken",), ("ring",)]
    )

    def make_source(quota_exhausted: bool) -> LivePageSource:
        def fetch(request: dict, token: str | None) -> str:
            call_log.note([request["request_id"], token])
            if request["request_id"] == "broken" or (quota_exhausted and token == "b"):
                raise OSError("quota" if token else "comments are off")
            next_token = {None: "a", "a": "b", "b": "c", "c": "a"}[token]
            return json.dumps(
                {
                    "items": [1],
                    "nextPageToken": next_token * (request["request_id"] == "ring"),
                }
            )

        return LivePageSource(fetch, connections=1)

    page_log.collect(
        requests_df.filter("request_id != 'ring'"), make_source(quota_exhausted=True)
    )
    page_log.collect(requests_df, make_source(quota_exhausted=True))
    finished = [("broken", 0, 0, "failed", None), ("short", 1, 1, "complete", None)]
    assert normalize_rows(page_log.progress(requests_df)) == sorted(
        [*finished, ("ring", 2, 2, "quota", "b")]
    )

    initial_call_count = len(call_log.calls())
    page_log.collect(requests_df, make_source(quota_exhausted=False))
    assert call_log.calls()[initial_call_count] == ["ring", "b"]
    assert {request_id for request_id, _ in call_log.calls()[2:]} == {"ring"}
    assert normalize_rows(page_log.progress(requests_df)) == sorted(
        [*finished, ("ring", 4, 4, "loop", "a")]
    )
    cyclic_pages_df = (
        page_log.pages()
        .filter("request_id = 'ring'")
        .select("step", "page_token", "error")
    )
    assert normalize_rows(cyclic_pages_df) == [
        (1, None, None),
        (2, "a", None),
        (3, "b", None),
        (4, "c", None),
    ]


def test_quota_error_stops_requests_and_redacts_api_key(spark, tmp_path):
    opener = FakeUrlOpener(tmp_path / "calls", out_of_quota=("videos",))
    platform = HttpPlatform(
        "https://api.example/v3", API_KEY, connections=1, opener=opener
    )
    schema = "request_id string, video_id string, page_token string, step int"
    requests_df = make_df(
        spark, schema, [(video_id, video_id, None, 1) for video_id in "abc"]
    )
    (error_row,) = platform.pages("detail", requests_df).collect()
    assert len(opener.calls()) == 1
    assert (
        error_row.error.startswith("HTTP 403: Quota spent")
        and API_KEY not in error_row.error
    )


def test_downloads_only_http_urls(spark, tmp_path):
    platform = HttpPlatform(
        "", API_KEY, connections=1, opener=FakeUrlOpener(tmp_path / "calls")
    )
    urls_df = make_df(
        spark,
        "image_url string, run_date date",
        [("file:///x.jpg",), ("https://i.example/x.jpg",)],
    )
    assert normalize_rows(platform.images(urls_df).select("status", "content")) == [
        (None, None),
        (200, b"picture"),
    ]


def make_fetcher(
    spark, base_dir, now, quota: Quota, connections: int = 1, **opener_kwargs
) -> Fetcher:
    url = "https://api.example"
    opener = FakeUrlOpener(base_dir / "calls", **opener_kwargs)
    platform = HttpPlatform(url, API_KEY, connections, opener=opener, clock=lambda: now)
    return Fetcher(spark, f"{base_dir}/out/raw", platform, quota, platform.clock)


def test_long_pagination_uses_quota_left_by_other_requests(spark, tmp_path):
    fetcher = make_fetcher(
        spark, tmp_path, NOON, Quota(units=30), 8, chain_pages={"long": 20}
    )
    videos = [(video_id, video_id) for video_id in ("long", "a", "b", "c", "d", "e")]
    requests_df = make_df(spark, "request_id string, video_id string", videos)
    fetcher.collect("comments", requests_df, order=[])
    stop_reasons = {
        row.ending for row in fetcher.logs["comments"].progress(requests_df).collect()
    }
    assert not stop_reasons & {"unanswered", "quota"}
    assert (
        len(CallLog(tmp_path / "calls").calls()),
        fetcher.calls_left("comments"),
    ) == (30, 0)


def test_stream_survives_quota_exhaustion_without_losing_hits(spark, tmp_path):
    events = [
        message(n, f"h{n}", video_id=video_id) for n, video_id in enumerate("abcad")
    ]
    catalog = Catalog(spark, write_tables(tmp_path / "data", hit_events=events[:4]))

    def make_jobs(now) -> tuple[PendingHitJob, MetadataJob]:
        requester = DailyVideoRequester(
            make_fetcher(spark, tmp_path, now, Quota(units=2)), "detail"
        )
        metadata_job = MetadataJob(spark, f"{tmp_path}/out", requester.pages)
        return (
            PendingHitJob(spark, f"{tmp_path}/out/waiting", requester, [metadata_job]),
            metadata_job,
        )

    make_jobs(NOON)[0].run(catalog.stream("hit_events"))
    write_rows(tmp_path / "data", "hit_events", events[4:])
    pending_df = make_jobs(NOON)[0].run(catalog.stream("hit_events")).waiting()
    assert normalize_rows(pending_df.select("id")) == [("h2",), ("h4",)]

    next_day_job, metadata_job = make_jobs(NOON + timedelta(days=1))
    next_day_job.run(catalog.stream("hit_events"))
    assert (
        next_day_job.waiting().count(),
        metadata_job.table("video_statistics").count(),
    ) == (0, 5)
    assert sorted(
        query["id"] for _, query in CallLog(tmp_path / "calls").calls()
    ) == list("abcd")


def test_searches_every_keyword_and_resumes_interrupted_searches_next_day(
    spark, tmp_path
):
    keyword_rows = [{"keyword_id": str(n), "keyword": f"word{n}"} for n in range(48)]
    keywords_df = Catalog(spark, write_tables(tmp_path, search_keywords=keyword_rows))[
        "search_keywords"
    ]
    page_counts = {row["keyword"]: 10 for row in keyword_rows}

    def run_daily_searches(day_offset: int) -> list[tuple[str, str | None]]:
        now = NOON + timedelta(day_offset)
        fetcher = make_fetcher(
            spark, tmp_path, now, Quota(), 8, chain_pages=page_counts
        )
        Collector(spark, f"{tmp_path}/out", fetcher).run(keywords_df)
        calls = CallLog(tmp_path / "calls").calls()
        return [
            (query["q"], query.get("pageToken"))
            for endpoint, query in calls
            if endpoint == "search"
        ]

    first_day_calls = run_daily_searches(0)
    assert (
        len(first_day_calls),
        {keyword for keyword, token in first_day_calls if token is None},
    ) == (50, set(page_counts))
    second_day_calls = run_daily_searches(1)[50:]
    assert {keyword for keyword, _ in second_day_calls} == set(page_counts)
    assert len(set(first_day_calls + second_day_calls)) == 100


def test_collection_respects_quota_and_catches_up_next_day(spark, tmp_path):
    catalog = Catalog(spark, write_tables(tmp_path / "data", search_keywords=KEYWORDS))
    call_log = CallLog(tmp_path / "calls")
    sender = FakeSender(tmp_path / "forwarded")

    def make_collector(now) -> Collector:
        fetcher = make_fetcher(
            spark, tmp_path, now, Quota(units=48, search=10, search_share=0.9)
        )
        return Collector(spark, f"{tmp_path}/out", fetcher, sender=sender)

    def count_calls() -> Counter:
        return Counter(endpoint.rpartition(".")[2] for endpoint, _ in call_log.calls())

    collector = make_collector(NOON)
    collector.run(catalog["search_keywords"])
    assert count_calls() == {"search": 4, "videos": 5, "commentThreads": 3, "jpg": 5}
    search_params = {
        "q": "rain",
        "maxResults": "5",
        "order": "viewCount",
        "type": "video",
        "regionCode": "DE",
    }
    assert [
        "search",
        {**search_params, "part": "snippet,id", "key": API_KEY},
    ] in call_log.calls()
    ranking_df = digest(
        collector.digest_tables(catalog["ignored_topics"]),
        PreviousDayWindow(date(2024, 1, 31)),
        2,
    )
    assert normalize_rows(ranking_df.select("place", "video_id", "score")) == [
        (1, "viral", 903),
        (2, "rain-1", 8),
    ]

    collector = make_collector(NOON + timedelta(days=1))
    collector.resume(catalog["search_keywords"])
    assert collector.is_finished()
    assert count_calls() == {"search": 4, "videos": 5, "commentThreads": 10, "jpg": 5}
    assert collector.landing.landed().count() == 6
    assert collector.metadata.table("video_statistics").count() == 6
    assert collector.comments.table("video_comments").count() == 12
    assert collector.thumbnails.table("video_thumbnails").count() == 6
    assert collector.store.read().count() == 1
    assert sorted(doc["video_id"] for doc, _ in sender.calls()) == [
        "rain-1",
        "rain-2",
        "viral",
    ]
    assert API_KEY not in read_parquet_as_text(tmp_path / "out")

    make_collector(NOON + timedelta(days=1, hours=1)).run(
        catalog["search_keywords"], keyword_id=2
    )
    assert (count_calls()["search"], collector.landing.landed().count()) == (6, 9)


def test_collection_on_recorded_platform_matches_sequential_client(spark, tmp_path):
    dataset_dir = DATA_DIR / "sf0.01"
    quota = Quota(units=9000)
    recorded_pages = pq.read_table(dataset_dir / "platform_pages.parquet").to_pylist()
    responses = {
        (row["endpoint"], row["subject"], row["page_token"]): row
        for row in recorded_pages
    }

    def paginate(endpoint: str, subject: str) -> list[list]:
        pages, token = {}, ""
        while token not in pages:
            response, pages[token] = responses.get((endpoint, subject, token)), []
            with suppress(TypeError, ValueError, KeyError):
                body = json.loads(None if response["error"] else response["body"])
                pages[token], token = (
                    body["items"] + [],
                    body.get("nextPageToken") or "",
                )
        return list(pages.values())

    keyword_ids = pq.read_table(dataset_dir / "platform_keywords.parquet")[
        "keyword_id"
    ].to_pylist()
    search_pages = [
        items for keyword_id in keyword_ids for items in paginate("search", keyword_id)
    ]
    expected_hits = Counter(
        item["id"]["videoId"]
        for items in search_pages
        for item in items
        if item["id"].get("videoId")
        and (item.get("snippet") or {}).get("thumbnails") is not None
    )

    digests_df = live_collection(spark, str(dataset_dir), str(tmp_path), quota=quota)
    fetcher = Fetcher(spark, f"{tmp_path}/raw", platform=None)
    collector = Collector(spark, str(tmp_path), fetcher)
    assert (
        Counter(row.video_id for row in collector.landing.landed().collect())
        == expected_hits
    )
    assert fetcher.logs["search"].attempts().count() == len(search_pages)
    comment_page_counts_df = (
        fetcher.logs["comments"].attempts().groupBy("request_id").count()
    )
    for request_id, page_count in normalize_rows(comment_page_counts_df):
        assert page_count == len(paginate("comments", request_id.partition("|")[2]))
    quota_usage = Counter()
    for endpoint, page_log in fetcher.logs.items():
        for fetched_at, page_count in normalize_rows(
            page_log.attempts().groupBy("fetched_at").count()
        ):
            quota_usage[fetched_at] += page_count * getattr(quota, endpoint)
    assert max(quota_usage.values()) <= quota.units
    assert digests_df.select("run_date").distinct().count() == len(quota_usage) > 1
