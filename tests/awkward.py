"""Small, low-cardinality input tables with frequent ties, duplicates, nulls and malformed values.

All ids, authors, comments and malformed JSON are synthetic test data.
"""

from __future__ import annotations

import base64
import hashlib
import json
import random
from datetime import UTC, datetime, timedelta

ABSENT = object()

WIKI = "https://wiki.example/wiki/"
MIDNIGHT = datetime(2024, 1, 30, tzinfo=UTC)
MIDNIGHT_MS = int(MIDNIGHT.timestamp()) * 1000
DAY_MS = 86_400_000

_VIDEOS = ["viral"] * 12 + [f"v{n}" for n in range(40)] + ["V1", "é", "～", "😀", ""]
_AUTHORS = [None, "", "@Ann", "@ann", "@ånn", "😀"] + [f"@user{n}" for n in range(25)]
_TEXTS = [
    None,
    "",
    " ",
    "{}",
    "[1]",
    'say "authorChannelId": {"x": 1}, \\ twice',
    "Same  old\tSTORY, once more\n",
    "same old story, once more",
    "same old story, once more",
    "ΟΔΟΣ #ΟΔΟΣ #Tag_1#tag_1 ## #é 😀",
    "see HTTPS://WWW.Site.example./a http://www.www.x-y.example http://. http://site.example",
    "nested http://http://inner.example costs 1.50, or [2e3]",
]
_COUNTS = [
    None,
    "",
    "n/a",
    "12.7",
    "-0.9",
    "12d",
    "1e3",
    ".5e2",
    "7.",
    "-1",
    "+4",
    "1,204",
    " 8 ",
]
_COUNTS += [
    "8\n",
    "٣",
    "1e30",
    "9" * 20,
    "007",
    "999",
    "1000",
    "10000",
    "5000000000",
    "9" * 15,
]
_CATEGORIES = [
    None,
    WIKI + "Music",
    WIKI + "Music/",
    WIKI + "music",
    WIKI + "Film",
    WIKI + "Law",
]
_LANGUAGES = [None, "en", "EN", "Fr", "de", "pt", "it-IT", ""]
_TOPICS = [None, "Water Supply", "Water_Supply", "Housing", " a  b"]
_ERRORS = ["dailyQuotaSpent", "QUOTA", "unbalanced quote", ""]
_IMAGES = [
    None,
    b"",
    b"placeholder",
    b"placeholder",
    b"a",
    b"b",
    b"\x00\xff",
    b"c" * 3000,
]
_DURATIONS = [
    "PT1H2M3S",
    "P1W2DT3.5S",
    "P0D",
    "PT0,5S",
    "P1DT",
    "P",
    "PT",
    "P1M",
    "PT5S\n",
    5,
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, enforcing only the real tables' constraints."""
    return _RowGenerator(seed).tables()


def _drop_absent_fields(**fields) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


class _RowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        tables_with_duplicates = {
            "ignored_topics": [
                {"entry": e} for e in ("Music", WIKI + "Music", WIKI + "Film")
            ],
            "search_pages": self.search_pages(),
            "detail_pages": [self.detail_page(f"h{n}") for n in range(75)],
            "comment_pages": self.comment_pages(),
            "image_fetches": self.image_fetches(),
            "videos": self.lake(self.video, ["_timestamp", "id"], 260),
            "video_statistics": self.lake(
                self.counts, ["_timestamp", "created_at", "id"], 260
            ),
            "video_topic_details": self.lake(
                self.topics, ["_timestamp", "created_at", "id"], 260
            ),
            "video_comments": self.lake(self.stored_comment, ["_timestamp", "id"], 500),
        }
        for rows in tables_with_duplicates.values():
            rows += self.choices(rows, k=len(rows) // 8 + 1)
            self.shuffle(rows)
        return {
            **tables_with_duplicates,
            "search_keywords": [self.setting(str(n)) for n in (1, 2, 3, 4, 10, 11)],
            "hit_events": [self.message(n) for n in self.sample(range(-5, 1000), 170)],
            "stored_images": self.stored_images(),
            **self.platform(),
        }

    def platform(self) -> dict[str, list[dict]]:
        chains = [("search", n, self.chain(self.search_item)) for n in "123456789"]
        counts = dict.fromkeys(
            ["viewCount", "likeCount", "commentCount", "favoriteCount"], "1"
        )
        valid_item = {
            "statistics": counts,
            "topicDetails": {"topicCategories": [WIKI + "Law"]},
        }
        chains += [("detail", v, [self.response([valid_item])]) for v in _VIDEOS[::3]]
        chains += [("detail", v, [self.detail_page("")]) for v in _VIDEOS[1::3]]
        chains += [("comments", v, self.chain(self.thread)) for v in _VIDEOS[::2]]
        responses = {}
        for endpoint, subject, pages in chains:
            for page in pages:
                request = {"endpoint": endpoint, "subject": subject}
                request["page_token"] = page.get("page_token") or ""
                responses.setdefault(
                    tuple(request.values()), request | {"body": page["body"]}
                )
        image = {
            "image_url": "https://i.example/h",
            "status": 200,
            "content": b"placeholder",
        }
        return {
            "platform_keywords": [self.setting(n) for n in "1234567890"],
            "platform_pages": [*responses.values()] * 2,
            "platform_images": [image] * 2,
        }

    def mostly(self, default, *edge_cases):
        return (
            default
            if self.random() < 0.85
            else self.choice(edge_cases or (ABSENT, None))
        )

    def instant(self) -> datetime:
        hours = self.choice([-24, -17, 0, 7, 7, 12, 24, 31])
        return MIDNIGHT + timedelta(
            hours=hours, microseconds=self.choice([-1, 0, 0, 1, 10**6])
        )

    def stamp(self) -> str:
        seconds = self.choice([0, 1, 60, 61, 121, 600, 721, 1322, 3599, 3600, 7200])
        timestamp = MIDNIGHT + timedelta(
            days=self.choice([-9, -3, -1, 0, 0, 0]), seconds=seconds
        )
        malformed = (
            "",
            "unknown",
            "2024-02-30T00:00:00Z",
            "2024-01-30 00:00:00",
            "2024-01-30T00:00:00Z\n",
        )
        return self.mostly(timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"), *malformed)

    def published(self) -> str | None:
        variants = (
            "2024-01-02T03:04:05.25+02:00",
            "2024-01-02t03:04:05z",
            "2024-01-02T03:04:05-00:30",
        )
        return self.choice([self.stamp(), None, *variants])

    def setting(self, keyword_id: str) -> dict:
        return {
            "keyword_id": keyword_id,
            "keyword": self.choice(["rain*", "Rain*", "rent", "école"]),
            "relevance_language": self.choice(_LANGUAGES),
            "region_code": self.choice([None, "DE", "FR"]),
            "max_results": self.choice([None, 5]),
            "safe_search": self.choice([None, "none"]),
            "topic": self.choice(_TOPICS),
        }

    def encoded(self, document: dict) -> str:
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.mostly(
            text, text[:-1], f"[{text}]", f"{text} x", text + text, "", "null", "7"
        )

    def response(self, items: list, next_token=ABSENT) -> dict:
        body = self.encoded(
            _drop_absent_fields(
                nextPageToken=next_token, items=self.mostly(items, items, ABSENT, {})
            )
        )
        error = self.choice(_ERRORS) if self.random() < 0.08 else None
        stored_body = body if error is None else self.choice([None, body])
        return {"fetched_at": self.instant(), "body": stored_body, "error": error}

    def chain(self, make_item) -> list[dict]:
        num_pages = self.choice([1, 2, 4, 7])
        pages = []
        for page_no in range(1, num_pages + 1):
            page_token = self.mostly(
                f"t{page_no}" if page_no > 1 else None, None, "", "t2"
            )
            next_token = (
                f"t{page_no + 1}"
                if page_no < num_pages
                else self.choice([ABSENT, None, "t2"])
            )
            items = [
                self.mostly(make_item(), make_item(), None, 3)
                for _ in range(self.choice([0, 1, 3]))
            ]
            response = self.response(
                items, self.mostly(next_token, "", "lost", f"t{page_no}")
            )
            pages.append({"page_no": page_no, "page_token": page_token, **response})
        return pages

    def search_item(self) -> dict:
        thumbnails = _drop_absent_fields(
            default={"url": "d"}, high=self.mostly({"url": "https://i.example/h"})
        )
        snippet = _drop_absent_fields(
            title=self.choice([*_TEXTS, 2024, True]),
            channelId=self.mostly("c1"),
            publishedAt=self.published(),
            thumbnails=self.mostly(thumbnails),
            regionCode=self.mostly(ABSENT, None, "XX"),
            topic=self.mostly(ABSENT, None, "own"),
            searchId=self.mostly(ABSENT, "foreign"),
        )
        resource_id = _drop_absent_fields(
            kind="video", videoId=self.mostly(self.choice(_VIDEOS))
        )
        return _drop_absent_fields(
            id=self.mostly(resource_id, resource_id, "plain"),
            snippet=self.mostly(snippet),
        )

    def search_pages(self) -> list[dict]:
        return [
            {"search_id": f"s{n}", "keyword_id": self.mostly(str(n % 5), "10"), **page}
            for n in range(25)
            for page in self.chain(self.search_item)
        ]

    def message(self, msg_no: int) -> dict:
        hit = _drop_absent_fields(
            **self.video()
            | {
                "id": self.mostly(f"h{self.randrange(80)}"),
                "search_id": self.mostly(f"s{self.randrange(4)}", ABSENT, None, 7),
                "video_id": self.mostly(
                    self.choice([*_VIDEOS, "new1", "new2", "new3"])
                ),
                "keyword_id": self.choice(["1", 1, 1.0, "01", "2", None]),
                "created_at": self.mostly(self.stamp()),
                "image_url": self.mostly(
                    f"https://i.example/{self.randrange(2)}", ABSENT, None, ""
                ),
                "image_type": self.mostly(ABSENT, None, "poster"),
                "note": self.mostly(ABSENT, {"id": "inner", "paidFor": [1.5, None]}),
            }
        )
        payload = self.mostly(self.encoded(hit), None, json.dumps(hit))
        return {"msg_no": msg_no, "payload": payload, "received_at": self.instant()}

    def detail_page(self, hit_id: str) -> dict:
        def generate_count():
            return self.mostly(
                str(self.randrange(5000)), ABSENT, None, 12, -3, 1.0, *_COUNTS
            )

        parts = {
            "contentDetails": _drop_absent_fields(
                duration=self.mostly(self.choice(_DURATIONS)),
                caption=self.choice(["false", False]),
                licensedContent=self.choice([True, False, "true", 1, None]),
                regionRestriction=self.choice([ABSENT, {}, {"blocked": ["DE", None]}]),
                contentRating={},
            ),
            "localizations": self.choice(
                [{}, {"en-GB": {"title": "t"}, "en": None, "a.b": {}}]
            ),
            "snippet": _drop_absent_fields(
                title=self.choice(_TEXTS),
                tags=self.choice([ABSENT, None, [], [None], ["a", None, "a", "b|c"]]),
                thumbnails=self.mostly({"default": {"url": "d", "aWidth": 1}}),
                videoId=self.mostly(ABSENT, "foreign"),
            ),
            "statistics": _drop_absent_fields(
                viewCount=generate_count(),
                likeCount=generate_count(),
                commentCount=generate_count(),
                favoriteCount="0",
            ),
            "status": dict(
                self.sample(
                    [("newKey", 1), ("new_key", [2]), ("NewKey", None), ("Éa", 2.5)], 3
                ),
                embeddable=self.choice([True, None]),
            ),
            "topicDetails": _drop_absent_fields(
                topicCategories=self.mostly(self.topics()["topic_categories"])
            ),
        }
        item = _drop_absent_fields(
            **{
                name: self.mostly(part, ABSENT, None, "{}", [])
                for name, part in parts.items()
            }
        )
        items = self.mostly([item], [], [], [item, {"status": {}}], [None])
        return {
            "hit_id": hit_id,
            "video_id": self.choice(_VIDEOS),
            **self.response(items),
        }

    def entry(self, snippet: dict) -> dict:
        snippet = _drop_absent_fields(
            videoId=self.choice([ABSENT, None, "foreign"]), **snippet
        )
        resource_id = f"c{self.randrange(20)}"
        return _drop_absent_fields(
            id=self.mostly(resource_id),
            etag=self.mostly("e"),
            snippet=self.mostly(snippet),
        )

    def comment(self) -> dict:
        return self.entry(
            {
                "authorChannelId": self.mostly(
                    {"value": "secret-channel"}, None, "secret-channel"
                ),
                "textDisplay": self.choice(_TEXTS),
                "likeCount": self.mostly(self.randrange(9), "3", 1.5, None, 10**30),
                "quotedBy": self.mostly(
                    ABSENT, [{"authorChannelId": ["secret-channel"], "n": 1}]
                ),
            }
        )

    def thread(self) -> dict:
        replies = [self.mostly(self.comment(), None) for _ in range(self.randrange(3))]
        snippet = {
            "topLevelComment": self.mostly(self.comment()),
            "canReply": self.mostly(True),
        }
        return self.entry(snippet) | _drop_absent_fields(
            replies=self.mostly({"comments": replies}, ABSENT, {})
        )

    def comment_pages(self) -> list[dict]:
        return [
            {"hit_id": f"h{n}", "video_id": self.mostly(_VIDEOS[n], "viral"), **page}
            for n in range(45)
            for page in self.chain(self.thread)
        ]

    def image_fetches(self) -> list[dict]:
        thumbnail_urls = [
            f"https://img.video.example/vi/viral/{size}.jpg"
            for size in ("default", "mqdefault")
        ]
        return [
            {
                "hit_id": f"h{n}",
                "video_id": self.choice(_VIDEOS),
                "image_url": url,
                "fetched_at": self.instant(),
                "status": self.mostly(200, None, 206, 404),
                "content_type": self.choice([None, "image/jpeg", "image/png"]),
                "content": self.mostly(
                    self.choice(_IMAGES), bytes([self.randrange(20)])
                ),
            }
            for n in range(80)
            for url in self.sample(
                ["https://i.example/0", "https://i.example/1", *thumbnail_urls], 3
            )
        ]

    def stored_images(self) -> list[dict]:
        def make_row(original: bytes, sharded: bool = True, **overrides) -> dict:
            digest = hashlib.sha256(original)
            name = digest.hexdigest()
            prefix = f"{name[:4]}/{name[4:8]}/{name[8:12]}/" if sharded else ""
            return {
                "object_key": f"artifacts/thumbnails/{prefix}{name}",
                "checksum": base64.b64encode(digest.digest()).decode(),
                "content": original,
                "stored_at": self.instant(),
            } | overrides

        return [
            make_row(b"placeholder"),
            make_row(b"a", content=b""),
            make_row(b"lost", content=b"los"),
            make_row(b"b", sharded=False),
            make_row(b"x", checksum=None),
            make_row(b"y", checksum="00"),
        ]

    def lake(self, make_fields, key_columns: list[str], max_rows: int) -> list[dict]:
        rows = {}
        for _ in range(max_rows):
            day = self.choice([-9, -7, -7, -6, -2, -1, -1, 0, 0, 0, 0, 0]) + (
                self.random() < 0.05
            )
            offset_ms = self.choice(
                [0, 1, 3_600_000, 3_600_001, 82_800_000, 86_399_000, 86_399_001]
            )
            row = {
                "id": f"h{self.randrange(60, 200)}",
                "search_id": f"s{self.randrange(8)}",
                "video_id": self.choice(_VIDEOS),
                "data_owner": "collector",
                "created_at": self.stamp(),
                "_timestamp": MIDNIGHT_MS + day * DAY_MS + offset_ms,
            } | make_fields()
            rows[tuple(row[name] for name in key_columns)] = row
        return list(rows.values())

    def video(self) -> dict:
        return self.setting(self.choice(["1", "2", "3", "10", "99"])) | {
            "channel_id": self.choice([None, "c1", "c2", "C2", "c3"]),
            "title": self.mostly(self.choice(_TEXTS), f"Clip {self.randrange(30)}"),
            "description": self.choice(_TEXTS),
            "published_at": self.published(),
            "video_url": "https://video.example/watch",
        }

    def counts(self) -> dict:
        names = ("view_count", "like_count", "comment_count", "favorite_count")
        return {
            name: self.choice([self.choice(_COUNTS), str(self.randrange(3))])
            for name in names
        }

    def topics(self) -> dict:
        return {
            "topic_categories": self.mostly(
                self.choices(_CATEGORIES, k=self.randrange(4)), None
            )
        }

    def stored_comment(self) -> dict:
        collection = self.randrange(6)
        return {
            "video_id": self.choice(_VIDEOS[8:16]),
            "content_id": f"h{collection}",
            "created_at": self.mostly(
                f"2024-01-2{collection // 2}T00:00:00Z", self.stamp()
            ),
            "comment_id": f"c{self.randrange(220)}",
            "thread_id": f"c{self.randrange(40)}",
            "parent_id": self.choice([None, f"c{self.randrange(240)}"]),
            "author_display_name": self.choice(_AUTHORS),
            "text_display": self.choice(_TEXTS),
            "like_count": self.choice([None, -1, 0, 1, 5]),
            "published_at": self.mostly(self.stamp(), None),
        }
