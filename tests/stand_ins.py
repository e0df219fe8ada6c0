"""In-process stand-ins for the platform and receivers. Tasks call them, so they log to files."""

from __future__ import annotations

import io
import json
import sys
from dataclasses import dataclass, field
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made up for the tests; it opens nothing.
API_KEY = "made-up-api-key"


@dataclass(frozen=True)
class CallLog:
    path: Path

    def note(self, entry) -> None:
        with self.path.open("a") as log:
            log.write(json.dumps(entry) + "\n")

    def calls(self) -> list:
        lines = self.path.read_text().splitlines() if self.path.exists() else []
        return [json.loads(line) for line in lines]


class FakeSender(CallLog):
    """A sender that fails, giving away the key, on documents titled ``poison``."""

    def __call__(self, document: str, api_key: str | None) -> None:
        self.note([json.loads(document), api_key])
        if json.loads(document)["title"] == "poison":
            raise ConnectionError(f"refused for {api_key}")


@dataclass(frozen=True)
class FakeUrlOpener(CallLog):
    """Takes the place of ``urlopen``. Each keyword finds ``viral`` and two videos of its own.

    Chains have two pages, except for the keywords and videos in ``chain_pages``.
    """

    out_of_quota: tuple[str, ...] = ()
    chain_pages: dict[str, int] = field(default_factory=dict)

    def __call__(self, url: str, timeout: float) -> addinfourl:
        address = urlsplit(url)
        endpoint = address.path.rpartition("/")[2]
        query = dict(parse_qsl(address.query))
        self.note([endpoint, query])
        if endpoint in self.out_of_quota:
            raise HTTPError(
                url, 403, "Forbidden", {}, io.BytesIO(f"Quota spent: {url}".encode())
            )
        if endpoint.endswith(".jpg"):
            return addinfourl(
                io.BytesIO(b"picture"), {"Content-Type": "image/jpeg"}, url, 200
            )
        answer = {
            "search": _make_search_response,
            "videos": _make_details_response,
            "commentThreads": _make_threads_response,
        }[endpoint]
        page = answer(query)
        if length := self.chain_pages.get(query.get("q") or query.get("videoId")):
            following = int(query.get("pageToken", 0)) + 1
            page["nextPageToken"] = str(following) if following < length else None
        return addinfourl(io.BytesIO(json.dumps(page).encode()), {}, url, 200)


def _make_search_response(query: dict) -> dict:
    def result(video_id: str) -> dict:
        thumbnails = {"high": {"url": f"https://img.example/{video_id}.jpg"}}
        return {"id": {"videoId": video_id}, "snippet": {"thumbnails": thumbnails}}

    if "pageToken" in query:
        return {"items": [result(f"{query['q']}-2")]}
    return {
        "items": [result("viral"), result(f"{query['q']}-1")],
        "nextPageToken": "more",
    }


def _make_details_response(query: dict) -> dict:
    views = "900" if query["id"] == "viral" else "5"
    counts = {
        "viewCount": views,
        "likeCount": "1",
        "commentCount": "2",
        "favoriteCount": "0",
    }
    return {
        "items": [
            {"statistics": counts, "topicDetails": {"topicCategories": ["https://law"]}}
        ]
    }


def _make_threads_response(query: dict) -> dict:
    name = f"{query['videoId']}-{query.get('pageToken', 'first')}"
    comment = {
        "id": name,
        "etag": "e",
        "snippet": {"textDisplay": "made up for the test"},
    }
    thread = {"id": name, "etag": "e", "snippet": {"topLevelComment": comment}}
    return {"items": [thread], "nextPageToken": "again"}
