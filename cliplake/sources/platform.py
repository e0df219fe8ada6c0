"""Client for the video platform's API. Requests run on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame

from cliplake.collection.metadata import PARTS
from cliplake.sources.pages import LivePageSource, fetch_in_tasks, utc_now

# Endpoint name -> (URL path, static query parameters, query parameter -> request column).
ENDPOINTS = {
    "search": (
        "search",
        {"part": "snippet,id"},
        {
            "q": "keyword",
            "maxResults": "max_results",
            "order": "sort_order",
            "safeSearch": "safe_search",
            "relevanceLanguage": "relevance_language",
            "type": "result_type",
            "regionCode": "region_code",
        },
    ),
    "detail": ("videos", {"part": ",".join(PARTS)}, {"id": "video_id"}),
    "comments": (
        "commentThreads",
        {
            "part": "id,snippet,replies",
            "textFormat": "plainText",
            "maxResults": 100,
            "order": "time",
        },
        {"videoId": "video_id"},
    ),
}

DOWNLOAD_COLUMNS = {
    "image_url": "string",
    "run_date": "date",
    "fetched_at": "timestamp",
    "status": "int",
    "content_type": "string",
    "content": "binary",
}


class Platform(Protocol):
    """Interface that provides API responses and images to a collection run."""

    def pages(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """Return paginated responses from one of the :data:`ENDPOINTS`."""

    def images(self, requests: DataFrame) -> DataFrame:
        """Add ``fetched_at, status, content_type, content`` to each ``image_url, run_date`` row."""


@dataclass(frozen=True)
class ApiCall:
    """Sends one GET request. Failures raise ``OSError`` with the details, API key redacted."""

    base_url: str
    api_key: str = field(repr=False)
    endpoint: str
    open_url: Callable

    def __call__(self, request: dict, token: str | None) -> str:
        path, static_params, param_columns = ENDPOINTS[self.endpoint]
        params = {name: request[column] for name, column in param_columns.items()}
        params |= {**static_params, "pageToken": token, "key": self.api_key}
        query = urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        try:
            with self.open_url(
                f"{self.base_url.rstrip('/')}/{path}?{query}"
            ) as response:
                return response.read().decode(errors="replace")
        except HTTPError as exc:
            error_message = f"HTTP {exc.code}: {exc.read().decode(errors='replace')}"
        except Exception as exc:
            error_message = f"{type(exc).__name__}: {exc}"
        raise OSError(error_message.replace(self.api_key, "***"))


def _download(url: str, open_url: Callable) -> dict:
    """GET a URL and return the response fields. URLs are untrusted, so only HTTP(S) is allowed."""
    if not url.lower().startswith(("https://", "http://")):
        return {}
    try:
        with open_url(url) as response:
            content_type = response.headers.get("Content-Type")
            return {
                "status": response.status,
                "content_type": content_type,
                "content": response.read(),
            }
    except HTTPError as exc:
        return {"status": exc.code}
    except Exception:
        return {}


@dataclass(frozen=True)
class HttpPlatform:
    """HTTP client for the API at ``base_url``, using at most ``connections`` parallel connections.

    ``search_pause_seconds`` is the delay between consecutive searches on one connection.
    """

    base_url: str
    api_key: str = field(repr=False)
    connections: int = 8
    search_pause_seconds: float = 0.0
    timeout_seconds: float = 30.0
    opener: Callable = urlopen
    clock: Callable[[], datetime] = utc_now

    def pages(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """Fetch each request's pages; see :class:`~cliplake.sources.pages.LivePageSource`."""
        api_call = ApiCall(self.base_url, self.api_key, endpoint, self._open_url())
        pause_seconds = self.search_pause_seconds if endpoint == "search" else 0.0
        return LivePageSource(api_call, self.connections, pause_seconds, self.clock)(
            requests
        )

    def images(self, requests: DataFrame) -> DataFrame:
        """Download each image. ``status`` is null if no response was received."""
        open_url, clock = self._open_url(), self.clock

        def download_images(partition_requests: Iterator[dict]) -> Iterator[dict]:
            for request in partition_requests:
                yield request | _download(request["image_url"], open_url) | {
                    "fetched_at": clock()
                }

        return fetch_in_tasks(
            requests, self.connections, download_images, DOWNLOAD_COLUMNS
        )

    def _open_url(self) -> Callable:
        return partial(self.opener, timeout=self.timeout_seconds)
