"""Paginated response sources that replay recorded pages or fetch them on the executors.

A source takes one row per pagination chain: its ``request_id``, the starting ``page_token`` (null
for the first page), that page's 1-based ``step``, and any request parameters. It follows
next-page tokens and returns :data:`PAGE_COLUMNS`, one row per response. Pagination stops after an
invalid page or a page with no next token, and before requesting a token a second time.
Sources that consume quota also stop at the request's page ``allowance``, if set.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cliplake.collection.responses import with_item_count
from cliplake.operators.chains import traverse_chains
from cliplake.operators.sequences import top_rows
from cliplake.operators.snapshots import oldest
from cliplake.sources.schemas import to_ddl, string_columns

PageSource = Callable[[DataFrame], DataFrame]

_FETCHED_COLUMNS = {
    **string_columns("request_id", "page_token", "body", "error"),
    "step": "int",
    "fetched_at": "timestamp",
}
PAGE_COLUMNS = {
    **_FETCHED_COLUMNS,
    "page_no": "int",
    "next_token": "string",
    "item_count": "int",
}

_ROWS_PER_BATCH = 64


def fetch_in_tasks(
    requests: DataFrame,
    num_tasks: int,
    fetch: Callable[[Iterator[dict]], Iterator[dict]],
    columns: dict[str, str],
) -> DataFrame:
    """Repartition the requests across ``num_tasks`` tasks and apply ``fetch`` to each partition.

    Results are emitted in small Arrow batches, so a task never holds all its responses in memory.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = fetch(request for batch in batches for request in batch.to_pylist())
        for rows in batched(responses, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return requests.repartition(num_tasks).mapInArrow(fetch_partition, schema)


def utc_now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def allocate_quota(
    requests: DataFrame, quota: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Split ``quota`` evenly. If it is too small, the top requests by ``order_by`` get one call each."""
    allowance = quota // max(requests.count(), 1)
    selected = (
        requests
        if allowance
        else top_rows(requests, [*order_by, "request_id"], quota).drop("place")
    )
    return selected.withColumn("allowance", lit(max(allowance, 1)))


@dataclass(frozen=True)
class RecordedPageSource:
    """Replays responses from a page table. ``request`` names its request ID column.

    Rows are matched on request ID and page token, keeping the lowest ``page_no`` among duplicates.
    """

    pages: DataFrame
    request: str

    def __call__(self, requests: DataFrame) -> DataFrame:
        pages = self.pages.withColumnRenamed(self.request, "request_id")
        # An empty token ends pagination and is never requested, so it is a safe first-page sentinel.
        node = coalesce("page_token", lit(""))
        parsed_pages = with_item_count(pages.where("NOT page_token <=> ''")).withColumn(
            "node", node
        )
        deduped_pages = oldest(
            parsed_pages,
            ["request_id", "node"],
            ["next_token", "item_count"],
            ["page_no"],
        )
        links = deduped_pages.selectExpr(
            "request_id AS chain",
            "node",
            "nullif(next_token, '') AS next",
            "struct(page_no, next_token, item_count) AS payload",
        )
        start_nodes = requests.select(
            col("request_id").alias("chain"), node.alias("start"), "step"
        )
        visited = traverse_chains(links, start_nodes).selectExpr(
            "chain AS request_id", "CAST(step AS int) AS step", "payload.*"
        )
        join_keys = ["request_id", "page_no"]
        return visited.join(pages.dropDuplicates(join_keys), join_keys).select(
            *PAGE_COLUMNS
        )


@dataclass(frozen=True)
class LivePageSource:
    """Fetches pages in ``connections`` tasks. ``fetch(request, token)`` returns a body or raises.

    A task that gets a quota error leaves its remaining requests for a later run. Every evaluation
    of the result repeats the calls, so write it to a table once and read from that table.
    """

    fetch: Callable[[dict, str | None], str]
    connections: int = 8
    pause_seconds: float = 0.0
    clock: Callable[[], datetime] = utc_now

    def __call__(self, requests: DataFrame) -> DataFrame:
        fetch, num_tasks = self.fetch, self.connections
        pause_seconds = self.pause_seconds
        clock = self.clock

        def fetch_pages(partition_requests: Iterator[dict]) -> Iterator[dict]:
            for request in partition_requests:
                for page in islice(
                    _paginate(request, fetch, clock), request.get("allowance")
                ):
                    yield page
                    if "quota" in (page["error"] or "").lower():
                        return
                time.sleep(pause_seconds)

        responses = fetch_in_tasks(requests, num_tasks, fetch_pages, _FETCHED_COLUMNS)
        return with_item_count(responses.withColumn("page_no", col("step"))).select(
            *PAGE_COLUMNS
        )


def _paginate(
    request: dict, fetch: Callable, clock: Callable[[], datetime]
) -> Iterator[dict]:
    token = request["page_token"]
    step = request["step"]
    seen_tokens = set()
    while token not in seen_tokens:
        seen_tokens.add(token)
        try:
            body, error = fetch(request, token), None
        except Exception as exc:
            body, error = None, str(exc) or type(exc).__name__
        yield {
            "request_id": request["request_id"],
            "step": step,
            "page_token": token,
            "fetched_at": clock(),
            "body": body,
            "error": error,
        }
        token, step = _parse_next_token(body), step + 1
        if not token:
            return


def _parse_next_token(body: str | None) -> str | None:
    try:
        page = json.loads(body or "", parse_int=str, parse_float=str)
    except ValueError:
        return None
    is_valid = isinstance(page, dict) and isinstance(page.get("items"), list)
    token = page.get("nextPageToken") if is_valid else None
    return token if isinstance(token, str) else None
