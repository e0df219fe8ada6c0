"""Replay recorded responses from tables instead of calling the platform API."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from cliplake.functions.identifiers import message_key
from cliplake.operators.combine import prefilter_if_large, union_by_name
from cliplake.operators.sequences import OrderedGroups
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sources.catalog import Catalog
from cliplake.sources.pages import PAGE_COLUMNS, RecordedPageSource
from cliplake.sources.schemas import string_columns
from cliplake.storage import materialize

_NO_RESPONSE_ERROR = "No answer was recorded"
_LOCAL_PREFIX = r"\Afile:/+"


class RecordedResponses:
    """Reads a growing response table, skipping the files a micro-batch does not need.

    The ``hit_id`` column of each new file is scanned once into an index in the job's ``folder``.
    A batch then reads only the files containing its hits, including old and late-arriving ones.
    As with any streaming file source, files must be immutable once written.
    """

    def __init__(self, catalog: Catalog, name: str, folder: str) -> None:
        self._catalog = catalog
        self._name = name
        spark = catalog.spark
        path = f"{folder}/index/{name}"
        self._hits = AppendTable(
            spark, f"{path}/hits", string_columns("hit_id", "file"), key="hit_id"
        )
        self._files = AppendTable(spark, f"{path}/files", string_columns("file"))
        self._indexed: set[str] | None = None

    def __call__(self, hit_ids: DataFrame) -> DataFrame:
        files = {
            re.sub(_LOCAL_PREFIX, "file:/", file)
            for file in self._catalog.files(self._name)
        }
        if len(files) <= 1:
            return prefilter_if_large(self._catalog[self._name], hit_ids, "hit_id")
        self._index(files)
        matches = self._hits.read_keys(hit_ids).join(hit_ids, "hit_id", "semi")
        matched_files = files.intersection(
            file for (file,) in matches.select("file").distinct().collect()
        )
        return prefilter_if_large(
            self._catalog.part(self._name, sorted(matched_files)), hit_ids, "hit_id"
        )

    def _index(self, files: set[str]) -> None:
        """Index new files. Indexing a file again after an interrupted run is harmless."""
        if self._indexed is None:
            self._indexed = {file for (file,) in self._files.read().collect()}
        if new_files := sorted(files - self._indexed):
            file_col = regexp_replace(input_file_name(), _LOCAL_PREFIX, "file:/").alias(
                "file"
            )
            entries = self._catalog.part(self._name, new_files).select(
                "hit_id", file_col
            )
            appended = self._hits.append(entries.distinct(), new_write_tag())
            self._files.append(appended.select("file").distinct(), new_write_tag())
            self._indexed.update(new_files)


class _PaginationChains:
    """Precomputes the pagination steps of every chain of recorded pages.

    ``pages`` has ``endpoint, subject, page_no, page_token, body, error``. A request with no recorded
    row fails as if it had timed out. Only the first page of ``detail`` is ever requested.
    """

    def __init__(self, pages: DataFrame, clock: Callable[[], datetime]) -> None:
        keyed_pages = pages.withColumns(
            {
                "chain": message_key("endpoint", "subject"),
                "fetched_at": expr("timestamp(NULL)"),
            }
        )
        requests = keyed_pages.selectExpr(
            "chain AS request_id", "string(NULL) AS page_token", "1 AS step"
        )
        is_paginated = ~col("request_id").startswith("detail|")
        visited = RecordedPageSource(keyed_pages, "chain")(requests.distinct()).filter(
            is_paginated | expr("step = 1")
        )
        visited = visited.withColumn(
            "next_token", when(is_paginated, col("next_token"))
        )
        visited = materialize(
            visited.withColumnRenamed("request_id", "chain"), "chains"
        )
        missing_pages = (
            visited.filter("next_token != ''")
            .selectExpr("chain", "next_token AS page_token", "step + 1 AS step")
            .join(visited, ["chain", "page_token"], "anti")
            .withColumn("error", lit(_NO_RESPONSE_ERROR))
        )
        self._steps = union_by_name([visited, materialize(missing_pages, "chains")])
        self._clock = clock

    def remaining(self, requests: DataFrame) -> DataFrame:
        """Expand each request to one row per remaining ``step``, starting at its ``first_step``."""
        pending = requests.drop("page_token").withColumnRenamed("step", "first_step")
        pending = pending.withColumn("chain", message_key("endpoint", "subject"))
        steps = pending.join(self._steps.select("chain", "step"), "chain", "left")
        return steps.fillna({"step": 1}).filter("step >= first_step")

    def answers(self, steps: DataFrame) -> DataFrame:
        """Look up the recorded pages for a subset of the :meth:`remaining` steps."""
        requested = steps.select("request_id", "chain", "step")
        joined = requested.join(
            self._steps.withColumn("found", lit(True)), ["chain", "step"], "left"
        )
        error = when(col("found"), col("error")).otherwise(_NO_RESPONSE_ERROR)
        responses = joined.withColumns(
            {"error": error, "fetched_at": lit(self._clock())}
        )
        return responses.select(*PAGE_COLUMNS)


class RecordedPlatform:
    """Platform implementation backed by the ``platform_pages`` and ``platform_images`` tables.

    Use it to dry-run a collection with its settings and quota limits, without consuming API quota.
    """

    def __init__(
        self, pages: DataFrame, images: DataFrame, clock: Callable[[], datetime]
    ) -> None:
        normalized_pages = pages.withColumns(
            {
                "page_no": xxhash64("page_token"),
                "page_token": expr("nullif(page_token, '')"),
            }
        )
        self._chains = _PaginationChains(normalized_pages, clock)
        self._images = images
        self._clock = clock

    def pages(self, endpoint: str, requests: DataFrame) -> DataFrame:
        """Return the remaining pages of each request, up to its ``allowance`` if present."""
        subject = col("keyword_id" if endpoint == "search" else "video_id")
        steps = self._chains.remaining(
            requests.withColumns({"endpoint": lit(endpoint), "subject": subject})
        )
        if "allowance" in requests.columns:
            steps = steps.filter("step - first_step < allowance")
        return self._chains.answers(steps).withColumn("page_no", col("step"))

    def images(self, requests: DataFrame) -> DataFrame:
        """Return the recorded download for each URL. ``status`` is null if there is none."""
        recorded = prefilter_if_large(
            self._images, requests, "image_url"
        ).dropDuplicates(["image_url"])
        responses = requests.join(recorded, "image_url", "left")
        return responses.withColumn("fetched_at", lit(self._clock()))


class RecordedHitPageSource:
    """Replays per-hit responses from ``detail_pages`` and ``comment_pages``.

    Every chain's length is known up front, so quota is allocated strictly in request order.
    """

    def __init__(
        self, details: DataFrame, comments: DataFrame, clock: Callable[[], datetime]
    ) -> None:
        tables = [
            details.withColumns({"endpoint": lit("detail"), "page_no": lit(1)}),
            comments.withColumn("endpoint", lit("comments")),
        ]
        self._chains = _PaginationChains(
            union_by_name(tables).withColumnRenamed("hit_id", "subject"), clock
        )

    def __call__(self, requests: DataFrame, quota: int) -> DataFrame:
        steps = self._chains.remaining(requests.withColumnRenamed("hit_id", "subject"))
        numbered_steps = (
            OrderedGroups.by(steps, [], ["msg_no", "turn", "step"])
            .numbered("call")
            .rows
        )
        return self._chains.answers(numbered_steps.filter(col("call") <= quota))
