"""Streaming jobs that enrich each hit with metadata, comments and thumbnails."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cliplake.collection import comments, metadata, thumbnails
from cliplake.collection.metadata import DEFAULT_RULES, PartRule, table_name
from cliplake.concurrency import run_after_cache_warmup
from cliplake.lake.collected import drop_superseded_rows
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.image_store import ImageStore
from cliplake.sinks.tables import AppendTable
from cliplake.sinks.topics import Outbox, table_to_messages
from cliplake.storage import cached
from cliplake.streaming.hit_job import HitJob

ResponseProvider = Callable[[DataFrame], DataFrame]
"""Takes the batch rows that need responses and returns a response table; both have ``hit_id``.

A provider may fetch responses on demand or return recorded ones, including unrequested rows.
"""


class EnrichmentJob(HitJob):
    """Writes lake tables and a ``rejects`` table, plus a topic per lake table if ``outbox`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_schemas: Mapping[str, dict[str, str]],
        reject_columns: dict[str, str],
        outbox: Outbox | None,
    ) -> None:
        super().__init__(spark, folder)
        self._outbox = outbox
        self.tables = {
            name: AppendTable(spark, f"{folder}/{name}", columns, ["ingest_date"])
            for name, columns in table_schemas.items()
        }
        self.rejects = AppendTable(
            spark, f"{folder}/quarantine/responses", reject_columns
        )

    def take(self, hits: DataFrame, tag: str) -> None:
        """Record and enrich new hits, caching them for both the response lookup and the join."""
        with cached(self.ledger.admit(hits, tag)) as accepted_hits:
            self.enrich(accepted_hits, tag)

    def table(self, name: str) -> DataFrame:
        """Read one of the job's output tables, excluding superseded rows."""
        return drop_superseded_rows(self.tables[name].read(), self.folder)

    def _write(self, name: str, df: DataFrame, tag: str) -> None:
        written_df = self.tables[name].append(df, tag)
        if self._outbox:
            self._outbox.publish(table_to_messages(written_df, name), f"{tag}.{name}")


class MetadataJob(EnrichmentJob):
    """Writes each hit's metadata to one table per part in ``rules``, such as ``video_statistics``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detail_pages: ResponseProvider,
        rules: Mapping[str, PartRule] = DEFAULT_RULES,
        *,
        outbox: Outbox | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        table_schemas = {
            table_name(part): metadata.get_part_column_types(part, rules[part])
            for part in rules
        }
        super().__init__(spark, folder, table_schemas, metadata.REJECT_COLUMNS, outbox)
        self._pages = detail_pages
        self._rules = rules
        self._settings = settings

    def enrich(self, hits: DataFrame, tag: str) -> None:
        """Parse each response once and write all tables from the cached result."""
        pages = self._pages(hits.withColumnRenamed("id", "hit_id"))
        with cached(metadata.join_detail_pages(hits, pages, self._settings)) as items:

            def write_part(part: str, rule: PartRule) -> None:
                self._write(
                    table_name(part), metadata.build_part_table(items, part, rule), tag
                )

            run_after_cache_warmup(
                self.spark,
                *[
                    partial(write_part, part, rule)
                    for part, rule in self._rules.items()
                ],
                lambda: self.rejects.append(metadata.rejects(items, self._rules), tag),
            )


class CommentJob(EnrichmentJob):
    """Expands each hit into ``video_comment_threads`` and ``video_comments``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        comment_pages: ResponseProvider,
        *,
        outbox: Outbox | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        table_schemas = {
            "video_comment_threads": comments.THREAD_COLUMNS,
            "video_comments": comments.COMMENT_COLUMNS,
        }
        reject_columns = comments.REJECT_COLUMNS | {"msg_no": "bigint"}
        super().__init__(spark, folder, table_schemas, reject_columns, outbox)
        self._pages = comment_pages
        self._settings = settings

    def enrich(self, hits: DataFrame, tag: str) -> None:
        """Parse each page once and write threads, comments and rejects from the cached result."""
        responses = self._pages(hits.withColumnRenamed("id", "hit_id"))
        pages = comments.get_comment_pages_for_hits(hits, responses, self._settings)
        with cached(comments.explode_threads(pages)) as items:
            run_after_cache_warmup(
                self.spark,
                lambda: self._write(
                    "video_comment_threads", comments.threads(items), tag
                ),
                lambda: self._write("video_comments", comments.comments(items), tag),
                lambda: self.rejects.append(comments.rejects(items), tag),
            )


class ThumbnailJob(EnrichmentJob):
    """Saves each hit's images to ``store``, deduplicated, and indexes them in ``video_thumbnails``."""

    fields = thumbnails.IMAGE_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        image_fetches: ResponseProvider,
        store: ImageStore,
        sizes: Sequence[str] = (),
        *,
        outbox: Outbox | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        table_schemas = {"video_thumbnails": thumbnails.INDEX_COLUMNS}
        super().__init__(
            spark, folder, table_schemas, thumbnails.REJECT_COLUMNS, outbox
        )
        self._fetches = image_fetches
        self._store = store
        self._sizes = sizes
        self._settings = settings

    def enrich(self, hits: DataFrame, tag: str) -> None:
        """Store images before indexing them so that the index never references a missing image."""
        image_requests = thumbnails.build_image_requests(
            hits, self._sizes, self._settings
        )
        responses = self._fetches(image_requests)
        with cached(thumbnails.attempts(image_requests, responses)) as attempts:
            successful_attempts = attempts.filter("fetched")
            run_after_cache_warmup(
                self.spark,
                lambda: self._store.add(successful_attempts, responses, tag),
                lambda: self.rejects.append(thumbnails.rejects(attempts), tag),
            )
            index_df = thumbnails.build_index_rows(
                successful_attempts, self._store.initial, self._settings
            )
            self._write("video_thumbnails", index_df, tag)
