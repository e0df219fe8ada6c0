"""Idempotent hit processing that handles duplicate and out-of-order delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cliplake.collection.hits import HIT_ID_COLUMNS, decode, deduplicate_hits
from cliplake.concurrency import run_after_cache_warmup
from cliplake.lake.collected import get_superseded_messages, drop_superseded_rows
from cliplake.sinks.tables import AppendTable
from cliplake.sources.schemas import TABLES, string_columns
from cliplake.storage import cached
from cliplake.streaming.job import StreamJob

QUARANTINE_COLUMNS = {
    **TABLES["hit_events"],
    **string_columns("fault", *HIT_ID_COLUMNS),
}


class ProcessedHitTable:
    """Tracks the hits a job has processed, using the lowest ``msg_no`` seen for each hit.

    If a lower ``msg_no`` arrives later, the hit is reprocessed and ``replaces`` records the old one.
    The table is append-only: readers filter out rows from the few superseded messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_folder: str,
        name: str,
        columns: dict[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        columns = {
            **string_columns(*HIT_ID_COLUMNS),
            **columns,
            "msg_no": "bigint",
            "replaces": "bigint",
        }
        self.table = AppendTable(
            spark, f"{job_folder}/{name}", columns, partition_by, key="id"
        )
        self._job_folder = job_folder

    def admit(self, hits: DataFrame, tag: str) -> DataFrame:
        """Record and return hits that are new or supersede a message. ``hits`` must be deduplicated."""
        existing_hits = (
            self.table.read_keys(hits)
            .join(hits, "id", "semi")
            .groupBy("id")
            .agg(F.min("msg_no").alias("replaces"))
        )
        hits_to_append = hits.join(existing_hits, "id", "left").filter(
            "replaces IS NULL OR msg_no < replaces"
        )
        accepted_hits = self.table.append(hits_to_append, tag)
        superseded_df = accepted_hits.selectExpr("replaces AS msg_no").filter(
            "msg_no IS NOT NULL"
        )
        if self.table.version() > 1 and not superseded_df.isEmpty():
            get_superseded_messages(self.table.spark, self._job_folder).append(
                superseded_df, tag
            )
        return accepted_hits

    def read(self) -> DataFrame:
        """Return one row per hit, excluding superseded rows."""
        return drop_superseded_rows(self.table.read(), self._job_folder)


class HitJob(StreamJob):
    """Decodes hit messages, quarantines invalid ones, and passes new hits to :meth:`enrich`.

    ``tables`` maps lake table names to the job's output tables.
    """

    fields: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = self._ledger()
        self.tables: dict[str, AppendTable] = {}
        self.bad_messages = AppendTable(
            spark, f"{folder}/quarantine/messages", QUARANTINE_COLUMNS
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        """Process one batch of ``hit_events``."""
        with cached(self._decode(batch)) as decoded_df:
            run_after_cache_warmup(
                self.spark,
                lambda: self.bad_messages.append(
                    decoded_df.filter("fault IS NOT NULL"), tag
                ),
                lambda: self.take(self._hits(decoded_df), tag),
            )

    def take(self, hits: DataFrame, tag: str) -> None:
        """Process one batch of decoded, deduplicated hits."""
        self.enrich(self.ledger.admit(hits, tag), tag)

    def enrich(self, hits: DataFrame, tag: str) -> None:
        """Write the job's output for new hits, preserving ``msg_no`` on each row."""

    def _ledger(self) -> ProcessedHitTable:
        columns = {**string_columns(*self.fields), "received_at": "timestamp"}
        return ProcessedHitTable(self.spark, self.folder, "hits", columns)

    def _decode(self, batch: DataFrame) -> DataFrame:
        return clear_valid_payloads(decode(batch, self.fields))

    def _hits(self, decoded_df: DataFrame) -> DataFrame:
        return deduplicate_hits(decoded_df, [*self.fields, "received_at"])


def clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid messages, since only quarantined rows need the raw text."""
    return decoded_df.withColumn("payload", expr("if(fault IS NULL, NULL, payload)"))
