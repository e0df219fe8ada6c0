"""Validation, landing and forwarding jobs that depend only on the hit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, unix_millis

from cliplake.collection.hits import (
    FORWARDED_FIELDS,
    HIT_ID_COLUMNS,
    decode,
    deduplicate_hits,
    build_forwarded_messages,
)
from cliplake.concurrency import run_concurrently
from cliplake.functions.times import utc_date
from cliplake.operators.combine import (
    find_existing_keys,
    prefilter_if_large,
    union_by_name,
)
from cliplake.sinks.delivery import RECEIPT_COLUMNS, Sender, deliver
from cliplake.sinks.tables import AppendTable
from cliplake.sinks.topics import to_json_document
from cliplake.sources.schemas import HIT_FIELDS, TABLES, to_ddl, string_columns
from cliplake.storage import cached
from cliplake.streaming.hit_job import (
    QUARANTINE_COLUMNS,
    HitJob,
    ProcessedHitTable,
    clear_valid_payloads,
)
from cliplake.streaming.job import StreamJob


class ValidationJob(StreamJob):
    """Writes valid hits to a table and quarantines all other messages, preserving raw payloads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = ProcessedHitTable(spark, folder, "hits", TABLES["hit_events"])
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine/messages", QUARANTINE_COLUMNS
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        """Process one batch of ``hit_events``."""
        with cached(decode(batch)) as decoded_df:
            accepted_hits = self.ledger.admit(
                deduplicate_hits(decoded_df, batch.columns), tag
            )
            superseded_keys = accepted_hits.selectExpr(
                "id", "replaces AS msg_no"
            ).dropna()
            superseded_df = self.ledger.table.read_keys(superseded_keys).join(
                superseded_keys, "msg_no", "semi"
            )
            rejected_df = union_by_name(
                [decoded_df.join(accepted_hits, "msg_no", "anti"), superseded_df]
            )
            self.quarantine.append(rejected_df.fillna({"fault": "repeat"}), tag)

    def verdicts(self) -> DataFrame:
        """Return every processed message with its ``verdict``: ``ok``, ``repeat`` or its error code."""
        return union_by_name(
            [
                self.ledger.read().selectExpr(
                    "msg_no", "'ok' AS verdict", *HIT_ID_COLUMNS
                ),
                self.quarantine.read().selectExpr(
                    "msg_no", "fault AS verdict", *HIT_ID_COLUMNS
                ),
            ]
        )


class LandingJob(HitJob):
    """Appends deduplicated hits to the lake's videos table, partitioned by ingest date.

    The table consists of ``history``, which is read in place, and the rows written to ``folder``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.tables["videos"] = self.ledger.table
        self._history = self.ledger.table.read([]) if history is None else history

    def landed(self) -> DataFrame:
        """Return the appended rows. ``extra`` holds payload fields outside the schema as JSON."""
        return self.ledger.read().select(
            *HIT_FIELDS, "_timestamp", "ingest_date", "extra"
        )

    def _ledger(self) -> ProcessedHitTable:
        columns = {**TABLES["videos"], "extra": "string", "ingest_date": "date"}
        return ProcessedHitTable(
            self.spark, self.folder, "videos", columns, ["ingest_date"]
        )

    def _decode(self, batch: DataFrame) -> DataFrame:
        return clear_valid_payloads(decode(batch, HIT_FIELDS, extra=True))

    def _hits(self, decoded_df: DataFrame) -> DataFrame:
        hits = deduplicate_hits(decoded_df, [*HIT_FIELDS, "extra", "received_at"])
        valid_df = decoded_df.filter("fault IS NULL")
        existing_ids = find_existing_keys(
            prefilter_if_large(self._history, valid_df, "id"), valid_df, "id"
        )
        return hits.join(existing_ids, "id", "anti").withColumns(
            {
                "_timestamp": unix_millis("received_at"),
                "ingest_date": utc_date("received_at"),
            }
        )


class ForwardingJob(StreamJob):
    """Forwards one keyword's messages to ``sender`` as small JSON documents and stores the receipts."""

    _FIELDS = ("id", *FORWARDED_FIELDS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender: Sender,
        api_key: str | None = None,
        keyword_id: str = "1",
    ) -> None:
        super().__init__(spark, folder)
        self._sender = sender
        self._api_key = api_key
        self._keyword_id = keyword_id
        self.receipts = AppendTable(
            spark, f"{folder}/receipts", {"msg_no": "bigint"} | RECEIPT_COLUMNS
        )
        self.bad_messages = AppendTable(
            spark, f"{folder}/quarantine/messages", QUARANTINE_COLUMNS
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        """Process one batch of ``hit_events``."""
        with cached(
            clear_valid_payloads(decode(batch, FORWARDED_FIELDS))
        ) as decoded_df:
            documents = build_forwarded_messages(decoded_df, self._keyword_id).select(
                "msg_no", to_json_document(self._FIELDS).alias("document")
            )
            run_concurrently(
                self.spark,
                lambda: self.receipts.append(
                    deliver(documents, self._sender, self._api_key), tag
                ),
                lambda: self.bad_messages.append(
                    decoded_df.filter("fault != 'no_video_id'"), tag
                ),
            )

    def forwarded(self) -> DataFrame:
        """Return the documents passed to the sender, parsed into columns, with their ``msg_no``."""
        parsed_document = from_json("document", to_ddl(string_columns(*self._FIELDS)))
        return self.receipts.read().select("msg_no", inline(array(parsed_document)))
