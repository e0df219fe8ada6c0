"""Jobs that store, publish and deliver digests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cliplake.concurrency import run_concurrently
from cliplake.functions.identifiers import message_key
from cliplake.lake.days import ALL_DAYS, DayRange
from cliplake.ranking import digest
from cliplake.ranking.digest import DIGEST_FIELDS, DIGEST_SIZE, DigestTables
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.delivery import RECEIPT_COLUMNS, Sender, deliver
from cliplake.sinks.tables import AppendTable, DailyTable, new_write_tag
from cliplake.sinks.topics import Outbox, to_messages, to_json_document
from cliplake.sources.schemas import string_columns
from cliplake.storage import materialize

DIGEST_TOPIC = "digest"

_RECEIPTS_SCHEMA = {
    "run_date": "date",
    **string_columns("video_id", "message_key"),
    **RECEIPT_COLUMNS,
}
_DIGEST_HISTORY_SCHEMA = {
    "run_date": "date",
    "video_id": "string",
    "place": "int",
    **string_columns("id", "search_id", "title"),
    "score": "bigint",
}


@dataclass(frozen=True)
class DigestRun:
    """Outputs of a digest run. The DataFrames are table-backed, so actions do not resend anything.

    ``messages`` and ``receipts`` cover this ranking, regardless of which run sent them.
    """

    ranking: DataFrame
    messages: DataFrame
    receipts: DataFrame
    funnel: Callable[[], DataFrame]

    def counts(self) -> dict[str, int]:
        """Return the video count per funnel stage. This rescans the window's key columns."""
        return dict(self.funnel().collect())


def publish_digest(
    tables: DigestTables,
    output_dir: str,
    window: PreviousDayWindow | None = None,
    top_n: int = DIGEST_SIZE,
    *,
    sender: Sender | None = None,
    api_key: str | None = None,
    also_keep: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DigestRun:
    """Run the daily job: rank the window's videos (yesterday by default) and publish the result.

    Each video is published to the ``digest`` topic and delivered to ``sender``, if given, with
    the ID ``search_id|id``. A rerun with the same ``output_dir`` sends only what has changed.
    ``also_keep`` lists extra columns from the videos table to include in the ranking.
    """
    if top_n < 1:
        raise ValueError(f"A digest needs room for at least one video, not {top_n}")
    spark = tables.videos.sparkSession
    window = window or PreviousDayWindow.of()
    outbox = Outbox(spark, f"{output_dir}/outbox")
    receipts_table = AppendTable(spark, f"{output_dir}/receipts", _RECEIPTS_SCHEMA)

    hit_fields = [*digest.HIT_DETAIL_FIELDS, *also_keep]
    states_df = digest.get_latest_video_states(
        tables.each(window.prune), hit_fields, settings=settings
    )
    top_videos_df = digest.rank(states_df, window, top_n, settings)
    ranking_df = materialize(digest.format_labels(top_videos_df, settings), "ranking")

    key = message_key("search_id", "id")
    document = to_json_document(DIGEST_FIELDS)
    messages_df = to_messages(
        ranking_df, DIGEST_TOPIC, key, document, lit(window.end_ms)
    )
    documents_df = ranking_df.withColumns(
        {"run_date": lit(window.run_date), "message_key": key, "id": key}
    ).select("run_date", "video_id", "message_key", document.alias("document"))
    join_keys = ["run_date", "document"]

    def deliver_unsent() -> None:
        unsent_df = documents_df.join(receipts_table.read(), join_keys, "anti")
        receipts_table.append(deliver(unsent_df, sender, api_key), new_write_tag())

    run_concurrently(
        spark,
        partial(outbox.publish, messages_df),
        *([deliver_unsent] if sender else []),
    )
    compute_funnel = partial(digest.funnel, tables, window, top_n, settings)
    return DigestRun(
        ranking_df,
        messages_df,
        receipts_table.read().join(documents_df, join_keys, "semi"),
        compute_funnel,
    )


def backfill_digests(
    tables: DigestTables,
    path: str,
    run_dates: DayRange = ALL_DAYS,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the digests for ``run_dates`` in one pass, and return the full table at ``path``."""
    table = DailyTable(
        tables.videos.sparkSession, path, _DIGEST_HISTORY_SCHEMA, "run_date"
    )
    table.replace(
        digest.build_historical_digests(tables, run_dates, top_n, settings),
        run_dates.covers,
    )
    return table.read()
