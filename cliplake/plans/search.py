"""Queries for keyword search, paginated ingestion and API monitoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cliplake.collection import monitoring, search
from cliplake.collection.ingest import PageLog, RecordedDetailSource, fetch_details
from cliplake.operators.combine import union_by_name
from cliplake.plans.context import REPORT_DATE, load_hits, resolve_output_folder
from cliplake.sources.catalog import Catalog, Source
from cliplake.sources.pages import PageSource, RecordedPageSource
from cliplake.storage import write_table

_MORNING_RUN = datetime.combine(REPORT_DATE, time(6), UTC)


def search_requests(
    spark: SparkSession,
    data_dir: str,
    keyword_ids: Sequence[int | None] = (None, 0, -1, 3),
    run_time: datetime = _MORNING_RUN,
    source: Source | None = None,
) -> DataFrame:
    """Return the requests the search job would issue for each ``keyword_id`` argument.

    ``source`` overrides where the keyword settings are read from, such as a database.
    """
    catalog = Catalog(spark, data_dir, {"search_keywords": source} if source else {})
    keywords_df = catalog["search_keywords"]
    return union_by_name(
        search.requests(keywords_df, run_time, keyword_id).select(
            lit(str(keyword_id).lower()).alias("invocation"),
            "keyword_id",
            "id",
            *keywords_df.columns[1:],
            "sort_order",
            "result_type",
            "data_owner",
            "created_at",
        )
        for keyword_id in keyword_ids
    )


def search_collection(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    keyword_id: int | None = None,
) -> DataFrame:
    """Publish search summaries and hits from raw responses, and read the hits back."""
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, out, "search")
    outbox = search.publish_searches(
        catalog["search_keywords"], catalog["search_pages"], output_dir, keyword_id
    )
    return outbox.decoded("videos", search.HIT_COLUMNS).select("fields.*")


def search_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings, page count and result count of each non-empty search."""
    catalog = Catalog(spark, data_dir)
    pages_df = catalog["search_pages"]
    parsed_df = search.parse_search_pages(
        pages_df, catalog["search_keywords"], keep_spelling=False
    )
    return search.summarize_searches(
        parsed_df, search.get_search_start_times(pages_df)
    ).drop("started_at")


def search_item_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine search pages and results that yield no hit, and return them with the reason."""
    catalog = Catalog(spark, data_dir)
    rejects_df = search.rejects(
        search.parse_search_pages(catalog["search_pages"], catalog["search_keywords"])
    )
    return write_table(
        rejects_df, f"{resolve_output_folder(spark, out, 'search')}/quarantine"
    ).drop("raw")


def _ingest_pages(
    pages_df: DataFrame, request_id_col: str, source: PageSource | None, output_dir: str
) -> tuple[PageLog, DataFrame]:
    page_log = PageLog(pages_df.sparkSession, f"{output_dir}/raw_pages")
    requests_df = pages_df.select(col(request_id_col).alias("request_id")).distinct()
    page_log.collect(
        requests_df, source or RecordedPageSource(pages_df, request_id_col)
    )
    return page_log, requests_df


def search_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Ingest each search's pages into a raw page table and return one row per response."""
    pages_df = Catalog(spark, data_dir)["search_pages"]
    page_log, _ = _ingest_pages(
        pages_df, "search_id", source, resolve_output_folder(spark, out, "search")
    )
    return page_log.pages().selectExpr(
        "request_id AS search_id",
        "step",
        "page_no",
        "page_token",
        "error",
        "item_count IS NOT NULL AS good",
        "item_count",
        "next_token",
    )


def comment_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Ingest each hit's comment pages into a raw table; report where and why pagination stopped."""
    pages_df = Catalog(spark, data_dir)["comment_pages"]
    page_log, requests_df = _ingest_pages(
        pages_df, "hit_id", source, resolve_output_folder(spark, out, "comments")
    )
    return page_log.progress(requests_df).withColumnsRenamed(
        {"request_id": "hit_id", "items": "threads"}
    )


def video_detail_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Fetch each video's metadata once per day; return one row per hit with the shared outcome."""
    catalog = Catalog(spark, data_dir)
    page_log = PageLog(
        spark, f"{resolve_output_folder(spark, out, 'details')}/raw_pages"
    )
    details_df = fetch_details(
        load_hits(catalog),
        source or RecordedDetailSource(catalog["detail_pages"]),
        page_log,
    )
    return details_df.select(
        "id", "search_id", "video_id", "run_date", "shared_by", "fetched_at", "outcome"
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return monitoring.union_requests(
        catalog["search_pages"], catalog["detail_pages"], catalog["comment_pages"]
    )


def quota_deferrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests, with a retry time for those that exceeded the quota."""
    return monitoring.get_failed_requests(_requests(spark, data_dir))


def api_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, results, failures and first quota error per endpoint and quota day."""
    return monitoring.summarize_daily_usage(_requests(spark, data_dir))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in responses to detect new fields and type changes."""
    return monitoring.profile_fields(_requests(spark, data_dir))
