"""Build search requests from keyword settings and parse the responses into summaries and hits."""

from __future__ import annotations

from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    unix_micros,
    unix_millis,
    when,
)

from cliplake.collection.responses import parse_pages
from cliplake.concurrency import run_concurrently
from cliplake.functions import documents
from cliplake.functions.identifiers import message_key, row_id, watch_url
from cliplake.functions.text import string_array
from cliplake.functions.times import format_stamp
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sinks.topics import Outbox, to_messages, to_json_document
from cliplake.sources.schemas import HIT_FIELDS, string_columns
from cliplake.storage import cached

SORT_ORDER = "viewCount"
RESULT_TYPE = "video"

POSITION_COLUMNS = {"search_id": "string", "page_no": "int", "item_no": "int"}
HIT_COLUMNS = {**POSITION_COLUMNS, **string_columns(*HIT_FIELDS)}
REJECT_COLUMNS = {
    **POSITION_COLUMNS,
    **string_columns("keyword_id", "video_id", "reason", "raw"),
}
SUMMARY_FIELDS = (
    "data_owner",
    "created_at",
    "keyword",
    "topic",
    "max_results",
    "safe_search",
    "relevance_language",
    "region_code",
    "sort_order",
    "result_type",
    "pages",
    "responses",
)

_SNIPPET = string_columns(
    "channelId", "channelTitle", "title", "description", "publishedAt", "publishTime"
)
_EXCLUDED_KEYS = ("videoId", "thumbnails", "liveBroadcastContent")

# The settings that a result may override, with every key that snake-cases to their name.
_OVERRIDES = {
    "keyword": ("keyword", "Keyword"),
    "topic": ("topic", "Topic"),
    "relevance_language": (
        "relevanceLanguage",
        "relevance_language",
        "RelevanceLanguage",
        "Relevance_language",
    ),
    "region_code": ("regionCode", "region_code", "RegionCode", "Region_code"),
}


def filter_by_keyword(df: DataFrame, keyword_id: int | None) -> DataFrame:
    """Filter to one keyword if ``keyword_id`` is positive; otherwise return all rows."""
    if keyword_id is None or keyword_id <= 0:
        return df
    return df.filter(col("keyword_id") == str(keyword_id))


def _with_search_metadata(searches: DataFrame, settings: Settings) -> DataFrame:
    return searches.withColumns(
        {
            "sort_order": lit(SORT_ORDER),
            "result_type": lit(RESULT_TYPE),
            "data_owner": lit(settings.owner),
            "created_at": format_stamp("started_at"),
        }
    )


def requests(
    keywords: DataFrame,
    run_time: datetime,
    keyword_id: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one search request per selected keyword setting, with deterministic ids."""
    selected = filter_by_keyword(keywords, keyword_id).withColumn(
        "started_at", lit(run_time)
    )
    search_id = row_id(
        "search", unix_micros("started_at"), lit(str(keyword_id)), "keyword_id"
    )
    return (
        _with_search_metadata(selected, settings)
        .withColumn("id", search_id)
        .drop("started_at")
    )


def parse_search_pages(
    pages: DataFrame, keywords: DataFrame, keep_spelling: bool = True
) -> DataFrame:
    """Parse ``search_pages``, join their keyword settings and set ``fault`` on invalid pages."""
    joined = lookup_join(
        pages, keywords.withColumn("_known", lit(True)), "keyword_id", "left"
    )
    reject_reason = expr("""CASE WHEN _known IS NULL THEN 'unknown_keyword'
                WHEN error IS NOT NULL THEN 'fetch_error'
                WHEN item_count IS NULL THEN 'bad_body' END""")
    return (
        parse_pages(joined, keep_spelling)
        .withColumn("fault", reject_reason)
        .drop("_known")
    )


def get_search_start_times(pages: DataFrame) -> DataFrame:
    """Return the earliest fetch time of each search, including invalid pages."""
    return pages.groupBy("search_id").agg(F.min("fetched_at").alias("started_at"))


def _explode_results(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per item or rejected page, with the rejection ``reason``, if any."""
    placeholder = array(lit(None).cast("variant"))
    items = when(isnull("fault"), documents.get_array("page", "items")).otherwise(
        placeholder
    )
    raw_page = when(col("fault").isNotNull(), coalesce("error", "body"))
    results = parsed_pages.select(
        "*", raw_page.alias("raw_page"), posexplode(items).alias("item_no", "item")
    )
    return results.withColumns(
        {
            "item_no": expr("if(fault IS NULL, item_no, -1)"),
            "video_id": documents.text("item", "id.videoId"),
            "reason": when(col("fault").isNotNull(), col("fault"))
            .when(documents.is_missing("item", "id.videoId"), "no_video_id")
            .when(documents.is_missing("item", "snippet"), "no_snippet")
            .when(documents.is_missing("item", "snippet.thumbnails"), "no_thumbnails"),
        }
    )


def rejects(parsed_pages: DataFrame) -> DataFrame:
    """Return rejected pages (``item_no`` -1) and items, with the reason and raw text."""
    rejected = _explode_results(parsed_pages).filter("reason IS NOT NULL")
    raw = coalesce("raw_page", documents.to_json_text("item"))
    return rejected.withColumn("raw", raw).select(*REJECT_COLUMNS).distinct()


def hits(
    parsed_pages: DataFrame, start_times: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the valid items of deduplicated pages into hits, with undeclared keys in ``extra``."""
    valid_items = _explode_results(parsed_pages).filter("reason IS NULL")
    override_keys = string_array(chain(*_OVERRIDES.values()))
    has_overrides = arrays_overlap(documents.keys("item", "snippet"), override_keys)

    def apply_override(name: str) -> Column:
        override = coalesce(
            *[
                documents.get_variant("item", f"snippet.{key}")
                for key in _OVERRIDES[name]
            ]
        )
        resolved = when(
            has_overrides & override.isNotNull(), documents.text(override)
        ).otherwise(col(name))
        return resolved.alias(name)

    excluded_keys = [*HIT_COLUMNS, *_SNIPPET, *_EXCLUDED_KEYS]
    flattened = valid_items.select(
        *POSITION_COLUMNS,
        "video_id",
        "keyword_id",
        *[apply_override(name) for name in _OVERRIDES],
        *documents.fields("item", _SNIPPET, "snippet"),
        documents.text("item", "snippet.thumbnails.high.url").alias("image_url"),
        documents.extra_fields_to_json("item", excluded_keys, ["id", "snippet"]).alias(
            "extra"
        ),
    )
    enriched = _with_search_metadata(
        lookup_join(flattened, start_times, "search_id"), settings
    ).withColumns(
        {
            "id": row_id("hit", *POSITION_COLUMNS),
            "video_url": watch_url("video_id", settings),
        }
    )
    return enriched.select(*HIT_COLUMNS, "extra", "started_at")


def summarize_searches(
    parsed_pages: DataFrame, start_times: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the keyword settings, page count and result count of each non-empty search."""
    setting_columns = [
        "keyword",
        "topic",
        "max_results",
        "safe_search",
        "relevance_language",
        "region_code",
    ]
    group_columns = ["search_id", "keyword_id", *setting_columns]
    totals = (
        parsed_pages.filter("fault IS NULL")
        .select(*group_columns, "page_no", "item_count")
        .distinct()
        .groupBy(*group_columns)
        .agg(count("*").alias("pages"), F.sum("item_count").alias("responses"))
        .filter("responses > 0")
    )
    return _with_search_metadata(
        totals.join(start_times, "search_id"), settings
    ).select(
        col("search_id").alias("id"),
        "keyword_id",
        message_key("search_id", "keyword_id").alias("message_key"),
        *SUMMARY_FIELDS,
        "started_at",
    )


def publish_searches(
    keywords: DataFrame,
    pages: DataFrame,
    output_dir: str,
    keyword_id: int | None = None,
    settings: Settings = DEFAULTS,
) -> Outbox:
    """Run the search job: publish the ``searches`` and ``videos`` topics and quarantine rejects.

    Every page is parsed once. Ids depend only on a result's position, so a rerun into the same
    ``output_dir`` is idempotent and appends only new records.
    """
    spark = pages.sparkSession
    outbox = Outbox(spark, f"{output_dir}/outbox")
    quarantine = AppendTable(spark, f"{output_dir}/quarantine", REJECT_COLUMNS)
    pages = filter_by_keyword(pages, keyword_id)
    start_times = get_search_start_times(pages)
    parsed_pages = parse_search_pages(
        pages.dropDuplicates(["search_id", "page_no"]), keywords
    )
    parsed_pages = parsed_pages.withColumn(
        "body", when(col("fault").isNotNull(), col("body"))
    )

    def publish() -> None:
        started_at_ms = unix_millis("started_at")
        search_messages = to_messages(
            summarize_searches(parsed_pages, start_times, settings),
            "searches",
            col("message_key"),
            to_json_document(["id", "keyword_id", *SUMMARY_FIELDS]),
            started_at_ms,
        )
        video_messages = to_messages(
            hits(parsed_pages, start_times, settings),
            "videos",
            message_key("search_id", "id"),
            to_json_document(list(HIT_COLUMNS), "extra"),
            started_at_ms,
        )
        outbox.publish(union_by_name([search_messages, video_messages]))

    def quarantine_rejects() -> None:
        new_rejects = rejects(parsed_pages).join(
            quarantine.read(), [*POSITION_COLUMNS, "reason"], "anti"
        )
        quarantine.append(new_rejects, new_write_tag())

    with cached(parsed_pages):
        run_concurrently(spark, publish, quarantine_rejects)
    return outbox
