"""Monitor API quota usage, request failures and schema drift from raw responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cliplake.collection.metadata import FIELD_PARTS
from cliplake.collection.responses import is_quota_error, parse_pages, with_item_count
from cliplake.functions import documents
from cliplake.functions.times import next_quota_reset, quota_day
from cliplake.operators.combine import union_by_name

_REQUEST_KEY = ("endpoint", "request_id", "page_no")


def union_requests(
    search: DataFrame, detail: DataFrame, comments: DataFrame
) -> DataFrame:
    """Union the three page tables, keyed by ``endpoint``, ``request_id`` and ``page_no``."""
    response_columns = ("fetched_at", "body", "error")
    return union_by_name(
        [
            search.selectExpr(
                "'search' endpoint",
                "search_id request_id",
                "page_no",
                *response_columns,
            ),
            detail.selectExpr(
                "'detail' endpoint", "hit_id request_id", "1 page_no", *response_columns
            ),
            comments.selectExpr(
                "'comments' endpoint", "hit_id request_id", "page_no", *response_columns
            ),
        ]
    )


def get_failed_requests(requests: DataFrame) -> DataFrame:
    """Return failed requests. For quota errors, ``retry_at`` is the next quota reset."""
    failed = requests.filter("error IS NOT NULL").select(
        *_REQUEST_KEY, "fetched_at", is_quota_error(col("error")).alias("is_quota")
    )
    retry_at = when(col("is_quota"), next_quota_reset("fetched_at"))
    return failed.distinct().withColumn("retry_at", retry_at)


def summarize_daily_usage(requests: DataFrame) -> DataFrame:
    """Count requests, results and failures per endpoint and quota day."""
    request_stats = with_item_count(requests).select(
        *_REQUEST_KEY,
        "fetched_at",
        "item_count",
        is_quota_error(col("error")).alias("quota"),
    )
    return (
        request_stats.distinct()
        .groupBy("endpoint", quota_day("fetched_at").alias("quota_day"))
        .agg(
            count("*").alias("requests"),
            count("item_count").alias("good_pages"),
            expr("count_if(quota IS NULL AND item_count IS NULL) AS bad_bodies"),
            count_if("quota").alias("quota_errors"),
            count_if(~col("quota")).alias("other_errors"),
            expr("coalesce(sum(item_count), 0) AS item_count"),
            F.min(when(col("quota"), col("fetched_at"))).alias("first_quota_error"),
        )
    )


def profile_fields(requests: DataFrame) -> DataFrame:
    """Profile search and detail items: count and first/last seen time per field and JSON type."""

    def build_objects_array(*names: str) -> Column:
        return array(
            *[
                struct(
                    lit(name).alias("object_name"),
                    documents.members("item", name).alias("members"),
                )
                for name in names
            ]
        )

    is_search = col("endpoint") == "search"
    pages = requests.filter("endpoint IN ('search', 'detail') AND error IS NULL")
    item_limit = when(is_search, col("item_count")).otherwise(1)
    items = F.slice(documents.get_array("page", "items"), 1, item_limit)
    objects = when(is_search, build_objects_array("id", "snippet")).otherwise(
        build_objects_array(*FIELD_PARTS)
    )
    return (
        parse_pages(pages.dropDuplicates(list(_REQUEST_KEY)), keep_spelling=False)
        .select("endpoint", "fetched_at", explode(items).alias("item"))
        .select("endpoint", "fetched_at", inline(objects))
        .select("*", explode("members").alias("field_name", "value"))
        .groupBy(
            "endpoint",
            "object_name",
            "field_name",
            documents.json_type("value").alias("json_type"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
