"""Build thumbnail requests for each hit and index the downloaded images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from cliplake.functions import identifiers
from cliplake.functions.times import format_stamp, utc_date
from cliplake.operators.combine import lookup_join, prefilter_if_large
from cliplake.settings import DEFAULTS, Settings
from cliplake.sources.schemas import string_columns

IMAGE_FIELDS = ("image_url", "image_type")

# The default type for a hit's own image, and the size to request if the hit has no image URL.
OWN_IMAGE_TYPE = "snippethq"
FALLBACK_SIZE = "default"

INDEX_COLUMNS = {
    **string_columns(
        "content_id", "id", "search_id", "video_id", "data_owner", "created_at"
    ),
    **string_columns(
        "image_type", "image_url", "image_path", "image_hash", "message_key"
    ),
    "stored_before": "boolean",
    "msg_no": "bigint",
    "_timestamp": "bigint",
    "ingest_date": "date",
}
REJECT_COLUMNS = {
    **string_columns("hit_id", "video_id", "image_type", "image_url", "reason"),
    "status": "int",
    "msg_no": "bigint",
}


def build_image_requests(
    hits: DataFrame, sizes: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per image to download, with ``origin`` ``own``, ``size`` or ``fallback``."""

    def build_image(origin: str, image_type: Column, url: Column) -> Column:
        return struct(
            lit(origin).alias("origin"),
            image_type.alias("image_type"),
            url.alias("image_url"),
        )

    def build_sized_image(origin: str, size: str) -> Column:
        return build_image(
            origin, lit(size), identifiers.thumbnail_url("video_id", size, settings)
        )

    hit_image = build_image(
        "own", coalesce("image_type", lit(OWN_IMAGE_TYPE)), col("image_url")
    )
    primary_image = when(col("image_url") != "", hit_image)
    if FALLBACK_SIZE not in sizes:
        primary_image = primary_image.otherwise(
            build_sized_image("fallback", FALLBACK_SIZE)
        )
    images = array(
        primary_image,
        *[build_sized_image("size", size) for size in dict.fromkeys(sizes)],
    )
    exploded = hits.select(
        "id", "search_id", "video_id", "msg_no", "received_at", inline(images)
    )
    return exploded.filter("origin IS NOT NULL").withColumnRenamed("id", "hit_id")


def _is_successful_download() -> Column:
    return expr("status <=> 200 AND content IS NOT NULL")


def downloads(fetches: DataFrame) -> DataFrame:
    """Return the successful ``image_fetches`` rows with the ``digest`` of their content."""
    return fetches.filter(_is_successful_download()).withColumn(
        "digest", identifiers.sha256("content")
    )


def attempts(image_requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left-join image requests to ``image_fetches``, flagging successful ones as ``fetched``.

    The content is replaced by its ``digest`` as it is read, so no image bytes are shuffled.
    """
    join_keys = ["hit_id", "image_url"]
    hashed = fetches.withColumns(
        {"fetched": _is_successful_download(), "digest": identifiers.sha256("content")}
    )
    fetch_results = hashed.drop("video_id", "content").dropDuplicates(join_keys)
    return image_requests.join(fetch_results, join_keys, "left").fillna(
        {"fetched": False}
    )


def rejects(download_attempts: DataFrame) -> DataFrame:
    """Return the failed :func:`attempts` with their rejection ``reason``."""
    reason = expr("""CASE WHEN fetched_at IS NULL THEN 'no_response'
                WHEN status = 200 THEN 'no_content'
                ELSE 'bad_status' END""")
    return (
        download_attempts.filter("NOT fetched")
        .withColumn("reason", reason)
        .select(*REJECT_COLUMNS)
    )


def build_index_rows(
    fetched: DataFrame, stored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one index row per download. ``stored_before`` flags content already in ``stored``."""
    keyed = fetched.withColumns(
        {
            "content_id": col("hit_id"),
            "id": identifiers.row_id("thumbnail", "hit_id", "origin", "image_type"),
            "object_key": identifiers.object_key("digest", settings),
        }
    )
    existing_keys = prefilter_if_large(stored, keyed, "object_key").selectExpr(
        "object_key", "true AS stored_before"
    )
    return (
        lookup_join(keyed, existing_keys, "object_key", "left")
        .withColumns(
            {
                "data_owner": lit(settings.owner),
                "created_at": format_stamp("fetched_at"),
                "image_path": concat(lit(settings.store_root), "object_key"),
                "image_hash": identifiers.image_hash("digest"),
                "message_key": identifiers.message_key("search_id", "content_id", "id"),
                "stored_before": col("stored_before").isNotNull(),
                "_timestamp": unix_millis("fetched_at"),
                "ingest_date": utc_date("fetched_at"),
            }
        )
        .select(*INDEX_COLUMNS)
    )
