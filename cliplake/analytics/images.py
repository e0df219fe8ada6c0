"""Reports on downloaded and stored images. Bytes are hashed in the scan and never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    expr,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from cliplake.collection.thumbnails import downloads
from cliplake.functions.identifiers import checksum, image_hash, object_key, sha256
from cliplake.operators.combine import lookup_join
from cliplake.operators.sequences import OrderedGroups
from cliplake.settings import DEFAULTS, Settings


def get_image_digests(fetches: DataFrame) -> DataFrame:
    """Return non-empty downloads, with ``digest`` and ``size_bytes`` in place of their content."""
    downloads_with_size = downloads(fetches).withColumn(
        "size_bytes", length("content").cast("bigint")
    )
    return downloads_with_size.filter("size_bytes > 0").select(
        "hit_id", "video_id", "image_url", "fetched_at", "digest", "size_bytes"
    )


def audit_stored_images(
    stored_images: DataFrame, fetches: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each stored image against its object key and checksum.

    A corrupt image is ``restorable`` if a download matches its expected digest.
    """
    status = (
        when(col("digest") != col("actual_hash"), "damaged")
        .when(col("object_key") != object_key("actual_hash", settings), "misplaced")
        .when(col("checksum").isNull(), "no_checksum")
        .when(col("checksum") != checksum("actual_hash"), "bad_checksum")
        .otherwise("ok")
    )
    audited_images = stored_images.withColumns(
        {
            "actual_hash": sha256("content"),
            "digest": substring_index("object_key", "/", -1),
        }
    ).select("object_key", "actual_hash", "digest", status.alias("verdict"))
    available_digests = (
        downloads(fetches).select("digest").distinct().withColumn("at_hand", lit(True))
    )
    return lookup_join(audited_images, available_digests, "digest", "left").selectExpr(
        "object_key",
        "actual_hash",
        "verdict",
        "verdict = 'damaged' AND at_hand IS NOT NULL AS restorable",
    )


def find_duplicate_images(fetches: DataFrame) -> DataFrame:
    """Find images shared by multiple videos and report the bytes saved by deduplication."""
    return (
        get_image_digests(fetches)
        .distinct()
        .groupBy(image_hash("digest").alias("image_hash"), "size_bytes")
        .agg(
            countDistinct("video_id").alias("video_count"),
            countDistinct("image_url").alias("url_count"),
            count("*").alias("downloads"),
            expr("size_bytes * (count(*) - 1) AS bytes_saved"),
            expr("min(struct(fetched_at, video_id)).video_id AS first_video_id"),
        )
        .filter("video_count >= 2")
    )


def detect_image_changes(fetches: DataFrame) -> DataFrame:
    """Find downloads whose digest differs from the previous one for the same video and URL."""
    image_keys = ["video_id", "image_url"]
    fetch_order = struct("fetched_at", "hit_id")
    history = OrderedGroups.by(
        get_image_digests(fetches).distinct(), image_keys, ["fetched_at", "hit_id"]
    )
    first_seen = history.rows.groupBy(*image_keys, "digest").agg(
        F.min(fetch_order).alias("debut")
    )
    has_changed = expr("coalesce(previous != digest, false)")
    changes = (
        history.last_before("previous", col("digest"))
        .running_sums(change_no=has_changed.cast("int"))
        .rows.filter(has_changed)
    )
    return lookup_join(changes, first_seen, [*image_keys, "digest"]).select(
        *image_keys,
        col("change_no").cast("int"),
        col("fetched_at").alias("changed_at"),
        image_hash("previous").alias("old_hash"),
        image_hash("digest").alias("new_hash"),
        (col("debut") < fetch_order).alias("seen_before"),
    )
