"""Queries for thumbnail ingestion, the image store and related reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cliplake.analytics import images
from cliplake.collection import thumbnails
from cliplake.functions.identifiers import checksum, image_hash, sha256
from cliplake.plans.context import load_hits, resolve_output_folder
from cliplake.settings import DEFAULTS
from cliplake.sinks.image_folder import read_image_files, write_image_files
from cliplake.sinks.image_store import ImageStore
from cliplake.sinks.tables import new_write_tag
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedResponses
from cliplake.streaming.enrichment import ThumbnailJob

_SIZE = "CAST(length(content) AS bigint) AS size_bytes"


def stream_thumbnails(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sizes: Sequence[str] = (),
    store_root: str = DEFAULTS.store_root,
) -> DataFrame:
    """Store deduplicated images from the hit stream and return the thumbnail index."""
    catalog = Catalog(spark, data_dir)
    folder = resolve_output_folder(spark, out, "thumbnails")
    settings = replace(DEFAULTS, store_root=store_root)
    store = ImageStore(spark, f"{folder}/images", catalog["stored_images"], settings)
    responses = RecordedResponses(catalog, "image_fetches", folder)
    job = ThumbnailJob(spark, folder, responses, store, sizes, settings=settings)
    job.run(catalog.stream("hit_events"))
    return job.table("video_thumbnails").select(
        "content_id",
        "id",
        "search_id",
        "video_id",
        "created_at",
        "image_type",
        "image_url",
        "image_path",
        "image_hash",
        "stored_before",
    )


def thumbnail_candidates(
    spark: SparkSession, data_dir: str, sizes: Sequence[str] = ("mqdefault",)
) -> DataFrame:
    """Return each hit's image requests, including the extra ``sizes``, with download status."""
    catalog = Catalog(spark, data_dir)
    requests_df = thumbnails.build_image_requests(
        load_hits(catalog, *thumbnails.IMAGE_FIELDS), sizes
    )
    return thumbnails.attempts(requests_df, catalog["image_fetches"]).selectExpr(
        "hit_id AS content_id",
        "origin",
        "image_type",
        "video_id",
        "image_url",
        "status",
        "fetched",
    )


def image_store_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge downloads with new content into the image store and list all stored images."""
    catalog = Catalog(spark, data_dir)
    store = ImageStore(
        spark,
        f"{resolve_output_folder(spark, out, 'store')}/images",
        catalog["stored_images"],
    )
    fetches_df = catalog["image_fetches"]
    store.add(thumbnails.downloads(fetches_df), fetches_df, new_write_tag())
    return store.read().selectExpr(
        "object_key", "content_type", "checksum", _SIZE, "stored_at", "added"
    )


def image_folder_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write downloads to a content-addressed folder and read back file paths, sizes and hashes."""
    folder = resolve_output_folder(spark, out, "files")
    downloads_df = thumbnails.downloads(Catalog(spark, data_dir)["image_fetches"])
    write_image_files(downloads_df.filter("length(content) > 0"), folder)
    files_df = read_image_files(spark, folder).withColumn("digest", sha256("content"))
    return files_df.select(
        "relative_path",
        expr(_SIZE),
        image_hash("digest").alias("image_hash"),
        checksum("digest").alias("checksum"),
    )


def image_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored images against their keys and checksums, and flag the restorable ones."""
    catalog = Catalog(spark, data_dir)
    return images.audit_stored_images(
        catalog["stored_images"], catalog["image_fetches"]
    )


def reused_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images shared by multiple videos and the bytes saved by deduplication."""
    return images.find_duplicate_images(Catalog(spark, data_dir)["image_fetches"])


def thumbnail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each change to the image served at a video's thumbnail URL."""
    return images.detect_image_changes(Catalog(spark, data_dir)["image_fetches"])
