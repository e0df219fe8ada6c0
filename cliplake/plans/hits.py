"""Queries on the search hit stream, without enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.plans.context import resolve_output_folder
from cliplake.sinks.delivery import DryRunSender, Sender
from cliplake.sources.catalog import Catalog
from cliplake.streaming.alerts import NewVideoAlertJob, KeywordWindowJob
from cliplake.streaming.intake import ForwardingJob, LandingJob, ValidationJob


def hit_event_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify each message in the hit stream as valid, duplicate or malformed."""
    job = ValidationJob(spark, resolve_output_folder(spark, out, "validation"))
    return job.run(Catalog(spark, data_dir).stream("hit_events")).verdicts()


def stream_lake_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest streamed hits that are not yet in the videos table and return the appended rows."""
    catalog = Catalog(spark, data_dir)
    job = LandingJob(
        spark, resolve_output_folder(spark, out, "landing"), catalog["videos"]
    )
    return job.run(catalog.stream("hit_events")).landed().drop("extra")


def stream_forward(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sender: Sender | None = None,
    api_key: str | None = None,
    keyword_id: str = "1",
) -> DataFrame:
    """Forward one keyword's hits and return the documents; a dry run if ``sender`` is omitted."""
    folder = resolve_output_folder(spark, out, "forwarding")
    job = ForwardingJob(spark, folder, sender or DryRunSender(), api_key, keyword_id)
    return job.run(Catalog(spark, data_dir).stream("hit_events")).forwarded()


def stream_first_sightings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one alert for each streamed video that is not yet in the lake."""
    catalog = Catalog(spark, data_dir)
    job = NewVideoAlertJob(
        spark, resolve_output_folder(spark, out, "sightings"), catalog["videos"]
    )
    return job.run(catalog.stream("hit_events")).table.read()


def stream_keyword_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count messages, hits, videos and late arrivals per keyword and hourly search-time window."""
    job = KeywordWindowJob(spark, resolve_output_folder(spark, out, "windows"))
    return job.run(Catalog(spark, data_dir).stream("hit_events")).table.read()
