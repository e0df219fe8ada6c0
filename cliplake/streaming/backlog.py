"""Process the hit backlog and publish a digest in a single run."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql.functions import lit

from cliplake.collection.metadata import DEFAULT_RULES
from cliplake.concurrency import run_concurrently
from cliplake.lake.collected import UnionCatalog
from cliplake.operators.combine import union_by_name
from cliplake.ranking.digest import DIGEST_SIZE, DigestTables
from cliplake.ranking.publishing import DigestRun, publish_digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.delivery import Sender
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedResponses
from cliplake.streaming.enrichment import MetadataJob
from cliplake.streaming.intake import LandingJob


def process_backlog_and_publish_digest(
    catalog: Catalog,
    folder: str,
    window: PreviousDayWindow | None = None,
    top_n: int = DIGEST_SIZE,
    *,
    sender: Sender | None = None,
    api_key: str | None = None,
    settings: Settings = DEFAULTS,
) -> DigestRun:
    """Ingest and enrich the hit stream, then publish the digest from the updated lake.

    New rows are stored in ``folder`` and unioned with the catalog's tables on read. Each stage
    has its own checkpoint, so a rerun resumes where the previous run stopped. In the ranking,
    ``from_backlog`` flags the videos whose attributes come from a newly ingested hit.
    """
    spark = catalog.spark
    landing_path = f"{folder}/landing"
    metadata_path = f"{folder}/metadata"
    lake = UnionCatalog(
        spark, catalog.folder, catalog.sources, [landing_path, metadata_path]
    )
    rules = {part: DEFAULT_RULES[part] for part in ("statistics", "topicDetails")}
    detail_pages = RecordedResponses(catalog, "detail_pages", metadata_path)
    jobs = [
        LandingJob(spark, landing_path, lake.history("videos")),
        MetadataJob(spark, metadata_path, detail_pages, rules, settings=settings),
    ]
    run_concurrently(
        spark, *[partial(job.run, catalog.stream("hit_events")) for job in jobs]
    )

    video_dfs = [
        lake.history("videos").withColumn("from_backlog", lit(False)),
        lake.added("videos").withColumn("from_backlog", lit(True)),
    ]
    return publish_digest(
        replace(DigestTables.of(lake), videos=union_by_name(video_dfs)),
        folder,
        window,
        top_n,
        sender=sender,
        api_key=api_key,
        also_keep=["from_backlog"],
        settings=settings,
    )
