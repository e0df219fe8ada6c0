"""Run the collection jobs and write their output to catalog tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    countDistinct,
    expr,
    struct,
    to_json,
    unix_millis,
    unix_seconds,
    xxhash64,
)

from cliplake.collection import search
from cliplake.concurrency import run_concurrently
from cliplake.lake.collected import get_superseded_messages, drop_superseded_rows
from cliplake.operators.combine import lookup_join, union_by_name
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.image_store import ImageStore
from cliplake.sinks.named_tables import NamedTable
from cliplake.sinks.tables import AppendTable
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedResponses
from cliplake.sources.schemas import LAKE_TABLES
from cliplake.storage import cached, qualify_path, staged
from cliplake.streaming.enrichment import CommentJob, MetadataJob, ThumbnailJob
from cliplake.streaming.hit_job import HitJob
from cliplake.streaming.intake import LandingJob


class CatalogLake:
    """Maintains the search, hit, metadata, comment and thumbnail index tables in one ``namespace``.

    Tables are stored under ``location`` and seeded from the lake tables in ``inputs``, which are
    never modified. Job checkpoints and quarantine tables are stored in ``location/_jobs``. After
    each batch, its rows are appended to the tables and any rows it supersedes are deleted.
    """

    def __init__(
        self,
        inputs: Catalog,
        namespace: str,
        location: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._inputs = inputs
        self._settings = settings
        self._given = {
            name: inputs.whole(name) for name in LAKE_TABLES if inputs.has(name)
        }
        self._jobs = self._hit_jobs(f"{location}/_jobs")

        parsed_pages = search.parse_search_pages(
            inputs["search_pages"], inputs["search_keywords"]
        )
        named_dfs = [*self._given.items(), *self._search_results(parsed_pages).items()]
        schemas = [(name, dict(df.dtypes)) for name, df in named_dfs]
        schemas += [
            (n, t.columns) for job in self._jobs.values() for n, t in job.tables.items()
        ]
        merged_schemas: dict[str, dict[str, str]] = {}
        for name, schema in schemas:
            merged_schemas.setdefault(name, {}).update(schema)
            merged_schemas[name].pop("replaces", None)

        spark = inputs.spark
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": namespace, "location": qualify_path(spark, location)},
        )
        create_tasks = [
            partial(NamedTable, spark, namespace, location, *item)
            for item in merged_schemas.items()
        ]
        self.tables = dict(
            zip(merged_schemas, run_concurrently(spark, *create_tasks), strict=True)
        )

    def run(self, trigger_interval: str | None = None) -> None:
        """Ingest available searches and hits, and keep streaming if ``trigger_interval`` is set."""
        spark = self._inputs.spark

        def initialize_table(name: str, df: DataFrame) -> None:
            self.tables[name].start_with(df)
            self.tables[name].remove_copies()

        def run_job(origin: str, job: HitJob) -> None:
            stream = self._inputs.stream("hit_events")
            job.run(
                stream,
                trigger_interval,
                after_batch=partial(self._publish, origin, job),
            )

        run_concurrently(
            spark, *[partial(initialize_table, *item) for item in self._given.items()]
        )
        self._add_searches()
        run_concurrently(
            spark, *[partial(run_job, *item) for item in self._jobs.items()]
        )

    def inventory(self) -> DataFrame:
        """Summarize each catalog table by ingest date, counting ``file_rows`` directly from its files."""

        def with_table_name(name: str, df: DataFrame) -> DataFrame:
            video_id_expr = (
                "video_id" if "video_id" in df.columns else "string(NULL) AS video_id"
            )
            return df.selectExpr(
                f"'{name}' AS table_name", "ingest_date", video_id_expr, "_timestamp"
            )

        group_keys = ["table_name", "ingest_date"]
        catalog_df = union_by_name(
            with_table_name(name, table.read()) for name, table in self.tables.items()
        )
        files_df = union_by_name(
            with_table_name(name, table.read_files())
            for name, table in self.tables.items()
        )
        catalog_stats = catalog_df.groupBy(*group_keys).agg(
            count("*").alias("row_count"),
            countDistinct("video_id").alias("video_count"),
            F.max("_timestamp").alias("max_timestamp"),
        )
        file_row_counts = files_df.groupBy(*group_keys).agg(
            count("*").alias("file_rows")
        )
        return catalog_stats.join(file_row_counts, group_keys, "full")

    def _hit_jobs(self, folder: str) -> dict[str, HitJob]:
        inputs = self._inputs
        spark = self._inputs.spark
        settings = self._settings

        def build_enrichment_job(
            job_cls: type[HitJob], name: str, response_table: str, *args: object
        ) -> HitJob:
            responses = RecordedResponses(inputs, response_table, f"{folder}/{name}")
            return job_cls(
                spark, f"{folder}/{name}", responses, *args, settings=settings
            )

        stored_images = inputs["stored_images"] if inputs.has("stored_images") else None
        store = ImageStore(spark, f"{folder}/images", stored_images, settings)
        return {
            "landing": LandingJob(
                spark, f"{folder}/landing", self._given.get("videos")
            ),
            "metadata": build_enrichment_job(MetadataJob, "metadata", "detail_pages"),
            "comments": build_enrichment_job(CommentJob, "comments", "comment_pages"),
            "thumbnails": build_enrichment_job(
                ThumbnailJob, "thumbnails", "image_fetches", store
            ),
        }

    def _search_results(self, parsed_pages: DataFrame) -> dict[str, DataFrame]:
        pages = self._inputs["search_pages"]
        start_times = search.get_search_start_times(pages)
        page_keys = ["search_id", "page_no"]
        fetch_times = pages.groupBy(*page_keys).agg(
            unix_millis(F.min("fetched_at")).alias("_timestamp")
        )
        summaries = search.summarize_searches(parsed_pages, start_times, self._settings)
        results = {
            "searches": summaries.withColumn(
                "_timestamp", unix_seconds("started_at") * 1000
            ),
            "videos": lookup_join(
                search.hits(parsed_pages, start_times, self._settings),
                fetch_times,
                page_keys,
            ),
        }
        return {name: df.drop("started_at") for name, df in results.items()}

    def _add_searches(self) -> None:
        """Upsert search summaries and hits, replacing rows changed by additional pages."""

        def upsert(table: NamedTable, df: DataFrame) -> None:
            # These rows have no source message, so a content hash identifies each version.
            versioned_df = df.withColumn("msg_no", xxhash64(to_json(struct("*"))))
            with staged(versioned_df, "results") as current_df:
                existing_df = (
                    table.read().filter("origin = 'search'").select("id", "msg_no")
                )
                version_status = (
                    existing_df.join(
                        current_df.selectExpr("id", "msg_no AS version"), "id"
                    )
                    .groupBy("id", "msg_no")
                    .agg(expr("bool_or(msg_no <=> version) AS is_current"))
                )
                table.withdraw(
                    version_status.filter("NOT is_current").drop("is_current"), "search"
                )
                table.add(current_df, "search")

        pages = self._inputs["search_pages"].dropDuplicates(["search_id", "page_no"])
        with cached(
            search.parse_search_pages(pages, self._inputs["search_keywords"])
        ) as parsed_pages:
            results = self._search_results(parsed_pages).items()
            run_concurrently(
                self._inputs.spark,
                *[partial(upsert, self.tables[n], df) for n, df in results],
            )

    def _publish(self, origin: str, job: HitJob) -> None:
        superseded = get_superseded_messages(job.spark, job.folder)

        def get_pending_tags(
            target: NamedTable, source: AppendTable, step: str
        ) -> list[str]:
            tags = source.tags(epochs=2)
            if tags and not target.has_done(f"{step}/{tags[0]}"):
                tags = source.tags()
            return [tag for tag in tags if not target.has_done(f"{step}/{tag}")]

        def publish_table(target: NamedTable, source: AppendTable) -> None:
            for tag in get_pending_tags(
                target, superseded, step := f"{origin}-replaced"
            ):
                target.once(
                    f"{step}/{tag}",
                    partial(target.withdraw, superseded.read([tag]), origin),
                )
            for tag in get_pending_tags(target, source, origin):
                df = drop_superseded_rows(source.read([tag]), job.folder)
                partition_dates = source.nullable_days(tag)
                target.once(
                    f"{origin}/{tag}", partial(target.add, df, origin, partition_dates)
                )

        run_concurrently(
            job.spark,
            *[partial(publish_table, self.tables[n], t) for n, t in job.tables.items()],
        )
