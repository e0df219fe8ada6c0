"""Command-line interface with one command per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import inspect
import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cliplake.collection.fetching import (
    Fetcher,
    HitRequester,
    LiveHitPageSource,
    Quota,
    DailyVideoRequester,
)
from cliplake.collection.search import publish_searches
from cliplake.lake import upkeep
from cliplake.lake.collected import UnionCatalog
from cliplake.lake.days import DayRange
from cliplake.plans.registry import QUERIES
from cliplake.ranking.digest import DIGEST_SIZE, DigestTables
from cliplake.ranking.publishing import backfill_digests, publish_digest
from cliplake.ranking.window import PreviousDayWindow
from cliplake.session import build_session
from cliplake.settings import Settings, Weights
from cliplake.sinks.delivery import HttpSender
from cliplake.sinks.image_store import ImageStore
from cliplake.sinks.topics import Outbox
from cliplake.sources.catalog import Source
from cliplake.sources.platform import HttpPlatform
from cliplake.sources.recorded import RecordedResponses
from cliplake.storage import clear_scratch
from cliplake.streaming.backlog import process_backlog_and_publish_digest
from cliplake.streaming.carryover import CarryoverJob, PendingHitJob
from cliplake.streaming.catalog_lake import CatalogLake
from cliplake.streaming.collector import Collector
from cliplake.streaming.enrichment import CommentJob, MetadataJob, ThumbnailJob
from cliplake.streaming.intake import ForwardingJob, LandingJob
from cliplake.streaming.job import StreamJob

_OPTIONS: dict[str, dict] = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the command `list`",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {
        "required": True,
        "help": "the job's own folder; use the same one for every run",
    },
    "--config": {"type": Path, "help": "JSON file with `settings` and `sources`"},
    "--collected": {
        "nargs": "+",
        "default": (),
        "help": "job folders whose rows join the lake",
    },
    "--every": {"help": "keep running, with a batch per interval such as '1 minute'"},
    "--publish": {
        "action": "store_true",
        "help": "also publish the rows to OUT/outbox",
    },
    "--keyword-id": {"type": int, "help": "only this keyword; zero or less means all"},
    "--only-keyword": {
        "default": "1",
        "help": "keyword_id of the hits to forward (default: 1)",
    },
    "--sizes": {
        "nargs": "*",
        "default": (),
        "help": "thumbnail sizes to add to each hit's own",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "rank the day before this (default: today)",
    },
    "--time-zone": {"default": "UTC", "help": "where days begin (default: UTC)"},
    "--full-day": {
        "action": "store_true",
        "help": "include the day's last 999 milliseconds",
    },
    "--as-of": {
        "action": "store_true",
        "help": "ignore rows that landed after the day",
    },
    "--top-n": {"type": int, "default": DIGEST_SIZE, "help": "videos per digest"},
    "--first": {
        "type": date.fromisoformat,
        "help": "first date (default: the earliest)",
    },
    "--last": {"type": date.fromisoformat, "help": "last date (default: the latest)"},
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day to keep whole",
    },
    "--receiver": {"help": "URL to which documents are POSTed"},
    "--receiver-key-env": {
        "help": "environment variable that holds the receiver's API key"
    },
    "--platform": {
        "help": "base URL of the platform's API, to use instead of recorded responses"
    },
    "--platform-key-env": {
        "help": "environment variable that holds the platform's API key"
    },
    "--quota": {
        "type": int,
        "default": Quota.units,
        "help": "units that this job may spend per day",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel requests to the platform",
    },
    "--pause": {
        "type": float,
        "default": 0.0,
        "help": "seconds between a connection's searches",
    },
    "--brokers": {"help": "Kafka bootstrap servers to which the outbox is relayed"},
    "--topic-prefix": {"default": "", "help": "put before every topic name"},
    "--namespace": {"required": True, "help": "catalog namespace of the lake's tables"},
    "--resume": {"action": "store_true", "help": "start no new searches"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_JOB = ("--data", "--out", "--config")
_LAKE_JOB = (*_JOB, "--collected")
_PLATFORM = ("--platform", "--platform-key-env", "--quota", "--connections")
_SEARCHES = ("--pause", "--keyword-id", "--resume")
_RECEIVER = ("--receiver", "--receiver-key-env")
_BROKERS = ("--brokers", "--topic-prefix")
_PUBLISH = ("--publish", *_BROKERS)
_DIGEST = ("--date", "--time-zone", "--full-day", "--as-of", "--top-n", *_RECEIVER)


def _command(*options: str) -> Callable[[Callable], Callable]:
    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    """CLI commands. Each ``@_command`` method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        config = json.loads(args.config.read_text()) if args.config else {}
        overrides = config.get("settings", {})
        sources = {
            name: Source(**source) for name, source in config.get("sources", {}).items()
        }
        self.spark = spark
        self.args = args
        self.settings = Settings(
            **{**overrides, "weights": Weights(**overrides.get("weights", {}))}
        )
        self.catalog = UnionCatalog(spark, args.data, sources, args.collected)

    @_command(
        *_JOB, *_PLATFORM, *_SEARCHES, "--sizes", "--only-keyword", *_PUBLISH, *_DIGEST
    )
    def collect(self) -> None:
        """Search, enrich and forward within the platform's quota, and publish the digest."""
        args = self.args
        keywords = self.catalog["search_keywords"]
        options = {
            "forwarded_keyword": args.only_keyword,
            **self._output(),
            **self._delivery(),
        }
        collector = Collector(
            self.spark, args.out, self._fetcher(), args.sizes, **options
        )
        if args.resume:
            collector.resume(keywords)
        else:
            collector.run(keywords, args.keyword_id)
        tables = collector.digest_tables(self.catalog["ignored_topics"])
        digest_run = publish_digest(tables, args.out, **self._digest())
        self._relay()
        print(json.dumps(digest_run.counts()))

    @_command(*_JOB, "--keyword-id", *_BROKERS)
    def search(self) -> None:
        """Publish search summaries and hits from recorded search responses."""
        keywords = self.catalog["search_keywords"]
        pages = self.catalog["search_pages"]
        publish_searches(
            keywords, pages, self.args.out, self.args.keyword_id, self.settings
        )
        self._relay()

    @_command(*_JOB, "--every")
    def land(self) -> None:
        """Append the streamed hits that are not yet in the videos table."""
        self._stream(LandingJob(self.spark, self.args.out, self._optional("videos")))

    @_command(*_JOB, *_PLATFORM, "--every", *_PUBLISH)
    def metadata(self) -> None:
        """Fan the streamed hits out to the six metadata tables."""
        self._stream(self._enrichment(MetadataJob, "detail", "detail_pages"))

    @_command(*_JOB, *_PLATFORM, "--every", *_PUBLISH)
    def comments(self) -> None:
        """Expand the streamed hits into threads and comments."""
        self._stream(self._enrichment(CommentJob, "comments", "comment_pages"))

    @_command(*_JOB, *_PLATFORM, "--every", *_PUBLISH)
    def enrich(self) -> None:
        """Fetch metadata and comments for each streamed hit under a shared daily quota."""
        output_dir = self.args.out
        source = LiveHitPageSource(self._platform())
        requester = HitRequester(
            self.spark, f"{output_dir}/raw", source, self.args.quota
        )
        self._stream(CarryoverJob(self.spark, output_dir, requester, **self._output()))

    @_command(*_JOB, "--namespace", "--every")
    def lake(self) -> None:
        """Run the collection jobs on recorded responses, writing named catalog tables in OUT."""
        args = self.args
        CatalogLake(self.catalog, args.namespace, args.out, self.settings).run(
            args.every
        )

    @_command(*_JOB, *_PLATFORM, "--every", *_PUBLISH, "--sizes")
    def thumbnails(self) -> None:
        """Store and index the images of the streamed hits."""
        output_dir = self.args.out
        recorded_source = RecordedResponses(self.catalog, "image_fetches", output_dir)
        image_source = self._fetcher().images if self.args.platform else recorded_source
        store = ImageStore(
            self.spark,
            f"{output_dir}/images",
            self._optional("stored_images"),
            self.settings,
        )
        self._stream(
            ThumbnailJob(
                self.spark,
                output_dir,
                image_source,
                store,
                self.args.sizes,
                **self._output(),
            )
        )

    @_command(*_JOB, "--every", "--only-keyword", *_RECEIVER)
    def forward(self) -> None:
        """POST the streamed hits of one keyword to a receiver."""
        if not self.args.receiver:
            raise SystemExit("forward needs --receiver")
        options = {"keyword_id": self.args.only_keyword, **self._delivery()}
        self._stream(ForwardingJob(self.spark, self.args.out, **options))

    @_command(*_LAKE_JOB, *_DIGEST, *_BROKERS)
    def digest(self) -> None:
        """Publish and deliver the previous day's most engaging relevant videos."""
        digest_run = publish_digest(
            DigestTables.of(self.catalog), self.args.out, **self._digest()
        )
        self._relay()
        print(json.dumps(digest_run.counts()))

    @_command(*_JOB, *_DIGEST)
    def backlog(self) -> None:
        """Ingest and enrich the pending hits, then publish the digest."""
        digest_run = process_backlog_and_publish_digest(
            self.catalog, self.args.out, **self._digest()
        )
        print(json.dumps(digest_run.counts()))

    @_command(*_LAKE_JOB, "--first", "--last", "--top-n")
    def backfill(self) -> None:
        """Rebuild the digests of past run dates."""
        tables = DigestTables.of(self.catalog)
        dates = DayRange(self.args.first, self.args.last)
        backfill_digests(
            tables, f"{self.args.out}/digests", dates, self.args.top_n, self.settings
        )

    @_command(*_LAKE_JOB, "--first", "--last")
    def compact(self) -> None:
        """Write the lake to OUT, partitioned by ingest date with redelivered rows deduplicated."""
        upkeep.compact(
            self.catalog.lake(),
            self.args.out,
            DayRange(self.args.first, self.args.last),
        )

    @_command(*_LAKE_JOB, "--before")
    def thin(self) -> None:
        """Write the statistics to OUT, downsampled to one row per video and day before a date."""
        cutoff = datetime.combine(self.args.before, time(), UTC)
        path = f"{self.args.out}/video_statistics.parquet"
        upkeep.downsample_snapshots(
            self.catalog.whole("video_statistics"), cutoff, path
        )

    @_command(*_LAKE_JOB)
    def purge(self) -> None:
        """Write the lake to OUT, excluding videos removed from the platform."""
        removed_videos = upkeep.gone_videos(self.catalog["detail_pages"])
        upkeep.purge(self.catalog.lake(), removed_videos, self.args.out)

    @_command("--out", *_BROKERS)
    def relay(self) -> None:
        """Send the new messages in a job's outbox to Kafka."""
        if not self.args.brokers:
            raise SystemExit("relay needs --brokers")
        self._relay()

    @_command("name", "--data", "--save")
    def query(self) -> None:
        """Run a predefined query with its default parameters."""
        result = QUERIES[self.args.name](self.spark, self.args.data)
        if self.args.save:
            result.write.parquet(self.args.save)
        else:
            result.show(truncate=40)

    def _platform(self) -> HttpPlatform:
        args = self.args
        if not (args.platform and args.platform_key_env):
            raise SystemExit(
                "Calling the platform needs --platform and --platform-key-env"
            )
        api_key = os.environ[args.platform_key_env]
        return HttpPlatform(args.platform, api_key, args.connections, args.pause)

    def _fetcher(self) -> Fetcher:
        return Fetcher(
            self.spark, f"{self.args.out}/raw", self._platform(), Quota(self.args.quota)
        )

    def _enrichment(
        self,
        job_class: type[MetadataJob | CommentJob],
        endpoint: str,
        recorded_table: str,
    ) -> StreamJob:
        spark, output_dir = self.spark, self.args.out
        if not self.args.platform:
            return job_class(
                spark,
                output_dir,
                RecordedResponses(self.catalog, recorded_table, output_dir),
                **self._output(),
            )
        requester = DailyVideoRequester(self._fetcher(), endpoint)
        enrichment_job = job_class(spark, output_dir, requester.pages, **self._output())
        return PendingHitJob(
            spark, f"{output_dir}/waiting", requester, [enrichment_job]
        )

    def _optional(self, name: str) -> DataFrame | None:
        return self.catalog[name] if self.catalog.has(name) else None

    def _stream(self, job: StreamJob) -> None:
        job.run(
            self.catalog.stream("hit_events"), self.args.every, after_batch=self._relay
        )

    def _relay(self) -> None:
        if self.args.brokers:
            options = {"kafka.bootstrap.servers": self.args.brokers}
            Outbox(self.spark, f"{self.args.out}/outbox").relay(
                options, self.args.topic_prefix
            )

    def _output(self) -> dict:
        should_publish = self.args.publish or self.args.brokers
        outbox = (
            Outbox(self.spark, f"{self.args.out}/outbox") if should_publish else None
        )
        return {"outbox": outbox, "settings": self.settings}

    def _delivery(self) -> dict:
        url = self.args.receiver
        key_env = self.args.receiver_key_env
        return {
            "sender": url and HttpSender(url),
            "api_key": key_env and os.environ[key_env],
        }

    def _digest(self) -> dict:
        args = self.args
        window = PreviousDayWindow.of(
            args.date, args.time_zone, full_day=args.full_day, as_of=args.as_of
        )
        return {
            "window": window,
            "top_n": args.top_n,
            "settings": self.settings,
            **self._delivery(),
        }


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command and its options."""
    parser = ArgumentParser(
        prog="cliplake", description="Collect, enrich and rank online videos."
    )
    parser.set_defaults(data="", config=None, collected=(), pause=0.0, brokers=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name, help=method.__doc__, description=method.__doc__
            )
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch tables."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session(f"cliplake {args.command}")
    try:
        getattr(Commands(spark, args), args.command)()
    finally:
        clear_scratch(spark)
