"""Build the daily digest of relevant videos with the highest engagement.

The three lake tables are reduced to one state per video in a single shuffle. Every variant of the
digest is a filter and a top-N over those states.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, date_add, least, lit

from cliplake.functions.text import normalize_language_code, normalize_topic
from cliplake.functions.times import is_in_last_second_of_day, ingest_date_column
from cliplake.lake.days import ALL_DAYS, DayRange
from cliplake.operators.combine import union_by_name
from cliplake.operators.sequences import top_rows, top_per_group
from cliplake.operators.snapshots import RECENCY_COLUMNS, max_per_key, pack_struct
from cliplake.ranking.engagement import ranking_order, with_score
from cliplake.ranking.relevance import label_category_relevance
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import DEFAULTS, Settings
from cliplake.sources.catalog import Catalog
from cliplake.sources.schemas import COUNT_FIELDS

DIGEST_SIZE = 100
RANKED_TABLES = ("videos", "video_statistics", "video_topic_details")

# Video fields sent to downstream consumers.
HIT_DETAIL_FIELDS = (
    "search_id",
    "relevance_language",
    "data_owner",
    "title",
    "description",
    "image_url",
    "video_url",
    "publish_time",
    "created_at",
    "keyword",
    "keyword_id",
    "topic",
)
_COUNTS = ("comment_count", "like_count", "view_count", "favorite_count")
DIGEST_FIELDS = ("video_id", "id", *HIT_DETAIL_FIELDS, *_COUNTS)


@dataclass(frozen=True)
class DigestTables:
    """Ranking inputs: the three lake tables and the ignore list."""

    videos: DataFrame
    statistics: DataFrame
    topics: DataFrame
    ignored: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> DigestTables:
        """Load the tables from the catalog by their standard names."""
        return cls(*[catalog[name] for name in (*RANKED_TABLES, "ignored_topics")])

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> DigestTables:
        """Return a copy with ``transform`` applied to each of the three lake tables."""
        return replace(
            self,
            videos=transform(self.videos),
            statistics=transform(self.statistics),
            topics=transform(self.topics),
        )


def get_latest_video_states(
    tables: DigestTables,
    hit_fields: Sequence[str] = HIT_DETAIL_FIELDS,
    keys: Sequence[str] = ("video_id",),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each table's latest row per key as the structs ``hit``, ``counts`` and ``topics``.

    When topic rows tie on ingestion timestamp, the state is relevant if any of them is.
    """
    return max_per_key(keys, get_state_changes(tables, hit_fields, keys, settings))


def get_state_changes(
    tables: DigestTables,
    hit_fields: Sequence[str],
    keys: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Union the rows of the three tables as partial state updates."""
    payload_fields = [name for name in hit_fields if name not in RECENCY_COLUMNS]
    labeled_df = label_category_relevance(tables.topics, tables.ignored, settings)
    return union_by_name(
        [
            pack_struct(tables.videos, keys, "hit", payload_fields),
            pack_struct(tables.statistics, keys, "counts", COUNT_FIELDS),
            pack_struct(labeled_df, keys, "topics", ["relevant"], order=["_timestamp"]),
        ]
    )


def build_stage_filters(window: PreviousDayWindow) -> dict[str, Column]:
    """Return the video state predicate for each funnel stage; ``joined`` is the final stage."""
    is_categorized = window.holds("topics._timestamp")
    is_relevant = is_categorized & col("topics.relevant")
    is_relevant_with_stats = is_relevant & window.holds("counts._timestamp")
    is_fetched = window.holds("hit._timestamp")
    return {
        "categorized": is_categorized,
        "relevant": is_relevant,
        "with_statistics": is_relevant_with_stats,
        "fetched": is_fetched,
        "joined": is_relevant_with_stats & is_fetched,
    }


def format_labels(df: DataFrame, settings: Settings) -> DataFrame:
    """Normalize topic and language to the format downstream consumers expect."""
    language = normalize_language_code("relevance_language", settings.languages)
    return df.withColumns(
        {"topic": normalize_topic("topic"), "relevance_language": language}
    )


def rank(
    states_df: DataFrame,
    window: PreviousDayWindow,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the window's top N videos with their hit fields, counts, ``score`` and ``place``."""
    scored_df = with_score(
        states_df.filter(build_stage_filters(window)["joined"]), settings.weights
    )
    return top_rows(
        scored_df.select("video_id", "hit.*", *_COUNTS, "score"), ranking_order(), top_n
    )


def digest(
    tables: DigestTables,
    window: PreviousDayWindow,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one day's digest as a lazy DataFrame without publishing it."""
    states_df = get_latest_video_states(tables.each(window.prune), settings=settings)
    return format_labels(rank(states_df, window, top_n, settings), settings)


def funnel(
    tables: DigestTables,
    window: PreviousDayWindow,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``stage, video_count`` for each funnel stage, including how many would be sent."""
    states_df = get_latest_video_states(
        tables.each(window.prune), hit_fields=(), settings=settings
    )
    count_exprs = [
        count_if(predicate).alias(stage)
        for stage, predicate in build_stage_filters(window).items()
    ]
    counts_df = states_df.agg(*count_exprs).withColumn(
        "sent", least("joined", lit(top_n))
    )
    return counts_df.unpivot([], None, "stage", "video_count")


def build_audience_digests(
    tables: DigestTables,
    window: PreviousDayWindow,
    top_n: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a digest for each topic and language."""
    audience_cols = ["topic", "relevance_language"]
    states_df = get_latest_video_states(
        tables.each(window.prune), audience_cols, settings=settings
    )
    scored_df = with_score(
        states_df.filter(build_stage_filters(window)["joined"]), settings.weights
    )
    candidates_df = format_labels(
        scored_df.select("video_id", "hit.*", "score"), settings
    )
    top_videos_df = top_per_group(candidates_df, audience_cols, ranking_order(), top_n)
    return top_videos_df.select("video_id", *audience_cols, "place", "score")


def rank_videos_per_day(
    states_df: DataFrame,
    date_col: str,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top N videos per day from states keyed by ``date_col`` and video."""
    eligible_df = states_df.filter(
        "topics.relevant AND hit IS NOT NULL AND counts IS NOT NULL"
    )
    scored_df = with_score(eligible_df, settings.weights).select(
        date_col, "video_id", "hit.*", "score"
    )
    return top_per_group(scored_df, [date_col], ranking_order(), top_n)


def build_historical_digests(
    tables: DigestTables,
    run_dates: DayRange = ALL_DAYS,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the digest for each ``run_date`` in the range, as of the end of the day it covers."""

    def assign_run_date(df: DataFrame) -> DataFrame:
        ingest_dates = run_dates.shifted(-1)
        in_window_df = ingest_dates.landed(df).filter(
            ~is_in_last_second_of_day(col("_timestamp"))
        )
        return in_window_df.withColumn("run_date", date_add(ingest_date_column(), 1))

    states_df = get_latest_video_states(
        tables.each(assign_run_date),
        ["search_id", "title"],
        ["run_date", "video_id"],
        settings,
    )
    return rank_videos_per_day(states_df, "run_date", top_n, settings)
