"""Digest diagnostics: exclusion reasons and consecutive-day streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import date_sub, lag, row_number

from cliplake.operators.snapshots import max_per_key
from cliplake.ranking.digest import DIGEST_SIZE, DigestTables, rank, get_state_changes
from cliplake.ranking.engagement import with_score
from cliplake.ranking.window import PreviousDayWindow
from cliplake.settings import DEFAULTS, Settings
from cliplake.storage import materialize


def explain_exclusions(
    tables: DigestTables,
    window: PreviousDayWindow,
    top_n: int = DIGEST_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the first matching ``reason`` for each excluded video with a hit in the window.

    ``score`` uses the latest statistics since the window start, to show the engagement omitted.
    """
    keys = ["video_id"]
    pruned_tables = tables.each(window.prune)
    hit_flags_df = pruned_tables.videos.select(
        "video_id", window.holds("_timestamp").alias("found")
    )
    states_df = max_per_key(
        keys, get_state_changes(pruned_tables, (), keys, settings), hit_flags_df
    ).filter("found")
    states_df = materialize(states_df, "states")
    excluded_df = states_df.join(rank(states_df, window, top_n, settings), keys, "anti")
    return with_score(excluded_df, settings.weights).selectExpr(
        "video_id",
        f"""CASE WHEN greatest(hit._timestamp, counts._timestamp, topics._timestamp)
                      > {window.end_ms} THEN 'seen_again'
                 WHEN topics.relevant IS NULL THEN 'no_categories'
                 WHEN NOT topics.relevant THEN 'ignored'
                 WHEN counts IS NULL THEN 'no_statistics'
                 ELSE 'outranked' END AS reason""",
        "if(counts IS NULL, NULL, score) AS score",
    )


def compute_streaks(digests_df: DataFrame) -> DataFrame:
    """Return each historical digest entry with its previous-day rank and ``days_in_a_row``.

    A video has at most one entry per day, so window partitions are bounded by the number of days.
    """
    video_window = Window.partitionBy("video_id").orderBy("run_date")
    # Gaps and islands: date minus row number is constant across consecutive days.
    streaks_df = digests_df.withColumn(
        "run", date_sub("run_date", row_number().over(video_window))
    )
    streak_window = Window.partitionBy("video_id", "run").orderBy("run_date")
    return streaks_df.select(
        "run_date",
        "video_id",
        "place",
        lag("place").over(streak_window).alias("previous_place"),
        row_number().over(streak_window).alias("days_in_a_row"),
    )
