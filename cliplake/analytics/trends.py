"""Daily topic and hashtag trends, and the spread of videos across languages.

Window inputs are pre-aggregated to one row per day, so the number of days bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from cliplake.functions.text import hashtags, normalize_language_code, fill_null_label
from cliplake.functions.times import ingest_date_column, parse_epoch_seconds
from cliplake.operators.sequences import compute_order_statistics
from cliplake.operators.snapshots import oldest
from cliplake.settings import DEFAULTS, Settings

WEEK_DAYS = 7


def compute_topic_volumes(videos: DataFrame) -> DataFrame:
    """Count hits, videos, new videos and rolling 7-day videos per topic and ingest date."""
    topic_date_keys = ["topic", "ingest_date"]
    hits = videos.select(
        fill_null_label("topic").alias("topic"), ingest_date_column(), "video_id", "id"
    )
    hit_counts = hits.groupBy(*topic_date_keys).agg(countDistinct("id").alias("hits"))
    observations = hits.drop("id").distinct()
    daily_totals = observations.groupBy("ingest_date").agg(
        countDistinct("video_id").alias("everywhere")
    )

    # Each observation contributes to the rolling count for 7 days, or until the video's next
    # observation if sooner, to avoid double counting.
    date_window = Window.partitionBy("topic", "video_id").orderBy("ingest_date")
    days_until_next = datediff(lead("ingest_date").over(date_window), "ingest_date")
    intervals = observations.select(
        *topic_date_keys,
        lag("ingest_date").over(date_window).isNull().alias("is_new"),
        least(days_until_next, lit(WEEK_DAYS)).alias("span"),
    )
    volumes = (
        intervals.groupBy(*intervals.columns)
        .agg(count("*").alias("videos"))
        .withColumn("age", expr("explode(sequence(0, span - 1))"))
        .groupBy("topic", date_add("ingest_date", "age").alias("ingest_date"))
        .agg(
            expr("sum(if(age = 0, videos, 0)) AS video_count"),
            expr("sum(if(age = 0 AND is_new, videos, 0)) AS new_videos"),
            F.sum("videos").alias("videos_7d"),
        )
    )
    return (
        hit_counts.join(volumes, topic_date_keys)
        .join(daily_totals, "ingest_date")
        .selectExpr(
            *topic_date_keys,
            "hits",
            "video_count",
            "new_videos",
            "videos_7d",
            "video_count / everywhere AS day_share",
        )
    )


def compute_hashtag_volumes(videos: DataFrame) -> DataFrame:
    """Count newly discovered videos per hashtag and day, with the total for the previous 7 days."""
    first_hits = oldest(
        videos,
        ["video_id"],
        ["channel_id", "title", "description"],
        ["_timestamp", "id"],
    )
    tags = hashtags(concat_ws(" ", "title", "description"))
    daily_counts = (
        first_hits.select(
            explode(tags).alias("hashtag"), ingest_date_column(), "channel_id"
        )
        .groupBy("hashtag", "ingest_date")
        .agg(
            count("*").alias("video_count"),
            countDistinct("channel_id").alias("channel_count"),
        )
    )
    date_window = Window.partitionBy("hashtag").orderBy(unix_date("ingest_date"))
    previous_week_count = F.sum("video_count").over(
        date_window.rangeBetween(-WEEK_DAYS, -1)
    )
    return daily_counts.withColumn(
        "previous_week", coalesce(previous_week_count, lit(0))
    )


def compute_language_spread(
    videos: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count videos first seen in one language and then in another, with the exact median lag."""
    observations = videos.select(
        "video_id",
        normalize_language_code("relevance_language", settings.languages).alias(
            "language"
        ),
        parse_epoch_seconds(col("created_at")).alias("second"),
    ).dropna()
    first_seen_exprs = [
        struct(
            F.min(when(col("language") == code, col("second"))).alias("second"),
            lit(code).alias("language"),
        )
        for code in sorted({language.upper() for language in settings.languages})
    ]
    sorted_first_seen = sort_array(
        F.filter(array(*first_seen_exprs), lambda entry: entry["second"].isNotNull())
    )
    language_pair_keys = ["origin_language", "later_language"]
    # Each origin language is also paired with itself, which gives its total video count.
    histogram = (
        observations.groupBy("video_id")
        .agg(sorted_first_seen.alias("arrivals"))
        .selectExpr("arrivals[0] AS origin", "inline(arrivals)")
        .selectExpr(
            "origin.language AS origin_language",
            "language AS later_language",
            "second - origin.second AS value",
        )
        .groupBy(*language_pair_keys, "value")
        .agg(count("*").alias("frequency"))
    )
    median_ranks = {"lower": expr("(n + 1) div 2"), "upper": expr("n div 2 + 1")}
    origin_total = F.max("frequency").over(Window.partitionBy("origin_language"))
    return (
        compute_order_statistics(
            histogram, language_pair_keys, median_ranks, totals=["frequency"]
        )
        .withColumn("share", col("frequency") / origin_total)
        .filter("origin_language != later_language")
        .selectExpr(
            *language_pair_keys,
            "frequency AS video_count",
            "share",
            "(lower + upper) / 2 AS median_lag_seconds",
        )
    )
