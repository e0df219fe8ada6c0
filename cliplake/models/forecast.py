"""Forecast a video's view count at its next reading.

Views grow roughly as a power of a video's age, with an exponent that falls as it gets older. The
model is the median exponent between consecutive readings, per log2 age bucket. Medians are robust
to corrections and outliers in the counts, and the model stays a few dozen rows at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    struct,
    unix_seconds,
)

from cliplake.analytics.views import parse_view_counts
from cliplake.functions.times import DAY_SECONDS, HOUR_SECONDS, parse_rfc3339
from cliplake.operators.combine import lookup_join
from cliplake.operators.sequences import OrderedGroups
from cliplake.storage import materialize

_ASSUMED_AGE = 7 * DAY_SECONDS
# Each age bucket's exponent is shrunk towards the all-ages exponent, weighted as this many examples.
_PRIOR_EXAMPLES = 2


def forecast_last_readings(statistics: DataFrame, videos: DataFrame) -> DataFrame:
    """Hold out each video's last reading, and predict it from the previous reading.

    Held-out counts are excluded from training, so ``actual_views`` does not leak into the model.
    """
    intervals = materialize(_steps(statistics, videos), "steps")
    exponent = expr("(log1p(views) - log1p(previous_views)) / ageing")
    exponents = (
        intervals.filter("NOT is_last AND ageing > 0")
        .rollup("dated", "band")
        .agg(
            percentile_approx(exponent, 0.5).alias("exponent"),
            count("*").alias("examples"),
        )
    )
    exponents = materialize(exponents, "exponents")
    prior_exponents = exponents.filter("band IS NULL").selectExpr(
        "dated", "exponent AS usual"
    )
    targets = lookup_join(
        intervals.filter("is_last"), exponents, ["dated", "band"], "left"
    )
    targets = lookup_join(targets, prior_exponents, "dated", "left").fillna(
        0, ["exponent", "examples", "usual"]
    )
    bucket_weight = col("examples") / (col("examples") + _PRIOR_EXAMPLES)
    smoothed_exponent = bucket_weight * col("exponent") + (1 - bucket_weight) * col(
        "usual"
    )
    return targets.withColumn("exponent", smoothed_exponent).selectExpr(
        "video_id",
        "timestamp_seconds(second) AS target_at",
        "previous_views",
        "views AS actual_views",
        # Clamp so that an extreme exponent cannot produce a negative or infinite count.
        """expm1(least(40, greatest(0, log1p(previous_views) + exponent * ageing)))
           AS predicted_views""",
    )


def _steps(statistics: DataFrame, videos: DataFrame) -> DataFrame:
    """Pair each video's consecutive readings; ``ageing`` is the log ratio of its age at the two."""
    readings = (
        parse_view_counts(statistics)
        .groupBy("video_id", "second")
        .agg(F.max("views").alias("views"))
    )
    history = OrderedGroups.by(readings, ["video_id"], ["second"])
    publish_times = videos.groupBy("video_id").agg(
        F.min(unix_seconds(parse_rfc3339(col("published_at")))).alias("published")
    )
    last_reading_times = history.rows.groupBy("video_id").agg(
        F.max("second").alias("last_second")
    )
    pairs = history.last_before("previous", struct("second", "views")).rows
    age = f"if(dated, previous.second - published + {HOUR_SECONDS}, {_ASSUMED_AGE})"
    return (
        lookup_join(
            pairs,
            last_reading_times.join(publish_times, "video_id", "left"),
            "video_id",
        )
        .filter("previous IS NOT NULL")
        .withColumn("dated", expr("coalesce(published <= previous.second, false)"))
        .withColumn("age", expr(age))
        .selectExpr(
            "video_id",
            "second",
            "views",
            "previous.views AS previous_views",
            "second = last_second AS is_last",
            "dated",
            "log1p((second - previous.second) / age) AS ageing",
            "floor((log2(age) + log2(age + second - previous.second)) / 2) AS band",
        )
    )
