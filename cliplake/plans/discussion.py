"""Analytics queries over the lake's comments and their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.analytics import authors, discussion
from cliplake.plans.context import resolve_output_folder
from cliplake.sources.catalog import Catalog
from cliplake.streaming.alerts import CommentBurstJob


def _load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir)["video_comments"]


def video_comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize comment volume and discussion structure per video."""
    return discussion.summarize_comment_activity(_load_comments(spark, data_dir))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collection run's comment count with the count reported at that time."""
    catalog = Catalog(spark, data_dir)
    return discussion.coverage(catalog["video_comments"], catalog["video_statistics"])


def vanished_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously collected comments missing from a video's latest collection run."""
    return discussion.find_missing_comments(_load_comments(spark, data_dir))


def copied_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate comment texts posted by multiple authors across multiple videos."""
    return discussion.find_duplicate_texts(_load_comments(spark, data_dir))


def comment_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the external hosts linked from comments."""
    return discussion.rank_linked_hosts(_load_comments(spark, data_dir))


def approx_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent comment terms per topic."""
    catalog = Catalog(spark, data_dir)
    return discussion.find_frequent_terms(catalog["video_comments"], catalog["videos"])


def stream_comment_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally detect comment bursts per video from the comment stream."""
    job = CommentBurstJob(spark, resolve_output_folder(spark, out, "bursts"))
    return (
        job.run(Catalog(spark, data_dir).stream("video_comments"))
        .table.read()
        .drop("version")
    )


def co_commenter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of authors who comment within a minute of each other on multiple videos."""
    return authors.find_coordinated_author_pairs(_load_comments(spark, data_dir))


def commenter_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coordinated author pairs into connected components."""
    return authors.cluster_coordinated_authors(
        authors.find_coordinated_author_pairs(_load_comments(spark, data_dir))
    )


def commenter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by replies received, weighted by the influence of the replying authors."""
    return authors.influence(_load_comments(spark, data_dir))


def approx_audience_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and overall distinct commenters per topic from stored sketches."""
    catalog = Catalog(spark, data_dir)
    path = f"{resolve_output_folder(spark, out, 'audience')}/sketches"
    sketches = authors.store_audience_sketches(
        catalog["video_comments"], catalog["videos"], path
    )
    return authors.estimate_audience_reach(sketches)
