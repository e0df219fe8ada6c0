"""Queries that evaluate how effectively keywords use the search API quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.analytics import keywords
from cliplake.ranking.relevance import get_current_relevance
from cliplake.sources.catalog import Catalog


def keyword_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hit's stored topic with its keyword's current topic mapping."""
    catalog = Catalog(spark, data_dir)
    return keywords.compare_topic_labels(catalog["videos"], catalog["search_keywords"])


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, exclusive and relevant videos found by each keyword."""
    catalog = Catalog(spark, data_dir)
    relevance_df = get_current_relevance(
        catalog["video_topic_details"], catalog["ignored_topics"]
    )
    return keywords.compute_keyword_yield(
        catalog["search_keywords"], catalog["videos"], relevance_df
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlap metrics for keyword pairs that spend quota on the same videos."""
    return keywords.compute_keyword_overlap(Catalog(spark, data_dir)["videos"])


def keyword_cover_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by marginal video coverage, to prioritize them when quota is limited."""
    return keywords.rank_by_marginal_coverage(Catalog(spark, data_dir)["videos"])


def search_result_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's results with those of the previous search for the same keyword."""
    return keywords.compute_result_churn(Catalog(spark, data_dir)["videos"])
