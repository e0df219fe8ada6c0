"""Queries that train and apply machine learning models on lake data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.models import classifiers, forecast
from cliplake.models.themes import THEMES_PER_TOPIC, discover_themes
from cliplake.ranking.relevance import get_current_relevance
from cliplake.sources.catalog import Catalog


def relevance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict relevance scores from title and description for held-out and uncategorized videos."""
    catalog = Catalog(spark, data_dir)
    relevance_df = get_current_relevance(
        catalog["video_topic_details"], catalog["ignored_topics"]
    )
    return classifiers.predict_relevance(catalog["videos"], relevance_df)


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics from title and description for held-out and unlabeled videos."""
    return classifiers.predict_topics(Catalog(spark, data_dir)["videos"])


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest view count alongside a forecast from its earlier snapshots."""
    catalog = Catalog(spark, data_dir)
    return forecast.forecast_last_readings(
        catalog["video_statistics"], catalog["videos"]
    )


def video_theme_discovery(
    spark: SparkSession, data_dir: str, themes: int = THEMES_PER_TOPIC
) -> DataFrame:
    """Discover themes within each topic and return their terms, size, languages and an example."""
    catalog = Catalog(spark, data_dir)
    return discover_themes(catalog["videos"], catalog["video_comments"], themes)
