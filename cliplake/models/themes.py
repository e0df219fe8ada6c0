"""Discover the themes within each topic from titles, descriptions and comments.

Every term is counted and weighted, and spherical k-means clusters the videos of all topics at once.
Vectors and centroids are not truncated. A large topic is distributed over many tasks, and so are a
viral video's comments, which are aggregated to one weight per distinct term.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    countDistinct,
    desc,
    explode,
    expr,
    struct,
    substring_index,
)

from cliplake.functions.text import ascii_lower, fill_null_label, terms
from cliplake.lake.current import get_latest_comments
from cliplake.models.clustering import cluster_videos
from cliplake.operators.combine import SMALL_BATCH_ROWS, lookup_join, union_by_name
from cliplake.operators.sequences import OrderedGroups, top_per_group
from cliplake.operators.snapshots import newest
from cliplake.storage import release_materialized, materialize

THEMES_PER_TOPIC = 6
UNASSIGNED = 0

_LABEL_TERMS = 8
_COMMENT_WEIGHT = 0.25

_THEME = ["topic", "theme_no"]
_VIDEO = ["topic", "video_id"]


def discover_themes(
    videos: DataFrame, comments: DataFrame, themes: int = THEMES_PER_TOPIC
) -> DataFrame:
    """Return up to ``themes`` themes per topic, each with its top terms, size and language count.

    ``cohesion`` is the mean cosine similarity between a theme's centroid and its videos, and the
    example is the nearest video. Videos that share no term with any theme are counted under
    ``theme_no`` 0. Clustering iterates until no assignment changes.
    """
    if themes < 1:
        raise ValueError(f"A topic needs at least one theme: {themes}")
    language = ascii_lower(substring_index("relevance_language", "-", 1))
    latest_videos = newest(
        videos, ["video_id"], ["topic", "relevance_language", "title", "description"]
    )
    documents = latest_videos.withColumns(
        {"topic": fill_null_label("topic"), "language": fill_null_label(language)}
    )
    documents = materialize(
        documents.select(*_VIDEO, "language", "title", "description"), "videos"
    )

    term_counts = materialize(_count_terms(documents, comments), "terms")
    ranked_terms = OrderedGroups.by(
        materialize(_compute_term_salience(term_counts, documents), "salience"),
        [],
        [desc("prominence"), desc("term"), "topic"],
    )
    indexed_terms = ranked_terms.numbered("term_no").rows.withColumn(
        "term_no", col("term_no") - 1
    )
    vocabulary = materialize(indexed_terms, "vocabulary")
    topic_sizes = vocabulary.groupBy("topic").agg(
        F.sum("observed").alias("entries"), count("*").alias("terms")
    )
    assignments, centroids = cluster_videos(
        _build_term_vectors(term_counts, vocabulary),
        topic_sizes,
        partial(_select_seeds, vocabulary, themes),
        themes,
    )
    release_materialized(term_counts)
    centroid_terms = lookup_join(
        centroids, vocabulary.select("term_no", "term"), "term_no"
    )
    return _summarize_themes(
        lookup_join(documents, assignments, "video_id", "left"), centroid_terms
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _count_terms(documents: DataFrame, comments: DataFrame) -> DataFrame:
    """Return weighted term frequencies (``uses``) per video, with its topic and language."""
    video_columns = [*_VIDEO, "language"]
    video_texts = documents.selectExpr(
        *video_columns, "concat_ws(' ', title, description) text", "1D uses"
    )
    comment_texts = get_latest_comments(
        comments, ["video_id", "text_display"]
    ).selectExpr("video_id", "text_display text", f"{_COMMENT_WEIGHT}D uses")
    return (
        union_by_name(
            [
                video_texts,
                lookup_join(
                    comment_texts, documents.select(*video_columns), "video_id"
                ),
            ]
        )
        .select(*video_columns, explode(terms("text")).alias("term"), "uses")
        .groupBy(*video_columns, "term")
        .agg(_sum_column("uses"))
    )


def _build_term_vectors(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``topic, video_id, term_no, weight``, shuffling only the least prominent terms' rows."""
    join_keys = ["topic", "term"]
    term_lookup = vocabulary.select(*join_keys, "term_no", "salience")
    broadcast_terms = broadcast(term_lookup.filter(col("term_no") < SMALL_BATCH_ROWS))
    overflow_terms = term_lookup.filter(col("term_no") >= SMALL_BATCH_ROWS)
    joined_dfs = [term_counts.join(broadcast_terms, join_keys)]
    if not overflow_terms.isEmpty():
        joined_dfs.append(
            lookup_join(
                term_counts.join(broadcast_terms, join_keys, "anti"),
                overflow_terms,
                join_keys,
            )
        )
    return union_by_name(joined_dfs).selectExpr(
        *_VIDEO, "term_no", "log1p(uses) * salience weight"
    )


def _compute_term_salience(term_counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Score how informative each term is within each topic.

    Inverse document frequency and the expected frequency in a topic are both computed per language.
    Otherwise common words would score highly and the videos would simply cluster by language.
    Terms found in very few videos are down-weighted, since they say little about what videos share.
    """
    doc_counts = documents.groupBy("language", "topic").agg(count("*").alias("size"))
    doc_counts = doc_counts.withColumn(
        "language_size", F.sum("size").over(Window.partitionBy("language"))
    )
    topic_freq = term_counts.groupBy("language", "topic", "term").agg(
        count("*").alias("videos")
    )
    language_freq = topic_freq.groupBy("language", "term").agg(
        F.sum("videos").alias("all_topics")
    )
    return (
        lookup_join(
            lookup_join(language_freq, doc_counts, "language"),
            topic_freq,
            ["language", "topic", "term"],
            "left",
        )
        .groupBy("topic", "term")
        .agg(
            F.sum("videos").alias("observed"),
            expr("sum(size * all_topics / language_size) AS expected"),
            expr(
                "sum(videos * ln((language_size + 1) / all_topics)) / sum(videos) AS rarity"
            ),
        )
        .filter("observed > 0")
        .selectExpr(
            "topic",
            "term",
            "observed",
            """round(rarity * (1 + greatest(observed - expected, 0) / sqrt(expected))
                     * observed / (observed + 3), 9) salience""",
            "observed * salience prominence",
        )
        .filter("salience > 0")
    )


def _select_seeds(vocabulary: DataFrame, themes: int, groups: DataFrame) -> DataFrame:
    """Seed the clusters with the largest ``groups`` of videos that share their most prominent term.

    A term that mostly co-occurs with a more prominent one gets few videos, which keeps seeds diverse.
    """
    candidates = lookup_join(groups, vocabulary.select("term_no", "term"), "term_no")
    top_groups = top_per_group(candidates, ["topic"], [desc("count"), "term"], themes)
    return top_groups.selectExpr("topic", "term_no", "place AS theme_no")


def _summarize_themes(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    ordered_terms = expr(
        "array_join(sort_array(collect_list(struct(place, term))).term, ', ')"
    )
    labels = top_per_group(
        centroids, _THEME, [F.round("weight", 9).desc(), "term"], _LABEL_TERMS
    )
    labels = labels.groupBy(*_THEME).agg(ordered_terms.alias("top_terms"))
    summaries = (
        assignments.fillna({"theme_no": UNASSIGNED})
        .groupBy(*_THEME)
        .agg(
            count("*").alias("video_count"),
            countDistinct("language").alias("language_count"),
            F.round(avg("cosine"), 6).alias("cohesion"),
            F.max(struct("cosine", "video_id", "title")).alias("example"),
        )
    )
    return summaries.join(labels, _THEME, "left").selectExpr(
        *_THEME,
        "top_terms",
        "video_count",
        "video_count / sum(video_count) OVER (PARTITION BY topic) AS topic_share",
        "language_count",
        "cohesion",
        "example.video_id AS example_video_id",
        "example.title AS example_title",
    )
