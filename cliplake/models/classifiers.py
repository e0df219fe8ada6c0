"""Classify a video's relevance or topic from its title and description.

The model is naive Bayes, stored as a table with one row per term in the training set. It needs
one aggregation to fit and one join to score, and never has to fit in a single process's memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    map_from_arrays,
    sha2,
    size,
    transform,
)

from cliplake.functions.evaluation import let
from cliplake.functions.text import terms
from cliplake.operators.combine import lookup_join
from cliplake.operators.snapshots import newest
from cliplake.storage import materialize

_TEXT_COLUMNS = ["title", "description"]


def held_out() -> Column:
    """Return a predicate selecting the deterministic 25% of videos held out for evaluation."""
    return sha2("video_id", 256) < "4"


def predict_relevance(videos: DataFrame, relevance: DataFrame) -> DataFrame:
    """Return ``video_id, label, score`` for held-out and unlabelled videos; higher is more relevant.

    ``relevance`` has ``video_id`` and ``relevant``, which is null if the video has no categories.
    """
    labelled = newest(videos, ["video_id"], _TEXT_COLUMNS).join(
        relevance, "video_id", "left"
    )
    scored = _predict_label_probabilities(
        labelled.withColumnRenamed("relevant", "label")
    )
    score = expr(
        "if(chances IS NULL, 0.5D, coalesce(try_element_at(chances, true), 0))"
    )
    return scored.select("video_id", "label", score.alias("score"))


def predict_topics(videos: DataFrame) -> DataFrame:
    """Predict the most likely topic and its probability for held-out and unlabelled videos."""
    labelled = newest(
        videos, ["video_id"], [*_TEXT_COLUMNS, "topic"]
    ).withColumnRenamed("topic", "label")
    top_prediction = expr(
        "array_max(transform(map_entries(chances), c -> struct(c.value, c.key)))"
    )
    scored = _predict_label_probabilities(labelled).withColumn(
        "likeliest", top_prediction
    )
    return scored.selectExpr(
        "video_id",
        "label AS topic",
        "likeliest.key AS predicted_topic",
        "coalesce(likeliest.value, 0) AS confidence",
    )


def _predict_label_probabilities(videos: DataFrame) -> DataFrame:
    """Fit on the labelled videos that are not held out, and score all other videos.

    ``chances`` maps each label to its probability, and is null if the training set is empty.
    """
    documents = videos.select(
        "video_id",
        "label",
        array_distinct(terms(concat_ws(" ", *_TEXT_COLUMNS))).alias("terms"),
        (col("label").isNotNull() & ~held_out()).alias("training"),
    )
    documents = materialize(documents, "documents")
    training_docs = documents.filter("training")
    inference_docs = documents.filter("NOT training")
    # Collects only one row per label.
    class_stats = sorted(
        training_docs.groupBy("label").agg(count("*"), F.sum(size("terms"))).collect()
    )
    if not class_stats:
        return inference_docs.withColumn(
            "chances", expr("if(false, map(label, 1D), NULL)")
        )

    labels = [label for label, _, _ in class_stats]
    counts_per_label = array(*[count_if(col("label") == label) for label in labels])
    term_counts = training_docs.select("label", explode("terms").alias("term")).groupBy(
        "term"
    )
    term_counts = materialize(
        term_counts.agg(counts_per_label.alias("videos")), "terms"
    )
    vocabulary_size = max(term_counts.count(), 1)

    def compute_log_likelihood(
        label_index: int, num_docs: int, num_tokens: int
    ) -> Column:
        term_log_prob = log(
            (col("videos")[label_index] + 1) / (num_tokens + vocabulary_size)
        )
        return math.log(num_docs) + coalesce(F.sum(term_log_prob), lit(0.0))

    scores = array(
        *[
            compute_log_likelihood(i, *stats)
            for i, (_, *stats) in enumerate(class_stats)
        ]
    )
    doc_terms = inference_docs.select(
        "video_id", "label", explode_outer("terms").alias("term")
    )
    grouped = lookup_join(doc_terms, term_counts, "term", "left").groupBy(
        "video_id", "label"
    )
    return grouped.agg(
        map_from_arrays(lit(labels), let(scores, _softmax)).alias("chances")
    )


def _softmax(scores: Column) -> Column:
    def to_probability(score: Column) -> Column:
        return 1 / aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - score))

    return transform(scores, to_probability)
