"""Detect PII with weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. A single aggregation counts the vote patterns across the corpus. From these counts,
expectation-maximisation estimates each labeler's accuracy, and the resulting soft labels train a
logistic classifier that also uses a span's kind and shape features. The classifier is applied as a
column expression, so texts are scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    exp,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cliplake.functions.evaluation import let
from cliplake.llm import weak_supervision
from cliplake.llm.frames import (
    get_struct_fields,
    prefix_scan,
    text_or_empty,
    get_unused_column_name,
)
from cliplake.llm.personal_data_labelers import PII_KINDS, LABELERS, PiiKind
from cliplake.storage import materialize

_CONTEXT_LENGTH = 48
_SHAPE_FEATURES = ("unvouched", "long", "assigned")


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic PII classifier with estimated labeler accuracies and vote, shape and kind weights."""

    accuracies: Mapping[str, float]
    feature_weights: Sequence[float]
    kind_weights: Sequence[float]

    @classmethod
    def fit(cls, docs: DataFrame, candidates: Column) -> SpanClassifier:
        """Fit on :func:`find_candidate_spans` output. Spans without votes are negative examples."""
        # The collect is bounded: at most one row per combination of kind, votes and shape.
        patterns = (
            docs.select(inline(candidates))
            .groupBy("rank", "features")
            .count()
            .collect()
        )
        patterns.sort()
        features = np.array([row.features for row in patterns], float)
        features = features.reshape(-1, len(LABELERS) + len(_SHAPE_FEATURES))
        one_hot_kinds = np.eye(len(PII_KINDS))[[row.rank for row in patterns]]
        counts = np.array([row["count"] for row in patterns], float)

        votes = features[:, : len(LABELERS)]
        accuracies = weak_supervision.estimate_accuracies(votes, counts)
        targets = weak_supervision.compute_posteriors(votes, accuracies) * votes.any(
            axis=1
        )
        prior = [
            *weak_supervision.log_odds(accuracies),
            -4,
            0,
            0,
            *[0] * len(PII_KINDS),
        ]
        weights = weak_supervision.fit_logistic(
            np.hstack([features, one_hot_kinds]), targets, counts, np.array(prior)
        ).tolist()
        accuracy_by_labeler = dict(zip(LABELERS, accuracies.tolist()))
        return cls(
            accuracy_by_labeler, weights[: -len(PII_KINDS)], weights[-len(PII_KINDS) :]
        )

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        terms = zip_with(
            candidate["features"], lit(self.feature_weights), lambda x, w: x * w
        )
        kind_bias = get(lit(self.kind_weights), candidate["rank"])
        return 1 / (1 + exp(-aggregate(terms, kind_bias, lambda acc, x: acc + x)))


def find_personal_data(
    docs: DataFrame, columns: Sequence[str] = ("*",), threshold: float = 0.6
) -> DataFrame:
    """Return ``columns`` and each row's PII ``spans``: ``kind, start, end, base, probability``.

    Offsets are in code points, ends are exclusive, and spans are sorted by start and then by
    ``PII_KINDS`` order. Valid emails, IP addresses, card numbers and international phone numbers
    are *base* spans and are always kept, even if they overlap. Other spans must meet ``threshold``
    and are dropped if they overlap a base span or an earlier span.

    The selected columns are materialized to fit the classifier, so select only those you need. Null
    and empty texts have no spans. Duplicate rows get identical results, an existing ``spans``
    column is replaced, and empty input returns no rows.
    """
    candidates_col = get_unused_column_name(docs, "_candidates")
    candidates_df = materialize(
        docs.select(*columns, find_candidate_spans().alias(candidates_col)),
        "candidates",
    )
    classifier = SpanClassifier.fit(candidates_df, col(candidates_col))

    def score_candidate(candidate: Column) -> Column:
        fields = get_struct_fields(candidate, "kind", "start", "end", "base")
        return struct(*fields, classifier.probability(candidate).alias("probability"))

    accepted_spans = F.filter(
        transform(candidates_col, score_candidate),
        lambda span: span["base"] | (span["probability"] >= threshold),
    )
    return (
        candidates_df.drop("spans")
        .withColumn("spans", let(accepted_spans, _drop_overlapping_spans))
        .drop(candidates_col)
    )


def find_candidate_spans() -> Column:
    """Return the sorted candidate spans in ``text``: ``start, rank, kind, end, base, features``.

    ``rank`` is the kind's index in ``PII_KINDS``. ``features`` holds the labeler votes followed by
    three shape features.
    """
    text = text_or_empty()
    prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))

    def find_all_matches(prefilter_hits: Column) -> Column:
        matches_by_kind = [
            when(
                prefilter_hits[prefilters.index(kind.needs)], _find_matches(text, kind)
            )
            for kind in PII_KINDS
        ]
        return flatten(array_compact(array(*matches_by_kind)))

    matches = let(
        array(*[text.rlike(prefilter) for prefilter in prefilters]), find_all_matches
    )
    return sort_array(transform(matches, _build_candidate_span))


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Return matches for ``kind`` with end offsets and context, or null if nothing matches."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            let(
                segment_lengths,
                lambda lengths: prefix_scan(lengths, lambda a, b: a + b),
            ),
            lambda end, i: struct(
                lit(kind.name).alias("kind"),
                lit(PII_KINDS.index(kind)).alias("rank"),
                end.alias("end"),
                get(values, i).alias("value"),
                right(get(gaps, i), lit(_CONTEXT_LENGTH)).alias("before"),
                left(get(gaps, i + 1), lit(_CONTEXT_LENGTH)).alias("after"),
            ),
        )

    def get_valid_matches(values: Column) -> Column:
        matches = let(
            split(text, kind.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return (
            F.filter(matches, lambda m: kind.is_valid(m["value"]))
            if kind.is_valid
            else matches
        )

    return let(
        regexp_extract_all(text, lit(kind.pattern), 0),
        lambda values: when(size(values) > 0, get_valid_matches(values)),
    )


def _build_candidate_span(match: Column) -> Column:
    def append_shape_features(votes: Column) -> Column:
        shape_features = array(
            forall(votes, lambda vote: vote == 0),
            length(match["value"]) >= 16,
            match["before"].rlike("""[=:] ?["']?\\z"""),
        )
        return concat(votes, shape_features.cast("array<int>"))

    votes = array(*[labeler(match) for labeler in LABELERS.values()])
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        *get_struct_fields(match, "rank", "kind", "end"),
        match["kind"]
        .isin([kind.name for kind in PII_KINDS if kind.is_valid])
        .alias("base"),
        let(votes, append_shape_features).alias("features"),
    )


def _drop_overlapping_spans(spans: Column) -> Column:
    """Drop non-base spans that overlap an earlier span or a base span."""
    base_starts = transform(spans, lambda span: when(span["base"], span["start"]))
    overlap_bounds = struct(
        prefix_scan(spans["end"], greatest).alias("reached"),
        reverse(prefix_scan(reverse(base_starts), least)).alias("next_base"),
    )

    def should_keep(span: Column, i: Column, bounds: Column) -> Column:
        overlaps = (get(bounds["reached"], i - 1) > span["start"]) | (
            get(bounds["next_base"], i) < span["end"]
        )
        return span["base"] | ~overlaps.eqNullSafe(True)

    return let(
        overlap_bounds,
        lambda bounds: F.filter(spans, lambda span, i: should_keep(span, i, bounds)),
    )
