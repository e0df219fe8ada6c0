"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration.

The features are the match densities of three lexicons, the proximity of matches to a second-person
pronoun, and the rates of capitals, punctuation and obfuscated spelling. One lexicon is built in.
The other two are learned from labelled examples and hold words and stems with firm or tentative
evidence of toxicity, which lets the model generalise to any language that the labels cover.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    expr,
    first,
    greatest,
    inline,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cliplake.llm.frames import (
    make_batch_udf,
    text_bytes,
    text_key,
    get_unused_column_name,
)
from cliplake.storage import release_materialized, materialize, shuffles_freed

# Common English insults and swear words.
INSULTS = frozenset("""
    asshole bastard bitch bullshit crap cretin cunt dickhead dipshit disgusting douchebag dumb
    dumbass filth freak fuck fucker fucking garbage idiot idiotic imbecile jackass jerk loser
    lowlife moron moronic motherfucker pathetic prick retard retarded scum scumbag shit shithead
    slut stupid trash twat ugly vermin wanker whore worthless
    """.split())
# Second-person pronouns in English, Spanish, French and German.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tú usted ustedes vosotros tu toi vous du dich dir euch".split()
)
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("insult", "firm", "tentative", "any")
        for measure in ("density", "words", "kinds")
    ),
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_INSULT, _FIRM, _TENTATIVE, _PRONOUN, _OBFUSCATED = (1 << bit for bit in range(5))
_ANY_LEXICON_MASK = _INSULT | _FIRM | _TENTATIVE
_STEM_LENGTHS = range(3, 9)
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d][013457@$!*]+[^\W\d]|\A[013457][^\W\d]{3}|\A(?:\w[._-]){3}"
)
_REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d])\1\1+")
_RANKING_WEIGHT = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Of these,
    ``calibration_percent`` percent are held out from the trees for calibration. A term is added to
    a lexicon if at least ``min_precision`` of its documents are toxic, and the log-likelihood ratio
    of that fraction against the base rate reaches ``firm_evidence`` or ``tentative_evidence``.
    """

    max_examples: int = 30_000
    calibration_percent: int = 25
    min_precision: float = 0.6
    firm_evidence: float = 12.0
    tentative_evidence: float = 5.5
    trees: int = 20
    depth: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. Unless trained on both classes, it has no trees and returns ``base_rate``."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

        Scores depend only on the text, which is never truncated. Null texts are scored as empty,
        and duplicate rows get the same score. Existing columns with the output names are
        overwritten. Empty input returns no rows.
        """
        row_col = get_unused_column_name(docs, "_row")
        scored = docs.select(
            struct("*").alias(row_col), lit(self.base_rate).alias("score")
        )
        if self.trees:
            features = _build_feature_vector(self.lexicon, lit(None).cast("int"))
            scored = _with_boosted_score(
                self.trees, docs.select(struct("*").alias(row_col), features)
            )
            scored = scored.withColumn("score", F.col("boosted"))
        if self.calibration:
            # Blend in a little of the uncalibrated score to break ties within an isotonic step.
            blend = (1 - _RANKING_WEIGHT) * F.col(
                "calibrated"
            ) + _RANKING_WEIGHT * F.col("boosted")
            scored = self.calibration.transform(scored).withColumn("score", blend)
        result = (
            F.col(row_col)
            .dropFields("score", "predicted")
            .withField("score", F.col("score"))
        )
        result = result.withField(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
        return scored.select(inline(array(result)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` joined to ``labels`` by ``doc_id``, where ``toxic`` is 0 or 1.

    Rows with a null label or id are ignored. Identical texts are deduplicated into one example,
    which is toxic if any copy is labelled toxic.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND CAST(toxic AS int) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy(text_key().alias("key")).agg(
        first("text").alias("text"), F.max("label").alias("label")
    )
    with shuffles_freed(docs.sparkSession):
        examples = materialize(deduplicated, "examples")
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    terms = _learn_lexicon(examples, base_rate, config)
    lexicon = docs.sparkSession.sparkContext.broadcast(terms)
    is_holdout = pmod(xxhash64("key"), lit(100)) < config.calibration_percent
    features = examples.select(
        "key", "label", _build_feature_vector(lexicon, F.col("label"))
    )
    # The sample is bounded, and a single sorted file makes training reproducible on any cluster.
    dataset = materialize(
        features.repartition(1).sortWithinPartitions("key"), "features"
    )
    release_materialized(examples)
    # Calibration needs both classes in both splits; otherwise train the trees on all examples.
    can_calibrate = dataset.select(is_holdout, "label").distinct().count() == 4
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        minInstancesPerNode=2,
        maxBins=64,
        seed=0,
    )
    gbt_model = classifier.fit(
        (dataset.filter(~is_holdout) if can_calibrate else dataset).coalesce(1)
    )
    calibration = None
    if can_calibrate:
        isotonic = IsotonicRegression(featuresCol="boosted", predictionCol="calibrated")
        calibration = isotonic.fit(
            _with_boosted_score(gbt_model, dataset.filter(is_holdout))
        )
    release_materialized(dataset)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def normalize_token(token: str) -> tuple[str, bool]:
    """Strip surrounding punctuation from a lower-case token and undo any obfuscation.

    Returns the normalised token and whether it was obfuscated.
    """
    word = normalized = token.strip(_PUNCTUATION)
    if not word.isalpha() and _OBFUSCATION_PATTERN.search(word):
        normalized = word.translate(_LEETSPEAK_TABLE)
    normalized = _REPEATED_LETTER_PATTERN.sub(r"\1", normalized)
    return normalized, normalized != word


def _with_boosted_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "boosted", vector_to_array("probability")[1]
    )


def _terms(word: str) -> tuple[str, ...]:
    """Return the full word, marked by a trailing space, followed by its prefix stems."""
    return (
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_terms = lru_cache(2**17)(lambda token: _terms(normalize_token(token)[0]))
    for batch in batches:
        counts_by_label = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            tokens = set(text.as_py().decode(errors="replace").lower().split())
            counts_by_label[label].update(set().union(*map(get_terms, tokens)))
        for label, doc_counts in enumerate(counts_by_label):
            yield pa.record_batch(
                {
                    "term": pa.array(doc_counts.keys(), pa.string()),
                    "label": np.full(len(doc_counts), label, np.int64),
                    "docs": pa.array(doc_counts.values(), pa.int64()),
                }
            )


def _learn_lexicon(
    examples: DataFrame, base_rate: float, config: TrainingConfig
) -> dict[int | None, dict[str, int]]:
    """Map terms to lexicon flags, keyed by ``None`` for inference and by label for training.

    Training examples use leave-one-out lexicons to avoid label leakage. Otherwise an example's own
    label would put its words in the lexicons, and the trees would overfit to those features.
    """

    def assign_lexicon(toxic: Column, clean: Column) -> Column:
        precision = try_divide(toxic, toxic + clean)
        evidence = toxic * log(precision / base_rate) + coalesce(
            clean * log((1 - precision) / (1 - base_rate)), lit(0.0)
        )
        is_predictive = (precision >= config.min_precision) & (precision > base_rate)
        return (
            when(is_predictive & (evidence >= config.firm_evidence), _FIRM)
            .when(is_predictive & (evidence >= config.tentative_evidence), _TENTATIVE)
            .otherwise(0)
        )

    toxic_count = expr("sum(docs * label)")
    clean_count = expr("sum(docs * (1 - label))")
    terms = (
        examples.select(text_bytes().alias("text"), "label")
        .mapInArrow(_count_terms, "term string, label long, docs long")
        .groupBy("term")
        .agg(
            assign_lexicon(toxic_count, clean_count).alias("new"),
            assign_lexicon(toxic_count, greatest(clean_count - 1, lit(0))).alias(
                "clean"
            ),
            assign_lexicon(toxic_count - 1, clean_count).alias("toxic"),
        )
        .filter("new + clean + toxic > 0")
        .collect()
    )
    label_cols = {None: "new", 0: "clean", 1: "toxic"}
    return {
        label: {row.term: row[col] for row in terms}
        for label, col in label_cols.items()
    }


def _build_feature_vector(lexicon: Broadcast, label_col: Column) -> Column:
    def extract_features(
        texts: Iterator[bytes], labels: Iterator[int | None]
    ) -> Iterator[list[float]]:
        flag_lookups = {
            label: lru_cache(2**18)(partial(_get_token_flags, terms))
            for label, terms in lexicon.value.items()
        }
        for text, label in zip(texts, labels):
            tokens = text.decode(errors="replace").lower().split()
            flags = np.fromiter(map(flag_lookups[label], tokens), np.uint8, len(tokens))
            yield _compute_features(text, tokens, flags)

    features = make_batch_udf(extract_features, "array<double>")(
        text_bytes(), label_col
    )
    return array_to_vector(features).alias("features")


def _get_token_flags(learnt: Mapping[str, int], token: str) -> int:
    word, is_obfuscated = normalize_token(token)
    flags = _INSULT * (word in INSULTS or word.removesuffix("s") in INSULTS)
    for term in _terms(word):
        flags |= learnt.get(term, 0)
    return (
        flags
        | _PRONOUN * (word.partition("'")[0] in SECOND_PERSON)
        | _OBFUSCATED * is_obfuscated
    )


def _compute_features(text: bytes, tokens: list[str], flags: np.ndarray) -> list[float]:
    """Compute the feature values for one document, in ``FEATURES`` order."""
    num_words, features = max(len(tokens), 1), []
    for lexicon_mask in (_INSULT, _FIRM, _TENTATIVE, _ANY_LEXICON_MASK):
        hits = np.flatnonzero(flags & lexicon_mask)
        features += [
            len(hits) / num_words,
            len(hits),
            len({tokens[i] for i in hits.tolist()}),
        ]
    pronouns = np.flatnonzero(flags & _PRONOUN)
    padded_pronouns = np.concatenate([[-math.inf], pronouns, [math.inf]])
    next_idx = np.searchsorted(padded_pronouns, hits)
    distances = np.minimum(
        padded_pronouns[next_idx] - hits, hits - padded_pronouns[next_idx - 1]
    )
    features += [len(pronouns) / num_words, 1 / (1 + distances.min(initial=math.inf))]
    for chars in (string.ascii_uppercase, string.punctuation, "!"):
        features.append(
            1 - len(text.translate(None, chars.encode())) / len(text) if text else 0
        )
    return [*features, np.count_nonzero(flags & _OBFUSCATED) / num_words]
