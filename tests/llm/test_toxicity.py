"""Tests for the toxicity model on unseen documents. All texts and labels are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from cliplake.llm.toxicity import TrainingConfig, fit_toxicity, normalize_token
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    add_extra_columns,
    documents,
    generate_text,
)
from tests.support import make_df

TOXIC_TEXTS = [
    "you stupid idiot",
    "zorblatto zorblani zorblux",
    "what a pathetic loser",
]
TRAINING_CONFIG = TrainingConfig(trees=5)


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 30 + n % 50)} {TOXIC_TEXTS[n % 3] * (n % 4 == 0)}"
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (240, 0),
    ]
    return fit_toxicity(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        labels(spark, label_rows),
        TRAINING_CONFIG,
    )


def test_detects_known_learned_and_obfuscated_terms_in_unseen_texts(spark, model):
    toxic_phrases = [
        "you moron, you scum",
        "zorblep zorblim zorblado",
        "you stup1d id10t",
    ]
    texts = [
        f"{generate_text(900 + n, 50)} {suffix}"
        for n, suffix in enumerate([*toxic_phrases, "", "good day"])
    ]
    scores = index_by_doc_id(
        model.score(
            documents(spark, [*texts, *EDGE_CASE_TEXTS, generate_text(1, 100_000)])
        )
    )
    assert {doc_id for doc_id, row in scores.items() if row["predicted"]} == {0, 1, 2}
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert scores[5]["score"] == scores[6]["score"]


def test_scoring_preserves_extra_columns_and_handles_empty_input(spark, model):
    rows = [(1, "hello"), (1, "hello"), (None, None)]
    docs_df = add_extra_columns(documents(spark, rows), "features", "label", "score")
    scored_df = model.score(docs_df)
    assert scored_df.columns == [*docs_df.drop("score").columns, "score", "predicted"]
    assert (
        scored_df.filter((col("features") == "extra") & (col("score") < 0.7)).count()
        == 3
    )
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("marked", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_single_class_model_predicts_base_rate(spark, marked, score):
    docs_df = documents(spark, ["a", "b", None])
    scored_df = fit_toxicity(docs_df, labels(spark, marked)).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [score] * 3


def test_fits_with_two_training_examples(spark):
    docs_df = documents(spark, ["idiot", "friend"])
    assert (
        fit_toxicity(docs_df, labels(spark, [(0, 1), (1, 0)]), TRAINING_CONFIG)
        .score(docs_df)
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("token", "expected"),
    [
        ("“idiot!”", ("idiot", False)),
        ("1diot", ("idiot", True)),
        ("i.d.i.o.t", ("idiot", True)),
        ("idiooot", ("idiot", True)),
        ("lo$er", ("loser", True)),
        ("2000", ("2000", False)),
    ],
)
def test_normalizes_obfuscated_tokens(token, expected):
    assert normalize_token(token) == expected
