"""Tests that theme clustering does not reshuffle vectors or depend on batch and block sizes."""

from __future__ import annotations

import random

import pytest

from cliplake import storage
from cliplake.models import clustering, themes
from cliplake.plans import models
from tests.support import get_physical_plan, normalize_rows, write_tables


@pytest.fixture
def tables(tmp_path) -> str:
    # Synthetic titles.
    rng = random.Random(3)
    words = [f"word{n}" for n in range(25)]
    hits = [
        {
            "video_id": f"v{n}",
            "topic": "AAB"[n % 3],
            "title": " ".join(rng.sample(words, 4)),
        }
        for n in range(45)
    ]
    return write_tables(tmp_path, videos=hits)


def test_iterations_do_not_reshuffle_vectors(scattered, tables, monkeypatch):
    shuffles_per_iteration = []
    original_write_table = storage.write_table

    def record_shuffles(df, path: str):
        if "moved" in df.columns:
            exchanges = [
                node
                for node in get_physical_plan(df).split("\n\n")
                if ") Exchange\n" in node
            ]
            shuffles_per_iteration.append(
                {
                    node.partition("plan_id=")[2]
                    for node in exchanges
                    if "weight" in node
                }
            )
        return original_write_table(df, path)

    monkeypatch.setattr(storage, "write_table", record_shuffles)
    theme_rows = models.video_theme_discovery(scattered, tables, themes=3).collect()
    assert sum(theme.video_count for theme in theme_rows) == 45
    initial_shuffles, *later_shuffles = shuffles_per_iteration
    assert later_shuffles and all(
        shuffles <= initial_shuffles for shuffles in later_shuffles
    )


def test_results_are_unchanged_when_terms_exceed_broadcast_limit(
    spark, tables, monkeypatch
):
    expected = normalize_rows(models.video_theme_discovery(spark, tables, themes=3))
    monkeypatch.setattr(themes, "SMALL_BATCH_ROWS", 7)
    monkeypatch.setattr(clustering, "BROADCAST_WEIGHTS", 3 * 30)
    monkeypatch.setattr(clustering, "BLOCK_ENTRIES", 6)
    assert len(expected) == 6
    assert (
        normalize_rows(models.video_theme_discovery(spark, tables, themes=3))
        == expected
    )


def test_video_without_term_overlap_stays_unassigned(spark, tmp_path):
    # Synthetic titles. The third is linked to the first two only through the fourth.
    titles = ["gas price", "gas bill", "meter", "bill meter", "violin"]
    hits = [
        {"video_id": f"v{n}", "topic": "News", "title": text}
        for n, text in enumerate(titles)
    ]
    themes_df = models.video_theme_discovery(
        spark, write_tables(tmp_path, videos=hits), themes=1
    )
    assert normalize_rows(themes_df.select("theme_no", "video_count")) == [
        (0, 1),
        (1, 4),
    ]
    unassigned_df = themes_df.filter("theme_no = 0").select("example_title", "cohesion")
    assert normalize_rows(unassigned_df) == [("violin", None)]
