"""Test queries with no single SQL equivalent using brute force, error bounds or holdout metrics."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cliplake.collection.metadata import PARTS
from cliplake.functions.text import snake_name
from cliplake.plans import comments, discussion, keywords, metadata, models, videos
from cliplake.plans.metadata_sql import VALIDATED_PARTS
from cliplake.plans.shared_sql import (
    CURRENT_COMMENTS,
    IS_RELEVANT,
    INGEST_DATE,
    parse_count_strict,
    newest,
)
from cliplake.plans.videos_sql import READINGS
from tests import brute_force
from tests.support import (
    DATA_DIR,
    assert_matches_sql,
    run_duckdb_query,
    normalize_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

DATASET_DIR = str(DATA_DIR / "sf0.01")


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, awkward) -> str:
    return DATASET_DIR if request.param == "realistic" else str(awkward)


def test_influence_matches_reply_graph_pagerank(spark, folder):
    replies_sql = f"""
        SELECT r.author_display_name AS source, p.author_display_name AS target
        FROM {CURRENT_COMMENTS} r JOIN {CURRENT_COMMENTS} p ON r.parent_id = p.comment_id
        WHERE source != target"""
    edges = normalize_rows(run_duckdb_query(replies_sql, folder))
    rows = discussion.commenter_influence(spark, folder).collect()
    expected = brute_force.page_rank(Counter(edges), 20)
    assert {row.author: row.influence for row in rows} == pytest.approx(
        expected, rel=1e-9
    )
    assert Counter({r.author: r.replies_sent for r in rows}) == Counter(
        src for src, _ in edges
    )
    assert Counter({r.author: r.replies_received for r in rows}) == Counter(
        dst for _, dst in edges
    )


def test_keyword_order_matches_greedy_set_cover(spark, folder):
    videos_by_keyword = defaultdict(set)
    for keyword_id, video_id in normalize_rows(
        run_duckdb_query("SELECT keyword_id, video_id FROM videos", folder)
    ):
        videos_by_keyword[keyword_id].add(video_id)
    steps = sorted(keywords.keyword_cover_order(spark, folder).collect())
    assert [
        (row.keyword_id, row.new_videos) for row in steps
    ] == brute_force.greedy_cover(videos_by_keyword)
    assert [row.step for row in steps] == list(range(1, len(steps) + 1))
    assert steps[-1][-2:] == (len(set().union(*videos_by_keyword.values())), 1)


def test_scrubbing_removes_only_channel_ids(spark, folder, tmp_path):
    expected = {}
    for *page_key, body in normalize_rows(
        run_duckdb_query("SELECT hit_id, page_no, body FROM comment_pages", folder)
    ):
        try:
            document = json.loads(body or "")
        except ValueError:
            document = None
        if isinstance(document, dict):
            expected[*page_key] = (
                "kept",
                *brute_force.remove_json_key(document, "authorChannelId"),
            )
        else:
            expected[*page_key] = ("no_body" if body is None else "unreadable", None, 0)
    rows = comments.comment_page_scrub(spark, folder, str(tmp_path)).collect()
    assert len(rows) == len(expected)
    for hit_id, page_no, outcome, removed_count, clean_body in rows:
        document = json.loads(clean_body or "null")
        assert (outcome, document, removed_count) == expected.pop((hit_id, page_no))
    assert (
        comments.comment_page_scrub(spark, str(tmp_path)).where("removed > 0").isEmpty()
    )


def coerce_to_type(value, data_type: str | None):
    if data_type == "string" and not isinstance(value, str | None):
        return json.dumps(value)
    return None if data_type == "boolean" and not isinstance(value, bool) else value


def test_metadata_messages_contain_all_part_fields(spark, folder):
    messages = metadata.metadata_topic_messages(spark, folder).collect()
    payloads = {
        (row.topic_name, row.message_key): json.loads(row.message_value)
        for row in messages
    }
    lineage_columns = ("id", "search_id", "video_id", "data_owner", "created_at")
    valid_parts_sql = f"""SELECT {", ".join(lineage_columns)}, part_name, part
        FROM {VALIDATED_PARTS} WHERE reason IS NULL"""
    parts = run_duckdb_query(valid_parts_sql, folder).to_pylist()
    assert len(messages) == len(parts)
    for row in parts:
        payload = payloads[
            f"video_{snake_name(row['part_name'])}", f"{row['search_id']}|{row['id']}"
        ]
        normalize_key = str if row["part_name"] == "localizations" else snake_name
        field_types = PARTS[row["part_name"]]
        fields = json.loads(row["part"]).items()
        expected = {
            normalize_key(key): coerce_to_type(value, field_types.get(key))
            for key, value in fields
        }
        for excluded_field in ("region_restriction", "content_rating"):
            expected.pop(excluded_field, None)
            assert excluded_field not in payload
        assert payload == payload | expected | {
            name: row[name] for name in lineage_columns
        }


def test_audience_estimates_are_within_five_percent(spark, folder):
    exact_counts_sql = f"""
        WITH seen AS (
            SELECT DISTINCT coalesce(topic, '(none)') AS topic, day, author
            FROM (SELECT video_id, {INGEST_DATE} AS day, author_display_name AS author
                FROM video_comments)
            LEFT JOIN {newest("videos")} USING (video_id) WHERE author IS NOT NULL)
        SELECT topic, d.day, count(DISTINCT author) FILTER (s.day = d.day) AS today,
            count(DISTINCT author) FILTER (d.day - s.day < 7) AS week,
                count(DISTINCT author) AS ever
        FROM (SELECT DISTINCT topic, day FROM seen) d JOIN seen s USING (topic)
        WHERE s.day <= d.day GROUP BY ALL"""
    estimates = normalize_rows(discussion.approx_audience_reach(spark, folder))
    for estimate, expected in zip(
        estimates,
        normalize_rows(run_duckdb_query(exact_counts_sql, folder)),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_view_quantiles_are_within_rank_error_bound(spark, folder):
    sorted_views_sql = f"""
        SELECT keyword_id, list(views ORDER BY views) AS views
        FROM (SELECT DISTINCT keyword_id, video_id FROM videos)
        JOIN (SELECT video_id, {parse_count_strict("view_count")} AS views FROM {newest("video_statistics")})
            USING (video_id)
        WHERE views IS NOT NULL GROUP BY keyword_id"""
    views_by_keyword = dict(normalize_rows(run_duckdb_query(sorted_views_sql, folder)))
    rows = videos.approx_view_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(views_by_keyword)
    for keyword_id, percentile, n, views in rows:
        assert n == len(views_by_keyword[keyword_id])
        ranks = [
            rank
            for rank, value in enumerate(views_by_keyword[keyword_id], 1)
            if value == views
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.005 * n + 1


def test_relevance_classifier_meets_holdout_auc_threshold(spark, folder):
    scores_df = models.relevance_classifier(spark, folder)
    labels_sql = f"""
        SELECT video_id, CASE WHEN list_count(topic_categories) > 0 THEN {IS_RELEVANT} END AS label
        FROM {newest("videos")} LEFT JOIN {newest("video_topic_details")} USING (video_id)"""
    unseen_videos_sql = (
        f"SELECT * FROM ({labels_sql}) WHERE label IS NULL OR sha256(video_id) < '4'"
    )
    assert_matches_sql(scores_df.drop("score"), unseen_videos_sql, folder)
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    if folder == DATASET_DIR:
        positive_scores, negative_scores = (
            scores_pdf.score[scores_pdf.label.eq(label)].to_numpy()
            for label in (True, False)
        )
        assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.85


def test_topic_classifier_beats_majority_class_baseline(spark, folder):
    predictions_df = models.topic_classifier(spark, folder)
    unseen_videos_sql = f"""SELECT video_id, topic FROM {newest("videos")}
        WHERE topic IS NULL OR sha256(video_id) < '4'"""
    assert_matches_sql(
        predictions_df.select("video_id", "topic"), unseen_videos_sql, folder
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        predictions_pdf.predicted_topic.notna().all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    if folder == DATASET_DIR:
        labeled_pdf = predictions_pdf.dropna()
        baseline_accuracy = labeled_pdf.topic.value_counts(normalize=True).max()
        assert (
            labeled_pdf.topic == labeled_pdf.predicted_topic
        ).mean() >= baseline_accuracy + 0.4


def test_forecast_beats_naive_baseline(spark, folder):
    forecast_df = models.view_forecast(spark, folder)
    last_two_counts_sql = f"""
        SELECT video_id, epoch_ms(1000 * read_at) AS target_at,
            lag(views) OVER (PARTITION BY video_id ORDER BY read_at) AS previous_views,
            views AS actual_views
        FROM {READINGS}
        QUALIFY read_at = max(read_at) OVER (PARTITION BY video_id)
            AND previous_views IS NOT NULL"""
    assert_matches_sql(forecast_df.drop("predicted_views"), last_two_counts_sql, folder)
    previous, actual, predicted = np.log1p([row[2:] for row in forecast_df.collect()]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if folder == DATASET_DIR:
        assert (
            np.abs(predicted - actual).mean() <= 0.5 * np.abs(previous - actual).mean()
        )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    def predict_views(last_count: int) -> list[tuple]:
        statistics = [
            {
                "video_id": f"v{n}",
                "created_at": f"2024-01-0{day}T00:00:00Z",
                "view_count": str(views),
            }
            for n in range(12)
            for day, views in enumerate([100, 200 + n, 300, last_count], start=1)
        ]
        data_dir = write_tables(tmp_path / str(last_count), video_statistics=statistics)
        return normalize_rows(
            models.view_forecast(spark, data_dir).select("video_id", "predicted_views")
        )

    predictions = predict_views(0)
    assert predictions == predict_views(10**9)
    assert all(views > 300 for _, views in predictions)


def test_themes_cluster_by_narrative_across_languages_and_comments(spark, tmp_path):
    # Synthetic titles and comments built from per-language stop words and narrative terms.
    stop_words = {
        "en": ["this", "that", "with", "from"],
        "de": ["dass", "oder", "nicht", "auch"],
    }
    narratives = [["drought", "wells", "rationing"], ["tariff", "meters", "bills"]]
    rng, hits, comment_rows = random.Random(7), [], []
    for n in range(80):
        language = rng.choice(list(stop_words))
        narrative_text = " ".join(rng.sample(narratives[n % 2], 2))
        title = " ".join(stop_words[language]) + (
            "" if n < 20 else f" {narrative_text}"
        )
        hits.append(
            {
                "video_id": f"v{n}",
                "topic": "Water",
                "relevance_language": language,
                "title": title,
            }
        )
        comment_rows.append(
            {"video_id": f"v{n}", "comment_id": f"c{n}", "text_display": narrative_text}
        )
    hit_without_text = {"video_id": "silent", "topic": "Water"}
    data_dir = write_tables(
        tmp_path, videos=[*hits, hit_without_text], video_comments=comment_rows[:20]
    )

    unassigned, *themes = sorted(
        models.video_theme_discovery(spark, data_dir, themes=2).collect()
    )
    assert (unassigned.theme_no, unassigned.video_count) == (0, 1)
    assert [(theme.video_count, theme.language_count) for theme in themes] == [
        (40, 2),
        (40, 2),
    ]
    top_term_sets = {frozenset(theme.top_terms.split(", ")[:3]) for theme in themes}
    assert top_term_sets == set(map(frozenset, narratives))


def test_topic_classifier_uses_short_tokens(spark, tmp_path):
    # The titles are synthetic test data.
    topic_terms = [("Climate", "CO2"), ("Health", "flu"), ("Politics", "EU")]
    hits = [
        {"video_id": f"v{n}", "topic": topic, "title": f"latest {word} news"}
        for n, (topic, word) in enumerate(topic_terms * 30)
    ]
    rows = models.topic_classifier(spark, write_tables(tmp_path, videos=hits)).collect()
    assert {(row.topic, row.predicted_topic) for row in rows} == {
        (t, t) for t, _ in topic_terms
    }


def test_lowest_weight_terms_can_determine_video_theme(spark, tmp_path):
    # Each synthetic title has 40 unique high-weight terms and one shared low-weight term.
    def make_title(n: int) -> str:
        return (
            "".join(f"own{n}x{term_index} " for term_index in range(40)) * 9
            + ("gas", "flu")[n % 2]
        )

    hits = [
        {"video_id": f"v{n}", "topic": "News", "title": make_title(n)}
        for n in range(20)
    ]
    themes_df = models.video_theme_discovery(
        spark, write_tables(tmp_path, videos=hits), themes=2
    )
    actual = {
        (row.top_terms.split(", ")[0], row.video_count) for row in themes_df.collect()
    }
    assert actual == {("gas", 10), ("flu", 10)}
