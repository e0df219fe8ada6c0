"""Tests for the built-in corpus queries on realistic datasets."""

from __future__ import annotations

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cliplake.llm import queries, queries_sql
from cliplake.llm.license_rules import BASE_RULES
from tests.llm.corpus import index_by_doc_id
from tests.llm.test_licenses import find_rule_matches
from tests.llm.test_personal_data import find_base_spans
from tests.llm.test_simhash import simhash
from tests.support import DATA_DIR, diff_results

pytestmark = pytest.mark.side_by_side

DATASET_DIR = DATA_DIR / "sf0.01"


def read_column_by_id(table_name: str, column: str, data_dir=DATASET_DIR) -> dict:
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("name", ["repeated_passages", "archived_pages"])
def test_query_matches_reference_sql(spark, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{DATASET_DIR}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert not diff_results(
        getattr(queries, name)(spark, str(DATASET_DIR)).toArrow(), expected
    )


def test_digest_columns_match_reference_implementations(spark):
    groups, spans, licenses = (
        index_by_doc_id(query(spark, str(DATASET_DIR)))
        for query in (
            queries.simhash_groups,
            queries.personal_data_spans,
            queries.license_labels,
        )
    )
    for doc_id, text in read_column_by_id("documents", "text").items():
        assert groups[doc_id]["fingerprint"] == f"{simhash(text):016x}"
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_base_spans(text)
        )
        assert (
            spans[doc_id]["base_sha256"]
            == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert spans[doc_id]["n_phone"] == serialized.count("phone")
        starts = [start for start, *_ in find_rule_matches(text, BASE_RULES)]
        row = licenses[doc_id]
        assert (row["n_base"], row["last_word"]) == (
            len(starts),
            max(starts, default=None),
        )


def test_flags_benchmark_contamination_with_few_false_positives(spark):
    items = read_column_by_id("benchmark", "text").values()
    texts = read_column_by_id("documents", "text")
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        index_by_doc_id(
            queries.benchmark_leaks(spark, str(DATASET_DIR)).filter("contaminated")
        )
    )
    assert expected_ids and expected_ids <= flagged_ids
    assert len(flagged_ids - expected_ids) < len(texts) / 100


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    labels = read_column_by_id("labels", "toxic", DATA_DIR / "sf0.1")
    scores = index_by_doc_id(
        queries.toxicity_scores(spark, str(DATA_DIR / "sf0.1")).filter("held_out")
    )
    toxic_ids = {doc_id for doc_id in scores if labels.get(doc_id)}
    flagged_ids = {
        doc_id
        for doc_id, row in scores.items()
        if row["predicted"] and doc_id in labels
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
