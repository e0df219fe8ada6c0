"""Test every operator and stage on nulls, duplicates, column name collisions and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from cliplake.llm.decontamination import flag_contaminated
from cliplake.llm.licenses import scan_licenses
from cliplake.llm.mixing import plan_mix
from cliplake.llm.personal_data import find_personal_data
from cliplake.llm.quality import judge_quality
from cliplake.llm.queries import MIXTURE, SHARDS
from cliplake.llm.sharding import assign_shards
from cliplake.llm.simhash import near_duplicate_groups
from cliplake.llm.substrings import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, add_extra_columns, generate_text
from tests.support import make_df

pytestmark = pytest.mark.side_by_side

COLUMNS = "doc_id bigint, text string, source string"
LEAKED_TEXT = generate_text(50, 20)
ROWS = [
    *[(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[(10, generate_text(1, 60), "a")] * 3,
    (11, generate_text(1, 60).upper(), "a"),
    (12, f"{generate_text(2, 60)} {LEAKED_TEXT}", "a"),
    (13, generate_text(3, 30_000), None),
    (14, "again " * 90, "b"),
    (None, generate_text(4, 60), "b"),
    (None, None, None),
]


def benchmark(spark):
    return make_df(
        spark, "item_id bigint, text string", [(1, LEAKED_TEXT), (None, None)]
    )


# Operators keyed by one of their output columns.
OPERATORS = {
    "kept": judge_quality,
    "fingerprint": near_duplicate_groups,
    "coverage": lambda docs: flag_contaminated(docs, benchmark(docs.sparkSession)),
    "size": lambda docs: plan_mix(docs, MIXTURE),
    "spans": find_personal_data,
    "labels": scan_licenses,
    "n_removed": remove_repeated_passages,
    "slot": lambda docs: assign_shards(docs, SHARDS),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_rows_and_overwrites_colliding_columns(spark, result):
    docs = add_extra_columns(
        make_df(spark, COLUMNS, ROWS), result.upper(), "n_words", "score", "item_id"
    )
    table = OPERATORS[result](docs).toArrow()
    assert Counter(table["doc_id"].to_pylist()) == Counter(row[0] for row in ROWS)
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert not any(value in (None, "extra") for value in table[result].to_pylist())
    if "text" in table.column_names:
        for name in ("_result", "_found", "_block", "key", "a.b"):
            assert set(table[name].to_pylist()) == {"extra"}


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    assert OPERATORS[result](make_df(spark, COLUMNS, [])).select(result).collect() == []


@pytest.mark.parametrize(
    ("rows", "survivors"), [(ROWS, {10: 2, 13: 1, None: 2}), ([], {})]
)
def test_pipeline_applies_every_stage(spark, tmp_path, rows, survivors):
    colliding_columns = [
        "kept",
        "row",
        "fingerprint",
        "text_key",
        "contaminated",
        "size",
        "copies",
        "shard",
    ]
    docs = add_extra_columns(make_df(spark, COLUMNS, rows), *colliding_columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs.drop("shard").columns, "shard", "slot"]
    unchanged_rows = result_df.filter(col("kept") == "extra").collect()
    assert Counter(row.doc_id for row in unchanged_rows) == survivors
    assert result_df.select("shard", "slot").distinct().count() == sum(
        survivors.values()
    )
