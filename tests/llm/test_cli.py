"""Test that each CLI command passes its options to its operator. All test data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from cliplake.llm import cli, warc
from tests.llm.corpus import generate_text
from tests.support import NOON, make_df

pytestmark = pytest.mark.side_by_side

LEAKED_TEXT = generate_text(9, 20)
TABLES = {
    "documents": (
        "doc_id bigint, text string, source string",
        [
            (0, generate_text(0, 40), "web"),
            (1, generate_text(0, 40), "web"),
            (2, f"{LEAKED_TEXT} All rights reserved.", "books"),
            (3, "write to ana@mail.example", "mail"),
        ],
    ),
    "benchmark": ("item_id bigint, text string", [(0, LEAKED_TEXT)]),
    "labels": ("doc_id bigint, toxic int", [(0, 0)]),
}


@pytest.mark.parametrize(
    ("command", "condition", "expected"),
    [
        ("quality --min-words 30", "true", [0, 1]),
        ("near-dedup --max-distance 1", "true", [0, 2, 3]),
        ("passages --window 13", "kept_text = ''", [1]),
        ("decontaminate --benchmark benchmark", "true", [0, 1, 3]),
        ("toxicity --labels labels --threshold 0", "predicted = 1", [0, 1, 2, 3]),
        ("personal-data", "size(spans) > 0", [3]),
        ("licenses", "array_contains(labels, 'reserved')", [2]),
        ("mix --weights books=1 --max-epochs 3", "true", [2, 2, 2]),
        ("shard --tree 1 1 1", "shard = 0 AND slot < 4", [0, 1, 2, 3]),
    ],
)
def test_command_writes_operator_output(spark, tmp_path, command, condition, expected):
    name, *options = command.split()
    raw_args = ["documents", "out", *options]
    for table in TABLES.keys() & raw_args:
        make_df(spark, *TABLES[table]).write.parquet(f"{tmp_path}/{table}")
    args = [f"{tmp_path}/{arg}" if arg in (*TABLES, "out") else arg for arg in raw_args]
    cli.run(spark, cli.parse_arguments([name, *args]))
    rows = spark.read.parquet(f"{tmp_path}/out").filter(condition).collect()
    assert Counter(row.doc_id for row in rows) == Counter(expected)


def test_warc_command_normalises_archives_and_writes_report(spark, tmp_path):
    pages = make_df(
        spark, "page_id bigint, url string, html string", [(1, None, "<p>")]
    )
    warc.write_archives(pages, f"{tmp_path}/in", NOON)
    cli.run(spark, cli.parse_arguments(["warc", f"{tmp_path}/in", f"{tmp_path}/out"]))
    assert warc.read_pages(spark, f"{tmp_path}/out").first().intact
    assert (
        sum(
            row.records
            for row in spark.read.parquet(f"{tmp_path}/out/report").collect()
        )
        == 1
    )
