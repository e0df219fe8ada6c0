"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "É é É \x1c\x00 😀 İ K",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate a text of random words that contain no digits."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None | tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from texts (ids start at 0) or ``(id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def add_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add extra columns, some of which collide with the operators' internal column names."""
    internal_columns = [
        "_result",
        "_found",
        "_key",
        "_place",
        "_row",
        "_block",
        "_copies",
        "key",
        "a.b",
    ]
    extras = [
        lit("extra").alias(name) for name in dict.fromkeys([*internal_columns, *names])
    ]
    return docs.select("*", *extras, create_map(lit("k"), lit(1)).alias("notes"))


def index_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
