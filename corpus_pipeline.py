"""Turn raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cliplake.llm.decontamination import drop_contaminated
from cliplake.llm.mixing import mix
from cliplake.llm.quality import drop_low_quality
from cliplake.llm.queries import MIXTURE, SHARDS, read_table
from cliplake.llm.sharding import assign_shards
from cliplake.llm.simhash import drop_near_duplicates
from cliplake.storage import release_materialized, materialize, shuffles_freed


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty texts."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return mix(docs, MIXTURE)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Each copy of a document gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor
    recomputes at most part of one stage. An empty input passes through every stage and produces
    no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with shuffles_freed(spark):
            previous_docs, docs = docs, materialize(stage_df, name)
        release_materialized(previous_docs)
    return docs
