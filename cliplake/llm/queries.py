"""Queries that run each corpus operator over a full table with production settings.

Every function takes a Spark session and the folder containing the input tables.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cliplake.llm import warc
from cliplake.llm.decontamination import flag_contaminated
from cliplake.llm.frames import text_bytes
from cliplake.llm.licenses import scan_licenses
from cliplake.llm.mixing import MixtureConfig, plan_mix
from cliplake.llm.personal_data import find_personal_data
from cliplake.llm.quality import judge_quality
from cliplake.llm.sharding import ShardTree, assign_shards
from cliplake.llm.simhash import near_duplicate_groups
from cliplake.llm.substrings import remove_repeated_passages
from cliplake.llm.toxicity import fit_toxicity
from cliplake.storage import new_scratch_path

MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SHARDS = ShardTree.regular(regions=2, racks=2, shards=2)
CRAWL_TIME = datetime(2024, 1, 31, tzinfo=UTC)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item and amount of overlap."""
    flagged_df = flag_contaminated(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    n_tiles = when(col("contaminated"), size("tiles")).otherwise(0)
    return flagged_df.withColumn("n_tiles", n_tiles).drop("text", "tiles")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"), MIXTURE).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return judge_quality(_read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_repeats", "n_covered_words", "longest_repeat"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_documents(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored_df = model.score(docs, threshold=0.7)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(
        _read_documents(spark, folder), columns=["doc_id"]
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences and rights notices detected in each document."""
    base_labels = sort_array(array_distinct("base_detections.label"))
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("base_detections").cast("long").alias("n_base"),
        array_min("base_detections.start").alias("first_word"),
        array_max("base_detections.start").alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a text digest."""
    return remove_repeated_passages(_read_documents(spark, folder), window=13).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the pages to ``out`` as indexed WARC files, then read back a summary of each page."""
    streams_path = new_scratch_path(spark, "streams")
    archives_path = out or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), streams_path, CRAWL_TIME)
    warc.normalise_archives(spark, streams_path, archives_path)
    return warc.read_pages(spark, archives_path)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    docs = _read_documents(spark, folder).withColumns(
        {
            "size": length(text_bytes()).cast("long") + 1,
            "text_crc32": crc32(text_bytes()),
        }
    )
    metadata_cols = ["doc_id", "size", "text_crc32"]
    return assign_shards(docs, SHARDS, metadata_cols).select(
        *(*metadata_cols, lit("key").alias("law"), "shard", "slot"),
        SHARDS.expanded().shard_of(col("doc_id").cast("long")).alias("grown_shard"),
    )
