"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod, xxhash64

from cliplake.session import get_shuffle_partitions

MAX_PUSHDOWN_KEYS = 1000
SMALL_BATCH_ROWS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    a hot key's partition over many tasks, but only if both sides come straight from a shuffle and
    nothing downstream relies on the join's partitioning. A plain join to a per-key aggregate does
    not qualify and leaves the hot key in one task. A null-safe join hashes a derived key, so it
    always qualifies.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys match each other.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, key: str, rows_per_bucket: int = 64
) -> DataFrame:
    """Run a salted many-to-many join, where one ``key`` may have many rows on both sides.

    Such a join can have small inputs and a huge output, so Spark detects no skew. Each key's rows
    in ``left_df`` are split into salt buckets for separate tasks, and its rows in ``right_df`` are
    replicated to every bucket.
    """
    bucket_counts = left_df.groupBy(key).agg(
        ceil(count("*") / rows_per_bucket).alias("_pieces")
    )
    salt = pmod(xxhash64(*left_df.columns), col("_pieces"))
    all_salts = expr("explode(sequence(0, _pieces - 1))")
    salted_df = lookup_join(left_df, bucket_counts, key).withColumn("_piece", salt)
    replicated_df = lookup_join(right_df, bucket_counts, key).withColumn(
        "_piece", all_salts
    )
    join_keys = [key, "_piece"]
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    joined_df = salted_df.repartition(num_partitions, *join_keys).join(
        replicated_df.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.drop("_piece", "_pieces")


def find_existing_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` in ``batch`` that also exist in a large ``history``.

    If the batch is small enough to broadcast, Spark filters the history as it scans it. Otherwise
    it first reduces the history to its distinct keys.
    """
    return (
        history.select(key).distinct().join(batch.select(key).distinct(), key, "semi")
    )


def prefilter_if_large(
    history: DataFrame, batch: DataFrame, key: str, max_rows: int = SMALL_BATCH_ROWS
) -> DataFrame:
    """Apply :func:`prefilter_by_keys` unless ``history`` is small enough to broadcast."""
    return (
        history
        if _is_broadcastable(history)
        else prefilter_by_keys(history, batch, key, max_rows)
    )


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, key: str, max_rows: int = SMALL_BATCH_ROWS
) -> DataFrame:
    """Filter out most of the ``history`` rows that a join to ``batch`` on ``key`` would drop.

    For batches of up to ``MAX_PUSHDOWN_KEYS`` rows, the keys are pushed down to the scan, which
    skips data using file statistics and Bloom filters. Up to ``max_rows``, an 8-byte hash per key
    is broadcast to avoid shuffling the history. For larger batches, the history is returned as is.
    """
    if (batch_size := batch.count()) > max_rows:
        return history
    if batch_size <= MAX_PUSHDOWN_KEYS:
        return history.filter(
            col(key).isin({value for (value,) in batch.select(key).collect()})
        )
    key_hashes = broadcast(batch.select(xxhash64(key).alias("_hash")))
    return history.join(key_hashes, xxhash64(key) == col("_hash"), "semi")


def _is_broadcastable(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
