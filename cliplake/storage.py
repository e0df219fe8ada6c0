"""Helpers for directories and scratch tables on the cluster's shared file system."""

from __future__ import annotations

import re
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cliplake.session import switched_on

_RUN_FOLDER = f"cliplake-{uuid.uuid4().hex}"
_RESIZE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_MADE_IN_SCOPE: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a class by fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents. An empty one works as a marker without a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions directly under ``path``."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/{column}=*")
    statuses = fs.globStatus(pattern)
    partition_dirs = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    # Fetching the listing as a string takes one JVM call instead of several per directory.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        partition_dirs
    )
    return sorted(re.findall(rf"/{column}=([\w.~-]+)[,}}]", listing))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    A cluster must name it. Only where Spark runs in a single process, so that every folder is
    shared, does the folder of Spark's own working files stand in for it.
    """
    sc = spark.sparkContext
    is_local_mode = re.fullmatch(r"local(\[.*\])?", sc.master)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    if not checkpoint_dir:
        local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(
            sc._jsc.sc().conf()
        )
        return f"file:{local_dir}"
    if not sc.master.startswith("local") and checkpoint_dir.startswith("file:"):
        warnings.warn(
            f"{checkpoint_dir} must be the same mounted folder on every machine",
            stacklevel=2,
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's directory under :func:`get_scratch_root`."""
    return f"{get_scratch_root(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that read from it become unusable."""
    _remove_scratch(spark, f"{get_scratch_root(spark)}/{_RUN_FOLDER}")


def _remove_scratch(spark: SparkSession, made_in_this_run: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, made_in_this_run)
    fs.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    The result has no lineage, survives executor loss, and has a known size, which lets
    Spark decide safely whether to broadcast it.
    """
    path = new_scratch_path(rows.sparkSession, label)
    _MADE_IN_SCOPE.get([]).append(path)
    table = write_table(rows, path)
    _SCRATCH_TABLES[table] = path
    return table


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(rows.observe(observation, *metric_exprs), label)
    return table, observation.get


def release_materialized(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if path := _SCRATCH_TABLES.pop(table, None):
            _remove_scratch(table.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables materialized within the block."""
    scratch_paths: list[str] = []
    reset_token = _MADE_IN_SCOPE.set(scratch_paths)
    try:
        yield
    finally:
        _MADE_IN_SCOPE.reset(reset_token)
        for path in scratch_paths:
            _remove_scratch(spark, path)


@contextmanager
def journaled(rows: DataFrame, journal: str, **options: str) -> Iterator[str]:
    """Write ``rows`` to a new ``entry=NAME`` directory in ``journal`` and yield the entry name.

    The entry is deleted if the block succeeds. Otherwise it is kept for a later run to recover.
    """
    name = f"e{uuid.uuid4().hex}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options).parquet(f"{journal}/entry={name}")
    yield name
    _remove_scratch(rows.sparkSession, f"{journal}/entry={name}")


@contextmanager
def staged(rows: DataFrame, label: str, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table on exit."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield write_table(rows, path, *partition_by)
    finally:
        _remove_scratch(rows.sparkSession, path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each write in the block completes.

    Otherwise they stay on executor disks until the next garbage collection, so a job's peak disk
    usage is the sum of its shuffles instead of the largest one.
    """
    with switched_on(spark, _FREE_SHUFFLES):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes in the block. Spark recomputes lost partitions.

    Spark normally caches shuffle partitions as they are, so a small batch would be written as
    thousands of tiny files. This lets adaptive execution coalesce and split them.
    """
    with switched_on(rows.sparkSession, _RESIZE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
