"""Parquet tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

Commits rely only on Spark's ``_SUCCESS`` marker and need no other file system support. Each table
assumes a single writer at a time.
"""

from __future__ import annotations

import math
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, explode, lit

from cliplake.operators.combine import prefilter_by_keys, union_by_name
from cliplake.sources.schemas import to_ddl
from cliplake.storage import exists, list_partition_values, size_in_bytes

_ADAPTIVE_BLOOM_FILTER_OPTION = "parquet.bloom.filter.adaptive.enabled"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_write_tag() -> str:
    """Generate a unique tag for a write that is not a replay."""
    return f"run-{uuid.uuid4().hex[:12]}"


def create_null_row(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema and a single all-null row."""
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {nulls}")


def _list_partition_dates(
    spark: SparkSession, path: str, partition_col: str
) -> list[date]:
    return [
        date.fromisoformat(day)
        for day in list_partition_values(spark, path, partition_col)
    ]


class AppendTable:
    """An append-only table. Every append has a tag, and replaying a recent tag is a no-op.

    Each append writes to its own directory, which is visible to readers only once committed.
    Appends are grouped into epochs. When an epoch is full, its small directories are compacted into
    one, and every ``FAN_IN`` compacted directories are compacted again. Readers scan the highest
    compaction levels plus the open epoch, so listing cost is logarithmic in the number of appends.
    Nothing is deleted, and uncommitted compactions are ignored just like uncommitted appends.

    Compacted files are sorted by ``key`` and have Bloom filters on it, which keeps point lookups
    cheap.
    """

    EPOCH_APPENDS = 16
    FAN_IN = 8
    # Directories of this size can be read efficiently without compaction.
    LARGE_BYTES = 2**28

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        partition_by: Sequence[str] = (),
        key: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition_by = tuple(partition_by)
        self.key = key
        self._finished: set[str] = set()
        self._epoch = 0
        self._appending = 0
        self._lock = threading.RLock()

    def tags(self, epochs: int | None = None) -> list[str]:
        """Return committed tags, oldest first, optionally limited to the last ``epochs`` epochs."""
        return [tag for tag, _ in self._newest_first(epochs)][::-1]

    def last_tag(self) -> str | None:
        """Return the tag of the latest append, if any."""
        return next((tag for tag, _ in self._newest_first()), None)

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with each sequential append."""
        epoch = self._open_epoch()
        return epoch * self.EPOCH_APPENDS + len(self._appends(epoch))

    def append(self, df: DataFrame, tag: str) -> DataFrame:
        """Append ``df`` unless ``tag`` is in the last two epochs; return the tag's stored rows."""
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, dots and hyphens: {tag!r}"
            )
        commit_dir = dict(self._newest_first(epochs=2)).get(tag)
        if commit_dir is None:
            with self._next_folder(tag) as commit_dir:
                self._write(df, commit_dir)
        return self._scan([commit_dir])

    def read(self, tags: Sequence[str] | None = None) -> DataFrame:
        """Read all rows, or only those appended under the given tags."""
        return self._scan(
            self._folders() if tags is None else list(map(self._folder_of, tags))
        )

    def read_besides(self, latest_tag: str) -> DataFrame:
        """Read all rows except those from the latest append."""
        excluded_dir = self._folder_of(latest_tag)
        return self._scan(
            [commit_dir for commit_dir in self._folders() if commit_dir != excluded_dir]
        )

    def read_after(self, tag: str | None) -> DataFrame:
        """Read the rows appended after ``tag``, or all rows if it is ``None``."""
        if tag is None:
            return self.read()
        later_commits = takewhile(lambda commit: commit[0] != tag, self._newest_first())
        return self._scan([commit_dir for _, commit_dir in later_commits])

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose ``key`` is in ``keys_df``.

        Few extra rows are returned when ``keys_df`` is small.
        """
        commit_dirs = self._folders()
        return (
            prefilter_by_keys(self._scan(commit_dirs), keys_df, self.key)
            if commit_dirs
            else self._scan([])
        )

    def stored_columns(self) -> dict[str, str]:
        """Return ``columns`` plus any additional columns found in the table's files."""
        reader = self.spark.read.options(mergeSchema="true", recursiveFileLookup="true")
        file_dtypes = (
            reader.parquet(*self._folders()).dtypes if self.read().inputFiles() else []
        )
        return self.columns | {
            name: dtype for name, dtype in file_dtypes if name not in self.columns
        }

    def days(self, tag: str) -> list[date]:
        """Return the partition dates written by an append. Requires a date-partitioned table."""
        return _list_partition_dates(
            self.spark, self._folder_of(tag), self.partition_by[0]
        )

    def nullable_days(self, tag: str) -> list[date | None]:
        """Like :meth:`days`, but represent the null partition as ``None``."""
        values = list_partition_values(
            self.spark, self._folder_of(tag), self.partition_by[0]
        )
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def _folded(self, df: DataFrame) -> DataFrame:
        return df

    def _epoch_path(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"

    def _copy_path(self, start_epoch: int, epochs: int) -> str:
        return f"{self.path}/_merged/epochs={start_epoch}to{start_epoch + epochs - 1}"

    def _open_epoch(self) -> int:
        """Find the latest epoch by exponential search, to avoid listing every epoch."""
        with self._lock:
            step = 1
            while step:
                found = exists(self.spark, self._epoch_path(self._epoch + step))
                self._epoch += step * found
                step = step * 2 if found else step // 2
            return self._epoch

    def _finished_in(self, path: str) -> list[str]:
        """List committed directories under ``path``, caching each ``_SUCCESS`` marker found."""
        commit_dirs = [
            f"{path}/commit={name}"
            for name in list_partition_values(self.spark, path, "commit")
        ]
        pending_dirs = [
            commit_dir for commit_dir in commit_dirs if commit_dir not in self._finished
        ]
        self._finished.update(
            [d for d in pending_dirs if exists(self.spark, f"{d}/_SUCCESS")]
        )
        return [
            commit_dir for commit_dir in commit_dirs if commit_dir in self._finished
        ]

    def _appends(self, epoch: int) -> list[str]:
        return self._finished_in(self._epoch_path(epoch))

    def _newest_first(self, epochs: int | None = None) -> Iterator[tuple[str, str]]:
        for epoch in range(self._open_epoch(), -1, -1)[:epochs]:
            yield from (
                (commit_dir.split("~")[-2], commit_dir)
                for commit_dir in self._appends(epoch)[::-1]
            )

    def _folder_of(self, tag: str) -> str:
        return next(
            commit_dir
            for commit_tag, commit_dir in self._newest_first()
            if commit_tag == tag
        )

    def _folders(self) -> list[str]:
        """Return the directories that together contain every row exactly once."""
        epoch, span = self._open_epoch(), 1
        while span <= epoch:
            span *= self.FAN_IN
        return self._covering(0, span, epoch)

    def _covering(self, start_epoch: int, epochs: int, open_epoch: int) -> list[str]:
        """Return an epoch range's compacted directory if it has one, else recurse on subranges."""
        is_closed = start_epoch + epochs <= open_epoch
        if is_closed and (
            compacted_dirs := self._finished_in(self._copy_path(start_epoch, epochs))
        ):
            return compacted_dirs[:1]
        if epochs == 1:
            return self._appends(start_epoch)
        child_span = epochs // self.FAN_IN
        starts = range(
            start_epoch, min(start_epoch + epochs, open_epoch + 1), child_span
        )
        return [
            commit_dir
            for start in starts
            for commit_dir in self._covering(start, child_span, open_epoch)
        ]

    @contextmanager
    def _next_folder(self, tag: str) -> Iterator[str]:
        """Yield the next commit directory. An epoch stays open while any thread is appending."""
        with self._lock:
            commit_index = len(self._appends(self._open_epoch()))
            if commit_index >= self.EPOCH_APPENDS and not self._appending:
                self._merge_up_to(self._epoch + 1)
                self._epoch, commit_index = self._epoch + 1, 0
            self._appending += 1
            epoch_dir = self._epoch_path(self._epoch)
        try:
            yield f"{epoch_dir}/commit={commit_index:04d}~{tag}~{uuid.uuid4().hex[:8]}"
        finally:
            with self._lock:
                self._appending -= 1

    def _merge_up_to(self, end_epoch: int) -> None:
        """Compact the largest aligned epoch range ending at ``end_epoch`` (exclusive)."""
        epochs = 1
        while end_epoch % (epochs * self.FAN_IN) == 0:
            epochs *= self.FAN_IN
        input_dirs = self._covering(end_epoch - epochs, epochs, end_epoch)
        total_bytes = sum(
            size_in_bytes(self.spark, input_dir) for input_dir in input_dirs
        )
        if len(input_dirs) == 1 or total_bytes >= len(input_dirs) * self.LARGE_BYTES:
            return
        df = self._folded(self._scan(input_dirs))
        options = {}
        if self.key:
            sort_cols = [*self.partition_by, self.key]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            options = {
                f"parquet.bloom.filter.enabled#{self.key}": "true",
                _ADAPTIVE_BLOOM_FILTER_OPTION: "true",
            }
        else:
            df = df.hint("rebalance", *self.partition_by)
        self._write(
            df,
            f"{self._copy_path(end_epoch - epochs, epochs)}/commit={new_write_tag()}",
            **options,
        )

    def _write(self, df: DataFrame, commit_dir: str, **options: str) -> None:
        writer = df.selectExpr(*[f"`{name}`" for name in self.columns]).write.options(
            **options
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(commit_dir)

    def _scan(self, commit_dirs: Sequence[str]) -> DataFrame:
        if not commit_dirs:
            return create_null_row(self.spark, self.columns).limit(0)
        return union_by_name(
            self.spark.read.schema(to_ddl(self.columns))
            .option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*[f"`{name}`" for name in self.columns])
            for base_path, paths in groupby(
                sorted(commit_dirs), lambda d: d.rsplit("/", 2)[0]
            )
        )


class UpsertTable(AppendTable):
    """A merge-on-read table. An upsert writes only its own rows, regardless of table size.

    ``merge`` reduces any set of row versions to the current rows and must accept its own output.
    It is applied on read and during compaction, so compacted directories hold one version per key.
    """

    # Merging row versions makes compaction worthwhile at any size.
    LARGE_BYTES = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        key: str | None = None,
    ) -> None:
        super().__init__(spark, path, columns, partition_by, key)
        self._merge = merge

    def upsert(self, df: DataFrame, tag: str) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a recent ``tag`` is a no-op."""
        self.append(df, tag)

    def read(self, tags: Sequence[str] | None = None) -> DataFrame:
        """Read the current version of each row."""
        versions_df = super().read(tags)
        return self._merge(versions_df) if self.version() > 1 else versions_df

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching all columns of ``keys_df``, merging only those rows."""
        return self._merge(
            super().read_keys(keys_df).join(keys_df, keys_df.columns, "semi")
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._merge(df)


class DailyTable:
    """A table partitioned by the date column ``day`` and updated by partition overwrite."""

    def __init__(
        self, spark: SparkSession, path: str, columns: dict[str, str], day: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.day = day

    def replace(self, df: DataFrame, should_replace: Callable[[date], bool]) -> None:
        """Overwrite the partitions selected by ``should_replace`` with ``df``, keeping the rest.

        Dynamic partition overwrite only replaces partitions that receive rows. A partition that
        becomes empty is therefore overwritten with a null placeholder row that :meth:`read` drops.
        """
        stale_days = {day for day in self._days() if should_replace(day)}
        df = df.select(*self.columns)
        if not stale_days:
            self._overwrite(df)
            return
        observation = Observation()
        self._overwrite(df.observe(observation, collect_set(self.day).alias("days")))
        empty_days = sorted(stale_days - set(observation.get["days"]))
        if empty_days:
            placeholder_df = create_null_row(self.spark, self.columns)
            self._overwrite(
                placeholder_df.withColumn(self.day, explode(lit(empty_days)))
            )

    def read(self) -> DataFrame:
        """Read all partitions, excluding placeholder rows."""
        if not self._days():
            return create_null_row(self.spark, self.columns).limit(0)
        df = (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(self.path)
            .select(*self.columns)
        )
        return df.dropna(
            how="all", subset=[name for name in self.columns if name != self.day]
        )

    def _days(self) -> list[date]:
        return _list_partition_dates(self.spark, self.path, self.day)

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.day).parquet(self.path)
