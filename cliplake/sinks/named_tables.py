"""Spark catalog tables stored as plain date-partitioned Parquet that any engine can read."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from cliplake.functions.times import ingest_date_column
from cliplake.operators.combine import SMALL_BATCH_ROWS, union_by_name
from cliplake.sinks.tables import create_null_row
from cliplake.sources.schemas import to_ddl
from cliplake.storage import (
    cached,
    exists,
    journaled,
    make_dir,
    list_partition_values,
    qualify_path,
)

_DAY = "ingest_date"
_IDENTITY = ["origin", "id", "msg_no"]
_ROW_KEY = ["id", "created_at", "_timestamp"]
_CODEC = "zstd"
# Tasks that span more date partitions than this on average would write too many small files.
_DAYS_PER_TASK = 32


class NamedTable:
    """The catalog table ``namespace.name``, whose files in ``location/name`` hold exactly its rows.

    ``origin`` identifies the job that added a row and is null for rows from the initial load.
    All writes are idempotent, so an interrupted job can be rerun. Recovery state is stored
    separately from the data, in ``location/_journal``.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        name: str,
        columns: dict[str, str],
    ) -> None:
        self.spark = spark
        self.name = ".".join(f"`{part}`" for part in [*namespace.split("."), name])
        self.path = qualify_path(spark, f"{location}/{name}")
        self._journal = f"{location}/_journal/{name}"
        if not spark.catalog.tableExists(self.name):
            data_cols = {**columns, "msg_no": "bigint", "origin": "string"}
            data_cols.pop(_DAY, None)
            escaped_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"""CREATE TABLE {self.name} ({to_ddl(data_cols)}, {_DAY} date) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic', compression '{_CODEC}')
                PARTITIONED BY ({_DAY}) LOCATION '{escaped_path}'"""
            )
        if list_partition_values(spark, self.path, _DAY):
            spark.catalog.recoverPartitions(self.name)
        self.columns = dict(self.read().dtypes)
        if new_cols := {
            name: dtype for name, dtype in columns.items() if name not in self.columns
        }:
            spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_cols)})")
            self.columns = dict(self.read().dtypes)
        for entry in list_partition_values(spark, self._journal, "entry"):
            if exists(spark, f"{self._journal}/entry={entry}/_SUCCESS"):
                self._apply(entry)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def read_files(self) -> DataFrame:
        """Read the table's Parquet files directly, bypassing the catalog."""
        make_dir(self.spark, self.path)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)

    def has_done(self, step: str) -> bool:
        """Return whether :meth:`once` has completed ``step``."""
        return exists(self.spark, f"{self._journal}/done/{step}")

    def once(self, step: str, action: Callable[[], None]) -> None:
        """Run ``action`` and mark ``step`` as complete, unless it has already completed."""
        if not self.has_done(step):
            action()
            make_dir(self.spark, f"{self._journal}/done/{step}")

    def start_with(self, df: DataFrame) -> None:
        """Run the initial load of existing rows into a new table."""
        self.once(
            "start",
            lambda: self._insert(
                _repartition_for_write(_with_ingest_date(df)), overwrite=True
            ),
        )

    def add(
        self, df: DataFrame, origin: str, days: list[date | None] | None = None
    ) -> None:
        """Append a job's rows, skipping those it already wrote, matched on ``id`` and ``msg_no``.

        Only the date partitions present in ``df`` are checked. Passing ``days``, which must include
        every date in ``df``, avoids an extra scan of the input.
        """
        df = self._aligned(_with_ingest_date(df).withColumn("origin", lit(origin)))
        days = _collect_distinct_dates(df) if days is None else days
        if days:
            existing_df = self.read().filter(
                col(_DAY).isin(days) & (col("origin") == origin)
            )
            existing_keys_df = existing_df.select(struct(*_IDENTITY).alias("_known"))
            if existing_keys_df.isEmpty():
                self._insert(
                    _repartition_for_write(df) if len(days) > _DAYS_PER_TASK else df
                )
            else:
                new_df = df.join(
                    existing_keys_df,
                    struct(*_IDENTITY) == existing_keys_df["_known"],
                    "anti",
                )
                self._insert(new_df.hint("rebalance", _DAY))

    def withdraw(self, keys: DataFrame, origin: str) -> None:
        """Delete a job's rows matching all columns of ``keys``, rewriting only their partitions."""
        keys = keys.withColumn("origin", lit(origin))
        days = _collect_distinct_dates(self.read().join(keys, keys.columns, "semi"))
        self._rewrite(
            days, lambda df: df.join(keys, keys.columns, "anti"), may_empty=True
        )

    def remove_copies(self) -> None:
        """Drop exact duplicates from the initial load, rewriting only the affected partitions.

        Candidates are found by hashing only each row's id and timestamps. Rows that share a hash
        are shuffled and compared on all columns, so a hash collision cannot lose data. If a
        partition has too many duplicate hashes to broadcast, all its initial rows are compared.
        """
        is_initial = isnull("origin")
        row_hash = xxhash64(*[name for name in _ROW_KEY if name in self.columns])

        def deduplicate_all(df: DataFrame) -> DataFrame:
            return union_by_name(
                [df.filter(is_initial).distinct(), df.filter(~is_initial)]
            )

        def deduplicate_candidates(hashes_df: DataFrame, df: DataFrame) -> DataFrame:
            join_hashes = partial(
                df.join, broadcast(hashes_df), is_initial & (row_hash == col("_hash"))
            )
            return union_by_name([join_hashes("semi").distinct(), join_hashes("anti")])

        def deduplicate_partitions() -> None:
            hashed_df = (
                self.read().filter(is_initial).select(_DAY, row_hash.alias("_hash"))
            )
            with cached(
                hashed_df.groupBy(_DAY, "_hash").count().filter("count > 1")
            ) as duplicates_df:
                counts = dict(duplicates_df.groupBy(_DAY).count().collect())
                for days in _batch_dates(counts, SMALL_BATCH_ROWS):
                    hashes_df = duplicates_df.filter(_build_date_filter(days)).select(
                        "_hash"
                    )
                    can_broadcast = counts[days[0]] <= SMALL_BATCH_ROWS
                    self._rewrite(
                        days,
                        (
                            partial(deduplicate_candidates, hashes_df)
                            if can_broadcast
                            else deduplicate_all
                        ),
                    )

        self.once("copies", deduplicate_partitions)

    def _aligned(self, df: DataFrame) -> DataFrame:
        empty_df = create_null_row(self.spark, self.columns).limit(0)
        return union_by_name([empty_df, df]).selectExpr(
            *[f"`{name}`" for name in self.columns]
        )

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        self._aligned(df).write.insertInto(self.name, overwrite)

    def _rewrite(
        self,
        days: list[date],
        transform: Callable[[DataFrame], DataFrame],
        may_empty: bool = False,
    ) -> None:
        """Rewrite partitions, journaling the new data first so an interruption cannot lose rows.

        With ``may_empty``, the dates are journaled too, to detect partitions left without rows.
        """
        if days:
            entry_df = transform(self.read().filter(_build_date_filter(days)))
            if may_empty:
                dates_df = self.spark.range(1).select(explode(lit(days)).alias(_DAY))
                entry_df = union_by_name(
                    [entry_df.withColumn("_is_row", lit(True)), dates_df]
                )
            with journaled(entry_df, self._journal, compression=_CODEC) as name:
                self._apply(name)

    def _apply(self, name: str) -> None:
        def overwrite_partitions() -> None:
            entry_df = self.spark.read.parquet(f"{self._journal}/entry={name}")
            if "_is_row" not in entry_df.columns:
                self._insert(entry_df, overwrite=True)
                return
            self._insert(entry_df.filter("_is_row"), overwrite=True)
            row_counts_df = entry_df.groupBy(_DAY).agg(count("_is_row").alias("rows"))
            nulls = ", ".join(["NULL"] * (len(self.columns) - 1))
            for day in _collect_distinct_dates(row_counts_df.filter("rows = 0")):
                partition = f"{self.name} PARTITION ({_DAY} = '{day}')"
                self.spark.sql(
                    f"INSERT OVERWRITE {partition} SELECT {nulls} WHERE false"
                )

        self.once(name, overwrite_partitions)


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn(_DAY, ingest_date_column())


def _build_date_filter(days: Sequence[date | None]) -> Column:
    condition = col(_DAY).isin(days)
    return (condition | isnull(_DAY)) if None in days else condition


def _collect_distinct_dates(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select(_DAY).distinct().collect()]


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by date only if the average task would write to too many date partitions."""
    by_task = df.select(spark_partition_id().alias("task"), _DAY).groupBy("task")
    (avg_days,) = (
        by_task.agg(size(collect_set(_DAY)).alias("days")).agg(avg("days")).first()
    )
    return df.hint("rebalance", _DAY) if (avg_days or 0) > _DAYS_PER_TASK else df


def _batch_dates(counts: Mapping[date, int], limit: int) -> Iterator[list[date]]:
    """Batch dates so their counts sum to at most ``limit``. Oversized dates get their own batch."""
    batch, total = [], 0
    for day in sorted(counts, key=str):
        if batch and total + counts[day] > limit:
            yield batch
            batch, total = [], 0
        batch.append(day)
        total += counts[day]
    if batch:
        yield batch
