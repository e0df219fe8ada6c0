"""Skew-resistant window calculations over ordered groups of any size.

A window function sends a whole group to one task. Here the rows are first range-partitioned into
blocks of similar size, regardless of group size. Windows run within each block, and a group that
spans blocks receives one carry-over aggregate from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cliplake.functions.evaluation import with_column_evaluated_once
from cliplake.operators.combine import lookup_join
from cliplake.session import get_shuffle_partitions
from cliplake.storage import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a fixed sort order. Methods add columns; :attr:`rows` returns the result."""

    _blocks: DataFrame
    _keys: tuple[str, ...]
    _block_per_task: DataFrame

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Sort rows within each group, or globally if ``keys`` is empty.

        Range boundaries are sampled, so the blocks are materialized to keep them stable.
        """
        blocks = (
            df.repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {
                    "_all": lit(True),
                    "_block": spark_partition_id(),
                    "_position": monotonically_increasing_id(),
                }
            )
        )
        materialized = materialize(blocks, "ordered")
        # Hash partitioning on block ID would send several blocks to one task and none to others.
        block_per_task = materialized.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_block"
        )
        return cls(materialized, tuple(keys) or ("_all",), block_per_task)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding internal helper columns."""
        return self._blocks.drop("_all", "_block", "_position")

    def running_sums(self, **values: Column) -> OrderedGroups:
        """Add a per-group cumulative sum of each non-null value, including the current row."""
        local_sums = {
            name: F.sum(value).over(self._so_far()) for name, value in values.items()
        }
        joined = self._with_carry(
            local_sums,
            {name: F.sum(value) for name, value in values.items()},
            {name: F.sum(name) for name in values},
        )
        totals = {
            name: expr(f"`{name}` + coalesce(_carry.`{name}`, 0)") for name in values
        }
        return self._extended(joined.withColumns(totals))

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_sums(**{name: lit(1)})

    def last_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null value among the group's preceding rows.

        A struct is never null, so ``F.struct(...)`` gives the columns of the previous row.
        """
        preceding_rows = self._inside().rowsBetween(Window.unboundedPreceding, -1)
        non_null_position = when(value.isNotNull(), col("_position"))
        joined = self._with_carry(
            {name: last(value, ignorenulls=True).over(preceding_rows)},
            {name: max_by(value, non_null_position)},
            {name: last(name, ignorenulls=True)},
        )
        filled = joined.withColumn(name, coalesce(name, f"_carry.{name}"))
        return self._extended(filled)

    def _extended(self, df_with_carry: DataFrame) -> OrderedGroups:
        blocks = df_with_carry.drop("_carry")
        return OrderedGroups(blocks, self._keys, blocks)

    def _inside(self) -> WindowSpec:
        return Window.partitionBy("_block", *self._keys).orderBy("_position")

    def _so_far(self) -> WindowSpec:
        return self._inside().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _with_carry(
        self,
        local_columns: Mapping[str, Column],
        block_aggs: Mapping[str, Column],
        carry_aggs: Mapping[str, Column],
    ) -> DataFrame:
        """Add ``local_columns`` and a ``_carry`` struct aggregating the group's preceding blocks."""
        block_keys = ["_block", *self._keys]
        preceding_blocks = (
            Window.partitionBy(*self._keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = struct(
            *[
                agg.over(preceding_blocks).alias(name)
                for name, agg in carry_aggs.items()
            ]
        )
        carry_df = (
            self._blocks.groupBy(*block_keys)
            .agg(*[agg.alias(name) for name, agg in block_aggs.items()])
            .select(
                *block_keys,
                carry.alias("_carry"),
                count("*").over(preceding_blocks).alias("_before"),
            )
            .filter("_before > 0")
            .drop("_before")
        )
        local_df = self._block_per_task.withColumns(dict(local_columns))
        # Safe to broadcast: only a block's first group can start in an earlier block, so there is
        # at most one carry row per block, and at most one block per shuffle partition.
        return lookup_join(local_df, broadcast(carry_df), block_keys, "left")


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked in ``place``. Each task emits at most ``n``."""
    _validate_limit(n)
    # The window covers only n rows. A constant key avoids Spark's unpartitioned window warning.
    top_df = with_column_evaluated_once(df.orderBy(*order).limit(n), "_all", lit(True))
    rank = row_number().over(Window.partitionBy("_all").orderBy(*order))
    return top_df.withColumn("place", rank).drop("_all")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``."""
    _validate_limit(n)
    # Up to this threshold, Spark limits each group to n rows per task before the shuffle.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("place", rank).filter(col("place") <= n)
    ranked = OrderedGroups.by(df, keys, order).numbered("place").rows
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )


def _validate_limit(n: int) -> None:
    if n < 0:
        raise ValueError(f"The number of rows to keep cannot be negative: {n}")


def compute_order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute exact order statistics from a histogram with one row per key and ``value``.

    ``frequency`` holds each value's count. ``ranks`` maps each output column name to a 1-based
    ascending rank, expressed in terms of the group size ``n``. The columns named in ``totals``
    are summed per key.
    """
    ordered = OrderedGroups.by(histogram, keys, ["value"])
    group_sizes = ordered.rows.groupBy(*keys).agg(F.sum("frequency").alias("n"))
    cumulative = lookup_join(
        ordered.running_sums(reached=col("frequency")).rows, group_sizes, keys
    )
    return cumulative.groupBy(*keys).agg(
        *[
            F.min(when(col("reached") >= rank, col("value"))).alias(name)
            for name, rank in ranks.items()
        ],
        *[F.sum(name).alias(name) for name in totals],
    )
