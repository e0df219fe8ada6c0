"""Column expressions, joins and UDF helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log,
    log2,
    regexp_count,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Matches the same words as ``bytes.split`` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def text_key() -> Column:
    """Return a 128-bit hash of the text, for matching duplicates without shuffling the text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def word_count() -> Column:
    """Return the number of words in the text."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def doc_sort_key() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def exponential_draw(*keys: Column) -> Column:
    """Sample from an exponential distribution with mean 1, deterministically from the keys."""
    uniform = (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52
    return -log(uniform)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_struct_fields(struct: Column, *names: str) -> list[Column]:
    """Return the given struct fields as columns aliased to their field names."""
    return [struct[name].alias(name) for name in names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once per row."""
    temp_col = get_unused_column_name(df, "_result")
    struct_df = df.select("*", explode(array(struct)).alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join a lookup table and add the fields of ``build_result(lookup_row)`` as columns.

    The lookup row is null for unmatched keys. The first column of ``lookup_df`` is its unique join
    key, and the join is null-safe. It is written so that Spark can still split a skewed key across
    tasks, or broadcast the lookup table if it turns out to be small.
    """
    temp_col = get_unused_column_name(df, "_found")
    struct_df = lookup_df.select(F.struct("*").alias(temp_col))
    joined_df = df.join(
        struct_df, key.eqNullSafe(col(temp_col)[lookup_df.columns[0]]), "left"
    )
    return with_struct_fields(joined_df, build_result(col(temp_col))).drop(temp_col)


def make_batch_udf(
    func: Callable[..., Iterable[Any]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps column iterators to one result per row.

    Rows are transferred in Arrow batches, and values are converted to Python objects lazily.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def iter_values(column: pa.Array) -> Iterator[Any]:
        return (value.as_py() for value in column)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(func(*map(iter_values, columns))), arrow_type)

    # Mark as nondeterministic so Spark does not copy the UDF into a filter and evaluate it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function of one row's values. See :func:`make_batch_udf`."""
    return make_batch_udf(lambda *columns: map(func, *columns), return_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima.

    Appending to an accumulator would copy it for every element. Doubling the stride on each pass
    takes ``O(n log n)`` steps instead, which scales to long texts with many matches.
    """
    num_passes = ceil(log2(greatest(size(values), lit(2)))).cast("int")

    def run_pass(acc: Column, pass_number: Column) -> Column:
        stride = call_function("shiftleft", lit(1), pass_number - 1)
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(get(acc, index - stride), value)
            ).otherwise(value),
        )

    # Make the elements nullable so the accumulator has the same type before and after a pass.
    initial = transform(values, lambda value: when(value.isNotNull(), value))
    return aggregate(sequence(lit(1), num_passes), initial, run_pass)
