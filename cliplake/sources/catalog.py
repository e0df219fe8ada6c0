"""Batch and streaming readers for the input tables, conformed to their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from cliplake.sources.builtin import ignore_list
from cliplake.sources.schemas import LAKE_TABLES, TABLES, to_ddl
from cliplake.storage import exists, is_file

_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "json")
_FILE_FORMATS = (*_SELF_DESCRIBING_FORMATS, "csv")
_WILDCARD = r"[*?\[\]{}]"

# Cap the micro-batch size so that a large file backlog is processed incrementally.
_BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}


@dataclass(frozen=True)
class Source:
    """Location, format and reader options for one table.

    ``format`` is a file format, a connector such as ``jdbc`` or ``kafka``, ``table`` for a table in
    the Spark catalog, ``outbox`` for the hits in a search job's outbox, or ``builtin`` for the
    default ignore list. ``location`` is a path or table name.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Catalog:
    """Reads input tables from ``<folder>/<name>.parquet``, unless overridden in ``sources``."""

    spark: SparkSession
    folder: str
    sources: Mapping[str, Source] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        source = self._source(name)
        if source.format == "builtin":
            return _select_declared_columns(ignore_list(self.spark), name)
        return _select_declared_columns(
            _load(self.spark.read, name, source, source.location), name
        )

    def has(self, name: str) -> bool:
        """Return whether the table has a configured source or exists at the default path."""
        return name in self.sources or exists(self.spark, self._source(name).location)

    def whole(self, name: str) -> DataFrame:
        """Read the table including undeclared columns, for jobs that rewrite it."""
        source = self._source(name)
        extra_fields = []
        if (
            source.format in _SELF_DESCRIBING_FORMATS
            and Catalog.__getitem__(self, name).inputFiles()
        ):
            reader = self.spark.read.options(
                **{"mergeSchema": "true", **source.options}
            )
            inferred_schema = reader.load(source.location, source.format).schema
            extra_fields = [
                column for column in inferred_schema if column.name not in TABLES[name]
            ]
        df = _load(self.spark.read, name, source, source.location, extra_fields)
        return _select_declared_columns(df, name, keep_others=True)

    def lake(self) -> dict[str, DataFrame]:
        """Return the four snapshot tables keyed by name, each read with :meth:`whole`."""
        return {name: self.whole(name) for name in LAKE_TABLES}

    def files(self, name: str) -> list[str]:
        """Return the table's current file URIs, or an empty list if it is not file-based."""
        return (
            self[name].inputFiles()
            if self._source(name).format in _FILE_FORMATS
            else []
        )

    def part(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read a subset of the table's :meth:`files`."""
        source = self._source(name)
        paths = [re.sub(_WILDCARD, r"\\\g<0>", unquote(file)) for file in files]
        reader = self.spark.read
        if not re.search(_WILDCARD, source.location):
            reader = reader.option("basePath", source.location)
        return _select_declared_columns(_load(reader, name, source, paths), name)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream, starting from its earliest file or record."""
        source = self._source(name)
        reader = self.spark.readStream
        location = source.location
        if source.format == "kafka":
            reader = reader.option("startingOffsets", "earliest")
        if source.format in _FILE_FORMATS:
            if is_file(self.spark, location):
                # The streaming file source only accepts a single file as a glob pattern.
                parent, separator, filename = location.rpartition("/")
                location = f"{parent}{separator}{{{filename}}}"
            if "maxFilesPerTrigger" not in source.options:
                reader = reader.options(**_BATCH_SIZE_OPTIONS)
        return _select_declared_columns(_load(reader, name, source, location), name)

    def _source(self, name: str) -> Source:
        return self.sources.get(name) or Source(f"{self.folder}/{name}.parquet")


def _load(
    reader: DataFrameReader | DataStreamReader,
    name: str,
    source: Source,
    location: str | list[str] | None,
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    reader = reader.options(**source.options)
    if source.format == "table":
        return reader.table(location)
    if source.format == "outbox":
        reader = reader.schema("key string, value string, timestamp bigint")
        return outbox_to_hit_events(
            reader.parquet(f"{location}/messages/epoch=*/*/topic=videos")
        )
    if source.format in _FILE_FORMATS:
        schema = to_ddl(TABLES[name])
        if extra_fields:
            schema = StructType([*StructType.fromDDL(schema), *extra_fields])
        reader = reader.schema(schema)
    df = reader.format(source.format).load(location)
    return kafka_to_hit_events(df) if source.format == "kafka" else df


def _select_declared_columns(
    df: DataFrame, name: str, keep_others: bool = False
) -> DataFrame:
    """Cast to the declared schema, keeping a lake table's ``ingest_date`` for partition pruning."""
    columns = [
        f"CAST(`{column}` AS {dtype}) AS `{column}`"
        for column, dtype in TABLES[name].items()
    ]
    if keep_others:
        columns += [
            f"`{column}`" for column in df.drop(*TABLES[name], "ingest_date").columns
        ]
    if name in LAKE_TABLES and "ingest_date" in df.columns:
        # Drop the placeholder row left in a date partition that a rewrite emptied.
        return df.filter("_timestamp IS NOT NULL").selectExpr(*columns, "ingest_date")
    return df.selectExpr(*columns)


def outbox_to_hit_events(messages: DataFrame) -> DataFrame:
    """Convert the search job's outbox messages to the ``hit_events`` schema."""
    return messages.selectExpr(
        "xxhash64(key, value) AS msg_no",
        "key AS msg_key",
        "value AS payload",
        "timestamp_millis(timestamp) AS received_at",
    )


def kafka_to_hit_events(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``hit_events`` schema.

    Messages with the same key share a partition, so ``msg_no`` orders the deliveries of a hit.
    """
    return records.selectExpr(
        "shiftleft(offset, 16) + `partition` AS msg_no",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS payload",
        "timestamp AS received_at",
    )
