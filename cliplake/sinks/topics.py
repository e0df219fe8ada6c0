"""Keyed JSON messages. Jobs publish them to an outbox, which relays them to a broker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    substr,
    to_json,
    xxhash64,
)

from cliplake.functions.evaluation import with_column_evaluated_once
from cliplake.sinks.tables import AppendTable, new_write_tag
from cliplake.sources.schemas import to_ddl, string_columns

MESSAGE_COLUMNS = {**string_columns("topic", "key", "value"), "timestamp": "bigint"}

_INTERNAL_COLUMNS = ("message_key", "extra", "msg_no", "_timestamp", "ingest_date")


def to_json_document(
    columns: Sequence[Column | str], extra_col: str | None = None
) -> Column:
    """Serialize the columns as a JSON object, including null fields.

    ``extra_col`` names a nullable column holding a JSON object whose fields are merged in.
    """
    declared_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
    if extra_col is None:
        return declared_json
    json_prefix = expr(
        f"coalesce(concat(left(`{extra_col}`, length(`{extra_col}`) - 1), ','), '{{')"
    )
    return concat(json_prefix, substr(declared_json, lit(2)))


def to_messages(
    df: DataFrame, topic: str, key: Column, value: Column, timestamp: Column
) -> DataFrame:
    """Build one message per row, with ``timestamp`` (epoch milliseconds) as a separate column."""
    return df.select(
        lit(topic).alias("topic"),
        key.alias("key"),
        value.alias("value"),
        timestamp.cast("bigint").alias("timestamp"),
    )


def table_to_messages(df: DataFrame, topic: str) -> DataFrame:
    """Convert a collected table's rows to messages, merging their undeclared fields back in."""
    fields = [name for name in df.columns if name not in _INTERNAL_COLUMNS]
    value = to_json_document(fields, "extra" if "extra" in df.columns else None)
    return to_messages(df, topic, col("message_key"), value, col("_timestamp"))


class Outbox:
    """Stores all published messages, partitioned by topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {**MESSAGE_COLUMNS, "fingerprint": "bigint"}
        self._messages = AppendTable(spark, f"{path}/messages", columns, ["topic"])
        self._relayed = AppendTable(
            spark, f"{path}/relayed", string_columns("topic") | {"count": "bigint"}
        )

    def publish(self, messages_df: DataFrame, tag: str | None = None) -> None:
        """Append messages that are not already in the outbox, so reruns are idempotent.

        Passing a ``tag`` that is stable across reruns skips the anti join against earlier messages.
        """
        hashed_df = messages_df.withColumn("fingerprint", xxhash64("value"))
        if tag is None and self._messages.version():
            min_ts, max_ts = messages_df.agg(
                F.min("timestamp"), F.max("timestamp")
            ).first()
            existing_df = self._messages.read().filter(
                col("timestamp").between(min_ts, max_ts)
            )
            hashed_df = hashed_df.join(
                existing_df, ["topic", "key", "timestamp", "fingerprint"], "anti"
            )
        self._messages.append(hashed_df, tag or new_write_tag())

    def messages(self) -> DataFrame:
        """Return all published messages."""
        return self._messages.read().drop("fingerprint")

    def decoded(self, topic: str, columns: dict[str, str]) -> DataFrame:
        """Return a topic's messages with ``columns`` parsed from the JSON value into ``fields``."""
        messages_df = self.messages().filter(col("topic") == topic)
        return with_column_evaluated_once(
            messages_df, "fields", from_json("value", to_ddl(columns))
        )

    def relay(
        self, options: Mapping[str, str], topic_prefix: str = "", sink: str = "kafka"
    ) -> None:
        """Write pending messages to a Spark sink, prepending ``topic_prefix`` to each topic.

        Delivery is at-least-once: an interrupted batch is resent in full.
        """
        published_tags = self._messages.tags(epochs=2)
        relayed_tags = set(self._relayed.tags(epochs=4))
        if not relayed_tags.issuperset(published_tags[:1]):
            published_tags = self._messages.tags()
            relayed_tags = set(self._relayed.tags())
        for tag in published_tags:
            if tag not in relayed_tags:
                topic = concat(lit(topic_prefix), "topic").alias("topic")
                records_df = self._messages.read([tag]).select(topic, "key", "value")
                records_df.write.format(sink).options(**options).mode("append").save()
                self._relayed.append(records_df.groupBy("topic").count(), tag)
