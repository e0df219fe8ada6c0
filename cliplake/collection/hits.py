"""Decode hit messages. A hit is one search result; a video can have many hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cliplake.functions import documents
from cliplake.functions.identifiers import message_key
from cliplake.operators.snapshots import oldest
from cliplake.sources.schemas import string_columns

HIT_ID_COLUMNS = ("id", "search_id", "video_id")
FORWARDED_FIELDS = (
    "video_id",
    "data_owner",
    "relevance_language",
    "title",
    "description",
    "image_url",
    "video_url",
    "publish_time",
    "keyword",
    "keyword_id",
)


def decode(
    messages: DataFrame, fields: Sequence[str] = (), extra: bool = False
) -> DataFrame:
    """Parse each ``hit_events`` payload and add its ids and ``fields`` as string columns.

    ``fault`` holds the reason a message is invalid, or null if it is valid. With ``extra``, a column
    of that name holds all remaining payload fields as a JSON object.
    """
    field_names = list(dict.fromkeys([*HIT_ID_COLUMNS, *fields]))
    columns = documents.fields("hit", string_columns(*field_names))
    if extra:
        columns.append(
            documents.extra_fields_to_json("hit", field_names).alias("extra")
        )
    decoded = documents.parse_object(messages, "payload", "hit").select(
        *messages.columns, col("hit").isNotNull().alias("_readable"), *columns
    )
    reject_reason = expr("""CASE WHEN payload IS NULL THEN 'no_payload'
                WHEN NOT _readable THEN 'bad_json'
                WHEN search_id IS NULL THEN 'no_search_id'
                WHEN id IS NULL THEN 'no_id'
                WHEN video_id IS NULL THEN 'no_video_id' END""")
    return decoded.withColumn("fault", reject_reason).drop("_readable")


def deduplicate_hits(decoded: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per valid hit, keeping the message with the lowest ``msg_no``."""
    value_columns = [
        name
        for name in dict.fromkeys([*HIT_ID_COLUMNS, *columns])
        if name not in ("id", "msg_no")
    ]
    return oldest(
        decoded.filter("fault IS NULL"), ["id"], value_columns, order=["msg_no"]
    )


def extract_valid_hits(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the distinct valid hits in ``hit_events``.

    Includes ``msg_no``, ``received_at`` and the requested ``fields``.
    """
    return deduplicate_hits(decode(messages, fields), ["received_at", *fields])


def build_forwarded_messages(decoded: DataFrame, keyword_id: str) -> DataFrame:
    """Build one keyword's messages for downstream services, keyed by ``search_id|id``."""
    matching = decoded.filter(col("keyword_id") == keyword_id).dropna(
        subset=["id", "search_id"]
    )
    return matching.select(
        "msg_no", message_key("search_id", "id").alias("id"), *FORWARDED_FIELDS
    )
