"""Build row ids, message keys, content hashes, URLs and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substring,
    to_json,
    unhex,
)

from cliplake.settings import Settings


def message_key(first: Column | str, *others: Column | str) -> Column:
    """Concatenate the key parts with ``|``; return null if any part is null."""
    separator = lit("|")
    return concat(first, *[token for part in others for token in (separator, part)])


def row_id(entity_type: str, *key_columns: Column | str) -> Column:
    """Build a deterministic, UUID-formatted id from the row's entity type and key columns.

    Ids are therefore stable across task retries and batch replays.
    """
    parts = array(*[concat(part, lit("")) for part in key_columns])
    digest = sha2(concat(lit(entity_type), to_json(parts)), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def watch_url(video_id: Column | str, settings: Settings) -> Column:
    """Build the URL of a video's watch page."""
    return concat(lit(settings.watch_url), video_id)


def thumbnail_url(video_id: Column | str, size: str, settings: Settings) -> Column:
    """Build the URL of a video's thumbnail at the given size."""
    return concat(lit(settings.image_url), video_id, lit(f"/{size}.jpg"))


def sha256(content: Column | str) -> Column:
    """Return the SHA-256 digest in lowercase hex, as expected by the functions below."""
    return sha2(content, 256)


def image_hash(digest: Column | str) -> Column:
    """Format the digest as ``sha256:<hex>`` for the image index."""
    return concat(lit("sha256:"), digest)


def checksum(digest: Column | str) -> Column:
    """Encode the digest as padded base64, the format object stores expect."""
    return base64(unhex(digest))


def object_key(digest: Column | str, settings: Settings) -> Column:
    """Build an image's content-addressed key: three directories of four hex digits, then the digest."""
    directories = [substring(digest, start, 4) for start in (1, 5, 9)]
    return concat(
        lit(settings.image_prefix), concat_ws("/", *directories), lit("/"), digest
    )
