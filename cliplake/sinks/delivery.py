"""Send JSON documents to an endpoint from the executors and record each delivery's status."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

Sender = Callable[[str, str | None], object]
"""A callable that takes a JSON document and an API key, and raises if delivery fails."""

RECEIPT_COLUMNS = {"document": "string", "delivered": "boolean", "error": "string"}


@dataclass(frozen=True)
class HttpSender:
    """POSTs each document to ``url`` with the API key in the ``X-API-KEY`` header."""

    url: str
    timeout_seconds: float = 30.0
    opener: Callable = urlopen

    def __call__(self, document: str, api_key: str | None) -> None:
        headers = {"Content-Type": "application/json"}
        request = Request(self.url, document.encode(), headers, method="POST")
        if api_key:
            # Avoid leaking the API key to another host on a redirect.
            request.add_unredirected_header("X-API-KEY", api_key)
        self.opener(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class DryRunSender:
    """Validates documents without sending them. Raises on a missing or null ``required`` field."""

    required: tuple[str, ...] = ()

    def __call__(self, document: str, api_key: str | None) -> None:
        payload = json.loads(document)
        missing = [name for name in self.required if payload.get(name) is None]
        if missing:
            raise ValueError(f"no value for {', '.join(missing)}")


def describe_failure(exc: Exception, secret: str | None) -> str:
    """Format an exception for storage, redacting ``secret``."""
    message = f"{type(exc).__name__}: {exc}"
    return message.replace(secret, "***") if secret else message


def deliver(df: DataFrame, sender: Sender, api_key: str | None = None) -> DataFrame:
    """Send each row's ``document`` and add the ``delivered`` and ``error`` columns.

    Failures are recorded per row and are not retried. Documents are sent every time the result is
    evaluated, so write it to a table once and read it from there. Spark task retries also resend
    documents; receivers can deduplicate on the document's ``id``.
    """

    def try_send(document: str) -> str | None:
        try:
            sender(document, api_key)
        except Exception as exc:
            return describe_failure(exc, api_key)
        return None

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [
                try_send(document) for document in batch.column("document").to_pylist()
            ]
            yield batch.append_column("error", pa.array(errors, pa.string()))

    schema = StructType([*df.schema.fields, StructField("error", StringType())])
    return df.mapInArrow(send_batches, schema).withColumn(
        "delivered", col("error").isNull()
    )
