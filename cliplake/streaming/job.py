"""Base class for all streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cliplake.storage import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one ``folder``.

    State is persisted in those tables rather than in a watermarked state store, so late data is
    never dropped. Every write in a micro-batch uses the batch's tag. After a restart, Spark
    replays the batch with the same tag and only incomplete writes are retried.
    """

    CATCH_UP_SECONDS = 300

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations. Only columns dropped here are pruned at the source."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, tag: str) -> None:
        """Process one prepared batch. Can also be called directly with a static DataFrame."""

    def catch_up(self) -> None:
        """Run pending work that needs no new input. Called when no batch is being processed."""

    def run(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        checkpoint: str | None = None,
        after_batch: Callable[[], object] = lambda: None,
    ) -> Self:
        """Process available data and return, or keep running with e.g. ``trigger_interval="1 minute"``.

        ``after_batch`` can publish each batch's output downstream. It reruns if the batch is replayed.
        """
        processing_lock = threading.Lock()
        batch_processed = threading.Event()

        def run_step(action: Callable[[], None]) -> None:
            with processing_lock, scratch_scope(self.spark):
                action()
                after_batch()

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so tags are unique across checkpoints.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            run_step(lambda: self.process(batch, f"{query_id}-{batch_id}"))
            batch_processed.set()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream).writeStream.foreachBatch(on_batch).trigger(**trigger)
        )
        query = writer.start(
            checkpointLocation=checkpoint or f"{self.folder}/checkpoint"
        )
        try:
            while not query.awaitTermination(self.CATCH_UP_SECONDS):
                if trigger_interval:
                    run_step(self.catch_up)
        finally:
            query.stop()
        if not batch_processed.is_set():
            run_step(self.catch_up)
        return self
