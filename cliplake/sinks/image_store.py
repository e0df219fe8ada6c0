"""A content-addressed image table that stores identical images only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cliplake.functions.identifiers import checksum, object_key
from cliplake.operators.combine import prefilter_if_large, union_by_name
from cliplake.operators.snapshots import oldest
from cliplake.settings import DEFAULTS, Settings
from cliplake.sinks.image_folder import write_image_files
from cliplake.sinks.tables import AppendTable
from cliplake.sources.schemas import TABLES
from cliplake.storage import cached


class ImageStore:
    """Combines the images in ``initial``, which are read in place, with those added at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._added = AppendTable(
            spark, path, TABLES["stored_images"], key="object_key"
        )
        self._settings = settings
        self.initial = self._added.read([]) if initial is None else initial

    def read(self) -> DataFrame:
        """Return all stored images, with ``added`` set to false for the initial ones."""
        return union_by_name(
            [
                self.initial.withColumn("added", lit(False)),
                self._added.read().withColumn("added", lit(True)),
            ]
        )

    def add(self, downloads_df: DataFrame, fetches_df: DataFrame, tag: str) -> None:
        """Append downloads whose content is not stored yet. Existing images are never modified.

        ``downloads_df`` holds successful ``image_fetches`` rows with their content ``digest``.
        Among duplicates, the earliest determines the content type. Deduplication and the anti join
        against the store use keys only; content is then read from ``fetches_df`` for new images.
        """
        join_keys = ["hit_id", "image_url"]
        earliest_df = oldest(
            downloads_df, ["digest"], ["content_type"], ["fetched_at", *join_keys[::-1]]
        )
        keyed_df = earliest_df.withColumn(
            "object_key", object_key("digest", self._settings)
        )
        with cached(keyed_df):
            existing_df = prefilter_if_large(self.read(), keyed_df, "object_key")
            with cached(keyed_df.join(existing_df, "object_key", "anti")) as new_df:
                content_df = prefilter_if_large(fetches_df, new_df, "hit_id").select(
                    *join_keys, "content"
                )
                images_df = content_df.join(new_df, join_keys).dropDuplicates(join_keys)
                metadata_cols = {
                    "checksum": checksum("digest"),
                    "stored_at": col("fetched_at"),
                }
                stored_df = self._added.append(
                    images_df.withColumns(metadata_cols), tag
                )
        if self._settings.image_files:
            write_image_files(stored_df, self._settings.store_root, self._settings)
