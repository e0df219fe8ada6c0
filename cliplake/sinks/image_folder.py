"""Store images as files in a content-addressed directory, for tools that cannot read Parquet.

Executors write, list and read the files, on any file system that Arrow supports.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.files import resolve_filesystem, whole_file
from cliplake.functions.identifiers import object_key, sha256
from cliplake.settings import DEFAULTS, Settings
from cliplake.sources.pages import fetch_in_tasks
from cliplake.storage import qualify_path


def _write_if_absent(file_system: fs.FileSystem, path: str, image: dict) -> bool:
    if file_system.get_file_info(path).type != fs.FileType.NotFound:
        return False
    headers = {"Content-Type": image["content_type"]} if image["content_type"] else None
    with whole_file(file_system, path, headers) as stream:
        stream.write(image["content"])
    return True


def write_image_files(
    images_df: DataFrame, directory: str, settings: Settings = DEFAULTS
) -> int:
    """Write each distinct ``content`` to a file and return the number of files written.

    Existing files are skipped. On object stores, ``content_type`` is saved as object metadata.
    """
    uri = qualify_path(images_df.sparkSession, directory)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            num_written = sum(
                _write_if_absent(file_system, f"{root}/{image['key']}", image)
                for image in batch.to_pylist()
            )
            yield pa.record_batch({"written": [num_written]})

    deduped_df = images_df.withColumn("digest", sha256("content")).dropDuplicates(
        ["digest"]
    )
    files_df = deduped_df.select(
        object_key("digest", settings).alias("key"), "content", "content_type"
    )
    counts_df = files_df.mapInArrow(write_batches, "written bigint")
    return counts_df.agg(F.sum("written")).first()[0] or 0


def read_image_files(
    spark: SparkSession, directory: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the images under ``directory`` into ``relative_path`` and ``content`` columns.

    Spark's built-in file sources collect the full listing on the driver. Here the driver lists only
    the top level, which has at most 65,536 entries, and tasks list the rest recursively.
    """
    uri = qualify_path(spark, directory)
    file_system, root = resolve_filesystem(uri)
    top_level_selector = fs.FileSelector(
        f"{root}/{settings.image_prefix}", allow_not_found=True
    )
    top_level_paths = [
        entry.path for entry in file_system.get_file_info(top_level_selector)
    ]
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(top_level_paths, pa.string())})
    )
    num_tasks = spark.sparkContext.defaultParallelism
    columns = {"relative_path": "string", "content": "binary"}
    return fetch_in_tasks(
        paths_df, num_tasks, partial(_read_images_recursively, uri), columns
    )


def _read_images_recursively(uri: str, branches: Iterator[dict]) -> Iterator[dict]:
    file_system, root = resolve_filesystem(uri)
    for path in (row["path"] for row in branches):
        entries = [file_system.get_file_info(path)]
        if not entries[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        for entry in entries:
            if entry.is_file and not entry.base_name.startswith(("_", ".")):
                with file_system.open_input_file(entry.path) as stream:
                    content = stream.read()
                yield {
                    "relative_path": posixpath.relpath(entry.path, root),
                    "content": content,
                }
