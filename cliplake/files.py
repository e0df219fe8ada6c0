"""Single-file I/O inside Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 2**16


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


@contextmanager
def whole_file(
    file_system: fs.FileSystem, path: str, headers: Mapping[str, str] | None = None
) -> Iterator[pa.NativeFile]:
    """Write via a hidden temporary file, so a failed task leaves no partial file at ``path``.

    If the block raises, the temporary file is deleted and ``path`` is left unchanged.
    """
    parent = posixpath.dirname(path)
    file_system.create_dir(parent)
    temp_path = f"{parent}/_{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES, metadata=headers
        ) as stream:
            yield stream
    except Exception:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
