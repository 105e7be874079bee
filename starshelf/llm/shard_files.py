"""Streaming I/O for custom-format shard files that tasks read from and write to shared storage.

Each task attempt writes to a unique file name and reports that name in an output row. Spark commits the
rows of only one attempt and readers use those rows, so orphaned files from a lost executor are never read.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

BUFFER_BYTES = 1 << 20


def make_attempt_filename(suffix: str) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id."""
    return f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    uri = re.sub("^s3a:", "s3:", f"{folder}/{name}")
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def create(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(folder, name)
    return fs.open_output_stream(path, compression=None, buffer_size=BUFFER_BYTES)


def open_stream(folder: str, name: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its extension indicates a compression codec."""
    fs, path = _resolve_path(folder, name)
    return fs.open_input_stream(path, buffer_size=BUFFER_BYTES)


def open_seekable(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(folder, name)
    return fs.open_input_file(path)
