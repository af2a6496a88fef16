"""File I/O for formats that Spark does not support, on any Arrow-compatible filesystem."""

from __future__ import annotations

import io
import os
import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from batchgate.runtime.workspace import resolve_hadoop_path

_BUFFER_BYTES = 1 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it. Arrow treats paths without a scheme as node-local."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered, seekable reading."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def create_folder(uri: str) -> None:
    """Create an output folder. A non-empty folder raises ``FileExistsError`` and is never cleared."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{uri} is not empty")
    filesystem.create_dir(path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to ``name`` on success.

    A retried task overwrites its earlier output, and a failed task leaves at most a hidden temporary file.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def save_object(value: Any, folder: str, name: str) -> None:
    """Serialize an object for ``mmap_object`` as an Arrow IPC stream: its pickle, then its out-of-band buffers."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    with publish_file(folder, name) as stream, pa.ipc.new_stream(
        stream, pa.schema({"bytes": pa.uint8()})
    ) as writer:
        for payload in (pickled, *(buffer.raw() for buffer in buffers)):
            writer.write(pa.record_batch({"bytes": np.frombuffer(payload, np.uint8)}))


def mmap_object(local_path: str) -> Any:
    """Load an object written by ``save_object``, memory-mapping its arrays so they can be shared and paged out."""
    pickled, *buffers = (
        batch["bytes"].to_numpy()
        for batch in pa.ipc.open_stream(pa.memory_map(local_path))
    )
    return pickle.loads(pickled, buffers=buffers)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":/" in uri else os.path.abspath(uri))
