"""Numpy arrays in the shared folder, memory-mapped by Python workers.

A folder that nodes mount (a plain path or ``file:`` URI) is mapped in place.
From any other store the file is copied once per worker into an unnamed local
file, which the system frees when the worker ends.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


def write_array(uri: str, values: np.ndarray) -> None:
    """Write under a temporary name and move into place, so a repeated task leaves one whole file."""
    store, path = _located(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    store.move(part, path)


@lru_cache(maxsize=4096)
def mapped_array(uri: str, kind: str) -> np.ndarray:
    """The file's values, mapped read-only; empty where the file is missing or empty."""
    store, path = _located(uri)
    found = store.get_file_info(path)
    if found.type == fs.FileType.NotFound or not found.size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(path) as source:
        while block := source.read(8 << 20):
            local.write(block)
        local.flush()
        return np.memmap(local, kind, "r")
