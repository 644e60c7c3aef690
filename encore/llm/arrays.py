"""Arrays in a shared folder that workers map into memory."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

import numpy as np
from pyarrow import fs


def save_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write an array under a name of its own, so a repeated task never overwrites a file in use."""
    path = f"{folder}/{name}-{uuid.uuid4().hex[:8]}.npy"
    store, local = fs.FileSystem.from_uri(path)
    store.create_dir(local.rpartition("/")[0], recursive=True)
    with store.open_output_stream(local) as out:
        np.save(out, values)
    return path


@cache
def map_array(path: str) -> np.ndarray:
    """An array mapped into memory; one in a remote store is first copied to a temporary file without a name."""
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(name, mmap_mode="r")
    with store.open_input_stream(name) as source, tempfile.TemporaryFile() as copy:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.seek(0)
        version = np.lib.format.read_magic(copy)
        read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        shape, _, dtype = read(copy)
        return np.memmap(copy, dtype, "r", copy.tell(), shape)
