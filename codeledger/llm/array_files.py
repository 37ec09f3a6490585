"""Store named NumPy arrays in Arrow files that tasks can memory-map instead of parsing.

A folder is a mounted path or a URI supported by ``pyarrow.fs``, such as ``hdfs://`` or ``s3://``.
On filesystems that do not support memory mapping, files are read into memory.
"""

import re
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

from codeledger.llm.succinct import Arrays


def write_arrays(path: str, arrays: Arrays) -> None:
    """Write the arrays to a file atomically, even with concurrent attempts of the same task."""
    fs, path = _resolve_filesystem(path)
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    tmp_path = f"{path}.{uuid4().hex}"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(tmp_path, path)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    fs, path = _resolve_filesystem(path)
    with fs.open_input_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def exists(path: str) -> bool:
    fs, path = _resolve_filesystem(path)
    return fs.get_file_info(path).type != FileType.NotFound


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    path = re.sub("^file:(//)?", "", path)
    if "://" in path:
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return LocalFileSystem(use_mmap=True), path
