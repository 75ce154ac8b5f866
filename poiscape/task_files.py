"""Files that tasks read and write themselves, on shared mounts, HDFS or object stores."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Hadoop writes local paths as ``file:/a b``, with one slash and without escapes."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete, so a task can be run again.

    A lost task leaves at most a file in the subfolder ``.unfinished``, which no reader sees.
    """
    files, folder = _resolve_path(folder)
    files.create_dir(f"{folder}/.unfinished")
    draft = f"{folder}/.unfinished/{uuid.uuid4().hex}"
    with files.open_output_stream(draft, compression=None) as stream:
        yield stream
    files.move(draft, f"{folder}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped on a mount, by ranged reads elsewhere."""
    files, folder = _resolve_path(folder)
    if isinstance(files, fs.LocalFileSystem):
        return pa.memory_map(f"{folder}/{name}")
    return files.open_input_file(f"{folder}/{name}")


def can_reach(path: str) -> bool:
    """Whether PyArrow can open an existing path."""
    try:
        files, path = _resolve_path(path)
        return files.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def get_file_size(path: str) -> int | None:
    """The length of a file, or None for a folder."""
    files, path = _resolve_path(path)
    return files.get_file_info(path).size


def list_folder(folder: str) -> list[tuple[str, int | None]]:
    """The name and :func:`file_size` of everything directly inside a folder."""
    files, folder = _resolve_path(folder)
    return [
        (each.base_name, each.size)
        for each in files.get_file_info(fs.FileSelector(folder))
    ]
