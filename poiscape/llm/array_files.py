"""Integer array serialization: memory-mappable files and compression for shuffles."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import zstandard

from poiscape.task_files import create_file, open_file

_ALIGNMENT = 8


def write_arrays(folder: str, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write a length-prefixed JSON header and the raw arrays, each aligned to 8 bytes."""
    metadata = [
        (array_name, array.dtype.str, len(array))
        for array_name, array in arrays.items()
    ]
    header = json.dumps(metadata).encode()
    length_prefix = len(header).to_bytes(_ALIGNMENT, "little")
    with create_file(folder, name) as file:
        for part in (length_prefix, header, *map(np.ndarray.tobytes, arrays.values())):
            file.write(part + bytes(-len(part) % _ALIGNMENT))


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays, memory-mapped if on a mounted file system."""
    with open_file(folder, name) as file:
        buffer = file.read_buffer()
    offset = _ALIGNMENT + int.from_bytes(buffer[:_ALIGNMENT].to_pybytes(), "little")
    arrays = {}
    for array_name, dtype, length in json.loads(buffer[_ALIGNMENT:offset].to_pybytes()):
        offset += -offset % _ALIGNMENT
        arrays[array_name] = np.frombuffer(buffer, dtype, length, offset)
        offset += arrays[array_name].nbytes
    return arrays


def write_manifest(folder: str, metadata: Mapping[str, object]) -> None:
    """Write a manifest that marks the folder as complete and stores metadata for readers."""
    with create_file(f"{folder}/manifest", "manifest.json") as file:
        file.write(json.dumps(metadata).encode())


def read_manifest(folder: str) -> dict:
    with open_file(f"{folder}/manifest", "manifest.json") as file:
        return json.loads(file.read())


def compress_matrix(columns: np.ndarray) -> bytes:
    """Compress a k x n matrix of integers.

    Each column is stored as offsets from its minimum (frame-of-reference encoding), and each byte
    plane of the offsets is entropy-coded separately. Word ids then take about two bytes in a
    shuffle, versus five or six as a Spark row field, and a constant column needs no payload.
    """
    n = columns.shape[1]
    min_values = columns.min(axis=1) if n else np.zeros(len(columns), columns.dtype)
    offsets = np.subtract(columns, min_values[:, np.newaxis], order="C")
    byte_widths = [
        (span.bit_length() + 7) // 8 for span in offsets.max(axis=1, initial=0).tolist()
    ]
    header = np.array(
        [(ord(columns.dtype.char), n), *zip(min_values.tolist(), byte_widths)], "<i8"
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(n * sum(byte_widths))
    parts = [bytes([len(header)]), header.tobytes()]
    for column, byte_width in zip(offsets.view(np.uint8), byte_widths):
        for byte_index in range(byte_width):
            parts.append(
                compressor.compress(column[byte_index :: columns.itemsize].copy())
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def decompress_matrix(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_matrix`."""
    header = np.frombuffer(compressed, "<i8", 2 * compressed[0], offset=1)
    (type_code, n), *column_metadata = header.reshape(-1, 2).tolist()
    planes = np.frombuffer(
        zstandard.decompress(compressed[1 + header.nbytes :]), np.uint8
    )
    columns = np.zeros((len(column_metadata), n), chr(type_code))
    for column, (min_value, byte_width) in zip(columns, column_metadata):
        for byte_index in range(byte_width):
            column.view(np.uint8)[byte_index :: columns.itemsize], planes = (
                planes[:n],
                planes[n:],
            )
        column += min_value
    return columns
