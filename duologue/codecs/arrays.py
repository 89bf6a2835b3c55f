"""NPY and NPZ codecs for numeric and boolean arrays. Pickled objects are never loaded."""

from __future__ import annotations

import io
import lzma
import math
import tokenize
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import BinaryIO

import numpy as np
from numpy.lib import format as npy

from duologue.codecs import DecodeError

_HEADER_ERRORS = (ValueError, TypeError, IndexError, SyntaxError, tokenize.TokenError)
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MAX_AXIS_LENGTH = 2**31 - 1


def decode_npy(content: bytes) -> np.ndarray:
    """Decode NPY bytes into a zero-copy array view with at least one dimension."""
    preamble_size = 10 if content[6:7] == b"\x01" else 12
    offset = preamble_size + int.from_bytes(content[8:preamble_size], "little")
    shape, column_major, dtype = _parse_header(content[:offset])
    count = math.prod(shape)
    if len(content) < offset + count * dtype.itemsize:
        raise DecodeError("the array is cut short")
    values = np.frombuffer(content, dtype, count, offset)
    return values.reshape(shape, order="F" if column_major else "C")


def downcast_tensor(tensor: np.ndarray) -> np.ndarray:
    """Return the tensor in row-major, little-endian form, downcasting float64 to float32."""
    dtype = (
        np.dtype("<f4") if tensor.dtype.char == "d" else tensor.dtype.newbyteorder("<")
    )
    if dtype == tensor.dtype and tensor.flags.c_contiguous:
        return tensor
    with np.errstate(over="ignore", invalid="ignore"):
        return np.ascontiguousarray(tensor, dtype)


@lru_cache
def type_name(dtype: np.dtype) -> str:
    """Return the dtype name, e.g. ``float32``. Cached because NumPy recomputes it on each access."""
    return dtype.name


def decode_npz(stream: BinaryIO) -> Iterator[tuple[str, np.ndarray]]:
    """Lazily yield ``(key, tensor)`` pairs from an NPZ file, sorted by key."""
    try:
        with zipfile.ZipFile(stream) as archive:
            if not all(name.endswith(".npy") for name in archive.namelist()):
                raise DecodeError("a member is no NPY file")
            for key in sorted(
                {name.removesuffix(".npy") for name in archive.namelist()}
            ):
                yield key, decode_npy(archive.read(f"{key}.npy"))
    except _ZIP_ERRORS as error:
        raise DecodeError(f"not an NPZ file: {error}") from error


def encode_npz(tensors: Mapping[str, np.ndarray]) -> bytes:
    """Encode tensors in row-major order as an uncompressed NPZ file. Output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for key, tensor in sorted(tensors.items()):
            header = _encode_header(tensor.dtype.str, tensor.shape)
            archive.writestr(zipfile.ZipInfo(f"{key}.npy"), header + tensor.tobytes())
    return buffer.getvalue()


# Cached: parsing a header costs more than creating the array view, and there are few distinct headers.
@lru_cache(maxsize=4096)
def _parse_header(header: bytes) -> tuple[tuple[int, ...], bool, np.dtype]:
    stream = io.BytesIO(header)
    try:
        major, _ = npy.read_magic(stream)
        read_header = (
            npy.read_array_header_1_0 if major == 1 else npy.read_array_header_2_0
        )
        shape, column_major, dtype = read_header(stream)
    except _HEADER_ERRORS as error:
        raise DecodeError("not an NPY file") from error
    if dtype.kind not in "biuf" or not shape or min(shape) < 0:
        raise DecodeError("not an array of numbers or booleans")
    if max(shape) > _MAX_AXIS_LENGTH:
        raise DecodeError("an axis has 2^31 or more items, the limit of a Spark array")
    return shape, column_major, dtype


@lru_cache(maxsize=4096)
def _encode_header(dtype: str, shape: tuple[int, ...]) -> bytes:
    header = io.BytesIO()
    npy.write_array_header_1_0(
        header, {"descr": dtype, "fortran_order": False, "shape": shape}
    )
    return header.getvalue()
