"""Read and write uncompressed tar archives."""

from __future__ import annotations

import tarfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple, TypeVar

from duologue.codecs import DecodeError

END_MARKER = bytes(2 * tarfile.BLOCKSIZE)

Value = TypeVar("Value")


class TarMember(NamedTuple):
    """The name, data offset and size of a regular file in a tar archive."""

    name: str
    offset: int
    size: int


def iter_members(stream: BinaryIO) -> Iterator[TarMember]:
    """Scan a tar archive sequentially, yielding each regular file for the caller to read.

    A valid archive has an end marker, contains only regular files and directories, and has no paths
    that could escape the extraction directory. Anything else raises ``DecodeError``, possibly after
    the last member, so callers must not emit results until iteration completes.
    """
    reader = _LastBlockReader(stream)
    try:
        with tarfile.open(
            fileobj=reader, mode="r:", encoding="utf-8", errors="replace"
        ) as tar:
            for entry in tar:
                if entry.name.startswith("/") or ".." in entry.name.split("/"):
                    raise DecodeError(f"{entry.name!r} leads out of the folder")
                if entry.isreg() and not entry.issparse() and entry.size >= 0:
                    yield TarMember(
                        entry.name.removeprefix("./"), entry.offset_data, entry.size
                    )
                elif not entry.isdir():
                    raise DecodeError(
                        f"{entry.name!r} is neither a file nor a directory"
                    )
    except DecodeError:
        raise
    except (tarfile.TarError, ValueError, OverflowError) as error:
        raise DecodeError(f"not a whole tar file: {error}") from error
    trailer = reader.last_read + stream.read(tarfile.BLOCKSIZE)
    if trailer != END_MARKER or stream.tell() != tar.offset + len(END_MARKER):
        raise DecodeError("not a whole tar file: no end marker")


def deduplicate_members(members: Iterable[TarMember]) -> list[TarMember]:
    """Return the last member with each name, in archive order."""
    return sorted(
        {member.name: member for member in members}.values(), key=lambda m: m.offset
    )


def index_members(stream: BinaryIO) -> list[TarMember]:
    """List a valid archive's files from headers only, keeping the last occurrence of each name."""
    return deduplicate_members(iter_members(stream))


def encode_member(name: str, size: int, blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Encode a tar member with no timestamp or owner. Write ``END_MARKER`` after the last member."""
    entry = tarfile.TarInfo(name)
    entry.size = size
    yield entry.tobuf(tarfile.PAX_FORMAT, "utf-8")
    yield from blocks
    yield bytes(-size % tarfile.BLOCKSIZE)


def split_member_name(name: str) -> tuple[str, str | None]:
    """Split a member name into sample key and extension at the first dot in its basename."""
    dot = name.find(".", name.rfind("/") + 1)
    return (name[:dot], name[dot + 1 :]) if dot >= 0 else (name, None)


def group_samples(values: Mapping[TarMember, Value]) -> dict[str, dict[str, Value]]:
    """Group member values by sample key and extension, skipping members with no extension."""
    samples = defaultdict(dict)
    for member, value in values.items():
        key, extension = split_member_name(member.name)
        if extension is not None:
            samples[key][extension] = value
    return samples


class _LastBlockReader:
    """Stream wrapper that retains the last block read, since some streams cannot seek backward."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.seek = stream.seek
        self.tell = stream.tell
        self.last_read = b""

    def read(self, size: int) -> bytes:
        self.last_read = self._stream.read(size)
        return self.last_read
