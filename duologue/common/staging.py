"""Atomic file writes that tolerate task failures and duplicate task attempts."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO, NamedTuple

from pyarrow import fs

from duologue.common.filesystem import (
    MANIFEST,
    STAGING_PREFIX,
    STARTED,
    is_uncommitted,
    resolve,
)

WITHDRAWN = "withdrawn"

_MAX_NAME_BYTES = 255
_BLOCK_BYTES = 4 << 20


class UnsafePathError(ValueError):
    """A path derived from data cannot be written inside the target directory."""


class StagedFolder(NamedTuple):
    """A staged directory's ``path`` and its file sizes, keyed by name."""

    path: str
    sizes: dict[str, int]


def validate_relative_path(rel_path: str) -> None:
    """Reject a path that escapes its directory or is not a valid file system path."""
    parts = rel_path.split("/")
    if parts[0] == "" or parts[-1] in ("", ".") or ".." in parts or "\0" in rel_path:
        raise UnsafePathError(f"cannot write {rel_path!r} inside the target")
    if any(len(part.encode()) > _MAX_NAME_BYTES for part in parts):
        raise UnsafePathError(
            f"{rel_path!r} has a name of over 255 bytes, the limit of file systems"
        )


class Staging:
    """A private staging directory under ``root`` that holds output until it is published.

    The directory is created on first use and deleted on exit; nothing else is ever deleted.
    """

    def __init__(self, root: str):
        self.location = root
        self.filesystem, self.root = resolve(root)
        self.name = STAGING_PREFIX + uuid.uuid4().hex
        self._reserved = 0
        self._pending: dict[str, str] = {}

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_) -> None:
        if self._reserved:
            self.filesystem.delete_dir(f"{self.root}/{self.name}")

    def reserve(self) -> str:
        """Return an unused path in the staging directory, relative to the root."""
        if not self._reserved:
            self.filesystem.create_dir(f"{self.root}/{self.name}")
        self._reserved += 1
        return f"{self.name}/{self._reserved}"

    def adopt(self, staged_path: str, rel_path: str) -> None:
        """Register a completed staged file to be moved to ``rel_path`` on the next ``publish``."""
        self._pending[rel_path] = staged_path

    @contextmanager
    def create(self, rel_path: str) -> Iterator[BinaryIO]:
        """Open a staged file that is moved to ``rel_path`` on the next ``publish``."""
        validate_relative_path(rel_path)
        staged_path = self.reserve()
        with self._open(staged_path) as stream:
            yield stream
        self.adopt(staged_path, rel_path)

    def keep(self, chunks: Iterable[bytes]) -> str:
        """Write a temporary file, deleted with the staging directory, and return its location."""
        staged_path = self.reserve()
        with self._open(staged_path) as stream:
            stream.writelines(chunks)
        return f"{self.location}/{staged_path}"

    def write(self, rel_path: str, content: bytes) -> None:
        """Stage a file from in-memory bytes."""
        with self.create(rel_path) as stream:
            stream.write(content)

    def publish(self) -> None:
        """Rename the staged files into place in write order, overwriting existing files."""
        for rel_path, staged_path in self._pending.items():
            self._move(staged_path, rel_path)
        self._pending.clear()

    def discard(self) -> None:
        """Clear the list of pending files without publishing them."""
        self._pending.clear()

    @contextmanager
    def stage_folder(
        self, files: Iterable[tuple[str, Iterable[bytes]]]
    ) -> Iterator[StagedFolder]:
        """Stream named files into a staged directory. For duplicate names, the last file is kept.

        Anything still unpublished on exit is deleted.
        """
        staged = StagedFolder(self.reserve(), {})
        dirs = set()
        self.filesystem.create_dir(f"{self.root}/{staged.path}")
        try:
            for name, chunks in files:
                validate_relative_path(name)
                name = posixpath.normpath(name)
                dirs |= (parents := _parent_dirs([name]))
                if name in dirs or not parents.isdisjoint(staged.sizes):
                    raise UnsafePathError("a name is used for both a file and a folder")
                if posixpath.basename(name) in (STARTED, MANIFEST):
                    raise UnsafePathError(
                        f"{name!r} is a name that marks the state of a folder"
                    )
                if parents:
                    self.filesystem.create_dir(
                        f"{self.root}/{staged.path}/{max(parents)}"
                    )
                with self._open(f"{staged.path}/{name}") as stream:
                    staged.sizes[name] = sum(map(stream.write, chunks))
            yield staged
        finally:
            if self._info(staged.path).type == fs.FileType.Directory:
                self.filesystem.delete_dir(f"{self.root}/{staged.path}")

    def publish_folder(
        self, staged: StagedFolder, rel_path: str, rename: bool = True
    ) -> bool:
        """Publish a directory atomically. If a committed one exists, keep it and return False.

        Uses a directory rename. If that fails, as on object stores, or ``rename`` is False, writes
        a start marker, moves the files individually and commits them with a manifest.
        """
        validate_relative_path(rel_path)
        if not staged.sizes or self.is_occupied(rel_path):
            return not staged.sizes
        if rename and not self.has_file(f"{rel_path}/{STARTED}"):
            try:
                self._move(staged.path, rel_path)
                return True
            except (OSError, NotImplementedError):
                # Another attempt at the same task may have committed in the meantime.
                if self.is_occupied(rel_path):
                    return False
        self.discard()
        self.write(f"{rel_path}/{STARTED}", b"")
        self._adopt_all(staged, rel_path, staged.sizes)
        self.write(f"{rel_path}/{MANIFEST}", json.dumps(staged.sizes).encode())
        self.publish()
        return True

    def publish_into(
        self, staged: StagedFolder, rel_path: str, names: Iterable[str]
    ) -> None:
        """Publish the named staged files into a directory in order, overwriting existing files."""
        validate_relative_path(rel_path)
        self.discard()
        self._adopt_all(staged, rel_path, map(posixpath.normpath, names))
        self.publish()

    def differing(self, staged: StagedFolder, rel_path: str) -> list[str]:
        """List the staged files that are missing from a directory or differ in content."""
        paths = {
            name: (f"{staged.path}/{name}", f"{rel_path}/{name}")
            for name in staged.sizes
        }
        return [name for name, pair in paths.items() if not self._are_equal(*pair)]

    def withdraw(self, *rel_paths: str) -> None:
        """Move files, if they exist, into a new subdirectory of ``withdrawn``."""
        for rel_path in rel_paths:
            with suppress(UnsafePathError):
                if self.has_file(rel_path):
                    attempt_id = self.name.removeprefix(STAGING_PREFIX)
                    self._move(rel_path, f"{WITHDRAWN}/{attempt_id}/{rel_path}")

    def has_file(self, rel_path: str) -> bool:
        """Check whether a file exists at ``rel_path``."""
        validate_relative_path(rel_path)
        return self._info(rel_path).is_file

    def is_occupied(self, rel_path: str) -> bool:
        """Check whether a directory contains a file at any depth and has no pending commit."""
        selector = fs.FileSelector(
            f"{self.root}/{rel_path}", allow_not_found=True, recursive=True
        )
        names = {
            file.base_name
            for file in self.filesystem.get_file_info(selector)
            if file.is_file
        }
        return bool(names) and not is_uncommitted(names)

    def _adopt_all(
        self, staged: StagedFolder, rel_path: str, names: Iterable[str]
    ) -> None:
        paths = {posixpath.normpath(f"{rel_path}/{name}"): name for name in names}
        conflicting_types = dict.fromkeys(_parent_dirs(paths), fs.FileType.File)
        conflicting_types |= dict.fromkeys(paths, fs.FileType.Directory)
        for path, file_type in conflicting_types.items():
            if self._info(path).type == file_type:
                self.discard()
                raise UnsafePathError(f"{path!r} is in the way")
        for path, name in paths.items():
            self.adopt(f"{staged.path}/{name}", path)

    def _are_equal(self, staged_path: str, rel_path: str) -> bool:
        if (
            not self.has_file(rel_path)
            or self._info(rel_path).size != self._info(staged_path).size
        ):
            return False
        open_file = self.filesystem.open_input_file
        with open_file(f"{self.root}/{staged_path}") as new, open_file(
            f"{self.root}/{rel_path}"
        ) as old:
            chunks = iter(lambda: new.read(_BLOCK_BYTES), b"")
            return all(old.read(len(chunk)) == chunk for chunk in chunks)

    def _info(self, rel_path: str) -> fs.FileInfo:
        return self.filesystem.get_file_info(f"{self.root}/{rel_path}")

    def _open(self, staged_path: str) -> BinaryIO:
        return self.filesystem.open_output_stream(
            f"{self.root}/{staged_path}", compression=None
        )

    def _move(self, source_path: str, rel_path: str) -> None:
        destination = f"{self.root}/{rel_path}"
        self.filesystem.create_dir(posixpath.dirname(destination))
        self.filesystem.move(f"{self.root}/{source_path}", destination)


@contextmanager
def create_unique(prefix: str) -> Iterator[tuple[str, BinaryIO]]:
    """Yield a new file's location and stream, for tasks that write into their job's ``Staging``."""
    location = f"{prefix}-{uuid.uuid4().hex}"
    filesystem, path = resolve(location)
    with filesystem.open_output_stream(path, None, buffer_size=1 << 20) as stream:
        yield location, stream


def write_file_atomic(location: str, content: bytes) -> None:
    """Atomically create or overwrite a small file."""
    directory, name = posixpath.split(location)
    with Staging(directory) as staging:
        staging.write(name, content)
        staging.publish()


def _parent_dirs(paths: Iterable[str]) -> set[str]:
    return {path[:i] for path in paths for i, char in enumerate(path) if char == "/"}
