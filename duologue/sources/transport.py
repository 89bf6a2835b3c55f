"""Open and read the body of a stored file inside a task.

A body is either the bytes themselves or a URI: a filesystem location or an HTTP URL,
optionally restricted to a byte range. URIs are not percent-encoded.
"""

from __future__ import annotations

import io
import random
import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from http.client import HTTPException
from time import sleep, time
from typing import BinaryIO, NamedTuple, TypeVar

from duologue.common.filesystem import is_http_url, resolve
from duologue.sources import web

Body = bytes | str | None
Result = TypeVar("Result")

# A store may return either 403 or 404 for an optional object that was never published.
MISSING_STATUSES = (403, 404)
RETRY_PAUSES_SECONDS = (0.5, 2.0)
# Total backoff budget for one request when the server is throttling.
MAX_RETRY_WAIT_SECONDS = 900

PROBLEM_SCHEMA = "problem string, can_retry boolean"

_BLOCK_BYTES = 4 << 20
# Reading and discarding up to this many bytes is cheaper than reconnecting.
_MAX_SKIP_BYTES = 1 << 20
_RANGE = re.compile(r"(.*)#bytes=([0-9]+)\+([0-9]+)", re.DOTALL)


class FetchError(Exception):
    """A body could not be fetched; ``status`` is the HTTP status code, if any."""

    def __init__(self, message: str, status: int | None = None):
        super().__init__(message)
        self.status = status


class ObjectMissing(FetchError):
    """The object does not exist in the store."""


class TransferFailed(FetchError):
    """The object may exist, but the transfer failed."""


class _HttpStatusError(HTTPException):
    """An unsuccessful response. ``wait`` is the delay in seconds if the server asks for a retry."""

    def __init__(self, response: web.Response):
        super().__init__(f"status {response.status}")
        self.status, self.wait = response.status, None
        retry_after = response.headers.get("Retry-After", "").strip()
        if retry_after.isdecimal():
            self.wait = float(retry_after)
        elif retry_date := parsedate_tz(retry_after):
            self.wait = mktime_tz(retry_date) - time()
        elif self.status == HTTPStatus.TOO_MANY_REQUESTS:
            self.wait = 0.0


class ObjectMetadata(NamedTuple):
    """An object's ``size``, a ``version`` that changes on modification, and byte-range support.

    ``size`` and ``version`` are None if the store does not report them.
    """

    size: int | None
    version: str | None
    has_ranges: bool


def describe_problem(error: Exception) -> dict[str, object]:
    """Return the ``PROBLEM_SCHEMA`` fields for an error. Only failed transfers are retryable."""
    return {"problem": str(error), "can_retry": isinstance(error, TransferFailed)}


def slice_body(body: bytes | str, offset: int, size: int) -> bytes | str:
    """Restrict a body to a byte range, such as a file embedded in another."""
    if isinstance(body, bytes):
        return body[offset : offset + size]
    return f"{body}#bytes={offset}+{size}"


def strip_byte_range(sliced_uri: str) -> str:
    """Return the URI without the byte range added by ``slice_body``."""
    return _RANGE.fullmatch(sliced_uri)[1]


def open_body(body: Body, status: int | None = 200) -> BinaryIO:
    """Open a body as a seekable stream. ``status`` is the HTTP status the store reported for it."""
    if status in MISSING_STATUSES:
        raise ObjectMissing(f"status {status}", status)
    if status != 200 or body is None:
        raise TransferFailed(
            "no content" if status == 200 else f"status {status}", status
        )
    if isinstance(body, bytes):
        return io.BytesIO(body)
    if range_match := _RANGE.fullmatch(body):
        return io.BufferedReader(
            _ResumableReader(range_match[1], int(range_match[2]), int(range_match[3]))
        )
    return io.BufferedReader(_ResumableReader(body, 0, None))


def open_if_exists(body: Body) -> AbstractContextManager[BinaryIO | None]:
    """Open a file for a scan, yielding None if its body is null or it was deleted after listing.

    A failed transfer still raises, so Spark retries the task and a valid file is never reported
    as corrupt.
    """
    try:
        return nullcontext() if body is None else open_body(body)
    except ObjectMissing:
        return nullcontext()


def has_ranges(stream: BinaryIO) -> bool:
    """Return whether a stream opened on an unsliced body supports byte-range reads."""
    return isinstance(stream, io.BytesIO) or stream.raw.has_ranges()


def read_body(body: Body, status: int | None = 200) -> bytes:
    """Read an entire body into memory."""
    with open_body(body, status) as stream:
        return stream.read()


def read_blocks(
    stream: BinaryIO, offset: int = 0, size: int | None = None
) -> Iterator[bytes]:
    """Yield blocks of a few megabytes from ``offset``, up to ``size`` bytes or until EOF."""
    stream.seek(offset)
    remaining = float("inf") if size is None else size
    while remaining and (block := stream.read(min(remaining, _BLOCK_BYTES))):
        remaining -= len(block)
        yield block


def stat_object(uri: str) -> ObjectMetadata:
    """Return an object's metadata without downloading it."""
    return _with_retries(lambda: _stat_object(uri))


def probe(uri: str) -> tuple[int | None, int | None]:
    """Return an object's HTTP status (None if no response) and size without downloading it."""
    try:
        return 200, stat_object(uri).size
    except FetchError as error:
        return error.status, None


class _ResumableReader(io.RawIOBase):
    """A reader that serves sequential reads from one request and resumes after a disconnect.

    Only a backward seek, or a long forward seek on a server with range support, issues a new
    request. Without range support, the download restarts and bytes before the offset are discarded.
    """

    _stream = None

    def __init__(self, uri: str, start: int, size: int | None):
        self._address = uri
        self._start = start
        self._size = size
        self._end = None if size is None else start + size
        self._position = 0
        self._stream_at = 0
        self._object = None
        if size is None:
            _with_retries(self._connect)
            self._size = self._object.size

    def has_ranges(self) -> bool:
        return self._object.has_ranges and self._size is not None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = (0, self._position, self._size)[whence]
        if origin is None:
            raise TransferFailed("the server does not tell the size")
        self._position = origin + offset
        return self._position

    def readinto(self, buffer) -> int:
        remaining = len(buffer) if self._size is None else self._size - self._position
        if remaining <= 0:
            return 0
        block = _with_retries(lambda: self._read(min(remaining, len(buffer))))
        buffer[: len(block)] = block
        self._position += len(block)
        return len(block)

    def readall(self) -> bytes:
        return b"".join(
            iter(lambda: self.read(min(self._size or 1 << 16, _BLOCK_BYTES)), b"")
        )

    def close(self) -> None:
        self._disconnect()
        super().close()

    def _read(self, size: int) -> bytes:
        target_offset = self._start + self._position
        try:
            if not self._can_reach(target_offset):
                self._connect()
            if not isinstance(self._stream, web.Response):
                self._stream_at = self._stream.seek(target_offset)
            while skip_bytes := target_offset - self._stream_at:
                if not self._take(min(skip_bytes, _MAX_SKIP_BYTES)):
                    break
            return self._take(size)
        except (OSError, HTTPException):
            self._disconnect()
            raise

    def _take(self, size: int) -> bytes:
        block = self._stream.read(size)
        if not block and self._size is not None:
            raise ConnectionError("the transfer ended early")
        self._stream_at += len(block)
        return block

    def _can_reach(self, offset: int) -> bool:
        if not isinstance(self._stream, web.Response):
            return self._stream is not None
        skip_bytes = offset - self._stream_at
        return skip_bytes >= 0 and (
            skip_bytes <= _MAX_SKIP_BYTES or not self._object.has_ranges
        )

    def _connect(self) -> None:
        self._disconnect()
        offset = self._start + self._position
        previous_metadata = self._object
        self._stream, self._stream_at, self._object = _open(
            self._address, offset, self._end
        )
        if previous_metadata and previous_metadata.version != self._object.version:
            raise TransferFailed("the object changed during the transfer")

    def _disconnect(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._stream = None


def _open(
    uri: str, start: int = 0, end: int | None = None, method: str = "GET"
) -> tuple[BinaryIO, int, ObjectMetadata]:
    """Return a stream positioned at or before ``start``, its offset, and the object's metadata."""
    if not is_http_url(uri):
        filesystem, path = resolve(uri)
        file = filesystem.open_input_file(path)
        return file, 0, ObjectMetadata(file.size(), None, True)
    request_headers = (
        {"Range": f"bytes={start}-{end - 1 if end else ''}"} if start or end else {}
    )
    response = web.request(method, uri, request_headers)
    response_headers = response.headers
    range_match = re.fullmatch(
        r"bytes ([0-9]+)-[0-9]+/(?:([0-9]+)|\*)",
        response_headers.get("Content-Range", ""),
    )
    is_partial = (
        response.status == HTTPStatus.PARTIAL_CONTENT
        and range_match
        and int(range_match[1]) == start
    )
    if response.status != HTTPStatus.OK and not is_partial:
        response.close()
        raise _HttpStatusError(response)
    size = range_match[2] if is_partial else response_headers.get("Content-Length")
    has_ranges = (
        bool(is_partial)
        or response_headers.get("Accept-Ranges") == "bytes"
        and not request_headers
    )
    metadata = ObjectMetadata(
        size and int(size),
        response_headers.get("ETag", response_headers.get("Last-Modified")),
        has_ranges,
    )
    return response, start if is_partial else 0, metadata


def _stat_object(uri: str) -> ObjectMetadata:
    stream, _, metadata = _open(uri, method="HEAD")
    stream.close()
    if is_http_url(uri):
        return metadata
    filesystem, path = resolve(uri)
    return metadata._replace(version=str(filesystem.get_file_info(path).mtime_ns))


def _with_retries(operation: Callable[[], Result]) -> Result:
    """Run ``operation``, retrying a few times on failure and for much longer when throttled."""
    retry_delays = list(RETRY_PAUSES_SECONDS)
    total_wait = 0.0
    while True:
        try:
            return operation()
        except (FileNotFoundError, NotADirectoryError) as error:
            raise ObjectMissing("no such file", 404) from error
        except (OSError, HTTPException, ValueError) as error:
            status, retry_after = getattr(error, "status", None), getattr(
                error, "wait", None
            )
            if status in MISSING_STATUSES:
                raise ObjectMissing(f"status {status}", status) from error
            if (
                retry_after is not None
                and total_wait + retry_after < MAX_RETRY_WAIT_SECONDS
            ):
                # Back off exponentially, with jitter so that tasks do not all retry at once.
                delay = max(retry_after, min(total_wait, 30), 0.5) * random.uniform(
                    1, 1.5
                )
                total_wait += delay
            elif (
                retry_after is None
                and retry_delays
                and status != HTTPStatus.UNAUTHORIZED
            ):
                delay = retry_delays.pop(0)
            else:
                raise TransferFailed(str(error), status) from error
        sleep(delay)
