"""A fake HTTP server implemented by replacing each connection's socket. No port is opened.

The served files, behaviour settings and request log are stored in a directory, so the test and all
Python tasks share them. All host names and tokens are fictitious.
"""

from __future__ import annotations

import io
import json
import os
import re
import uuid
import zlib
from functools import partial
from http.client import HTTPConnection
from pathlib import Path
from urllib.parse import unquote

from pyspark import TaskContext

from duologue.common import tasks
from duologue.sources import csv_files, transport, web
from tests.support.corpus import write_tree

BASE_URL = "https://store.invalid"


class FakeSite:
    """Configure the files and response behaviour shared by all fake hosts.

    ``answers`` maps a path to a status (or ``timeout``) and headers. ``busy`` is the number of
    initial requests per path that get HTTP 429. ``cut_after`` truncates each response body,
    ``fail_from`` returns HTTP 500 for ranges starting at or after that byte offset, and ``die_at``
    kills the first attempt of a task that requests a range starting at that offset.
    """

    def __init__(self, folder: Path):
        self.folder = folder
        self._behaviour = {"answers": {}, "ranges": True, "busy": 0, "retry_after": "0"}
        self.publish({})

    def publish(self, files: dict[str, bytes], **behaviour: object) -> None:
        """Add or replace files, update the behaviour settings, and reset the request log."""
        self._behaviour |= behaviour
        state_files = {
            "behaviour.json": json.dumps(self._behaviour).encode(),
            "log": b"",
        }
        write_tree(
            self.folder,
            state_files | {f"files/{path}": data for path, data in files.items()},
        )

    def requests(self, method: str | None = None) -> list[dict]:
        """Return the requests logged since the last ``publish``, optionally filtered by method."""
        return [
            request
            for request in _read_request_log(self.folder)
            if method in (None, request["method"])
        ]

    def connect(self, monkeypatch) -> None:
        """Route requests from the driver, and from the tasks of jobs it builds, to this site."""
        monkeypatch.setattr(
            web, "CONNECTIONS", {"https": partial(_FakeConnection, self.folder)}
        )
        monkeypatch.setattr(web, "getproxies", dict)
        monkeypatch.setattr(transport, "RETRY_PAUSES_SECONDS", (0, 0))
        monkeypatch.setattr(
            tasks, "record_batches", partial(_run_task_with_fake_site, self.folder)
        )
        monkeypatch.setattr(
            csv_files, "_read_records", partial(_run_scan_with_fake_site, self.folder)
        )
        web._idle_connections.clear()


def _connect_worker(folder: Path) -> None:
    web.CONNECTIONS, web.getproxies = {"https": partial(_FakeConnection, folder)}, dict
    transport.RETRY_PAUSES_SECONDS = (0, 0)
    web._idle_connections.clear()


def _run_task_with_fake_site(folder: Path, *arguments):
    _connect_worker(folder)
    return tasks.record_batches(*arguments)


def _run_scan_with_fake_site(folder: Path, batches, header: list[str]):
    _connect_worker(folder)
    return csv_files._read_records(batches, header)


def _read_request_log(folder: Path) -> list[dict]:
    return [json.loads(line) for line in (folder / "log").read_text().split("\n")[:-1]]


class _FakeConnection(HTTPConnection):
    def __init__(self, folder: Path, host: str, timeout: float):
        super().__init__(host, timeout=timeout)
        self._folder = folder

    def connect(self) -> None:
        self.sock = _FakeSocket(self._folder)


class _FakeSocket:
    def __init__(self, folder: Path):
        self._folder = folder
        self._name = uuid.uuid4().hex
        self._answer = b""
        self._used = 0

    def sendall(self, data: bytes) -> None:
        request_line, *header_lines = data.decode().strip().split("\r\n")
        method, target, _ = request_line.split()
        behaviour = json.loads((self._folder / "behaviour.json").read_text())
        self._used += 1
        if self._used > behaviour.get("requests_per_connection", self._used):
            raise ConnectionResetError
        task_context = TaskContext.get()
        request = dict(line.split(": ", 1) for line in header_lines) | {
            "method": method,
            "target": target,
            "connection": self._name,
            "task": task_context and task_context.taskAttemptId(),
        }
        status, headers, body = self._serve(request, behaviour)
        with (self._folder / "log").open("a") as log:
            log.write(json.dumps(request | {"status": status}) + "\n")
        if status == "timeout":
            raise TimeoutError("timed out")
        header_block = "".join(
            f"{k}: {v}\r\n" for k, v in {"Content-Length": len(body), **headers}.items()
        )
        payload = b"" if method == "HEAD" else body[: behaviour.get("cut_after")]
        self._answer = (
            f"HTTP/1.1 {status} Made up\r\n{header_block}\r\n".encode() + payload
        )

    def makefile(self, _: str) -> io.BytesIO:
        return io.BytesIO(self._answer)

    def close(self) -> None:
        self._answer = b""

    def _serve(self, request: dict, behaviour: dict) -> tuple[int | str, dict, bytes]:
        path = unquote(request["target"].partition("?")[0])[1:]
        if behaviour.get("token") not in (None, request.get("Authorization")):
            return 401, {}, b"who are you?"
        if behaviour["busy"]:
            prior_attempts = sum(
                entry["target"] == request["target"]
                for entry in _read_request_log(self._folder)
            )
            if prior_attempts < behaviour["busy"]:
                return 429, {"Retry-After": behaviour["retry_after"]}, b"slow down"
        if path in behaviour["answers"]:
            return *behaviour["answers"][path], b"an error page"
        if not (file := self._folder / "files" / path).is_file():
            return 403, {}, b"no such key"
        body = file.read_bytes()
        headers = {"ETag": zlib.crc32(body)}
        if not behaviour["ranges"]:
            return 200, headers, body
        if not (
            range_match := re.fullmatch(r"bytes=(\d+)-(\d*)", request.get("Range", ""))
        ):
            return 200, headers | {"Accept-Ranges": "bytes"}, body
        start = int(range_match[1])
        end = int(range_match[2] or len(body) - 1)
        if start == behaviour.get("die_at") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        if start >= (behaviour.get("fail_from") or len(body)):
            return 500, {}, b"an error page"
        headers["Content-Range"] = f"bytes {start}-{end}/{len(body)}"
        return 206, headers, body[start : end + 1]
