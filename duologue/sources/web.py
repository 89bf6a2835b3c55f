"""HTTP client for Spark tasks, with keep-alive connections pooled across requests."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from contextlib import suppress
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import SplitResult, quote, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

from pyspark import TaskContext
from pyspark.sql import SparkSession

# Spark propagates its config to every task, and redacts entries with "secret" in the key from logs.
HEADERS_SETTING = "spark.duologue.http.secretHeaders"
TIMEOUT_SECONDS = 10

CONNECTIONS = {"http": HTTPConnection, "https": HTTPSConnection}

_REDIRECTS = (301, 302, 303, 307, 308)
_MOST_REDIRECTS = 10
# Draining up to this many bytes of an unread response is cheaper than reconnecting.
_DRAIN_BYTES = 256 << 10

_idle_connections: dict[str, list[HTTPConnection]] = defaultdict(list)


def set_auth_headers(
    spark: SparkSession, address: str, headers: Mapping[str, str]
) -> None:
    """Configure the session's tasks to send ``headers``, such as a token, to the address's origin.

    The headers are scoped to that scheme, host and port, so cross-origin redirects do not get them.
    They never appear in rows, query plans or reports.
    """
    headers_by_origin = json.loads(spark.conf.get(HEADERS_SETTING, "{}"))
    spark.conf.set(
        HEADERS_SETTING,
        json.dumps(headers_by_origin | {_origin(urlsplit(address)): dict(headers)}),
    )


class Response:
    """An HTTP response with ``status`` and ``headers``. Closing it releases its connection."""

    def __init__(
        self, connection: HTTPConnection, method: str, url: SplitResult, headers: dict
    ):
        self._connection = connection
        self._origin = _origin(url)
        try:
            target = url._replace(scheme="", netloc="", fragment="").geturl()
            connection.request(method, target, headers=headers)
            self._body = connection.getresponse()
        except (OSError, HTTPException):
            connection.close()
            raise
        self.status, self.headers = self._body.status, self._body.headers

    def read(self, size: int) -> bytes:
        """Read up to ``size`` bytes of the response body."""
        return self._body.read(size)

    def close(self) -> None:
        """Return the connection to the pool if the body is fully read or cheap to drain."""
        body, is_reusable = self._body, False
        with suppress(OSError, HTTPException):
            if (body.length or 0) <= _DRAIN_BYTES:
                body.read(_DRAIN_BYTES)
                is_reusable = (
                    body.isclosed() and not body.length and not body.will_close
                )
        if is_reusable:
            _idle_connections[self._origin].append(self._connection)
        else:
            body.close()
            self._connection.close()


def request(method: str, address: str, headers: Mapping[str, str]) -> Response:
    """Send a request and follow redirects. ``address`` must not be percent-encoded."""
    location = quote(address, safe=":/@[]")
    for _ in range(_MOST_REDIRECTS):
        url = urlsplit(location)
        if url.scheme not in CONNECTIONS:
            raise HTTPException("redirected to an address that is not on the web")
        response = _send(method, url, _get_auth_headers(_origin(url)) | dict(headers))
        if response.status not in _REDIRECTS or "Location" not in response.headers:
            return response
        location = urljoin(location, response.headers["Location"])
        response.close()
    raise HTTPException("too many redirects")


def _send(method: str, url: SplitResult, headers: dict[str, str]) -> Response:
    # The server may have closed an idle connection, so fall back to a new one instead of failing.
    with suppress(IndexError, ConnectionError):
        return Response(_idle_connections[_origin(url)].pop(), method, url, headers)
    return Response(_connect(url), method, url, headers)


def _connect(url: SplitResult) -> HTTPConnection:
    proxy = None if proxy_bypass(url.netloc) else getproxies().get(url.scheme)
    server = urlsplit(proxy if "//" in proxy else f"//{proxy}") if proxy else url
    connection = CONNECTIONS[url.scheme](server.netloc, timeout=TIMEOUT_SECONDS)
    if proxy:
        connection.set_tunnel(url.netloc)
    return connection


def _get_auth_headers(origin: str) -> dict[str, str]:
    if task_context := TaskContext.get():
        headers_json = task_context.getLocalProperty(HEADERS_SETTING)
    else:
        spark = SparkSession.getActiveSession()
        headers_json = spark and spark.conf.get(HEADERS_SETTING, None)
    return json.loads(headers_json or "{}").get(origin, {})


def _origin(url: SplitResult) -> str:
    return f"{url.scheme}://{url.netloc.lower()}"
