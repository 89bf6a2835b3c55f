"""Tests for the HTTP transport using a mocked network. Hostnames and tokens are fake."""

from __future__ import annotations

import time
from email.utils import formatdate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duologue.codecs.tar import index_members
from duologue.common.staging import Staging
from duologue.plans import decoding
from duologue.sources import archives, transport, web
from tests.support import builders
from tests.support.web import BASE_URL


def _get_request_values(site, field: str) -> list:
    return [request.get(field) for request in site.requests()]


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(transport, "sleep", sleep_durations.append)
    return sleep_durations


def test_special_characters_are_url_encoded(website):
    website.publish({"a b/é#1?.wav": b"sound"})
    assert transport.read_body(f"{BASE_URL}/a b/é#1?.wav") == b"sound"
    assert _get_request_values(website, "target") == ["/a%20b/%C3%A9%231%3F.wav"]


@pytest.mark.parametrize(
    ("answer", "error", "attempts"),
    [
        (401, transport.TransferFailed, 1),
        (403, transport.ObjectMissing, 1),
        (404, transport.ObjectMissing, 1),
        (503, transport.TransferFailed, 3),
        ("timeout", transport.TransferFailed, 3),
    ],
)
def test_only_transient_errors_are_retried(website, answer, error, attempts):
    website.publish({}, answers={"x": (answer, {})})
    with pytest.raises(error):
        transport.read_body(f"{BASE_URL}/x")
    assert len(website.requests()) == attempts


def test_interrupted_download_resumes_from_last_offset(website):
    website.publish({"x": bytes(range(250))}, cut_after=100)
    assert transport.read_body(f"{BASE_URL}/x") == bytes(range(250))
    assert _get_request_values(website, "Range") == [None, "bytes=100-", "bytes=200-"]


def test_interrupted_download_fails_without_range_support(website):
    website.publish({"x": bytes(250)}, cut_after=100, ranges=False)
    with pytest.raises(transport.TransferFailed):
        transport.read_body(f"{BASE_URL}/x")


def test_resume_fails_if_object_changed(website):
    website.publish({"x": bytes(250)}, cut_after=100)
    with transport.open_body(f"{BASE_URL}/x") as stream:
        website.publish({"x": bytes(range(250))})
        with pytest.raises(transport.TransferFailed, match="changed"):
            stream.read()


@pytest.mark.parametrize("ranges", [True, False])
def test_remote_shard_member_is_read_by_byte_range(website, ranges):
    content = builders.make_tar(("a.mp4", bytes(3_000_000)), ("a.wav", b"sound"))
    website.publish({"0.tar": content}, ranges=ranges)
    with transport.open_body(f"{BASE_URL}/0.tar") as stream:
        _, audio = index_members(stream)
    assert len(website.requests()) == (2 if ranges else 1)
    assert (
        transport.read_body(transport.slice_body(f"{BASE_URL}/0.tar", *audio[1:]))
        == b"sound"
    )
    assert (
        _get_request_values(website, "Range")[-1]
        == f"bytes={audio.offset}-{audio.offset + 4}"
    )


def test_probe_sends_only_head_requests(website):
    website.publish(
        {"there": b"12345"}, answers={"busy": (500, {}), "slow": ("timeout", {})}
    )
    results = [
        transport.probe(f"{BASE_URL}/{name}")
        for name in ("there", "absent", "busy", "slow")
    ]
    assert results == [(200, 5), (403, None), (500, None), (None, None)]
    assert set(_get_request_values(website, "method")) == {"HEAD"}


@pytest.mark.parametrize(("lifetime", "connections"), [(1000, 1), (10, 6)])
def test_connection_is_reused_until_server_closes_it(
    website, pauses, lifetime, connections
):
    website.publish(
        {str(n): b"x" * n for n in range(20)}, requests_per_connection=lifetime
    )
    for n in range(20):
        assert transport.read_body(f"{BASE_URL}/{n}") == b"x" * n
        assert transport.probe(f"{BASE_URL}/{n}") == (200, n)
        with pytest.raises(transport.ObjectMissing):
            transport.read_body(f"{BASE_URL}/absent")
    assert (
        len(set(_get_request_values(website, "connection"))) == connections
        and pauses == []
    )


@pytest.mark.parametrize(("told", "least"), [("7", 7), ("date", 50), ("soon", 0.5)])
def test_rate_limit_backoff_respects_retry_after(website, pauses, told, least):
    retry_date = formatdate(time.time() + 60, usegmt=True)
    website.publish(
        {"x": b"sound"}, busy=8, retry_after=retry_date if told == "date" else told
    )
    assert transport.read_body(f"{BASE_URL}/x") == b"sound"
    assert len(pauses) == 8 and min(pauses) >= least and pauses[-1] >= 30


def test_total_backoff_time_is_capped(website, pauses):
    website.publish({"x": b"sound"}, busy=1000, retry_after="100")
    assert transport.probe(f"{BASE_URL}/x") == (429, None)
    assert 800 <= sum(pauses) <= 1000


def test_auth_header_is_dropped_on_cross_host_redirect(spark, configure, website):
    configure({web.HEADERS_SETTING: "{}"})
    web.set_auth_headers(
        spark, f"{BASE_URL}/corpus", {"Authorization": "Bearer made-up"}
    )
    redirects = {
        "a": (302, {"Location": "/b"}),
        "b": (307, {"Location": "//cdn.invalid/c%20d?sig=1"}),
    }
    website.publish({"c d": b"sound"}, answers=redirects)
    assert transport.read_body(f"{BASE_URL}/a") == b"sound"
    assert _get_request_values(website, "Authorization") == [
        "Bearer made-up",
        "Bearer made-up",
        None,
    ]
    assert _get_request_values(website, "target")[-1] == "/c%20d?sig=1"


@pytest.mark.parametrize("location", ["/a", "file:///etc/hostname"])
def test_redirect_loops_and_non_http_redirects_fail(website, location):
    website.publish({}, answers={"a": (302, {"Location": location})})
    with pytest.raises(transport.TransferFailed, match="redirect"):
        transport.read_body(f"{BASE_URL}/a")


def test_members_over_memory_limit_spill_to_disk(website, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_HELD_BYTES", 5)
    members = {"a.wav": b"1234", "a.mp4": b"moving", "b.wav": b"5678"}
    website.publish({"0.tar": builders.make_tar(*members.items())}, ranges=False)
    with Staging(str(tmp_path)) as staging:
        bodies = archives.scan_member_bodies(
            f"{BASE_URL}/0.tar", lambda name: "wav" in name, staging
        )
        in_memory, _, spilled = bodies.values()
        assert (in_memory, transport.read_body(spilled)) == (
            b"1234",
            b"5678",
        ) and isinstance(spilled, str)
    assert len(website.requests()) == 1 and not list(tmp_path.iterdir())


def test_remote_shard_is_decoded_directly_and_output_is_preserved_on_outage(
    website, tmp_path
):
    schema = pa.schema({"item": pa.string(), "numbers": pa.list_(pa.float64())})
    shard = {"path": "0.tar", "body": f"{BASE_URL}/0.tar"}
    content = builders.make_tar(
        ("a.mp4", bytes(300_000)), ("a.wav", builders.wav([16384, -8192]))
    )
    for responses in ({}, {"0.tar": (503, {})}):
        website.publish({"0.tar": content}, answers=responses)
        with Staging(str(tmp_path)) as staging:
            (result,) = decoding._write_shard(shard, staging, schema)
        assert ("problem" in result) == bool(responses)
        assert pq.read_table(tmp_path).to_pylist() == [
            {"item": "wav", "numbers": [0.5, -0.25]}
        ]
