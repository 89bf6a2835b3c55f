from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from duologue.session import local_session
from tests.support.awkward import edge_case_tables
from tests.support.corpus import Corpus, write_tables
from tests.support.web import FakeSite


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # The second value is maxFailures, which allows one retry per task.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    settings |= dict(
        pair.split("=", 1) for pair in os.environ.get("TEST_SETTINGS", "").split()
    )
    # Start in a temp directory so tasks cannot accidentally import the package from their cwd.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> Corpus:
    """Return the tables for end-to-end query tests: a supplied corpus plus edge-case rows.

    Set ``TEST_CORPUS`` to ``awkward``, ``empty`` or a folder under ``TEST_DATA_DIR`` to override.
    """
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    corpus_name = os.environ.get("TEST_CORPUS")
    if corpus_name not in (None, "awkward", "empty"):
        return Corpus(data_dir / corpus_name)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {} if corpus_name == "empty" else edge_case_tables()
    write_tables(corpus_dir, tables, base=None if corpus_name else data_dir / "sf0.01")
    return Corpus(corpus_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and partition coalescing to get the query plans used for large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.duologue.broadcastBytes": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def website(tmp_path_factory, monkeypatch) -> FakeSite:
    """Return a fake site that serves all HTTP requests from the test and its jobs."""
    site = FakeSite(tmp_path_factory.mktemp("website"))
    site.connect(monkeypatch)
    return site


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function, recording the first argument of each call."""

    def spy_on(owner: object, name: str) -> list:
        original, calls = getattr(owner, name), []
        monkeypatch.setattr(
            owner, name, lambda *args: calls.append(args[0]) or original(*args)
        )
        return calls

    return spy_on
