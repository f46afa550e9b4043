"""Fetching manifest entries on executors.

Each manifest entry is fetched by the task that holds it, so fetching runs in
parallel across the cluster and the driver never sees a body. Any status but
200 is a failure recorded on the entry; a failed entry never stops the others.
Entries that share a URI are fetched separately, because each entry is its
own fetch in its own run.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import ship_package

FETCH_SCHEMA = "src_id long, status int, content binary, error string"

# A fetcher maps one manifest entry (src_id, uri) to (status, body).
Fetcher = Callable[[int, str], tuple[int, bytes]]


class UriFetcher:
    """Fetch ``file:`` paths from a file system every executor can see, and
    ``http``/``https`` URLs with a timeout. A missing file answers 404."""

    def __init__(self, timeout: float = 60.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def __call__(self, src_id: int, uri: str) -> tuple[int, bytes]:
        parsed = urlparse(uri)
        if parsed.scheme == "file":
            path = unquote(parsed.path)
            if not os.path.isfile(path):
                return 404, b""
            with open(path, "rb") as fh:
                return 200, fh.read()
        req = urllib.request.Request(uri, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read() or b""


# Entries that one task fetches one after another, and bytes it holds at most
# besides the body that it is fetching.
ENTRIES_PER_TASK = 16
HELD_BYTES = 32 << 20


def fetch_sources(manifest: DataFrame, fetcher: Fetcher | None = None, partitions: int | None = None) -> DataFrame:
    """Fetch every entry's bytes on executors: ``src_id, status, content,
    error``. ``content`` is kept only for status 200; ``error`` is
    ``status <code>`` for any other status, or the exception text when the
    fetch itself failed. Entries are spread over ``partitions`` tasks, by
    default one for every few entries."""
    ship_package(manifest.sparkSession)
    fetch = fetcher or UriFetcher()
    entries = manifest.select("src_id", "uri")
    entries = entries.repartition(partitions or max(1, -(-entries.count() // ENTRIES_PER_TASK)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for src_id, uri in zip(batch["src_id"], batch["uri"]):
                try:
                    status, body = fetch(int(src_id), uri)
                    if status == 200:
                        out.append((src_id, status, body, None))
                        held += len(body)
                    else:
                        out.append((src_id, status, None, f"status {status}"))
                except Exception as exc:
                    out.append((src_id, None, None, f"{type(exc).__name__}: {exc}"))
                if held > HELD_BYTES:
                    yield pd.DataFrame(out, columns=["src_id", "status", "content", "error"])
                    out, held = [], 0
            yield pd.DataFrame(out, columns=["src_id", "status", "content", "error"])

    return entries.mapInPandas(run, FETCH_SCHEMA)


def fetch_report(fetched: DataFrame) -> DataFrame:
    """Per entry: whether the fetch succeeded, the body length and the error."""
    ok = F.col("status") == 200
    return fetched.select(
        "src_id",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, F.length("content").cast("long")).alias("n_bytes"),
        "error",
    )
