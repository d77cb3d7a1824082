"""Calling the remote history APIs from the executors.

Requests are a DataFrame (one row per URL).  They are spread over tasks and
each task calls its transport for its own rows inside ``mapInPandas``, so
requests run in parallel on the workers and responses land directly in a
payload table.  A transport is any picklable callable ``url -> (status,
body)``; secrets are added by the transport at call time (read from the
executor's environment) and never stored in a column.
"""

from __future__ import annotations

import os
import random
import time
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import path_exists

#: What a request is sent with: a URL; what comes back: the HTTP status and the body.
Transport = Callable[[str], tuple[int, str | None]]
#: HTTP statuses of failures that may pass, and 599 for no answer at all.
PASSING = (408, 425, 429, 500, 502, 503, 504, 599)
ANSWER_SCHEMA = "fetch_id bigint, asset string, requested_at timestamp, http_status int, body string"
PAYLOAD_SCHEMA = "fetch_id bigint, asset string, feed string, url string, requested_at timestamp, http_status int, body string"


class HttpTransport:
    """HTTPS GET with an optional API key taken from an environment variable per feed.

    ``keys`` maps a URL prefix to ``(query parameter, environment variable)``.
    """

    def __init__(self, keys: dict[str, tuple[str, str]] | None = None, timeout: float = 30.0):
        self.keys = keys or {}
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        full = url
        for prefix, (param, env) in self.keys.items():
            if url.startswith(prefix) and os.environ.get(env):
                full += ("&" if "?" in url else "?") + f"{param}={quote(os.environ[env], safe='')}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 599, None


class DirectoryTransport:
    """Serves responses saved as files named by a digest of the URL.

    ``<root>/<sha256(url)>.json`` holds the body; a missing file is a 404.
    Useful to replay archived responses and in tests.
    """

    def __init__(self, root: str):
        self.root = root

    def path_for(self, url: str) -> str:
        import hashlib

        return os.path.join(self.root, hashlib.sha256(url.encode("utf-8")).hexdigest() + ".json")

    def __call__(self, url: str) -> tuple[int, str | None]:
        path = self.path_for(url)
        if not os.path.exists(path):
            return 404, '{"error":"not archived"}'
        with open(path, encoding="utf-8") as handle:
            return 200, handle.read()


def call_until_answered(transport: Transport, url: str, attempts: int, pause: float) -> tuple[int, str | None]:
    """The transport's answer, asked for again while the failure may pass.

    Pauses start at ``pause`` seconds and double; each is lengthened by up to as
    much again, so that tasks don't return to a busy API all at once.
    """
    for attempt in range(attempts):
        status, body = transport(url)
        if status not in PASSING or attempt == attempts - 1:
            break
        time.sleep(pause * 2**attempt * (1 + random.random()))
    return int(status), body


def fetch_payloads(requests: DataFrame, transport: Transport, tasks: int, attempts: int = 5, pause: float = 1.0) -> DataFrame:
    """Call ``transport`` for every request row (``asset, feed, url``), spread over ``tasks``.

    Returns ``fetch_id, asset, feed, url, requested_at, http_status, body``;
    fetch_id is unique across runs.  A request that fails for a reason that may
    pass (``PASSING``) is sent up to ``attempts`` times.  Store the result before
    parsing it, so a recomputed plan never calls the APIs again.
    """

    def call(batches):
        for batch in batches:
            stamps, answers = [], []
            for url in batch["url"]:
                stamps.append(datetime.now(timezone.utc))
                answers.append(call_until_answered(transport, url, attempts, pause))
            yield pd.DataFrame(
                {
                    "fetch_id": [uuid.uuid4().int >> 65 for _ in answers],
                    "asset": batch["asset"],
                    "feed": batch["feed"],
                    "url": batch["url"],
                    "requested_at": pd.to_datetime(stamps, utc=True),
                    "http_status": pd.Series([status for status, _ in answers], dtype="int32"),
                    "body": [body for _, body in answers],
                }
            )

    return requests.select("asset", "feed", "url").repartition(tasks).mapInPandas(call, PAYLOAD_SCHEMA)


def fetch_missing(
    requests: DataFrame, transport: Transport, path: str, tasks: int | None = None, wave: int = 10_000, **retries
) -> DataFrame:
    """Fetch what isn't stored at ``path`` yet, store it, and return all stored answers.

    Requests go out in waves of about ``wave``, each stored when it is complete,
    so a run that stops repeats one wave at most.  Columns: ``fetch_id, asset,
    requested_at, http_status, body``.
    """
    spark = requests.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    waves = -(-requests.count() // wave)
    of_wave = F.pmod(F.xxhash64("asset"), F.lit(max(waves, 1)))
    for n in range(waves):
        due = requests.where(of_wave == n)
        if path_exists(spark, path):
            due = due.join(spark.read.schema(ANSWER_SCHEMA).parquet(path), "asset", "left_anti")
        fetched = fetch_payloads(due, transport, tasks, **retries)
        fetched.select("fetch_id", "asset", "requested_at", "http_status", "body").write.mode("append").parquet(path)
    return spark.read.schema(ANSWER_SCHEMA).parquet(path) if waves else spark.createDataFrame([], ANSWER_SCHEMA)
