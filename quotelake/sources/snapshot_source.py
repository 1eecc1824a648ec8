"""A partitioned Spark data source of market-list pages.

Each requested page is one input partition, fetched on an executor, so pages
are read in parallel and a failed page is retried by Spark like any task.
Rows are ``(page, fetched_at, status, body)``, the shape the gate and parser
take.  Two transports:

* ``replay_dir``: recorded pages, one file ``page-<n>.json`` per page holding
  ``{"status": ..., "fetched_at": ..., "body": ...}`` (tests, backfills);
* ``endpoint``: a live HTTP GET per page with ``vs_currency``, ``per_page``,
  ``page`` and ``sparkline`` query parameters.  The key travels in a request
  header, never in a URL, a row or a log line.

Register once per session with ``register_snapshot_source(spark)``, then
``spark.read.format("market_snapshots").option("pages", 4)...load()``.
Every action re-reads the source, so persist the responses (write them)
before branching.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page int, fetched_at timestamp, status int, body string"


class PagePartition(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class SnapshotReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        pages = int(self.options.get("pages", 1))
        return [PagePartition(p) for p in range(1, pages + 1)]

    def read(self, partition: PagePartition):
        replay = self.options.get("replay_dir")
        if replay:
            yield self._replay(replay, partition.page)
        else:
            yield self._fetch(partition.page)

    @staticmethod
    def _replay(folder: str, page: int):
        path = os.path.join(folder, f"page-{page}.json")
        with open(path, encoding="utf-8") as fh:
            rec = json.load(fh)
        fetched = datetime.fromisoformat(rec["fetched_at"].replace("Z", "+00:00"))
        return (page, fetched, int(rec["status"]), rec["body"])

    def _fetch(self, page: int):
        from urllib.error import HTTPError
        from urllib.parse import urlencode
        from urllib.request import Request, urlopen
        opts = self.options
        query = urlencode({"vs_currency": opts.get("currency", "usd"),
                           "per_page": opts.get("per_page", "150"), "page": page,
                           "sparkline": opts.get("sparkline", "true")})
        headers = {}
        if opts.get("api_key_header") and opts.get("api_key"):
            headers[opts["api_key_header"]] = opts["api_key"]
        request = Request(f"{opts['endpoint']}?{query}", headers=headers)
        fetched = datetime.now(timezone.utc)
        timeout = float(opts.get("timeout_s", "30"))
        try:
            with urlopen(request, timeout=timeout) as resp:
                return (page, fetched, resp.status, resp.read().decode("utf-8", "replace"))
        except HTTPError as err:
            return (page, fetched, err.code, err.read().decode("utf-8", "replace"))


class SnapshotSource(DataSource):
    """``market_snapshots``: one row per requested market-list page."""

    @classmethod
    def name(cls):
        return "market_snapshots"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return SnapshotReader(self.options)


def register_snapshot_source(spark: SparkSession) -> None:
    spark.dataSource.register(SnapshotSource)


def snapshot_source(spark: SparkSession, pages: int = 1, **options) -> DataFrame:
    """Read ``pages`` market-list pages (options as in the module docstring)."""
    register_snapshot_source(spark)
    reader = spark.read.format("market_snapshots").option("pages", pages)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
