"""A Spark data source that fetches feed pages over HTTP (or file://) on executors.

The requested page URLs are dealt to input partitions, so a run of many pages is
fetched in parallel by the executors rather than by the Spark driver.  A partition
fetches several of its pages at a time.  Each page yields one attempt row shaped like a stored fetch attempt (``page_id``,
``request_url``, ``fetched_at``, ``http_status``, ``body``), so the usual page
parsing and ingestion apply unchanged.  A failed fetch yields a row too, with
the status and text of the answer, or status 0 and the error if none came.

Every read of the source fetches anew, so store its rows before using them.

This module depends only on the standard library and PySpark; its code is
shipped to the Python workers by value.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT_NAME = "complaint_feed_pages"
ATTEMPT_SCHEMA = "page_id bigint, request_url string, fetched_at timestamp_ntz, http_status int, body string"


NO_ANSWER = 0
PAGES_PER_RUN = 1 << 22  # ids of one run start at its time in milliseconds times this
FEW_PAGES = 200  # up to here every page has a partition of its own
PAGES_PER_PARTITION = 100
FETCHES_AT_ONCE = 8


class PagePartition(InputPartition):
    """Some of the requested pages; the first has the id ``page_id``, the others the next ones."""

    def __init__(self, page_id: int, urls: list[str]):
        super().__init__(page_id)
        self.page_id = page_id
        self.urls = urls


def fetch(url: str, timeout: float) -> tuple[int, str]:
    """HTTP status and text of ``url``; gives up ``timeout`` seconds after the start."""
    deadline, parts = time.monotonic() + timeout, []
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            while part := response.read1(1 << 16) if hasattr(response, "read1") else response.read(1 << 16):
                parts.append(part)
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer within {timeout:g} seconds")
            return getattr(response, "status", None) or 200, b"".join(parts).decode("utf-8")
    except urllib.error.HTTPError as error:
        with error:
            return error.code, error.read().decode("utf-8", "replace")
    except (OSError, ValueError, http.client.HTTPException) as error:
        return NO_ANSWER, f"{type(error).__name__}: {error}"


class PageReader(DataSourceReader):
    def __init__(self, urls: list[str], timeout: float):
        if len(urls) > PAGES_PER_RUN:
            raise ValueError(f"one run can fetch at most {PAGES_PER_RUN} pages")
        self.urls = urls
        self.timeout = timeout

    def partitions(self):
        first = time.time_ns() // 1_000_000 * PAGES_PER_RUN  # no other run has these ids, and later runs have greater ones
        size = min(-(-len(self.urls) // FEW_PAGES), PAGES_PER_PARTITION) or 1
        return [PagePartition(first + i, self.urls[i : i + size]) for i in range(0, len(self.urls), size)]

    def __getstate__(self):
        return {"timeout": self.timeout}  # tasks get the addresses of their own partition only

    def read(self, partition):
        def attempt(page_id: int, url: str) -> tuple:
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            return (page_id, url, fetched_at, *fetch(url, self.timeout))

        for start in range(0, len(partition.urls), FETCHES_AT_ONCE):
            urls = partition.urls[start : start + FETCHES_AT_ONCE]
            with ThreadPoolExecutor(len(urls)) as pool:
                yield from pool.map(attempt, range(partition.page_id + start, partition.page_id + start + len(urls)), urls)


class FeedPagesDataSource(DataSource):
    """``spark.read.format("complaint_feed_pages").option("urls", json_list).load()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return ATTEMPT_SCHEMA

    def reader(self, schema):
        urls = json.loads(self.options["urls"])
        return PageReader(urls, float(self.options.get("timeout", "60")))
