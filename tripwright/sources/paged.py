"""Reading a paged feed in parallel.

A paged endpoint returns pages 1, 2, ... of a crawl and signals the end with
an empty page.  ``fetch_crawls`` reads the next pages of all unfinished crawls
at once with a Python data source whose input partitions are page ranges, so
executors fetch in parallel; every fetch (status and body, failures included)
is appended to a raw page log before anything is derived from it, so a retried
job reads the same pages.  Records are then taken from the log with
``plans.feeds.feed_records``, which stops at the first empty page.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_LOG_SCHEMA = "crawl_id bigint, page int, fetched_at timestamp, http_status int, body string"

Fetch = Callable[[int, int], tuple[int, str]]


class PageRange(InputPartition):
    def __init__(self, crawl_id: int, first: int, last: int):
        self.crawl_id, self.first, self.last = crawl_id, first, last


class _PageReader(DataSourceReader):
    def __init__(self, fetch: Fetch, crawl_ids: list[int], first: int, last: int, per_task: int, retries: int):
        self.fetch, self.crawl_ids = fetch, crawl_ids
        self.first, self.last, self.per_task, self.retries = first, last, per_task, retries

    def partitions(self):
        return [PageRange(crawl_id, p, min(p + self.per_task - 1, self.last)) for crawl_id in self.crawl_ids
                for p in range(self.first, self.last + 1, self.per_task)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            for _ in range(self.retries + 1):
                status, body = self.fetch(partition.crawl_id, page)
                yield (partition.crawl_id, page, dt.datetime.now(dt.timezone.utc), status, body)
                if status == 200:
                    break


def page_source(fetch: Fetch) -> type[DataSource]:
    """A data source class named ``paged_feed`` that fetches with ``fetch``."""

    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_feed"

        def schema(self) -> str:
            return PAGE_LOG_SCHEMA

        def reader(self, schema):
            o = self.options
            return _PageReader(fetch, json.loads(o["crawl_ids"]), int(o["first_page"]), int(o["last_page"]),
                               int(o["pages_per_task"]), int(o["retries"]))

    return PagedFeed


def _append_pages(spark: SparkSession, fetch: Fetch, crawl_ids: list[int], first: int, last: int, log_path: str,
                  pages_per_task: int, retries: int) -> None:
    spark.dataSource.register(page_source(fetch))
    (spark.read.format("paged_feed").option("crawl_ids", json.dumps(crawl_ids)).option("first_page", first)
     .option("last_page", last).option("pages_per_task", pages_per_task).option("retries", retries).load()
     .write.mode("append").parquet(log_path))


def crawl_ends(log: DataFrame) -> DataFrame:
    """Per crawl of a page log: its first empty page and its first page without a usable answer.

    ``crawl_id, end_page, bad_page``, NULL where there is none.  A usable
    answer has status 200 and holds a JSON array.
    """
    records = F.when(F.col("http_status") == 200, F.json_array_length("body"))
    pages = log.groupBy("crawl_id", "page").agg(F.min(records).alias("fewest"))
    return pages.groupBy("crawl_id").agg(F.min(F.when(F.col("fewest") == 0, F.col("page"))).alias("end_page"),
                                         F.min(F.when(F.col("fewest").isNull(), F.col("page"))).alias("bad_page"))


def is_complete() -> Column:
    """Whether every page up to the empty one was read; what follows it doesn't matter."""
    return F.coalesce(F.col("end_page") < F.coalesce("bad_page", F.col("end_page") + 1), F.lit(False))


def fetch_crawls(spark: SparkSession, fetch: Fetch, crawl_ids: list[int], log_path: str, wave: int = 32,
                 pages_per_task: int = 4, retries: int = 2) -> DataFrame:
    """Fetch all crawls, ``wave`` pages of each at a time, and return the page log at ``log_path``.

    A page that fails is asked for again, whatever the status.  A crawl ends
    with its first empty page, or with a page that still fails after all
    ``retries``; such a crawl has a gap, and ``crawl_ends`` tells.
    """
    first, unfinished = 1, sorted(set(crawl_ids))
    while unfinished:
        _append_pages(spark, fetch, unfinished, first, first + wave - 1, log_path, pages_per_task, retries)
        read = spark.read.schema(PAGE_LOG_SCHEMA).parquet(log_path)
        ended = crawl_ends(read.filter(F.col("page") >= first)).filter("end_page is not null or bad_page is not null")
        unfinished = sorted(set(unfinished) - {r.crawl_id for r in ended.collect()})
        first += wave
    return spark.read.schema(PAGE_LOG_SCHEMA).parquet(log_path)


def fetch_crawl(spark: SparkSession, fetch: Fetch, crawl_id: int, log_path: str,
                wave: int = 32, pages_per_task: int = 4) -> DataFrame:
    """The page log of one crawl; a page that keeps failing before the end is an error."""
    log = fetch_crawls(spark, fetch, [crawl_id], log_path, wave, pages_per_task)
    broken = crawl_ends(log).filter((F.col("crawl_id") == crawl_id) & ~is_complete()).first()
    if broken:
        raise RuntimeError(f"page {broken.bad_page} of crawl {crawl_id} still fails")
    return log


def http_fetch(url_template: str, timeout: float = 30.0) -> Fetch:
    """A fetch function for ``url_template`` with ``{crawl_id}`` and ``{page}``."""

    def fetch(crawl_id: int, page: int) -> tuple[int, str]:
        url = url_template.format(crawl_id=crawl_id, page=page)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, json.dumps({"error": str(err)})
        except OSError as err:
            return 599, json.dumps({"error": str(err)})

    return fetch


def fetch_counted_crawl(spark: SparkSession, fetch: Fetch, crawl_id: int, log_path: str,
                        total_key: str = "numFound", page_size: int = 100,
                        pages_per_task: int = 4) -> DataFrame:
    """Fetch a crawl whose first page reports the number of records under
    ``total_key``: page 1 first, then pages 2 to ceil(total / page_size) in
    parallel; every fetch is appended to the page log."""
    _append_pages(spark, fetch, [crawl_id], 1, 1, log_path, pages_per_task, 2)
    first_page = (spark.read.parquet(log_path)
                  .filter((F.col("crawl_id") == crawl_id) & (F.col("page") == 1)
                          & (F.col("http_status") == 200))
                  .select(F.get_json_object("body", f"$.{total_key}").cast("long").alias("n"))
                  .limit(1).collect())
    total = first_page[0].n if first_page and first_page[0].n is not None else 0
    last = -(-total // page_size)
    if last >= 2:
        _append_pages(spark, fetch, [crawl_id], 2, last, log_path, pages_per_task, 2)
    return spark.read.parquet(log_path)
