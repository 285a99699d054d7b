"""The catalogue API's listings as a Spark data source.

``read_catalogue`` gives the records of all known listings in one go,
``stream_catalogue`` gives each of them once as listings become known.  Both
fetch pages in the tasks, a range of pages each, and parse them there.

A stream's offset says how many pages of each listing it has read, so a
restarted stream goes on with the next page, also when a later run announces
more pages or another snapshot.

Keys and signed URLs never become options, rows or parts of a plan: the
source is a class made for the given listings, and only its readers, in the
tasks, see them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from arclake.session import ship_package
from arclake.sources.transport import RetryPolicy

SCHEMA = "uploaded_at bigint, endpoint string, page int, position int, id bigint, name string, modified string"
#: Pages that one task fetches, unless that makes more than ``MOST_TASKS``.
PAGES_PER_TASK = 20
#: Tasks that a read or a micro-batch is split into, apart from one more for
#: each listing; with more pages, each task fetches more of them.
MOST_TASKS = 256


@dataclass(frozen=True)
class Listing:
    """One snapshot of a listing: where its pages are, and how many."""

    uploaded_at: int
    endpoint: str
    base_url: str
    public_key: str
    private_key: str = field(repr=False)
    page_size: int
    pages: int

    @property
    def name(self) -> str:
        return f"{self.uploaded_at}/{self.endpoint}"

    def url(self, page: int) -> str:
        digest = hashlib.md5(f"{self.uploaded_at}{self.private_key}{self.public_key}".encode()).hexdigest()
        signed = f"{self.base_url}?ts={self.uploaded_at}&apikey={self.public_key}&hash={digest}"
        return f"{signed}&limit={self.page_size}&offset={page * self.page_size}"


def listings_of(fetch_runs: DataFrame) -> list[Listing]:
    """The listings that fetch runs have probed: one per snapshot and
    endpoint, as its latest probed run has it, with all pages that any of its
    runs announced."""
    probed = fetch_runs.where(F.col("probe_total").isNotNull())
    latest = F.max(F.struct("started_at", "run_id", "base_url", "public_key", "private_key", "page_size"))
    rows = probed.groupBy("uploaded_at", "endpoint").agg(
        latest.alias("run"), F.max(F.expr("probe_total div page_size") + 1).alias("pages")
    )
    return sorted(
        (Listing(r["uploaded_at"], r["endpoint"], r["run"]["base_url"], r["run"]["public_key"], r["run"]["private_key"],
                 r["run"]["page_size"], r["pages"]) for r in rows.collect()),
        key=lambda listing: (listing.uploaded_at, listing.endpoint),
    )


@dataclass
class PageRange(InputPartition):
    """Some pages of one listing, from ``first`` to before ``end``."""

    listing: str
    first: int
    end: int


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def records_of(status: int | None, body: str | None) -> Iterator[tuple]:
    """``position, id, name, modified`` of each record in an answer.  Answers
    other than a JSON document with an array at ``data.results`` have none."""
    if status != 200 or body is None:
        return
    try:
        page = json.loads(body, parse_constant=_not_json)
    except ValueError:
        return
    data = page.get("data") if isinstance(page, dict) else None
    results = data.get("results") if isinstance(data, dict) else None
    for position, record in enumerate(results if isinstance(results, list) else ()):
        record = record if isinstance(record, dict) else {}
        number = record.get("id")
        usable = type(number) is int and -(2**63) <= number < 2**63
        yield position, number if usable else None, _text(record.get("name", record.get("title"))), _text(record.get("modified"))


class _Pages:
    """What both readers share: splitting the work, and reading a part."""

    def __init__(self, listings: list[Listing], transport, policy: RetryPolicy, pages_per_task: int):
        self.listings = {listing.name: listing for listing in listings}
        self.transport, self.policy, self.pages_per_task = transport, policy, pages_per_task

    def ranges(self, done: dict[str, int], upto: dict[str, int]) -> list[PageRange]:
        pages = sum(max(0, end - done.get(name, 0)) for name, end in upto.items())
        step = max(self.pages_per_task, -(-pages // MOST_TASKS))
        return [
            PageRange(name, first, min(first + step, end))
            for name, end in sorted(upto.items()) for first in range(done.get(name, 0), end, step)
        ]

    def known(self) -> dict[str, int]:
        return {name: listing.pages for name, listing in self.listings.items()}

    def read(self, part: PageRange) -> Iterator[tuple]:
        listing = self.listings[part.listing]
        for page in range(part.first, part.end):
            for record in records_of(*self.policy.run(self.transport, listing.url(page))):
                yield listing.uploaded_at, listing.endpoint, page, *record


class _BatchReader(_Pages, DataSourceReader):
    def partitions(self) -> list[PageRange]:
        return self.ranges({}, self.known())


class _StreamReader(_Pages, DataSourceStreamReader):
    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        return self.known()

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[PageRange]:
        return self.ranges(start, end)


def _register(spark: SparkSession, listings: list[Listing], transport, policy: RetryPolicy | None, pages_per_task: int) -> str:
    ship_package(spark)
    policy = policy or RetryPolicy()

    class Catalogue(DataSource):
        @classmethod
        def name(cls) -> str:
            return "arclake_catalogue"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _BatchReader(listings, transport, policy, pages_per_task)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _StreamReader(listings, transport, policy, pages_per_task)

    spark.dataSource.register(Catalogue)
    return Catalogue.name()


def read_catalogue(spark: SparkSession, listings: list[Listing], transport, policy: RetryPolicy | None = None,
                   pages_per_task: int = PAGES_PER_TASK) -> DataFrame:
    """One row per record in the listings' pages, repeated records too:
    ``uploaded_at, endpoint, page``, its ``position`` on the page, ``id, name``
    (an event's title) and ``modified``, all as given."""
    return spark.read.format(_register(spark, listings, transport, policy, pages_per_task)).load()


def stream_catalogue(spark: SparkSession, listings: list[Listing], transport, policy: RetryPolicy | None = None,
                     pages_per_task: int = PAGES_PER_TASK) -> DataFrame:
    """The same rows as a stream.  To go on with listings found later, stop
    it, and start it with them from the same checkpoint."""
    return spark.readStream.format(_register(spark, listings, transport, policy, pages_per_task)).load()
