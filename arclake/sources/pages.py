"""Page tables: one row per fetch attempt of one page.

A landed file (``uploaded_at``, ``file_name``) can have several attempts:
failures followed by retries, refetches with a new body, and in the roster
table rows stored twice.  The current response of a file is its latest
attempt (greatest ``fetched_at``, then ``fetch_id``), whatever its outcome,
just as an overwritten landing file would be.

Choosing the latest attempt needs only four narrow columns, so it runs on a
column-pruned scan that never reads the bodies; the bodies are parsed in
place and only the parsed, pruned records meet the choice in a semi join.
No step shuffles response bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arclake.functions.ids import roster_file_event_id, roster_file_page
from arclake.functions.pages import attempt_order_key, fetch_id_of, results_of


def in_snapshot(pages: DataFrame, ts: int | tuple[int, ...] | None) -> DataFrame:
    """Restrict to one snapshot, or to several; the filter reaches the
    Parquet scan."""
    if ts is None:
        return pages
    if isinstance(ts, tuple):
        return pages.where(F.col("uploaded_at").isin(*ts))
    return pages.where(F.col("uploaded_at") == F.lit(ts).cast("bigint"))


def latest_attempts(pages: DataFrame) -> DataFrame:
    """One row per landed file: ``uploaded_at, file_name, fetch_id`` of its
    latest attempt (greatest fetched_at, ties by greatest fetch_id).

    A grouped max of one ordering number per attempt, run as a hash
    aggregate with map-side partial aggregation, so even a file fetched
    millions of times leaves one row per map task.
    """
    return (
        pages.groupBy("uploaded_at", "file_name")
        .agg(F.max(attempt_order_key("fetched_at", "fetch_id")).alias("latest"))
        .select("uploaded_at", "file_name", fetch_id_of(F.col("latest")).alias("fetch_id"))
    )


def attempt_records(pages: DataFrame, record: T.StructType,
                    keep: tuple[str, ...] = ("uploaded_at", "page", "file_name")) -> DataFrame:
    """Every record of every attempt, parsed in the scan task: ``keep``
    columns, ``fetch_id``, ``position`` (0-based index in ``data.results``)
    and ``record``.  A body that is not JSON with an array at
    ``data.results`` yields nothing."""
    return pages.select(
        *keep, "fetch_id", F.posexplode(results_of("body", record)).alias("position", "record")
    )


def current_records(records: DataFrame, attempts: DataFrame, copies: bool = False) -> DataFrame:
    """The records of the latest attempt of every landed file.

    ``attempts`` lists every attempt (``uploaded_at, file_name, fetched_at,
    fetch_id``), good or bad, so a later failed attempt still replaces an
    earlier good one.  With ``copies=True`` attempts stored more than once
    (rows equal in ``fetch_id``) count once.
    """
    chosen = latest_attempts(attempts.select("uploaded_at", "file_name", "fetched_at", "fetch_id"))
    # An inner join on the winners' (unique) fetch ids, not a semi join:
    # Catalyst pushes semi joins below the JSON parse, which would make a
    # shuffle join move raw bodies; this way only parsed, pruned records
    # are exchanged when the winners table is too large to broadcast.
    used = records.join(chosen.select(F.col("fetch_id").alias("_winner")), F.col("fetch_id") == F.col("_winner")).drop(
        "_winner"
    )
    if copies:
        used = used.dropDuplicates(["fetch_id", "position"])
    return used


def used_records(pages: DataFrame, record: T.StructType, ts: int | None = None,
                 keep: tuple[str, ...] = ("uploaded_at", "page", "file_name"),
                 copies: bool = False) -> DataFrame:
    """The records of the current response of every landed file of
    snapshot ``ts`` (every snapshot when ``ts`` is None); see
    :func:`attempt_records` and :func:`current_records`."""
    snap = in_snapshot(pages, ts)
    return current_records(attempt_records(snap, record, keep), snap, copies)


def with_roster_key(pages: DataFrame) -> DataFrame:
    """Add ``event_id`` and ``roster_page`` taken from a roster page's file name."""
    return pages.withColumn("event_id", roster_file_event_id("file_name")).withColumn(
        "roster_page", roster_file_page("file_name")
    )
