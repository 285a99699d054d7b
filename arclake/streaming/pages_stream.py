"""Structured Streaming over landing page files.

Page attempts arrive as Parquet files of page-table rows.  Each micro-batch
parses its attempts once and appends the parsed rows, plus one marker row
per attempt, to an attempt log.  A batch writes its own folder
``batch_id=<n>`` in overwrite mode, so a batch replayed after a failure
replaces its earlier output: with the stream checkpoint this gives each
attempt exactly once in the log.

The log is merge-on-read: the current rows of a landed file are those of
its latest attempt (greatest fetched_at, then fetch_id) over the whole log,
so a refetch replaces a file's rows, a later bad attempt removes them, and
an attempt arriving days late still lands in its own snapshot, whatever
the arrival order.  Derived outputs are recomputed for the snapshots a
batch touched and replace only those snapshots.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arclake.functions.pages import outcome, results_of
from arclake.schemas import CHARACTER_RECORD, EVENT_RECORD, PAGE_TABLE, ROSTER_RECORD
from arclake.sources.pages import attempt_records, current_records

log = logging.getLogger(__name__)

ATTEMPT_KEYS = ("uploaded_at", "page", "file_name", "fetch_id", "fetched_at")


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of page-table rows from the Parquet files under ``source``."""
    reader = spark.readStream.schema(PAGE_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def attempt_log_rows(batch: DataFrame, record: T.StructType) -> DataFrame:
    """Parsed rows of a batch of attempts plus one marker row per attempt
    (``position`` null).  Markers let a bad attempt win over older rows."""
    parsed = attempt_records(batch.select(*ATTEMPT_KEYS, "body"), record, keep=ATTEMPT_KEYS[:-2] + ("fetched_at",))
    markers = batch.select(
        "uploaded_at", "page", "file_name", "fetched_at", "fetch_id",
        F.lit(None).cast("int").alias("position"), F.lit(None).cast(record).alias("record"),
    )
    return parsed.select(*markers.columns).unionByName(markers)


def current_log_rows(log_rows: DataFrame, copies: bool = False) -> DataFrame:
    """Record rows of the latest attempt of every file in an attempt log."""
    attempts = log_rows.where(F.col("position").isNull()).select("uploaded_at", "file_name", "fetched_at", "fetch_id")
    records = log_rows.where(F.col("position").isNotNull())
    return current_records(records, attempts, copies)


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append a batch idempotently: its folder is replaced on replay."""
    df.write.mode("overwrite").partitionBy("uploaded_at").parquet(f"{log_dir.rstrip('/')}/batch_id={int(batch_id)}")


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """The whole attempt log (empty when no batch has run yet)."""
    from arclake.sources.storage import read_if_there

    df = read_if_there(lambda: spark.read.schema(schema).parquet(log_dir))
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.names)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- silver characters


def _character_log_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("page", T.IntegerType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("fetch_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("record", CHARACTER_RECORD),
            T.StructField("uploaded_at", T.LongType()),
        ]
    )


def stream_silver_characters(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep silver characters of every snapshot as character pages land.

    Returns the streaming query; :func:`silver_characters_view` reads the
    current table.  ``out_dir`` holds the checkpoint and the attempt log;
    restarting with the same ``out_dir`` resumes without lost or doubled
    rows.
    """
    log_dir = f"{out_dir.rstrip('/')}/log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(attempt_log_rows(batch, CHARACTER_RECORD), log_dir, batch_id)

    builder = page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
    return _run(builder, f"{out_dir.rstrip('/')}/_checkpoint", available_now)


def silver_characters_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current silver characters of every snapshot, with ``file_name``."""
    from arclake.plans.silver import COUNTERS, character_columns

    rows = current_log_rows(read_log(spark, f"{out_dir.rstrip('/')}/log", _character_log_schema()))
    return character_columns(rows).select("uploaded_at", "file_name", "id", "name", "description", *COUNTERS)


# ---------------------------------------------------------------- page health


def _health_rows(batch: DataFrame) -> DataFrame:
    late = F.unix_micros(F.col("fetched_at")) > (F.col("uploaded_at") + F.lit(86400)) * F.lit(1_000_000)
    return batch.select(
        "table_name", "uploaded_at", "fetch_id", "fetched_at",
        outcome("http_status", "body", results_of("body")).alias("outcome"),
        late.alias("late"),
    )


def log_alert(table_name: str, uploaded_at: int, outcome_name: str, attempts: int) -> None:
    """Default alert: a warning in the driver log."""
    log.warning("fetch %s in %s snapshot %s: %d attempts", outcome_name, table_name, uploaded_at, attempts)


def stream_page_health(spark: SparkSession, sources: dict[str, str], out_dir: str,
                       alert: Callable[[str, int, str, int], None] = log_alert,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Monitor fetch outcomes of several page tables as one stream.

    Each batch logs one narrow row per attempt (outcome and lateness) and
    raises ``alert`` for the HTTP errors and timeouts it brought; the
    per-batch counts reaching the driver are a few rows per table, snapshot
    and outcome.
    """
    log_dir = f"{out_dir.rstrip('/')}/log"
    streams = [page_stream(spark, path, max_files_per_trigger).withColumn("table_name", F.lit(name))
               for name, path in sources.items()]
    union = reduce(lambda a, b: a.unionByName(b), streams)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _health_rows(batch)
        write_batch(rows, log_dir, batch_id)
        bad = (
            spark.read.parquet(f"{log_dir}/batch_id={int(batch_id)}")
            .where(F.col("outcome").isin("http_error", "timeout"))
            .groupBy("table_name", "uploaded_at", "outcome")
            .count()
        )
        for row in bad.collect():
            alert(row.table_name, row.uploaded_at, row.outcome, row["count"])

    return _run(union.writeStream.foreachBatch(apply), f"{out_dir.rstrip('/')}/_checkpoint", available_now)


def page_health_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Attempts and late attempts per table, snapshot and outcome; an
    attempt stored twice counts once."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("fetch_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("outcome", T.StringType()),
            T.StructField("late", T.BooleanType()),
            T.StructField("uploaded_at", T.LongType()),
        ]
    )
    rows = read_log(spark, f"{out_dir.rstrip('/')}/log", schema).dropDuplicates(["table_name", "uploaded_at", "fetch_id"])
    return rows.groupBy("table_name", "uploaded_at", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("late"), True)).alias("late")
    )


# ---------------------------------------------------------------- gold Q2


def _log_schema(record: T.StructType) -> T.StructType:
    fields = [f for f in _character_log_schema().fields if f.name != "record"]
    return T.StructType(fields[:-1] + [T.StructField("record", record), fields[-1]])


def active_per_year_by_snapshot(event_rows: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Gold Q2 of every snapshot in two attempt logs."""
    from arclake.plans.silver import bridge_rows, choose_members, embedded_members, event_columns, roster_columns

    entries = event_columns(current_log_rows(event_rows))
    overflow = roster_columns(current_log_rows(roster_rows, copies=True))
    bridge = bridge_rows(entries, choose_members(embedded_members(entries), overflow), with_snapshot=True)
    spans = bridge.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "uploaded_at", "character_id", F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("event_year")
    )
    return spans.groupBy("uploaded_at", F.col("event_year").cast("int").alias("event_year")).agg(
        F.count_distinct("character_id").alias("distinct_characters")
    )


def stream_active_characters_per_year(spark: SparkSession, event_source: str, roster_source: str, out_dir: str,
                                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep gold Q2 of every snapshot current while event and roster pages
    stream in.  After each batch the snapshots it touched are recomputed
    from the attempt logs and replace their partition of the gold table, so
    rows of replaced pages are retracted and a late roster page can switch
    an event from its embedded to its overflow roster."""
    root = out_dir.rstrip("/")
    events = page_stream(spark, event_source, max_files_per_trigger).withColumn("table_name", F.lit("event_pages"))
    rosters = page_stream(spark, roster_source, max_files_per_trigger).withColumn("table_name", F.lit("roster_pages"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        from arclake.sources.storage import write_snapshot

        batch = batch.persist()
        write_batch(attempt_log_rows(batch.where(F.col("table_name") == "event_pages"), EVENT_RECORD),
                    f"{root}/event_log", batch_id)
        write_batch(attempt_log_rows(batch.where(F.col("table_name") == "roster_pages"), ROSTER_RECORD),
                    f"{root}/roster_log", batch_id)
        touched = [r.uploaded_at for r in batch.select("uploaded_at").distinct().collect()]
        batch.unpersist()
        event_rows = read_log(spark, f"{root}/event_log", _log_schema(EVENT_RECORD))
        roster_rows = read_log(spark, f"{root}/roster_log", _log_schema(ROSTER_RECORD))
        for ts in touched:
            snap_events = event_rows.where(F.col("uploaded_at") == ts)
            snap_rosters = roster_rows.where(F.col("uploaded_at") == ts)
            q2 = active_per_year_by_snapshot(snap_events, snap_rosters).drop("uploaded_at")
            write_snapshot(q2, root, "gold_q2", ts)

    builder = events.unionByName(rosters).writeStream.foreachBatch(apply)
    return _run(builder, f"{root}/_checkpoint", available_now)


def active_characters_view(spark: SparkSession, out_dir: str, event_source: str) -> DataFrame:
    """Current gold Q2 rows of every snapshot present in the event pages."""
    from arclake.sources.storage import read_if_there, read_snapshot

    root = out_dir.rstrip("/")
    snapshots = spark.read.parquet(event_source).select("uploaded_at").distinct()
    gold = read_if_there(lambda: read_snapshot(spark, root, "gold_q2"))
    if gold is None:
        return snapshots.select("uploaded_at", F.lit(None).cast("int").alias("event_year"),
                                F.lit(None).cast("bigint").alias("distinct_characters")).limit(0)
    return gold.join(snapshots, "uploaded_at", "left_semi").select("uploaded_at", "event_year", "distinct_characters")
