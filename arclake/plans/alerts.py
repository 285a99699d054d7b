"""What all monitoring checks have found, in one feed for on-call staff."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arclake.plans import acceptance, landing
from arclake.session import materialize, work_dir
from arclake.sources.storage import read_if_there
from arclake.sources.tables import PAGE_TABLES, load

COLUMNS = ("check", "at", "subject", "level")


def alert_feed(schedule: DataFrame, integrity: DataFrame, schema: DataFrame, gate: DataFrame) -> DataFrame:
    """``check, at, subject, level``: one row per finding in four reports.

    They are the run schedule, the landing integrity report, the response
    schema check and the snapshot quality gate.  A finding is ``urgent`` if it
    keeps new gold from appearing (an overdue snapshot, or one that the gate
    turns down), else a ``warning``.
    """
    snapshot = F.timestamp_seconds("uploaded_at")
    urgent, warning = F.lit("urgent"), F.lit("warning")
    late = schedule.where(F.col("state").isin("late", "overdue"))
    fields = landing.schema_alerts(schema).select("uploaded_at", "table_name", "field").distinct()
    findings = [
        late.select(F.lit("schedule"), "due_at", "endpoint", F.when(F.col("state") == "overdue", urgent).otherwise(warning)),
        landing.integrity_alerts(integrity).select(F.lit("landing"), snapshot, "endpoint", warning),
        fields.select(F.lit("schema"), snapshot, F.concat_ws(".", "table_name", "field"), warning),
        gate.where(~F.col("in_range")).select(F.lit("quality"), snapshot, "metric", urgent),
    ]
    return reduce(DataFrame.unionByName, (part.toDF(*COLUMNS) for part in findings))


def log_urgent(check: str, at, subject: str) -> None:
    """Report an alert as an error of the logger ``arclake.alerts``."""
    logging.getLogger("arclake.alerts").error("%s: %s, %s", check, subject, at)


def raise_alerts(spark: SparkSession, feed: DataFrame, log: str, notify: Callable[..., None] = log_urgent) -> int:
    """Add the alerts of ``feed`` that the table at ``log`` doesn't hold yet,
    with the time, and call ``notify(check, at, subject)`` for the urgent ones.
    Returns how many were new.

    An alert is logged after its notice went out, so a run that breaks off may
    notify again, but never leaves one out.
    """
    known = read_if_there(lambda: spark.read.parquet(log))
    new = feed if known is None else feed.join(known, list(COLUMNS), "left_anti")
    new = materialize(new.withColumn("raised_at", F.current_timestamp()))
    for row in new.where(F.col("level") == "urgent").orderBy("at", "check", "subject").toLocalIterator():
        notify(row["check"], row["at"], row["subject"])
    count = new.count()
    if count:
        new.write.mode("append").parquet(log)
    return count


def alert_feed_job(spark, tables_dir: str, as_of=None, max_minutes: int = 60, max_change: float = 20,
                   log: str | None = None, notify: Callable[..., None] = log_urgent) -> DataFrame:
    """All current findings; new ones are logged at ``log`` (default: a new
    table below the session's checkpoint folder) and urgent ones notified."""
    runs, pages = load(spark, tables_dir, "fetch_runs"), {name: load(spark, tables_dir, name) for name in PAGE_TABLES}
    feed = materialize(alert_feed(
        landing.run_schedule_report(runs, as_of, max_minutes),
        landing.landing_integrity_report(runs, pages["character_pages"], pages["event_pages"]),
        landing.response_schema_check(pages),
        acceptance.snapshot_quality_gate(acceptance.snapshot_metrics(pages), max_change),
    ))
    raise_alerts(spark, feed, log or work_dir(spark, "alerts"), notify)
    return feed
