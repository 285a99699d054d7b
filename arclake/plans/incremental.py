"""Bringing silver and gold up to date after new or late pages arrived.

Only snapshots with new fetch attempts are looked at, and of those only the
outputs whose inputs have changed.  An output is written if its rows differ
from the stored ones.  Silver comes first; gold is made from the stored silver
tables, and only if one of them has changed.

The instant up to which attempts were taken in is noted last.  A run that
broke off is therefore simply done again: what it had written is found
unchanged, and the rest follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arclake.plans import gold
from arclake.plans.membership import MEMBERS_TABLE, bridge_from_tables, silver_members
from arclake.plans.silver import parsed_events, silver_characters, silver_events_from
from arclake.session import materialize, work_dir
from arclake.sources.storage import read_if_there, read_snapshot, snapshot_path, write_snapshot
from arclake.sources.tables import PAGE_TABLES, load

REPORT_SCHEMA = "uploaded_at bigint, output string, old_rows bigint, new_rows bigint, removed_rows bigint, added_rows bigint"


def taken_in(spark: SparkSession, out_root: str) -> dt.datetime | None:
    """The instant up to which the outputs know all attempts; None at first."""
    noted = read_if_there(lambda: spark.read.parquet(f"{out_root}/taken_in"))
    return None if noted is None else noted.agg(F.max("as_of")).first()[0]


def changed_rows(old: DataFrame, new: DataFrame) -> tuple[int, int, int, int]:
    """Rows in ``old`` and ``new``, and how many are only in the one or the
    other; repeated rows count, the run date doesn't."""
    columns = [c for c in new.columns if c not in ("run_date", "uploaded_at")]
    sides = new.select(*columns, F.lit(0).alias("before"), F.lit(1).alias("after")).unionByName(
        old.select(*columns, F.lit(1).alias("before"), F.lit(0).alias("after"))
    )
    alike = sides.groupBy(*columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return tuple(alike.agg(
        total("before"), total("after"), total(F.greatest(F.col("before") - F.col("after"), F.lit(0))),
        total(F.greatest(F.col("after") - F.col("before"), F.lit(0))),
    ).first())


def _refresh_snapshot(spark, pages: dict[str, DataFrame], tables: set[str], ts: int, out_root: str, run_date, k: int) -> list[tuple]:
    """Bring one snapshot's outputs up to date after changes in ``tables``."""
    report = []

    def update(output: str, rows: DataFrame) -> bool:
        path = snapshot_path(out_root, output, ts)
        stored = read_if_there(lambda: spark.read.parquet(path))
        if stored is None:
            write_snapshot(rows, out_root, output, ts)
            if new := spark.read.parquet(path).count():
                report.append((ts, output, 0, new, 0, new))
            return True
        rows = materialize(rows)
        old, new, removed, added = changed_rows(stored, rows)
        if removed or added:
            report.append((ts, output, old, new, removed, added))
            write_snapshot(rows, out_root, output, ts)
        return bool(removed or added)

    characters = "character_pages" in tables and update("silver_characters", silver_characters(pages["character_pages"], ts, run_date))
    events = False
    if tables & {"event_pages", "roster_pages"}:
        entries, chosen, _ = parsed_events(pages["event_pages"], pages["roster_pages"], ts)
        events = update("silver_events", silver_events_from(entries, chosen, run_date))
        events = update(MEMBERS_TABLE, silver_members(chosen)) or events
    if characters or events:
        stored = lambda table: read_snapshot(spark, out_root, table, ts)
        bridge = bridge_from_tables(stored("silver_events"), stored(MEMBERS_TABLE))
        top = gold.top_characters(stored("silver_characters"), k)
        update("top_profile", gold.top_profile(top, bridge))
        update("top_activity_per_year", gold.top_activity_per_year(top, bridge))
        if events:
            update("active_characters_per_year", gold.active_characters_per_year(bridge))
    return [row for row in report if row[1] in gold.REFRESH_OUTPUTS]


def refresh_changed(spark: SparkSession, pages: dict[str, DataFrame], out_root: str, as_of: dt.datetime,
                    run_date=None, k: int = 10) -> DataFrame:
    """Take in all attempts up to ``as_of``, and say which outputs changed.

    The outputs are those of :func:`arclake.plans.gold.refresh`, and equal
    what it would write for every snapshot.  One row for each that changed:
    ``uploaded_at, output``, its rows before and now, and how many of them
    were removed and added.
    """
    since = taken_in(spark, out_root)
    known = {name: table.where(F.col("fetched_at") <= F.lit(as_of)) for name, table in pages.items()}
    changed: dict[int, set[str]] = {}
    for name, table in known.items():
        new = table if since is None else table.where(F.col("fetched_at") > F.lit(since))
        for row in new.select("uploaded_at").distinct().collect():
            changed.setdefault(row["uploaded_at"], set()).add(name)
    report = []
    for ts, tables in sorted(changed.items()):
        first = read_if_there(lambda: spark.read.parquet(snapshot_path(out_root, "silver_characters", ts))) is None
        report += _refresh_snapshot(spark, known, set(known) if first else tables, ts, out_root, run_date, k)
    spark.createDataFrame([(as_of,)], "as_of timestamp").write.mode("append").parquet(f"{out_root}/taken_in")
    return spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_changed_snapshots_job(spark, tables_dir: str, since: dt.datetime | None = None, as_of: dt.datetime | None = None,
                                  out_root: str | None = None, run_date=None, k: int = 10) -> DataFrame:
    """The outputs that changed from ``since`` to ``as_of`` (default: the last
    day on which pages were fetched).

    With ``out_root`` its outputs are brought up to date from where they are.
    Without it they are first built as of ``since``, below the session's
    checkpoint folder."""
    pages = {name: load(spark, tables_dir, name) for name in PAGE_TABLES}
    if as_of is None:
        as_of = max(last for table in pages.values() if (last := table.agg(F.max("fetched_at")).first()[0]))
    if out_root is None:
        out_root = work_dir(spark, "refreshed")
        refresh_changed(spark, pages, out_root, since or as_of - dt.timedelta(days=1), run_date, k)
    return refresh_changed(spark, pages, out_root.rstrip("/"), as_of, run_date, k)
