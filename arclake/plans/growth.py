"""Characters over all archived and daily snapshots: their counters at the
time of an event, and those that have left the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arclake.plans.history import CHARACTER_FIELDS, merge_states, snapshot_state
from arclake.plans.landing import classified_attempts, latest_runs
from arclake.plans.silver import COUNTERS, _ts, bridge_of, character_entries
from arclake.session import materialize, work_dir
from arclake.sources.storage import read_current, write_current
from arclake.sources.tables import load

DAY_SECONDS = 86_400


def event_member_growth(bridge: DataFrame, states: DataFrame) -> DataFrame:
    """Each event's members with their counters as of its start, and how many
    comics they gained until its end.

    ``states`` has each snapshot's values per id (:func:`snapshot_state`).  A
    character's snapshots and the days asked for are put in one order, where
    the last snapshot so far is the one wanted.  So no day is compared with
    all snapshots, and each character is worked on by itself.
    """
    spans = bridge.where(F.col("character_id").isNotNull()).groupBy("event_id", "character_id").agg(
        F.min("start_date").alias("start"), F.max("end_date").alias("end")
    ).where(F.col("start").isNotNull())
    seen = F.struct(F.col("first_uploaded_at").alias("uploaded_at"), *COUNTERS)
    known = states.select(
        F.col("id").alias("character_id"), F.floor(F.col("first_uploaded_at") / DAY_SECONDS).alias("day"), seen.alias("seen")
    )
    ends = F.when(F.col("end") >= F.col("start"), F.unix_date("end"))
    asked = spans.select(
        "character_id", "event_id",
        F.inline(F.array(
            F.struct(F.unix_date("start").cast("bigint").alias("day"), F.lit(True).alias("at_start")),
            F.struct(ends.cast("bigint").alias("day"), F.lit(False).alias("at_start")),
        )),
    )
    order = Window.partitionBy("character_id").orderBy("day", F.col("at_start").isNotNull(), "seen.uploaded_at")
    rows = known.unionByName(asked, allowMissingColumns=True).select(
        "character_id", "event_id", "at_start", F.when(F.col("day").isNotNull(), F.last("seen", ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("seen"),
    ).where(F.col("at_start").isNotNull())
    both = rows.groupBy("event_id", "character_id").agg(
        F.max(F.when(F.col("at_start"), F.col("seen"))).alias("start"),
        F.max(F.when(~F.col("at_start"), F.col("seen.comics_available"))).alias("comics_at_end"),
    )
    return both.select(
        "event_id", "character_id", F.col("start.uploaded_at").alias("start_uploaded_at"), *(f"start.{c}" for c in COUNTERS),
        (F.col("comics_at_end") - F.col("start.comics_available")).alias("comics_growth"),
    )


def complete_snapshots(fetch_runs: DataFrame, character_pages: DataFrame) -> DataFrame:
    """``uploaded_at`` of the snapshots whose latest character run finished and
    whose landed pages all have a good current response."""
    finished = latest_runs(fetch_runs.where(F.col("endpoint") == "characters")).where(F.col("status") == "finished")
    attempts = classified_attempts(character_pages)
    files = attempts.groupBy("uploaded_at", "file_name").agg(F.max(F.struct("fetched_at", "fetch_id", "good")).alias("latest"))
    good = files.groupBy("uploaded_at").agg(F.bool_and("latest.good").alias("good")).where("good")
    return finished.select("uploaded_at").join(good, "uploaded_at", "left_semi")


def deleted_characters(states: DataFrame, complete: DataFrame, min_absent: int = 2) -> DataFrame:
    """Ids that at least ``min_absent`` complete snapshots lack, all of them
    later than the last snapshot with the id, which may be incomplete."""
    dates = F.array(*(F.lit(r["uploaded_at"]) for r in complete.collect())).cast("array<bigint>")  # one a day
    last = merge_states(states, ["name"]).select("id", "name", "last_uploaded_at")
    later = last.withColumn("later", F.filter(dates, lambda ts: ts > F.col("last_uploaded_at")))
    return later.where(F.size("later") >= min_absent).select(
        "id", "name", "last_uploaded_at", F.array_min("later").alias("deleted_uploaded_at"),
        F.size("later").cast("bigint").alias("absent_snapshots"),
    )


def retire_characters(spark: SparkSession, store: str, deleted: DataFrame) -> DataFrame:
    """Take deleted characters out of the current table at ``store``, kept by
    :func:`arclake.plans.history.apply_snapshot`.  The next snapshot that has
    one of them brings it back."""
    current = read_current(spark, store)
    if current is None:
        raise ValueError(f"no current characters at {store}")
    gone = deleted.select("id", F.col("last_uploaded_at").alias("seen"))
    kept = current.join(gone, (current["id"] == gone["id"]) & (current["last_uploaded_at"] <= gone["seen"]), "left_anti")
    return write_current(kept, store)


# ---------------------------------------------------------------- jobs


def _with_archive(spark, tables_dir: str, name: str, archive: str) -> DataFrame:
    return load(spark, tables_dir, name).unionByName(load(spark, tables_dir, archive))


def event_member_growth_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Members' counters as of the start of the events of one snapshot."""
    pages = _with_archive(spark, tables_dir, "character_pages", "archive_character_pages")
    states = snapshot_state(character_entries(pages, None), COUNTERS)
    return event_member_growth(bridge_of(spark, tables_dir, _ts(spark, tables_dir, ts)), states)


def deleted_characters_job(spark, tables_dir: str, min_absent: int = 2, store: str | None = None) -> DataFrame:
    """Characters that have left the listing.  They are retired from the
    current table at ``store`` (default: a new one made of all snapshots,
    below the session's checkpoint folder)."""
    pages = _with_archive(spark, tables_dir, "character_pages", "archive_character_pages")
    runs = _with_archive(spark, tables_dir, "fetch_runs", "archive_runs")
    states = materialize(snapshot_state(character_entries(pages, None), CHARACTER_FIELDS))
    deleted = materialize(deleted_characters(states, complete_snapshots(runs, pages), min_absent))
    if store is None:
        store = work_dir(spark, "current-characters")
        write_current(merge_states(states, CHARACTER_FIELDS), store)
    retire_characters(spark, store, deleted)
    return deleted
