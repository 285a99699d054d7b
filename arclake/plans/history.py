"""History across snapshots: current tables, diffs and reload tracking.

The current tables are kept with a merge that is associative, commutative
and idempotent: per id, the values of the newest snapshot win and the
first/last snapshot ids are a min and a max.  So applying snapshots in any
order, late, or twice gives the same table, and merging every snapshot at
once is one grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arclake.operators.skew import split_hot_join
from arclake.plans.silver import COUNTERS, bridge_rows, nested_rosters, parsed_events
from arclake.sources.storage import read_current, write_current

CHARACTER_FIELDS = ("name", "description", *COUNTERS)
EVENT_FIELDS = ("title", "description", "roster", "start_date", "end_date")


def snapshot_state(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per (snapshot, id): the entry on the greatest page, then the
    greatest position, as a state row with first = last = its snapshot."""
    best = entries.where(F.col("id").isNotNull()).groupBy("uploaded_at", "id").agg(
        F.max(F.struct("page", "position", *fields)).alias("best")
    )
    return best.select(
        "id",
        *[F.col(f"best.{f}").alias(f) for f in fields],
        F.col("uploaded_at").alias("first_uploaded_at"),
        F.col("uploaded_at").alias("last_uploaded_at"),
    )


def merge_states(states: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Merge state rows per id: the newest snapshot's values win."""
    merged = states.groupBy("id").agg(
        F.max(F.struct("last_uploaded_at", *fields)).alias("newest"),
        F.min("first_uploaded_at").alias("first_uploaded_at"),
    )
    return merged.select(
        "id",
        *[F.col(f"newest.{f}").alias(f) for f in fields],
        "first_uploaded_at",
        F.col("newest.last_uploaded_at").alias("last_uploaded_at"),
    )


def upsert(current: DataFrame | None, snapshot: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The current table after merging one more snapshot's state rows."""
    return merge_states(snapshot if current is None else current.unionByName(snapshot), fields)


def apply_snapshot(spark: SparkSession, store: str, snapshot: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Upsert a snapshot into the current table stored at ``store``.

    The merged table becomes a new version; until it is complete, and if
    the stored one can't be read, the stored one stays as it is.
    """
    return write_current(upsert(read_current(spark, store), snapshot, fields), store)


def versions_of(states: DataFrame, fields: Sequence[str] = CHARACTER_FIELDS) -> DataFrame:
    """The versions that a set of state rows amounts to: one begins where an
    id's values differ from those of its state before."""
    order = Window.partitionBy("id").orderBy("first_uploaded_at")
    now, before = F.struct(*fields), F.lag(F.struct(*fields)).over(order)
    changed = (F.row_number().over(order) == 1) | ~now.eqNullSafe(before)
    starts = states.withColumn("changed", changed).where("changed")
    return starts.select(
        "id", F.row_number().over(order).alias("version"), *fields, F.col("first_uploaded_at").alias("valid_from"),
        F.lead("first_uploaded_at").over(order).alias("valid_to"),
    )


def character_history(entries: DataFrame, fields: Sequence[str] = CHARACTER_FIELDS) -> DataFrame:
    """Every version of each id over all snapshots, with its validity.

    A version begins where an id's values differ from those in the last
    earlier snapshot that has the id; snapshots without it change nothing.
    :mod:`arclake.plans.history_store` keeps the same rows in a table.
    """
    return versions_of(snapshot_state(entries, fields), fields)


def _sizes(event_members: DataFrame) -> DataFrame:
    return event_members.groupBy("uploaded_at", F.col("event_id").alias("id")).agg(
        F.count(F.lit(1)).alias("size")
    )


def sized_event_entries(event_pages: DataFrame, roster_pages: DataFrame, ts) -> DataFrame:
    """Silver event rows with page, position and roster size, for one, several
    or all snapshots (``None``), each page table parsed once."""
    entries, members, _ = parsed_events(event_pages, roster_pages, ts)
    return entries.join(_sizes(members), ["uploaded_at", "id"], "left").withColumn(
        "size", F.coalesce("size", F.lit(0)).cast("bigint")
    )


def _diff(old: DataFrame, new: DataFrame, compared: Sequence[str]) -> DataFrame:
    o = old.select("id", *[F.col(c).alias(f"old_{c}") for c in compared], F.lit(True).alias("in_old"))
    n = new.select("id", *[F.col(c).alias(f"new_{c}") for c in compared], F.lit(True).alias("in_new"))
    both = o.join(n, "id", "full_outer")
    same = None
    for c in compared:
        eq = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.col("in_old").isNull(), F.lit("added"))
        .when(~same, F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull())


def character_snapshot_diff(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Ids added, removed, or changed in name, description or counters."""
    old = snapshot_state(old_entries, CHARACTER_FIELDS)
    new = snapshot_state(new_entries, CHARACTER_FIELDS)
    diff = _diff(old, new, CHARACTER_FIELDS)
    return diff.select(
        "id", "change", "old_name", "new_name", "old_comics_available", "new_comics_available",
        "old_events_available", "new_events_available",
    )


def event_snapshot_diff(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Events added, removed, or changed in title, dates or roster size."""
    fields = ("title", "start_date", "end_date", "size")
    diff = _diff(snapshot_state(old_events, fields), snapshot_state(new_events, fields), fields)
    return diff.select("id", "change", "old_end_date", "new_end_date", "old_size", "new_size")


def roster_membership_diff(old_bridge: DataFrame, new_bridge: DataFrame, old_events: DataFrame,
                           new_events: DataFrame) -> DataFrame:
    """Members who joined or left the rosters of events present in both
    snapshots."""
    common = old_events.select("id").distinct().join(new_events.select("id").distinct(), "id").withColumnRenamed(
        "id", "event_id"
    )

    def pairs(bridge):
        members = bridge.where(F.col("character_id").isNotNull()).select("event_id", "character_id").distinct()
        return split_hot_join(members, common, ["event_id"], "left_semi")

    old, new = pairs(old_bridge), pairs(new_bridge)
    joined = new.join(old, ["event_id", "character_id"], "left_anti").withColumn("change", F.lit("joined"))
    left = old.join(new, ["event_id", "character_id"], "left_anti").withColumn("change", F.lit("left"))
    return joined.unionByName(left)


def top_rank_changes(old_top: DataFrame, new_top: DataFrame) -> DataFrame:
    """How the top-k ids moved: entered, left, or ranks gained (+) or lost."""
    old = old_top.groupBy("id").agg(F.min("rank").alias("old_rank"))
    new = new_top.groupBy("id").agg(F.min("rank").alias("new_rank"))
    both = old.join(new, "id", "full_outer")
    delta = F.col("old_rank") - F.col("new_rank")
    movement = (
        F.when(F.col("old_rank").isNull(), F.lit("entered"))
        .when(F.col("new_rank").isNull(), F.lit("left"))
        .when(delta > 0, F.concat(F.lit("+"), delta.cast("string")))
        .otherwise(delta.cast("string"))
    )
    return both.select("id", F.col("old_rank").cast("int"), F.col("new_rank").cast("int"), movement.alias("movement"))


def snapshot_row_counts(characters: DataFrame, events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Silver row counts per snapshot against the previous snapshot.

    ``characters`` and ``events`` are silver rows of every snapshot with an
    ``uploaded_at`` column (events with a ``has_roster`` flag); ``snapshots``
    lists the snapshot ids.  The comparison window runs over one row per
    snapshot.
    """
    c = characters.groupBy("uploaded_at").agg(
        F.count(F.lit(1)).alias("characters"), F.count_distinct("id").alias("distinct_characters")
    )
    e = events.groupBy("uploaded_at").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("has_roster"), True)).alias("events_with_roster")
    )
    out = snapshots.join(c, "uploaded_at", "left").join(e, "uploaded_at", "left")
    cols = ["characters", "distinct_characters", "events", "events_with_roster"]
    out = out.select("uploaded_at", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in cols])
    prev = F.lag("characters").over(Window.orderBy("uploaded_at"))
    out = out.withColumn("prev_characters", prev)
    ratio = F.when(F.col("prev_characters") > 0, F.col("characters") / F.col("prev_characters") - 1)
    return out.withColumn("change_ratio", ratio.cast("double"))


# ---------------------------------------------------------------- jobs


def _load(spark, tables_dir, name):
    from arclake.sources.tables import load

    return load(spark, tables_dir, name)


def _pair(spark, tables_dir, old_ts, new_ts):
    from arclake.sources.tables import default_snapshot_pair

    if old_ts is None or new_ts is None:
        o, n = default_snapshot_pair(spark, tables_dir)
        return old_ts or o, new_ts or n
    return old_ts, new_ts


def character_current_upsert_job(spark, tables_dir: str) -> DataFrame:
    """The current character table after applying every snapshot."""
    from arclake.plans.silver import character_entries

    entries = character_entries(_load(spark, tables_dir, "character_pages"), None)
    return merge_states(snapshot_state(entries, CHARACTER_FIELDS), CHARACTER_FIELDS)


def event_current_upsert_job(spark, tables_dir: str) -> DataFrame:
    """The current event table after applying every snapshot."""
    entries, members, _ = parsed_events(_load(spark, tables_dir, "event_pages"),
                                        _load(spark, tables_dir, "roster_pages"), None)
    events = entries.join(nested_rosters(members), ["uploaded_at", "id"], "left")
    return merge_states(snapshot_state(events, EVENT_FIELDS), EVENT_FIELDS)


def character_snapshot_diff_job(spark, tables_dir: str, old_ts: int | None = None,
                                new_ts: int | None = None) -> DataFrame:
    """Character changes between two snapshots."""
    from arclake.plans.silver import character_entries

    old_ts, new_ts = _pair(spark, tables_dir, old_ts, new_ts)
    pages = _load(spark, tables_dir, "character_pages")
    return character_snapshot_diff(character_entries(pages, old_ts), character_entries(pages, new_ts))


def event_snapshot_diff_job(spark, tables_dir: str, old_ts: int | None = None,
                            new_ts: int | None = None) -> DataFrame:
    """Event changes between two snapshots."""
    old_ts, new_ts = _pair(spark, tables_dir, old_ts, new_ts)
    ev, ro = _load(spark, tables_dir, "event_pages"), _load(spark, tables_dir, "roster_pages")
    events = sized_event_entries(ev, ro, (old_ts, new_ts))
    return event_snapshot_diff(events.where(F.col("uploaded_at") == old_ts), events.where(F.col("uploaded_at") == new_ts))


def roster_membership_diff_job(spark, tables_dir: str, old_ts: int | None = None,
                               new_ts: int | None = None) -> DataFrame:
    """Roster joins and departures between two snapshots."""
    old_ts, new_ts = _pair(spark, tables_dir, old_ts, new_ts)
    ev, ro = _load(spark, tables_dir, "event_pages"), _load(spark, tables_dir, "roster_pages")
    events, members, hot = parsed_events(ev, ro, (old_ts, new_ts),
                                         ("uploaded_at", "id", "start_date", "end_date", "characters"))
    bridge = bridge_rows(events, members, with_snapshot=True, hot=hot)
    old, new = (F.col("uploaded_at") == ts for ts in (old_ts, new_ts))
    return roster_membership_diff(bridge.where(old), bridge.where(new), events.where(old), events.where(new))


def top_rank_changes_job(spark, tables_dir: str, old_ts: int | None = None, new_ts: int | None = None,
                         k: int = 10) -> DataFrame:
    """Top-k movements between two snapshots."""
    from arclake.plans.gold import top_characters
    from arclake.plans.silver import silver_characters

    old_ts, new_ts = _pair(spark, tables_dir, old_ts, new_ts)
    pages = _load(spark, tables_dir, "character_pages")
    return top_rank_changes(top_characters(silver_characters(pages, old_ts), k),
                            top_characters(silver_characters(pages, new_ts), k))


def snapshot_row_counts_job(spark, tables_dir: str) -> DataFrame:
    """Silver row counts of every snapshot against the previous one."""
    from arclake.plans.silver import character_entries

    chars_pages, ev, ro = (_load(spark, tables_dir, n) for n in ("character_pages", "event_pages", "roster_pages"))
    snapshots = chars_pages.select("uploaded_at").unionByName(ev.select("uploaded_at")).distinct()
    events = sized_event_entries(ev, ro, None).select("uploaded_at", (F.col("size") > 0).alias("has_roster"))
    return snapshot_row_counts(character_entries(chars_pages, None), events, snapshots)
