"""Accepting snapshots: only those close to the last accepted one reach gold.

A reload that broke off or lost records shows in its totals.  Snapshots are
judged in order of time, each against the last accepted one, so a broken
reload never becomes the measure for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals that are compared between snapshots.
METRICS = ("characters", "events", "members", "comics")


def snapshot_metrics(pages: dict[str, DataFrame]) -> DataFrame:
    """``uploaded_at`` and the totals of every snapshot with a listing page:
    rows of silver characters and events, membership rows, and the sum of
    comics available.  Each page table is parsed once."""
    from arclake.plans.silver import bridge_rows, character_entries, parsed_events

    characters, events, rosters = (pages[name] for name in ("character_pages", "event_pages", "roster_pages"))
    snapshots = characters.select("uploaded_at").unionByName(events.select("uploaded_at")).distinct()
    entries, chosen, hot = parsed_events(events, rosters, None, ("uploaded_at", "id", "start_date", "end_date", "characters"))
    totals = [
        character_entries(characters, None).groupBy("uploaded_at").agg(
            F.count(F.lit(1)).alias("characters"), F.sum("comics_available").alias("comics")
        ),
        entries.groupBy("uploaded_at").agg(F.count(F.lit(1)).alias("events")),
        bridge_rows(entries, chosen, with_snapshot=True, hot=hot).groupBy("uploaded_at").agg(
            F.count(F.lit(1)).alias("members")
        ),
    ]
    for part in totals:
        snapshots = snapshots.join(part, "uploaded_at", "left")
    return snapshots.select("uploaded_at", *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in METRICS))


def snapshot_quality_gate(metrics: DataFrame, max_change: float = 20) -> DataFrame:
    """One row per snapshot and metric: its value, the value of the last
    accepted snapshot before (``baseline``), whether it is above zero and at
    most ``max_change`` percent off (``in_range``), and whether the snapshot
    is ``accepted``, that is, all of its metrics are in range.

    Each verdict depends on those before, so the snapshots (one short row a
    day) are folded in order.
    """
    judged_type = "uploaded_at:bigint,value:array<bigint>,baseline:array<bigint>,in_range:array<boolean>,accepted:boolean"
    start = F.struct(
        F.array(*(F.lit(None) for _ in METRICS)).cast("array<bigint>").alias("baseline"),
        F.array().cast(f"array<struct<{judged_type}>>").alias("judged"),
    )

    def near(value, baseline):
        change = F.lit(100.0) * F.abs(value - baseline) <= F.lit(float(max_change)) * baseline
        return (value > 0) & F.coalesce(change, F.lit(True))

    def judge(state, snapshot):
        in_range = F.zip_with(snapshot["value"], state["baseline"], near)
        accepted = F.forall(in_range, lambda ok: ok)
        row = F.struct(
            snapshot["uploaded_at"].alias("uploaded_at"), snapshot["value"].alias("value"),
            state["baseline"].alias("baseline"), in_range.alias("in_range"), accepted.alias("accepted"),
        )
        return F.struct(
            F.when(accepted, snapshot["value"]).otherwise(state["baseline"]).alias("baseline"),
            F.concat(state["judged"], F.array(row)).alias("judged"),
        )

    in_order = F.array_sort(F.collect_list(F.struct("uploaded_at", F.array(*METRICS).alias("value"))))
    judged = metrics.agg(in_order.alias("snapshots")).select(
        F.explode(F.aggregate("snapshots", start, judge, lambda state: state["judged"])).alias("s")
    )
    names = F.array(*map(F.lit, METRICS)).alias("metric")
    return judged.select(
        "s.uploaded_at", "s.accepted",
        F.explode(F.arrays_zip(names, F.col("s.value"), F.col("s.baseline"), F.col("s.in_range"))).alias("m"),
    ).select("uploaded_at", "m.metric", "m.value", "m.baseline", "m.in_range", "accepted")


class SnapshotRejected(ValueError):
    """A snapshot's totals are too far from the last accepted one's."""


def refresh_accepted(spark, pages: dict[str, DataFrame], ts: int, out_root: str, max_change: float = 20, **options) -> DataFrame:
    """:func:`arclake.plans.gold.refresh` of snapshot ``ts`` if the gate accepts
    it.  Otherwise nothing is written and :class:`SnapshotRejected` names the
    metrics out of range."""
    from arclake.plans.gold import refresh

    gate = snapshot_quality_gate(snapshot_metrics(pages), max_change).where(F.col("uploaded_at") == int(ts)).collect()
    if not gate:
        raise SnapshotRejected(f"snapshot {ts} has no pages")
    wrong = [f"{r.metric} {r.value} (last accepted: {r.baseline})" for r in gate if not r.in_range]
    if wrong:
        raise SnapshotRejected(f"snapshot {ts} is out of range: {', '.join(wrong)}")
    return refresh(spark, pages, ts, out_root, **options)


# ---------------------------------------------------------------- jobs


def snapshot_quality_gate_job(spark, tables_dir: str, max_change: float = 20) -> DataFrame:
    """Every snapshot's totals against the last accepted snapshot."""
    from arclake.sources.tables import PAGE_TABLES, load

    pages = {name: load(spark, tables_dir, name) for name in PAGE_TABLES}
    return snapshot_quality_gate(snapshot_metrics(pages), max_change)
