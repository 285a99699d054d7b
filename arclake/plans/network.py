"""The co-appearance network: characters linked by shared events.

All jobs start from the distinct (event, character) memberships of one
snapshot and use the operators of :mod:`arclake.operators.graph`, which
never emit every pair inside a large event.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arclake.operators import graph
from arclake.operators.closed_sets import closed_sets
from arclake.operators.ranking import restrict_to
from arclake.operators.skew import split_hot_join
from arclake.session import materialize

#: Events with more members than this are handled as heavy groups in pair
#: counting: their member pairs are never enumerated.
HEAVY_EVENT_SIZE = 100


def memberships(bridge: DataFrame) -> DataFrame:
    """Distinct (event_id, character_id) pairs with a known character id."""
    return bridge.where(F.col("character_id").isNotNull()).select("event_id", "character_id").distinct()


def co_appearance_pairs(bridge: DataFrame, min_shared: int = 2, heavy_threshold: int = HEAVY_EVENT_SIZE) -> DataFrame:
    """Pairs of characters (a < b) sharing at least ``min_shared`` events."""
    pairs = graph.shared_counts(memberships(bridge), min_shared, heavy_threshold=heavy_threshold)
    return pairs.select(
        F.col("a").alias("character_a"), F.col("b").alias("character_b"), F.col("shared").cast("bigint").alias("shared_events")
    )


def top_partners(bridge: DataFrame, top: DataFrame, n: int = 5) -> DataFrame:
    """For each top character, the ``n`` characters sharing most events.

    Only the subjects' memberships are joined to the full membership table
    (at most k rows per event), and the per-subject top-n is a ranked
    window with a group limit, which Spark applies partially before the
    shuffle so no subject's partner list is gathered whole.
    """
    m = memberships(bridge)
    subjects = restrict_to(m, top, "character_id", "id").select("event_id", F.col("character_id").alias("subject"))
    partners = split_hot_join(m, subjects, ["event_id"]).where(F.col("character_id") != F.col("subject"))
    counts = partners.groupBy("subject", F.col("character_id").alias("partner_id")).agg(
        F.count(F.lit(1)).alias("shared_events")
    )
    order = Window.partitionBy("subject").orderBy(F.col("shared_events").desc(), F.col("partner_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        F.col("subject").alias("character_id"), "partner_id", "shared_events", F.col("rank").cast("int")
    )


def character_degree(bridge: DataFrame, heavy_threshold: int = HEAVY_EVENT_SIZE) -> DataFrame:
    """Distinct co-members and distinct events per character."""
    out = graph.neighbour_counts(memberships(bridge), heavy_threshold=heavy_threshold)
    return out.select("character_id", "degree", F.col("groups").alias("events"))


def character_universes(bridge: DataFrame) -> DataFrame:
    """Connected component (smallest id) and its size for every character."""
    comp = graph.connected_components(memberships(bridge))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("character_id", "component", F.col("size").cast("bigint"))


def character_influence_rank(bridge: DataFrame, tol: float = 2e-5) -> DataFrame:
    """Weighted PageRank (damping 0.85) over the co-appearance graph.

    Power iteration stops when no rank moves by more than ``tol`` of its
    value in a round; the distance left to the fixed point is then below
    about ``tol * 0.85 / 0.15`` of each rank (about 0.01% by default).
    """
    return graph.weighted_pagerank(memberships(bridge), tol=tol).select("character_id", F.col("rank").cast("double"))


def degrees_of_separation(bridge: DataFrame, source: int) -> DataFrame:
    """Least shared-event hops from ``source`` to every reachable character."""
    return graph.hops_from(memberships(bridge), source)


def overlapping_event_pairs(bridge: DataFrame) -> DataFrame:
    """Per character, pairs of its events (a < b) whose spans share days.

    An event's span runs from its smallest to its largest date over all its
    rows.  Candidate pairs meet on (character, year): one side lists every
    year of its span, the other only the year its span starts in, and the
    pair is kept once, where the later-starting event begins inside the
    other.  So only pairs whose starts fall in a common year are compared.
    """
    dated = bridge.where(
        F.col("character_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    spans = dated.groupBy("event_id").agg(
        F.least(F.min("start_date"), F.min("end_date")).alias("lo"),
        F.greatest(F.max("start_date"), F.max("end_date")).alias("hi"),
    )
    members = split_hot_join(dated.select("character_id", "event_id").distinct(), spans, ["event_id"])
    cover = members.select(
        "character_id", F.col("event_id").alias("x"), F.col("lo").alias("xlo"), F.col("hi").alias("xhi"),
        F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("year"),
    )
    starts = members.select(
        "character_id", F.col("event_id").alias("y"), F.col("lo").alias("ylo"), F.col("hi").alias("yhi"),
        F.year("lo").alias("year"),
    )
    later_start = (F.col("ylo") > F.col("xlo")) | ((F.col("ylo") == F.col("xlo")) & (F.col("y") > F.col("x")))
    pairs = cover.join(starts, ["character_id", "year"]).where(
        (F.col("x") != F.col("y")) & later_start & (F.col("ylo") <= F.col("xhi"))
    )
    return pairs.select(
        "character_id",
        F.least("x", "y").alias("event_a"),
        F.greatest("x", "y").alias("event_b"),
        (F.datediff(F.least("xhi", "yhi"), F.col("ylo")) + 1).cast("int").alias("overlap_days"),
    )


def character_teams(bridge: DataFrame, min_shared: int = 5, min_percent: float = 1) -> DataFrame:
    """Sets of three or more characters that often appear together, each with
    everybody who is in all of its events.

    They share at least ``min_shared`` events, which are also at least
    ``min_percent`` percent of all events with members.  One row per team:
    its ``members`` in order of id, its ``size`` and its ``shared_events``.
    """
    rows = materialize(memberships(bridge).where(F.col("event_id").isNotNull()))
    events = rows.select("event_id").distinct().count()
    least = max(min_shared, math.ceil(events * min_percent / 100))
    sets = closed_sets(rows, "event_id", "character_id", least)
    return sets.where(F.size("members") >= 3).select(
        "members", F.size("members").alias("size"), F.col("groups").alias("shared_events")
    )


# ---------------------------------------------------------------- jobs


def _bridge(spark, tables_dir, ts):
    from arclake.plans.silver import _ts, bridge_of

    return bridge_of(spark, tables_dir, _ts(spark, tables_dir, ts))


def co_appearance_pairs_job(spark, tables_dir: str, ts: int | None = None, min_shared: int = 2) -> DataFrame:
    """Character pairs sharing at least ``min_shared`` events."""
    return co_appearance_pairs(_bridge(spark, tables_dir, ts), min_shared)


def top_partners_job(spark, tables_dir: str, ts: int | None = None, k: int = 10, n: int = 5) -> DataFrame:
    """The closest partners of each top-k character."""
    from arclake.plans.gold import _inputs

    _, bridge, top = _inputs(spark, tables_dir, ts, k)
    return top_partners(bridge, top, n)


def character_degree_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Distinct co-members per character."""
    return character_degree(_bridge(spark, tables_dir, ts))


def character_universes_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Connected universes of characters."""
    return character_universes(_bridge(spark, tables_dir, ts))


def character_influence_rank_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """PageRank of every character over the co-appearance graph."""
    return character_influence_rank(_bridge(spark, tables_dir, ts))


def degrees_of_separation_job(spark, tables_dir: str, ts: int | None = None, source: int | None = None) -> DataFrame:
    """Hops from ``source`` (default: the top character by comics available)."""
    from arclake.plans.gold import _inputs

    _, bridge, top = _inputs(spark, tables_dir, ts, 1)
    if source is None:
        row = top.select("id").first()
        source = None if row is None else row[0]
    if source is None:
        return memberships(bridge).select("character_id", F.lit(0).alias("hops")).limit(0)
    return degrees_of_separation(bridge, int(source))


def overlapping_event_pairs_job(spark, tables_dir: str, ts: int | None = None) -> DataFrame:
    """Per character, pairs of its events with overlapping spans."""
    return overlapping_event_pairs(_bridge(spark, tables_dir, ts))


def character_teams_job(spark, tables_dir: str, ts: int | None = None, min_shared: int = 5, min_percent: float = 1) -> DataFrame:
    """Teams of characters in the events of one snapshot."""
    return character_teams(_bridge(spark, tables_dir, ts), min_shared, min_percent)
