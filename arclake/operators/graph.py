"""Graph operators over a bipartite membership table (group, member).

Characters are linked when they share an event.  Materialising those links
would emit every pair inside every event, and the crossover event alone
holds a large share of all characters.  These operators therefore work on
the membership rows themselves: labels, frontiers and rank mass flow from
members to groups and back, two grouped aggregates and two joins per
round.  Iterative state is cut with reliable checkpoints in the session's
checkpoint folder, so a lost executor recomputes at most one round.

Pair outputs (shared-event counts) split groups into light ones, whose
pairs are enumerated (at most ``heavy_threshold`` squared per group), and
heavy ones, handled through each member's small set of heavy groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.operators.components import star_components
from arclake.operators.skew import known_hot_keys, split_hot_join
from arclake.session import checkpoint_root


def _stable(df: DataFrame) -> DataFrame:
    """Materialise a round's state and cut its lineage."""
    return df.checkpoint(eager=True)


def _hot(m: DataFrame, group: str, member: str) -> tuple[DataFrame, DataFrame]:
    """Groups and members with very many membership rows, found once and
    joined by broadcast in every round (see :mod:`arclake.operators.skew`)."""
    return known_hot_keys(m, [group]), known_hot_keys(m, [member])


def connected_components(edges: DataFrame, group: str = "event_id", member: str = "character_id") -> DataFrame:
    """``member, component``: the smallest member id reachable through
    shared groups.  Every member is linked to its group's smallest member,
    which connects the same members as all pairs would, and the links are
    contracted in rounds that grow with the logarithm of the longest chain."""
    checkpoint_root(edges.sparkSession)
    m = _stable(edges.select(group, member).where(F.col(member).isNotNull()).distinct())
    smallest = m.groupBy(group).agg(F.min(member).alias("first_member"))
    links = split_hot_join(m, smallest, [group]).select(F.col(member).alias("a"), F.col("first_member").alias("b"))
    found = star_components(links).select(F.col("node").alias(member), "component")
    return (
        m.select(member).distinct().join(found, member, "left")
        .select(member, F.coalesce("component", member).alias("component"))
    )


def hops_from(edges: DataFrame, source: int, group: str = "event_id", member: str = "character_id") -> DataFrame:
    """``member, hops``: least number of shared-group links from ``source``.

    Breadth-first search: each round expands the frontier to the groups of
    its members and then to their other members.  A member of a group that
    wasn't reached before is new or in the frontier, and a frontier member's
    group is new or was reached in the last round.  So a round looks back
    and writes no further than that, however many are known by then.
    """
    checkpoint_root(edges.sparkSession)
    m = _stable(edges.select(group, member).where(F.col(member).isNotNull()).distinct())
    hot_g, hot_m = _hot(m, group, member)
    frontier = _stable(m.where(F.col(member) == F.lit(source)).select(member).distinct())
    rounds, last_groups = [], None
    while not frontier.isEmpty():
        rounds.append(frontier.withColumn("hops", F.lit(len(rounds))))
        groups = split_hot_join(m, frontier, [member], "left_semi", hot=hot_m).select(group).distinct()
        if last_groups is not None:
            groups = groups.join(last_groups, group, "left_anti")
        last_groups = _stable(groups)
        reached = split_hot_join(m, last_groups, [group], "left_semi", hot=hot_g).select(member).distinct()
        frontier = _stable(reached.join(frontier, member, "left_anti"))
    return reduce(DataFrame.unionByName, rounds) if rounds else frontier.withColumn("hops", F.lit(0))


def weighted_pagerank(edges: DataFrame, group: str = "event_id", member: str = "character_id",
                      damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank over the member graph weighted by shared groups, computed
    from the membership rows without materialising member pairs.

    With w(u, v) the number of groups u and v share, u's out-weight is
    W(u) = sum over its groups g of (|g| - 1), and the mass v receives is
    sum over its groups g of S(g) minus n(v) * s(v), where s(u) = r(u) / W(u),
    S(g) = sum of s over g's members and n(v) the number of v's groups.
    Members without neighbours (W = 0) spread their rank evenly.  Stops
    when no rank changes by more than ``tol`` of its value.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    m = _stable(edges.select(group, member).where(F.col(member).isNotNull()).distinct())
    hot_g, hot_m = _hot(m, group, member)
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("gsize"))
    nodes = (
        split_hot_join(m, sizes, [group], hot=hot_g)
        .groupBy(member)
        .agg(F.sum(F.col("gsize") - 1).alias("out_weight"), F.count(F.lit(1)).alias("n_groups"))
    )
    nodes = _stable(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select(member, F.lit(None).cast("double").alias("rank"))
    rank = _stable(nodes.select(member, "out_weight", "n_groups", F.lit(1.0 / n).alias("rank")))
    dangling = rank.where(F.col("out_weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        share = rank.select(
            member, "rank", "out_weight", "n_groups",
            F.when(F.col("out_weight") > 0, F.col("rank") / F.col("out_weight")).otherwise(F.lit(0.0)).alias("s"),
        )
        group_mass = split_hot_join(m, share.select(member, "s"), [member], hot=hot_m).groupBy(group).agg(
            F.sum("s").alias("S"))
        received = split_hot_join(m, group_mass, [group], hot=hot_g).groupBy(member).agg(
            F.sum("S").alias("received"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = share.join(received, member, "left").select(
            member, "out_weight", "n_groups", "rank",
            (F.lit(base) + damping * (F.coalesce("received", F.lit(0.0)) - F.col("n_groups") * F.col("s"))).alias("new_rank"),
        )
        new = _stable(new)
        # one pass gives both the stopping test and the next round's dangling mass
        stats = new.agg(
            F.max(F.abs(F.col("new_rank") - F.col("rank")) / F.col("new_rank")).alias("change"),
            F.sum(F.when(F.col("out_weight") == 0, F.col("new_rank"))).alias("dangling"),
        ).first()
        dangling = stats["dangling"] or 0.0
        rank = new.select(member, "out_weight", "n_groups", F.col("new_rank").alias("rank"))
        if stats["change"] < tol:
            return rank.select(member, "rank")


def heavy_groups(members: DataFrame, group: str, member: str, heavy_threshold: int) -> tuple[DataFrame, DataFrame]:
    """Split groups by size: ``(light_rows, heavy_sets)``.

    ``light_rows`` are the membership rows of groups with at most
    ``heavy_threshold`` members; ``heavy_sets`` holds, per member of any
    heavy group, the sorted array ``heavy`` of its heavy groups.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("gsize"))
    tagged = split_hot_join(members, sizes, [group])
    light = tagged.where(F.col("gsize") <= heavy_threshold).select(group, member)
    heavy = (
        tagged.where(F.col("gsize") > heavy_threshold)
        .groupBy(member)
        .agg(F.array_sort(F.collect_set(group)).alias("heavy"))
    )
    return light, heavy


def light_pairs(light: DataFrame, group: str, member: str) -> DataFrame:
    """``a, b, light_shared`` (a < b) for members sharing light groups."""
    x = light.select(F.col(group), F.col(member).alias("a"))
    y = light.select(F.col(group), F.col(member).alias("b"))
    return x.join(y, group).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("light_shared")
    )


#: Members of one key that meet in a task; more are cut into blocks.
BLOCK_MEMBERS = 2000


def block_pairs(keys: DataFrame, key: str, member: str, block_members: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Two sides of a join of ``keys`` with itself on ``key``, for joining on
    ``key, left, right``.

    A key's members are cut into blocks.  Each pair of blocks is a join key of
    its own, so the pairs of a key that very many share are formed in many
    tasks.  Every ordered pair of members still meets exactly once.
    """
    blocks = keys.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_members or BLOCK_MEMBERS)).cast("int").alias("blocks"))
    placed = keys.join(blocks, key).withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        placed.withColumn("right", every).withColumnRenamed("own", "left").drop("blocks"),
        placed.withColumn("left", every).withColumnRenamed("own", "right").drop("blocks"),
    )


def shared_counts(edges: DataFrame, min_shared: int, group: str = "event_id", member: str = "character_id",
                  heavy_threshold: int = 100) -> DataFrame:
    """``a, b, shared`` for every member pair (a < b) sharing at least
    ``min_shared`` groups.

    Pairs sharing a light group are enumerated inside light groups and get
    their heavy overlap from the two heavy sets.  Pairs sharing only heavy
    groups are found through keys made of ``min(min_shared, 2)`` heavy
    groups of one member, so only pairs that already share that many heavy
    groups are formed (for ``min_shared`` of 1 or 2 these are all output
    pairs).
    """
    checkpoint_root(edges.sparkSession)
    m = _stable(edges.select(group, member).where(F.col(member).isNotNull()).distinct())
    light, heavy = heavy_groups(m, group, member, heavy_threshold)
    light, heavy = _stable(light), _stable(heavy)
    a_sets = heavy.select(F.col(member).alias("a"), F.col("heavy").alias("ha"))
    b_sets = heavy.select(F.col(member).alias("b"), F.col("heavy").alias("hb"))

    def overlap():
        return F.coalesce(F.size(F.array_intersect("ha", "hb")), F.lit(0))

    via_light = _stable(
        light_pairs(light, group, member)
        .join(a_sets, "a", "left")
        .join(b_sets, "b", "left")
        .select("a", "b", (F.col("light_shared") + overlap()).alias("shared"))
    )
    width = 1 if min_shared <= 1 else 2
    if width == 1:
        chosen = F.transform("heavy", lambda h: F.array(h))
    else:
        chosen = F.expr(
            "flatten(transform(sequence(1, size(heavy)), i -> "
            "transform(slice(heavy, i + 1, size(heavy)), h -> array(heavy[i - 1], h))))"
        )
    keys = heavy.select(member, "heavy", F.explode(chosen).alias("key"))
    x, y = block_pairs(keys, "key", member)
    x = x.select("key", "left", "right", F.col(member).alias("a"), F.col("heavy").alias("ha"))
    y = y.select("key", "left", "right", F.col(member).alias("b"), F.col("heavy").alias("hb"))
    # A pair meets once for every key it shares; it counts where that is the
    # first of its shared heavy groups, so no repeats are left to remove.
    both = F.array_intersect("ha", "hb")
    via_heavy = (
        x.join(y, ["key", "left", "right"])
        .where((F.col("a") < F.col("b")) & (F.slice(both, 1, width) == F.col("key")))
        .select("a", "b", F.size(both).cast("bigint").alias("shared"))
        .join(via_light.select("a", "b"), ["a", "b"], "left_anti")
    )
    return via_light.unionByName(via_heavy).where(F.col("shared") >= min_shared)


def group_bitmaps(heavy: DataFrame) -> DataFrame:
    """``h, range, bits``: the members of each heavy group as bitmaps, one for
    each range of numbers that it has members in.

    Members are numbered in the order of their heavy sets.  So those of a
    group lie in few ranges, side by side, whatever their ids are, and the
    bitmaps are few and compress well when they are shuffled.
    """
    numbered = _stable(heavy.select("heavy").orderBy("heavy").withColumn("number", F.monotonically_increasing_id()))
    return (
        numbered.select("number", F.explode("heavy").alias("h"))
        .groupBy("h", F.bitmap_bucket_number("number").alias("range"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    )


def neighbour_counts(edges: DataFrame, group: str = "event_id", member: str = "character_id",
                     heavy_threshold: int = 100) -> DataFrame:
    """``member, degree, groups``: distinct other members sharing a group.

    Members of heavy groups reach every member of those groups; that part
    is counted per distinct heavy set (members sharing a set share its
    reach), and light neighbours are added only when they share no heavy
    group with the member, so nobody is counted twice.
    """
    checkpoint_root(edges.sparkSession)
    m = _stable(edges.select(group, member).where(F.col(member).isNotNull()).distinct())
    light, heavy = heavy_groups(m, group, member, heavy_threshold)
    light, heavy = _stable(light), _stable(heavy)
    # A set's reach is the number of bits in the union of its groups' bitmaps.
    bits = group_bitmaps(heavy)
    reach = (
        heavy.select(F.col("heavy").alias("s")).distinct()
        .select("s", F.explode("s").alias("h"))
        .join(bits, "h")
        .groupBy("s", "range")
        .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("cnt"))
        .groupBy("s")
        .agg(F.sum("cnt").alias("heavy_reach"))
    )
    pairs = light_pairs(light, group, member).select("a", "b")
    both_ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    a_sets = heavy.select(F.col(member).alias("a"), F.col("heavy").alias("ha"))
    b_sets = heavy.select(F.col(member).alias("b"), F.col("heavy").alias("hb"))
    extra = (
        both_ways.join(a_sets, "a", "left")
        .join(b_sets, "b", "left")
        .where(F.coalesce(F.size(F.array_intersect("ha", "hb")), F.lit(0)) == 0)
        .groupBy("a")
        .agg(F.count(F.lit(1)).alias("light_degree"))
    )
    nodes = m.groupBy(member).agg(F.count(F.lit(1)).alias("groups"))
    out = (
        nodes.join(heavy, member, "left")
        .join(reach.withColumnRenamed("s", "heavy"), "heavy", "left")
        .join(extra.withColumnRenamed("a", member), member, "left")
    )
    degree = (
        F.coalesce("heavy_reach", F.lit(0)) - F.when(F.col("heavy").isNotNull(), 1).otherwise(0)
        + F.coalesce("light_degree", F.lit(0))
    )
    return out.select(member, degree.cast("bigint").alias("degree"), F.col("groups").cast("bigint"))
