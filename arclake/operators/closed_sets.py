"""Sets of members that many groups share, each as large as it can be.

A set is closed if no further member could join without losing a group.
Every closed set is reached once: from a smaller closed set by adding a member
and then all others that are in the same groups, provided these come later in
order.  So no set has to be looked up among those found before, and each is
extended on its own.

Groups are cut into blocks and kept as bitmaps, one for each member and block.
A set's groups are the bits its members have in common, so a group that holds
nearly everybody is a single bit like any other.  The sets of a round are
counted against each block in separate tasks, and the counts added up.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arclake.session import materialize, ship_package

#: Groups in a block, on average; a bitmap has room for twice as many.
BLOCK_GROUPS = 16_384
#: Extended sets that are counted in one task.
CHUNK_SETS = 20_000


def _count(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """For each extended set, how many of the block's groups hold it together
    with each member."""
    if asked.empty:
        return pd.DataFrame(columns=["base", "added", "counts"], dtype=object)
    members = int(asked["members"].iloc[0])
    bits = np.zeros((members, 512), np.uint64)
    for member, bitmap in zip(block["member"], block["bits"]):
        bits[member] = np.frombuffer(bitmap, np.uint64)
    bits = np.ascontiguousarray(bits[:, bits.any(axis=0)])
    counts = []
    for base, added in zip(asked["base"], asked["added"]):
        shared = np.bitwise_and.reduce(bits[[*base, added]], axis=0)
        counts.append(np.bitwise_count(bits & shared).sum(axis=1, dtype=np.int64))
    return pd.DataFrame({"base": asked["base"], "added": asked["added"], "counts": counts})


def _close(least: int):
    """Extended sets with their counts to closed sets, and the members that can
    extend those in turn."""

    def close(batches):
        for batch in batches:
            rows = []
            for base, added, counts in zip(batch["base"], batch["added"], batch["counts"]):
                counts = np.asarray(counts)
                inside = np.flatnonzero(counts == counts[added])
                # a member before the added one means that the set is reached from there
                if counts[added] >= least and not set(inside[inside < added]) - set(base):
                    later = np.flatnonzero((counts >= least) & (counts < counts[added]))
                    rows.append((inside, int(counts[added]), later[later > added]))
            yield pd.DataFrame(rows, columns=["base", "groups", "next"])

    return close


def closed_sets(edges: DataFrame, group: str, member: str, least: int) -> DataFrame:
    """``members, groups``: all closed sets of members (sorted arrays) that at
    least ``least`` groups have in common, and how many do.

    Repeated rows change nothing; rows with a null are left out.  Members of
    fewer than ``least`` groups are in no such set, so only the others, of
    which there are at most ``rows / least``, are numbered and compared.
    """
    ship_package(edges.sparkSession)
    least = max(1, least)
    rows = materialize(edges.select(F.col(group).alias("group"), F.col(member).alias("name")).dropna().distinct())
    frequent = rows.groupBy("name").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    numbered = materialize(frequent.select("name", (F.row_number().over(Window.orderBy("size", "name")) - 1).alias("member")))
    members = numbered.count()

    groups = rows.select("group").distinct()
    blocks = max(1, math.ceil(groups.count() / BLOCK_GROUPS))
    block = F.pmod(F.xxhash64("group"), F.lit(blocks)).cast("int")
    places = groups.select("group", block.alias("block")).select(
        "group", "block", (F.row_number().over(Window.partitionBy("block").orderBy("group")) - 1).alias("place")
    )
    bitmaps = materialize(
        rows.join(numbered, "name").join(places, "group").groupBy("block", "member")
        .agg(F.bitmap_construct_agg(F.col("place").cast("bigint")).alias("bits"))
    )

    extended = numbered.select(F.array().cast("array<int>").alias("base"), F.col("member").cast("int").alias("added"))
    found = []
    while sets := extended.count():
        chunks = math.ceil(sets / CHUNK_SETS)
        everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        asked = extended.withColumn("members", F.lit(members)).withColumn(
            "chunk", F.pmod(F.xxhash64("base", "added"), F.lit(chunks)).cast("int")).withColumn("block", everywhere(blocks))
        counted = bitmaps.withColumn("chunk", everywhere(chunks)).groupBy("block", "chunk").cogroup(
            asked.groupBy("block", "chunk")
        ).applyInPandas(_count, "base array<int>, added int, counts array<bigint>")
        if blocks > 1:
            total = F.aggregate(F.collect_list("counts"), F.array_repeat(F.lit(0).cast("bigint"), members),
                                lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
            counted = counted.groupBy("base", "added").agg(total.alias("counts"))
        closed = materialize(counted.mapInPandas(_close(least), "base array<int>, groups bigint, next array<int>"))
        found.append(closed.select("base", "groups"))
        extended = closed.select("base", F.explode("next").alias("added"))
    if not found:
        return numbered.select(F.array("name").alias("members"), F.lit(0).cast("bigint").alias("groups")).limit(0)
    names = reduce(DataFrame.unionByName, found).select("base", "groups", F.explode("base").alias("member"))
    return names.join(numbered, "member").groupBy("base", "groups").agg(F.sort_array(F.collect_list("name")).alias("members")).select(
        "members", "groups"
    )
