"""Joins that keep a hot key out of a single task.

One event (the crossover) can hold a large share of all member rows.  In a
shuffle join every row of that event lands in one task.  Adaptive execution
can split such a partition at run time; this operator does it explicitly
and independently of the run-time statistics: keys with more than
``hot_rows`` rows on the big side are found with a grouped count (partial
aggregation, so it is cheap), their few rows on the small side are
broadcast, and the hot big rows join them in place, without a shuffle.  The
remaining rows take the normal shuffle join.

The broadcast is bounded by construction: there are at most
``big rows / hot_rows`` hot keys, and the small side holds a handful of
rows per key (one row per event, or per event listing entry).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows per key above which a key is treated as hot, unless the session
#: sets ``arclake.skew.hotRows``.
HOT_ROWS = 1_000_000
HOT_ROWS_CONF = "arclake.skew.hotRows"
#: Rows of hot keys on the small side that are broadcast at most.  Should
#: there be more, adaptive execution is left to split the join.
BROADCAST_ROWS = 1_000_000


def hot_rows_of(df: DataFrame) -> int:
    """The hot-key threshold of ``df``'s session."""
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(HOT_ROWS)))


def hot_keys(big: DataFrame, keys: Sequence[str], hot_rows: int | None = None) -> DataFrame:
    """Keys with more than ``hot_rows`` rows in ``big`` (at most
    ``rows / hot_rows`` of them)."""
    hot_rows = hot_rows_of(big) if hot_rows is None else hot_rows
    return big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows).select(*keys)


def known_hot_keys(big: DataFrame, keys: Sequence[str], hot_rows: int | None = None):
    """Hot keys of ``big``, materialised once; ``False`` when there are none,
    which lets every later join take the plain path."""
    from arclake.session import materialize

    hot = materialize(hot_keys(big, keys, hot_rows))
    return False if hot.isEmpty() else hot


def split_hot_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                   hot_rows: int | None = None, hot=None) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys joined by broadcast.

    ``how`` is one that keeps ``big`` on the left (inner, left, left_semi,
    left_anti), so the union of the hot and the cold parts is the whole
    result.  ``hot`` may pass keys found once for several joins
    (:func:`known_hot_keys`); ``False`` means none are hot and gives the
    plain join.
    """
    keys = list(keys)
    if hot is None:
        hot = known_hot_keys(big, keys, hot_rows)
    if hot is False:
        return big.join(small, keys, how)
    hot_b = F.broadcast(hot.select(*keys))
    big_hot = big.join(hot_b, keys, "left_semi")
    big_cold = big.join(hot_b, keys, "left_anti")
    small_hot = small.join(hot_b, keys, "left_semi")
    if small_hot.count() <= BROADCAST_ROWS:
        small_hot = F.broadcast(small_hot)
    hot_part = big_hot.join(small_hot, keys, how)
    cold_part = big_cold.join(small, keys, how)
    return hot_part.unionByName(cold_part)
