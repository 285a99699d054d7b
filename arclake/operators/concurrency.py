"""How many spans cover each day, without listing their days.

A span adds one where it begins and takes one away after it ends.  The sums
of these changes, day by day, are the numbers wanted.  They are summed in two
levels, per block of days and within each block, so that blocks are worked on
side by side and only one short row for each meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arclake.session import materialize

#: Days summed together; dates reach from year 1 to 9999, so there are at
#: most 10,000 blocks.
BLOCK_DAYS = 366


def concurrency(spans: DataFrame, first: str, last: str) -> DataFrame:
    """``first_day, last_day, days, spans``: the unbroken stretches of days,
    each as long as possible, that the same number of spans covers, if any.

    ``first`` and ``last`` name date columns; both days are covered.  Spans
    with a null date are left out, as are those that end before they begin.
    """
    usable = spans.where(F.col(first) <= F.col(last))
    begin = F.struct(F.unix_date(first).alias("day"), F.lit(1).cast("bigint").alias("change"))
    end = F.struct((F.unix_date(last) + 1).alias("day"), F.lit(-1).cast("bigint").alias("change"))
    changes = materialize(
        usable.select(F.inline(F.array(begin, end))).groupBy("day").agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
        .withColumn("block", F.floor(F.col("day") / BLOCK_DAYS).cast("int"))
    )
    in_order = Window.orderBy("block")
    blocks = changes.groupBy("block").agg(F.sum("change").alias("change"), F.min("day").alias("first")).select(
        "block", (F.sum("change").over(in_order) - F.col("change")).alias("before"), F.lead("first").over(in_order).alias("next_block")
    )
    within = Window.partitionBy("block").orderBy("day")
    rows = changes.join(F.broadcast(blocks), "block").select(
        F.col("day"), (F.col("before") + F.sum("change").over(within)).alias("spans"),
        F.coalesce(F.lead("day").over(within), F.col("next_block")).alias("next"),
    )
    return rows.where(F.col("spans") > 0).select(
        F.date_from_unix_date("day").alias("first_day"), F.date_from_unix_date(F.col("next") - 1).alias("last_day"),
        (F.col("next") - F.col("day")).cast("int").alias("days"), "spans",
    )
