"""Mixing document sources to target weights by capped water-filling.

Sources share the corpus' words by weight.  A source gives at most
``max_epochs`` times its own words; what it can't give goes to the others by
weight, until none is above its limit.  A source then repeats all of its
documents a whole number of times and a seeded part of them once more.

That part is chosen by hashed slots: documents fall into ``SLOTS`` slots per
source, whole slots are taken up to the wanted number of words, and documents
of the last slot give their share of a repetition.  So the mix needs two
passes over the documents and no ordering of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arclake.session import materialize
from arclake.sources.tables import load

SLOTS = 4096
#: A plan with up to this many sources (one narrow row each) is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _slot(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)).cast("int")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    Raising a common level, each source gets ``level * weight`` words until
    it meets its limit.  With sources in order of limit over weight, the
    level follows from the limits met before and the weights left.  There is
    one row per source here, so a single ordered window holds them.  Sources
    without a positive weight get nothing.
    """
    limit = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(F.lit(0.0))
    rows = sources.withColumn("limit", limit).withColumn("share", weight)
    order = Window.orderBy(F.expr("coalesce(try_divide(`limit`, share), -1.0)"), "limit", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = (
        rows.withColumn("position", F.row_number().over(order))
        .withColumn("met", F.sum("limit").over(order) - F.col("limit"))
        .withColumn("left", F.sum("share").over(everything) - F.sum("share").over(order) + F.col("share"))
        .withColumn("level", F.try_divide(F.sum("source_size").over(everything) - F.col("met"), F.col("left")))
    )
    fits = F.col("level") * F.col("share") <= F.col("limit")
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("position"))).over(everything)
    target = F.least("limit", F.coalesce(level * F.col("share"), F.col("limit")))
    return rows.select("source", "source_size", "weight", target.alias("target"))


def mixing_plan(docs: DataFrame, weight: Column, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and how far
    through the slots its partial repetition reaches.

    ``weight`` is an expression over ``source`` and ``position``, the
    source's place by code point, counted from 0 with null last.
    """
    slots = materialize(
        docs.select("source", word_count(F.col("text")).alias("size"), _slot(seed).alias("slot"))
        .groupBy("source", "slot").agg(F.sum("size").alias("size"))
    )
    sources = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    placed = sources.withColumn("position", F.row_number().over(by_name) - 1)
    targets = fill_targets(placed.select("source", "source_size", weight.alias("weight")), max_epochs)
    epochs = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_epochs)))
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    upto = Window.partitionBy("source").orderBy("slot")
    reached = slots.withColumn("before", F.sum("size").over(upto) - F.col("size"))
    cut = (
        reached.join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") <= F.col("rest")) & (F.col("size") > 0))
        .groupBy("source")
        .agg(F.max(F.struct("slot", "before", "size")).alias("cut"))
    )
    share = F.least((F.col("rest") - F.col("cut.before")) / F.col("cut.size"), F.lit(1.0))
    return (
        targets.join(cut.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
        .select("source", "source_size", "target", "whole", F.col("cut.slot").alias("cut_slot"), share.alias("cut_share"))
    )


def mix_sources(docs: DataFrame, weight: Column, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """``row, size, source_size, target, taken`` for every document.

    ``row`` holds the document's own columns, so no name can clash.
    ``taken`` counts the words that the mix takes, repetitions included: at
    most ``max_epochs`` times ``size``.  Null texts have size zero, and a null
    source is a source of its own.  The same documents and seed give the
    same mix.
    """
    plan = materialize(mixing_plan(docs, weight, max_epochs, seed))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("source").alias("of_source"),
        word_count(F.col("text")).alias("size"), _slot(seed).alias("slot"),
    )
    part = (
        F.when(F.col("slot") < F.col("cut_slot"), F.col("size"))
        .when(F.col("slot") == F.col("cut_slot"), F.round(F.col("cut_share") * F.col("size")))
        .otherwise(F.lit(0))
    )
    taken = F.col("whole") * F.col("size") + part.cast("long")
    return rows.join(plan, F.col("of_source").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", taken.alias("taken")
    )


def cycling_weight(*weights: float) -> Column:
    """The given weights in turn over the sources in order of their names."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to its ``count``-th word and the white space after it."""
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(parts, F.lit(1), (count + leading).cast("int")), "")


def repeated_documents(docs: DataFrame, weight: Column, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document once per repetition, with ``repetition``
    (from 1) and ``words``, the number of its words.  The last repetition can
    be a part of the document; its text then ends after those words.  Columns
    of ``docs`` with these two names are replaced; documents that aren't taken
    are left out."""
    mixed = mix_sources(docs, weight, max_epochs, seed).where(F.col("taken") > 0)
    count = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.select("row", "size", "taken", F.explode(F.sequence(F.lit(1), count)).alias("repetition"))
    rows = rows.withColumn("taken", F.least("size", F.col("taken") - (F.col("repetition") - 1) * F.col("size")))
    text = F.when(F.col("taken") < F.col("size"), first_words(F.col("row.text"), F.col("taken"))).otherwise(F.col("row.text"))
    kept = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("repetition", "words")]
    return rows.select(*kept, "repetition", F.col("taken").alias("words"))


def mix_sources_job(spark, tables_dir: str) -> DataFrame:
    """The ``documents`` table mixed with weights 1, 2 and 3 in turn."""
    return mix_sources(load(spark, tables_dir, "documents"), cycling_weight(1, 2, 3)).select(
        "row.doc_id", "size", "source_size", "target", "taken"
    )
