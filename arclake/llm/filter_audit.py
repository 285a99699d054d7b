"""How text filters interact: what each removes, depending on their order.

Five filters look at a text: too few words (A), too few different words (B),
too many capitals (C), symbols (D), and being a copy of another document (E).
The audit says for every order of the filters what each step removes, what
earlier steps had already removed, and what good or toxic documents go.

Texts are read once, by :mod:`arclake.llm.byte_words`.  From then on a
document is its failed filters, and only the numbers of documents with the
same ones matter: 32 combinations for each source.  Copies are counted
without joining them: all documents with a text but the first fail E.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arclake.llm.byte_words import WordCounter
from arclake.session import materialize, ship_package
from arclake.sources.tables import load

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def _fail(min_words: int, min_different: int, max_capitals: int, symbols: str):
    """Rows ``doc_id, part, digest, fails``; bits of ``fails`` are filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(symbols)
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(data or b"", np.uint8)
            words, different, capitals, points, symbol = counter.count(data, offsets).T
            failed = [words < min_words, 100 * different < min_different * words, 100 * capitals > max_capitals * points, symbol > 0]
            fails = sum(bad.astype(np.int32) << bit for bit, bad in enumerate(failed))
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(fails, pa.int32())],
                ["doc_id", "part", "digest", "fails"],
            )

    return run


def failed_filters(docs: DataFrame, min_words: int = 50, min_different: int = 65, max_capitals: int = 5,
                   symbols: str = "#$%&*|") -> DataFrame:
    """``doc_id, part, digest, fails`` of every document of ``doc_id, source,
    text``: its source (null: empty), the SHA-256 of its text (null: empty)
    and the filters A to D that it fails, as bits from the lowest.

    A: fewer than ``min_words`` words; B: less than ``min_different`` percent
    of the words are different; C: more than ``max_capitals`` percent of the
    code points are A to Z; D: any of ``symbols``.  Words lie between ASCII
    white space.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_fail(min_words, min_different, max_capitals, symbols),
                           f"doc_id {kind}, part string, digest binary, fails int")


def _outcomes(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, good, toxic, fails, n``: documents alike in all of these."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = materialize(
        failed.join(known, "doc_id", "left")
        .select("digest", "doc_id", "part", F.coalesce("good", F.lit(False)).alias("good"),
                F.coalesce("toxic", F.lit(False)).alias("toxic"), "fails")
    )
    kinds = ["part", "good", "toxic", "fails"]
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kinds)).alias("first")).select("first.*")
    copies = F.col("fails").bitwiseOR(F.lit(COPY))
    signed = (
        rows.groupBy(*kinds).count().withColumn("fails", copies)
        .unionByName(first.groupBy(*kinds).count().select(
            "part", "good", "toxic",
            F.inline(F.array(F.struct("fails", "count"), F.struct(copies.alias("fails"), (-F.col("count")).alias("count")))),
        ))
    )
    return signed.groupBy(*kinds).agg(F.sum("count").alias("n"))


def interaction_audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``failed`` is what :func:`failed_filters` gives, ``labels`` holds
    ``doc_id, quality, toxic``.  All numbers but ``step`` count documents of
    the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails
    the filter, but is gone already), ``unique_fails`` (fails no other
    filter), ``good_lost`` and ``toxic_lost`` (removed, and labelled 1).
    ``shapley`` adds up what the filter removes over all orders.

    The first document with a text, by doc_id, isn't a copy; all others are,
    rows that repeat a doc_id too.  With several labels a document is good or
    toxic if any of them says so.  Without documents there are no rows.
    """
    size = len(FILTERS)
    cases = [
        F.struct(F.lit(1 << bit).alias("filter"), F.lit(earlier).alias("earlier"))
        for bit in range(size) for earlier in range(1 << size) if not earlier >> bit & 1
    ]
    fails_it = F.col("fails").bitwiseAND(F.col("filter")) != 0
    gone = F.col("fails").bitwiseAND(F.col("earlier")) != 0

    def documents(which):
        return F.sum(F.when(which, F.col("n")).otherwise(F.lit(0)))

    counts = (
        _outcomes(failed, labels).select("*", F.inline(F.array(*cases)))
        .groupBy("part", "filter", "earlier")
        .agg(
            documents(~fails_it & ~gone).alias("kept"),
            documents(fails_it & ~gone).alias("removed"),
            documents(fails_it & gone).alias("redundant"),
            documents(F.col("fails") == F.col("filter")).alias("unique_fails"),
            documents(fails_it & ~gone & F.col("good")).alias("good_lost"),
            documents(fails_it & ~gone & F.col("toxic")).alias("toxic_lost"),
        )
    )
    before = F.bit_count("earlier")
    orders = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(size - 1 - k)) for k in range(size)]), before + 1)
    counts = counts.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter")))

    steps = [
        ("".join(FILTERS[i] for i in order), step + 1, 1 << bit, sum(1 << i for i in order[:step]))
        for order in permutations(range(size)) for step, bit in enumerate(order)
    ]
    plan = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, earlier int")
    return counts.join(F.broadcast(plan), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit_job(spark, tables_dir: str) -> DataFrame:
    """The audit of ``documents`` and their ``labels``."""
    return interaction_audit(failed_filters(load(spark, tables_dir, "documents")), load(spark, tables_dir, "labels"))
