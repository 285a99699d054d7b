"""Pairs of strings that are a few edits apart, without comparing all pairs.

Two strings that ``k`` edits separate become equal once at most ``k``
characters are deleted from each.  So every string is filed under what such
deletions leave of it, and only strings that share an entry are compared.
No entry is common to many strings that aren't similar, whatever words they
have in common.

The number of deletions grows with the string's length.  Long strings are
cut into ``k + 1`` segments instead, one of which no edit touches: it must
appear in the other string, moved by ``k`` characters at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings with more characters than this are compared by segments.
LONG = 64


def after_deletions(text: Column, most: int) -> Column:
    """What remains of ``text`` after deleting up to ``most`` characters."""

    def shorter(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(s)), lambda at: F.concat(
            F.substring(s, F.lit(1), at - 1), F.substring(s, at + 1, F.length(s))))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(most)), F.array(text),
        lambda found, _: F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter)))),
    )


def _segments(text: Column, length: Column, most: int, shifts: range) -> list[Column]:
    """The segments that a string of ``length`` is cut into, read from
    ``text`` with each of the given shifts."""
    cut = lambda i: F.floor(length * i / (most + 1)).cast("int")
    return [
        F.xxhash64(length.cast("int"), F.lit(i), F.substring(text, cut(i) + 1 + shift, cut(i + 1) - cut(i)))
        for i in range(most + 1) for shift in shifts
    ]


def similar_strings(strings: DataFrame, column: str, max_edits: int = 2) -> DataFrame:
    """``a, b, edits`` for all pairs of different strings in ``column`` that
    are 1 to ``max_edits`` insertions, deletions or replacements of single
    code points apart, ``a`` before ``b``.  Nulls are left out, and repeated
    strings change nothing."""
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    texts = strings.select(F.col(column).alias("text")).where(F.col("text").isNotNull()).distinct()
    text, length = F.col("text"), F.length("text")

    short = texts.where(length <= LONG + max_edits)
    filed = short.select("text", F.explode(F.transform(after_deletions(text, max_edits), lambda s: F.xxhash64(s))).alias("key"))
    pairs = filed.select("key", text.alias("a")).join(filed.select("key", text.alias("b")), "key").where("a < b")

    long = texts.where(length > LONG)
    filed = long.select(text.alias("a"), F.explode(F.array(*_segments(text, length, max_edits, range(1)))).alias("key"))
    shifts = range(-max_edits, max_edits + 1)
    probes = [key for fewer in range(max_edits + 1) for key in _segments(text, length - fewer, max_edits, shifts)]
    asked = long.select(text.alias("b"), F.explode(F.array_distinct(F.array(*probes))).alias("key"))
    more = filed.join(asked, "key").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    edits = F.levenshtein("a", "b", max_edits)
    return pairs.select("a", "b").unionByName(more).withColumn("edits", edits).where(F.col("edits") > 0).distinct()
