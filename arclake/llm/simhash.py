"""Near-duplicate groups from SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

All close pairs are found with two vantage-point trees.  Each measures the
Hamming distance on one half of the bits: fingerprints at most ``r`` bits
apart are at most ``r // 2`` apart on one of the halves, so a search with
that small radius in both trees meets every pair.  An inner node splits the
fingerprints at a distance from its vantage point.  By the triangle
inequality, only those within the radius of the boundary can have a partner
on the other side; they also go there as visitors.  Each leaf is a shard
that compares its own fingerprints with each other and with its visitors,
over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arclake.llm.batches import map_columns
from arclake.operators.components import star_components
from arclake.session import materialize, ship_package
from arclake.sources.tables import load

#: Words in a shingle, and bits by which near-duplicates may differ.
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that a leaf should hold.
LEAF_ROWS = 2048
#: Fingerprints that the trees' vantage points and boundaries are fitted on, at
#: least, and for each leaf of a deep tree.
SAMPLE_ROWS = 50_000
SAMPLE_PER_LEAF = 4
#: Trees aren't split further: 2**18 leaves need a sample of 8 MB.
MAX_LEVELS = 18
#: Fingerprints compared in one task at a time; larger leaves are cut up.
BLOCK_ROWS = 8192

HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles (zero without words).

    Letters A-Z count as lower case and words end at ASCII white space.  A
    text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    last = ends[width - 1:].tolist()
    first = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), 65_536):
        hashes = np.array(
            [digest(joined[i:j], 42) for i, j in zip(first[at:at + 65_536], last[at:at + 65_536])], dtype=">u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` of every document; ``bits`` holds the fingerprint as
    a signed BIGINT.  Null texts count as empty."""

    def start():
        def convert(ids, texts):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return ids, bits.view(np.int64)

        return convert

    return map_columns(docs, ["doc_id", "text"], {"doc_id": "long", "bits": "long"}, start)


class VantageTree:
    """A vantage-point tree over one half of the fingerprints' bits, as
    arrays: node ``i`` splits at ``limit[i]`` and has the children ``2i + 1``
    (up to the limit) and ``2i + 2`` (beyond)."""

    def __init__(self, sample: np.ndarray, mask: np.uint64, levels: int, seed: int = 0):
        self.mask, self.levels = mask, levels
        self.point = np.zeros(2**levels - 1, dtype=np.uint64)
        self.limit = np.zeros(2**levels - 1, dtype=np.int64)
        rng = np.random.default_rng(seed)
        held = {0: sample}
        for node in range(2**levels - 1):
            own = held.pop(node)
            if len(own) == 0:
                own = sample[:1]
            # of a few candidates, the point whose distances spread most
            tries = own[rng.integers(0, len(own), 8)]
            spread = np.bitwise_count((own ^ tries[:, None]) & mask).astype(np.int64)
            best = spread.std(axis=1).argmax()
            self.point[node], far = tries[best], spread[best]
            self.limit[node] = np.partition(far, len(far) // 2)[len(far) // 2]
            if far.max() > far.min():
                self.limit[node] = min(self.limit[node], far.max() - 1)
            held[2 * node + 1], held[2 * node + 2] = own[far <= self.limit[node]], own[far > self.limit[node]]

    def shards(self, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, leaf, home`` for every leaf that a row must be compared in.

        A row has one home.  Of two rows on both sides of a boundary, the
        inner one visits the outer one's side, so each pair meets once.
        """
        row = np.arange(len(bits))
        node = np.zeros(len(bits), dtype=np.int64)
        home = np.ones(len(bits), dtype=bool)
        for _ in range(self.levels):
            far = np.bitwise_count((bits[row] ^ self.point[node]) & self.mask).astype(np.int64)
            limit = self.limit[node]
            inner = np.where(home, far <= limit, far <= limit + radius)
            outer = far > limit - radius
            as_home = home & (far > limit)
            row = np.concatenate([row[inner], row[outer]])
            node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
            home = np.concatenate([home[inner], as_home[outer]])
        return row, node, home


def _spanning(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs between two blocks, thinned to links that connect the same
    fingerprints: each row is linked to its first partner, and each partner
    to the first row that it has in common with another."""
    for at in range(0, len(left), 256):
        part = left[at:at + 256]
        i, j = np.nonzero(np.bitwise_count(part[:, None] ^ right[None, :]) <= max_bits)
        if len(i):
            # a row's partners hang together through the row itself
            yield from _forest(part, right, i, j)


def _forest(part, right, i, j):
    """Spanning links of the pairs (i, j) of a small block, by min-label passes."""
    label = np.arange(len(part))
    while True:
        best = np.full(len(right), len(part))
        np.minimum.at(best, j, label[i])
        new = label.copy()
        np.minimum.at(new, i, best[j])
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    # every row and every partner of one component meets its first row
    partner, at = np.unique(j, return_index=True)
    yield right[partner], part[label[i[at]]]
    row = np.unique(i)
    yield part[row], part[label[row]]


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``a, b``: links between the distinct fingerprints ``bits`` that connect
    exactly those with a chain of steps of at most ``max_bits`` bits.

    The trees' splits are fitted on a hashed sample; every fingerprint is then
    placed.  Their depth follows the number of fingerprints, up to
    ``MAX_LEVELS``; beyond, leaves grow.  A leaf with more than ``block_rows`` rows (a large
    family of near copies) is cut into blocks, and every pair of blocks with
    home rows is compared by a task of its own.
    """
    spark = distinct.sparkSession
    ship_package(spark)
    n = distinct.count()
    levels = min(MAX_LEVELS, max(0, int(np.ceil(np.log2(max(n, 1) / leaf_rows)))))
    share = min(1.0, max(SAMPLE_ROWS, SAMPLE_PER_LEAF * 2**levels) / max(n, 1))
    cut = int(share * 2**32)
    chosen = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(2**32)) < cut)
    sample = np.sort(chosen.toPandas()["bits"].to_numpy(dtype=np.int64)).view(np.uint64)
    trees = [VantageTree(sample, mask, levels, seed=k) for k, mask in enumerate(HALVES)] if n else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, tree in enumerate(trees):
                for at in range(0, len(bits), 4096):
                    part = bits[at:at + 4096]
                    row, leaf, home = tree.shards(part, max_bits // 2)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf * 2 + k), pa.array(part[row].view(np.int64)), pa.array(home)],
                        names=["leaf", "bits", "home"],
                    )

    placed = materialize(distinct.select("bits").mapInArrow(place, "leaf bigint, bits bigint, home boolean"))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks"))
    # Two trees have at most 2**19 leaves, so the sizes fit a broadcast.
    cut_up = placed.join(F.broadcast(sizes), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    )
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda o: F.struct(F.least(o, F.col("block")).alias("x"), F.greatest(o, F.col("block")).alias("y")),
    )
    shards = cut_up.select("leaf", "bits", "home", "block", F.explode(others).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        bits = table.column("bits").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        block = table.column("block").to_numpy()
        first, second = block == block.min(), block == block.max()
        sides = [(bits[first & home], bits[second])]
        if block.min() != block.max():
            sides.append((bits[second & home], bits[first & ~home]))
        found = [pair for left, right in sides for pair in _spanning(left, right, max_bits)]
        a = np.concatenate([x for x, _ in found] or [np.zeros(0, np.uint64)]).view(np.int64)
        b = np.concatenate([y for _, y in found] or [np.zeros(0, np.uint64)]).view(np.int64)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return shards.groupBy("leaf", "pair.x", "pair.y").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is written as 16 hex digits; ``component_id`` is the
    smallest doc_id reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Texts without words have fingerprint zero and are
    linked like any other.  Rows with the same doc_id are kept; a null
    doc_id stays null and never names a group that has another.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    found = star_components(close_links(distinct, max_bits)).select(F.col("node").alias("bits"), "component")
    grouped = distinct.join(found, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    roots = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(roots, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group only the document
    with the smallest doc_id stays, once.  Rows without a doc_id stay."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    # whole rows in one column, so that no name of theirs can clash
    rows = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    repeats = Window.partitionBy("doc_id").orderBy("doc_id")
    once = rows.join(kept, "doc_id", "left_semi").withColumn("copy", F.row_number().over(repeats)).where("copy = 1")
    every = once.select("row").unionByName(rows.where(F.col("doc_id").isNull()).select("row"))
    return every.select(*(F.col(f"row.`{c}`") for c in docs.columns))


def near_duplicates_job(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(load(spark, tables_dir, "documents"))
