"""Short codes for vectors: every part is replaced by its nearest entry.

Vectors are scaled to integers and cut into equal parts; each part position
has a codebook of a few entries, learned by Lloyd's rounds of assigning and
averaging.  Integer sums and distances make the result exact, whatever the
order of the rows.

A row keeps the entry of each part and the exact distance to it.  When
entries move between rounds, a part whose own entry stayed where it was
needs to look only at the entries that moved: none of the others can have
come nearer.  Late rounds, in which few entries move, cost little.

A round is one pass without a shuffle: each task writes its rows' new state
and, after them, what its parts add to each entry.  Only those sums, a few
numbers per entry, are gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.session import discard, ship_package, work_dir
from arclake.sources.tables import load

#: Vector components are multiplied by this and rounded down.
SCALE = 4096
#: Rows compared with the entries at a time.
SLICE_ROWS = 2048
#: Sums of up to this many labels (one narrow row each) are broadcast.
BROADCAST_LABELS = 100_000


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as equally long arrays."""
    offsets = np.arange(0, rows.size + 1, max(1, rows.shape[1]), dtype=np.int32)[: len(rows) + 1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Arrays of integers as rows of ``width`` numbers, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _scale(limit: int):
    """Keep the rows whose vector is there and finite, as whole numbers."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("vector").is_valid())
            lengths = batch.column("vector").value_lengths().to_numpy()
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            of_row = np.repeat(np.arange(len(lengths)), lengths)
            usable = np.bincount(of_row[~np.isfinite(values)], minlength=len(lengths)) == 0
            whole = np.clip(np.floor(values[usable[of_row]] * SCALE), -limit, limit).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum(lengths[usable])]).astype(np.int32)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole))],
                ["vec_id", "label", "vector"],
            )

    return scale


def _squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row from each entry."""
    apart = rows[:, None, :] - entries
    return np.einsum("rew,rew->re", apart, apart)


def assign(rows: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``entry`` and ``distance`` of one part position up to date, in
    place, after the entries marked in ``moved`` have moved.  Of equally near
    entries the one with the lower index counts.  An entry of -1 is unknown.
    """
    fixed = (entry >= 0) & ~moved[entry]
    other = np.flatnonzero(~fixed)
    if len(other):
        apart = _squares(rows[other], book)
        entry[other], distance[other] = apart.argmin(axis=1), apart.min(axis=1)
    fixed, active = np.flatnonzero(fixed), np.flatnonzero(moved)
    if len(fixed) and len(active):
        apart = _squares(rows[fixed], book[active])
        best, near = active[apart.argmin(axis=1)], apart.min(axis=1)
        nearer = (near < distance[fixed]) | ((near == distance[fixed]) & (best < entry[fixed]))
        entry[fixed[nearer]], distance[fixed[nearer]] = best[nearer], near[nearer]


def _encoder(books: np.ndarray, moved: np.ndarray):
    """A function from a batch to its parts, their entries and distances."""
    parts, _, width = books.shape

    def encode(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _padded(batch.column("vector"), parts * width).reshape(-1, parts, width)
        if "code" in batch.schema.names:
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            distance = batch.column("distance").flatten().to_numpy().reshape(-1, parts).copy()
        else:
            code, distance = np.full((len(rows), parts), -1), np.zeros((len(rows), parts), np.int64)
        for part in range(parts):
            assign(rows[:, part], books[part], moved[part], code[:, part], distance[:, part])
        return rows, code, distance

    return encode


def _codes(code: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())


def _round(books: np.ndarray, moved: np.ndarray):
    """Rows with their state after one assignment; then the task's sums, as
    rows with ``part``, ``entry``, ``count`` and ``total``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(books, moved)
        parts, entries, width = books.shape
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        schema = None
        for whole in batches:
            schema = whole.schema
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                rows, code, distance = encode(batch)
                for part in range(parts):
                    np.add.at(total[part], code[:, part], rows[:, part])
                    count[part] += np.bincount(code[:, part], minlength=entries)
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _codes(code), _lists(distance),
                     pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))],
                    ["vec_id", "label", "vector", "code", "distance", "part", "entry", "count", "total"],
                )
        if schema is not None:
            part, entry = np.nonzero(count)
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, schema.field("vec_id").type), pa.nulls(n, schema.field("label").type),
                 pa.nulls(n, schema.field("vector").type), pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(pa.int64())),
                 pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(count[part, entry]),
                 _lists(total[part, entry])],
                ["vec_id", "label", "vector", "code", "distance", "part", "entry", "count", "total"],
            )

    return run


def _finish(books: np.ndarray, moved: np.ndarray):
    """Each row's final code and its squared distance from the vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(books, moved)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                _, code, distance = encode(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), _codes(code), pa.array(distance.sum(axis=1))],
                    ["vec_id", "label", "code", "error"],
                )

    return run


def _averaged(written: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry took the mean of its parts, rounded
    down.  Entries without parts stay.  Gathers one row per number in the
    codebooks; sums are decimals, so no number of rows overflows them."""
    sums = written.where(F.col("part").isNotNull()).select("part", "entry", "count", F.posexplode("total").alias("place", "value"))
    wide = "decimal(38,0)"
    means = sums.groupBy("part", "entry", "place").agg(
        F.sum(F.col("value").cast(wide)).alias("value"), F.sum(F.col("count").cast(wide)).alias("count")
    )
    books = books.copy()
    for row in means.collect():
        books[row["part"], row["entry"], row["place"]] = int(row["value"]) // int(row["count"])
    return books


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every row of ``vec_id, embedding,
    label``, and the codebooks (by part, entry and place).

    ``code`` holds one byte per part: the index of its entry (``entries`` is
    at most 256).  ``error`` is the squared distance between the scaled
    vector and its entries.  The codebooks start from the rows with the
    smallest ids, of equal ids those with the smallest vectors; with fewer
    rows there are fewer entries.

    Vectors that are null or hold a null or non-finite number are left out.
    Repeated rows all count.  Vectors are as wide as the longest, made
    divisible by ``parts``; shorter ones are filled up with zeros.  Numbers
    too large for exact 64-bit distances (beyond 131,072 in parts of 8) are
    held at that limit.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    limit = int((2**63 // width) ** 0.5) // 2 - 1
    keys = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))

    state = work_dir(spark, "vector-codes")
    rows.mapInArrow(_scale(limit), f"{keys}, vector array<int>").write.parquet(state)
    table = spark.read.parquet(state)
    first = table.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    books = np.zeros((parts, len(first), width), np.int64)
    for entry, row in enumerate(first):
        books[:, entry].flat[: len(row["vector"])] = row["vector"]

    moved = np.ones(books.shape[:2], bool)
    schema = f"{keys}, vector array<int>, code binary, distance array<bigint>, part int, entry int, count bigint, total array<bigint>"
    for _ in range(rounds if first else 0):
        before, state = state, work_dir(spark, "vector-codes")
        table.mapInArrow(_round(books, moved), schema).write.parquet(state)
        discard(spark, before)
        written = spark.read.parquet(state)
        table = written.where(F.col("part").isNull()).select("vec_id", "label", "vector", "code", "distance")
        new = _averaged(written, books)
        moved, books = (new != books).any(axis=2), new

    before, state = state, work_dir(spark, "vector-codes")
    table.mapInArrow(_finish(books, moved), f"{keys}, code binary, error bigint").write.parquet(state)
    discard(spark, before)
    return spark.read.parquet(state), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows with the same
    label; null is a label of its own."""
    key = F.struct("label").alias("of_label")
    sums = codes.groupBy(key).agg(F.sum("error").alias("label_error"))
    if codes.select("label").distinct().count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return codes.withColumn("of_label", key).join(sums, "of_label").drop("of_label")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark, tables_dir: str) -> DataFrame:
    """Codes of 8 parts with 16 entries each for the ``embeddings``."""
    codes, books = compress_vectors(load(spark, tables_dir, "embeddings"))
    return with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )
