"""Nearest vectors by cosine, through cross-polytope hashing.

Each table turns the unit vectors by a fast pseudo-rotation (three rounds of
random signs and a Hadamard transform) and files them under the signed axis
that is nearest.  A query looks in the cells of its own nearest axes first.
What is found there tells how near its neighbours are, and so how many more
cells it must probe for the wanted recall.  All vectors in the probed cells
are compared exactly, in blocks.

Equal vectors are searched for once and given back with their smallest ids,
so a vector that fills a third of the table costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arclake.session import materialize, ship_package
from arclake.sources.tables import load

TABLES = 8
#: Cells per table that every query probes at first.
FIRST_PROBES = 4
#: Chance, for each neighbour, that a probed cell of some table holds it.
RECALL = 0.97
#: Vectors compared in one task at a time; fuller cells are cut into blocks.
BLOCK_ROWS = 4096


def rotations(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """The vectors turned by each table's pseudo-rotation, padded to a power
    of two."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    for table in range(TABLES):
        signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
        turned = padded
        for flips in signs:
            turned = _hadamard(turned * flips)
        yield turned


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def _cell(dim: int, table: int, axes: np.ndarray) -> np.ndarray:
    """Number of a cell: vectors of another length or table never share it."""
    return (np.int64(dim) * TABLES + table) * (1 << 24) + axes


def probes_by_cosine(width: int) -> np.ndarray:
    """For cosines 0, 0.01, ... 1: cells per table to probe, so that one of
    the tables finds a neighbour that near with probability ``RECALL``.

    Simulated with random pairs: how far down the query's list of nearest
    axes the neighbour's own axis is."""
    rng = np.random.default_rng(0)
    own, noise = rng.standard_normal((2, 3000, width))
    axis = np.abs(own).argmax(axis=1)[:, None]
    sign = np.sign(np.take_along_axis(own, axis, 1))
    chance = 1 - (1 - RECALL) ** (1 / TABLES)
    needed = []
    for cosine in np.linspace(0, 1, 101):
        seen = cosine * own + np.sqrt(1 - cosine**2) * noise
        value = sign * np.take_along_axis(seen, axis, 1)
        place = (seen > value).sum(axis=1) + (-seen > value).sum(axis=1)
        needed.append(int(np.quantile(place, chance, method="higher")) + 1)
    return np.array(needed)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long arrays of floats as one matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Parts of a batch whose vectors are equally long."""
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for dim in np.unique(lengths):
        part = batch.filter(pa.array(lengths == dim))
        for at in range(0, part.num_rows, 2048):
            piece = part.slice(at, 2048)
            yield int(dim), _matrix(piece.column("vector")), piece


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``cell, id, vector``: each vector under its axis in every table."""
    for batch in batches:
        for dim, rows, part in _by_length(batch):
            for table, turned in enumerate(rotations(_unit(rows))):
                axis = np.abs(turned).argmax(axis=1)
                below = np.take_along_axis(turned, axis[:, None], 1)[:, 0] < 0
                cells = pa.array(_cell(dim, table, axis + below * turned.shape[1]))
                yield pa.RecordBatch.from_arrays([cells, part.column("id"), part.column("vector")], ["cell", "id", "vector"])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``cell, id, vector`` for the cells to look in.  ``near`` is null at
    first; later it is the cosine of the furthest neighbour found, and the
    cells beyond the first ones are given."""
    tables: dict[int, np.ndarray] = {}
    for batch in batches:
        for dim, rows, part in _by_length(batch):
            near = part.column("near").to_numpy(zero_copy_only=False).astype(float)
            for table, turned in enumerate(rotations(_unit(rows))):
                width = turned.shape[1]
                if width not in tables:
                    tables[width] = probes_by_cosine(width)
                later = ~np.isnan(near)
                wanted = tables[width][np.floor(np.clip(np.nan_to_num(near), 0, 1) * 100).astype(int)]
                first, last = np.where(later, FIRST_PROBES, 0), np.where(later, wanted, FIRST_PROBES)
                # fewer neighbours than wanted: look everywhere
                last = np.where(later & (near < 0), 2 * width, last)
                order = np.argsort(-np.hstack([turned, -turned]), axis=1, kind="stable")
                places = np.arange(2 * width)
                row, place = np.nonzero((places >= first[:, None]) & (places < last[:, None]))
                picked = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_cell(dim, table, order[row, place])), picked.column("id"), picked.column("vector")],
                    ["cell", "id", "vector"],
                )


def _compare(k: int):
    """Exact cosines between a block of filed vectors and the queries that
    probe it; each query's ``k`` best."""

    def compare(filed: pa.Table, asked: pa.Table) -> pa.Table:
        if not filed.num_rows or not asked.num_rows:
            return pa.table({"query": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
        ids, queries = filed.column("id").to_numpy(), asked.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], _unit(_matrix(filed.column("vector")))[order]
        out = []
        for at in range(0, len(queries), 512):
            part = _unit(_matrix(asked.column("vector").slice(at, 512)))
            close = np.round(part @ rows.T, 12)  # the same pair may differ in the last digits between blocks
            best = np.argsort(-close, axis=1, kind="stable")[:, :k]
            score = np.einsum("qkd,qd->qk", rows[best], part)
            out.append((np.repeat(queries[at:at + 512], best.shape[1]), ids[best].ravel(), np.clip(score, -1, 1).ravel()))
        query, found, score = map(np.concatenate, zip(*out))
        return pa.table({"query": query, "id": found, "score": score})

    return compare


def _blocks(filed: DataFrame) -> DataFrame:
    """How many blocks each cell is cut into."""
    return filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))


def _search(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query, id, score`` of the best in every probed block."""
    blocks = _blocks(filed)
    data = filed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    probes = asked.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return data.groupBy("cell", "block").cogroup(probes.groupBy("cell", "block")).applyInArrow(
        _compare(k), "query bigint, id bigint, score double"
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    once = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of every
    row of ``vec_id, embedding`` that ``is_query`` (on ``vec_id``) selects.

    ``score`` is the cosine; equal ones go by vec_id.  Vectors that are null,
    zero, or hold a null or non-finite number take no part, and vectors of
    different lengths are never compared.  Repeated rows are all candidates,
    but rows with the query's own id are not.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    # two independent hashes stand for the vector when equal ones are grouped
    rows = usable.select(
        "vec_id", F.col("embedding").alias("vector"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(7), "embedding").alias("h2")
    )
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("h1", "h2").orderBy("vec_id"))).where(
        F.col("copy") <= k + 1
    )
    distinct = materialize(
        copies.groupBy("h1", "h2").agg(
            F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("vec_ids"),
            F.max(F.when(F.col("copy") == 1, F.col("vector"))).alias("vector"),
        )
    )
    asking = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "h1", "h2").distinct()
    asking = materialize(asking.join(distinct.select("h1", "h2", F.col("id").alias("query")), ["h1", "h2"]).select("query_id", "query"))
    queries = distinct.join(asking.select(F.col("query").alias("id")).distinct(), "id", "left_semi").select("id", "vector")

    kind = distinct.schema["vector"].dataType.simpleString()
    schema = f"cell bigint, id bigint, vector {kind}"
    filed = materialize(distinct.select("id", "vector").mapInArrow(_file, schema))
    first = queries.withColumn("near", F.lit(None).cast("double")).mapInArrow(_probe, schema)
    found = materialize(_best(_search(filed, first, k + 1), k + 1))
    # with fewer than wanted the neighbours' nearness is unknown: -1
    reach = found.groupBy("query").agg(
        F.when(F.count(F.lit(1)) > k, F.greatest(F.min("score"), F.lit(0.0))).otherwise(F.lit(-1.0)).alias("near")
    )
    again = queries.join(reach.withColumnRenamed("query", "id"), "id").select("id", "vector", "near")
    more = _search(filed, again.mapInArrow(_probe, schema), k + 1)
    best = _best(found.select("query", "id", "score").unionByName(more), k + 1)

    rows = (
        asking.join(best.select("query", "id", "score"), "query")
        .join(distinct.select("id", "vec_ids"), "id")
        .select("query_id", F.explode("vec_ids").alias("vec_id"), "score")
        .where(F.col("vec_id") != F.col("query_id"))
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark, tables_dir: str) -> DataFrame:
    """The 5 nearest ``embeddings`` of every fiftieth vector id."""
    return nearest_vectors(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
