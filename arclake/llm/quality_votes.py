"""Text quality by votes of the nearest labelled documents.

Texts become weighted counts of hashed byte n-grams, projected on the main
directions of a sample (latent semantic analysis).  N-grams don't show a word
said again and again, so the share of such words is one more number.  The labelled documents'
vectors are sent to every task; each document is compared with all of them
in blocks of exact cosine products, and its nearest neighbours' labels count
by their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.llm.batches import map_columns
from arclake.llm.grams import gram_codes
from arclake.llm.language_mix import held_out
from arclake.sources.tables import load

GRAM_BYTES = 3
GRAM_BITS = 12
DIRECTIONS = 64
#: Labelled documents that vote, at most about: 4,000 vectors of 64 numbers
#: make one megabyte.
VOTERS = 4000
NEIGHBOURS = 15
#: Similarities count by this power, so that close neighbours prevail.
SHARPNESS = 8
#: Length of the repetition share beside the latent vector of length one.
REPEATS_WEIGHT = 2.0


def _counts(texts: list[str | None]) -> np.ndarray:
    """Log counts of the texts' n-grams, one row each."""
    rows = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
    for row, text in zip(rows, texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        row[:] = np.bincount(gram_codes(data, GRAM_BYTES, GRAM_BITS), minlength=len(row))
    return np.log1p(rows)


def _repeats(texts: list[str | None]) -> np.ndarray:
    """The share of each text's words that equal the word before, as a column."""
    words = [(text or "").split() for text in texts]
    return np.array([[sum(map(eq, w, w[1:])) / max(1, len(w))] for w in words], np.float32).reshape(-1, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def _vectors(counts: np.ndarray, repeats: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Vectors of length one whose products are the texts' similarities."""
    return _unit(np.hstack([_unit(_unit(counts) @ project), REPEATS_WEIGHT * repeats]))


@dataclass
class QualityModel:
    """``project`` maps n-gram counts to latent vectors; ``voters`` are the
    labelled ones.  ``usual`` is the share of label 1, the score of a text
    that no voter resembles."""

    project: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    usual: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """For each text the share of label 1 among its neighbours' votes."""
        near = _vectors(_counts(texts), _repeats(texts), self.project) @ self.voters.T
        if not near.size:
            return np.full(len(texts), self.usual)
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        vote = np.clip(np.take_along_axis(near, best, axis=1), 0, 1).astype(float) ** SHARPNESS
        total = vote.sum(axis=1)
        share = (vote * self.labels[best]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, self.usual), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> QualityModel:
    """Learn from the texts of ``docs`` and ``labels`` (``doc_id, quality``; 0
    or 1, other rows aside), using a hashed sample of about ``voters``
    documents, half of each label as far as there are.

    A document with both labels counts as 0.  The sample is drawn from the
    labels, so no other text is moved."""
    labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    cut = F.lit(0)
    for label, size in sizes.items():
        cut = F.when(F.col("quality") == label, F.lit(min(2**31, 2**31 * (voters // 2) // size))).otherwise(cut)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < cut)
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def start():
        return lambda ids, texts, labels: (ids, [r.tobytes() for r in _counts(texts)], _repeats(texts)[:, 0], labels)

    schema = {"doc_id": "long", "counts": "binary", "repeats": "double", "quality": "int"}
    rows = map_columns(chosen, ["doc_id", "text", "quality"], schema, start).toPandas().sort_values(["doc_id", "quality"])
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, 1 << GRAM_BITS)
    labels = rows["quality"].to_numpy(np.float64)
    usual = sizes.get(1, 0) / max(1, sum(sizes.values()))
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    project = rarity[:, None] * _directions(_unit(counts) * rarity)
    repeats = rows["repeats"].to_numpy(np.float32).reshape(-1, 1)
    return QualityModel(project, _vectors(counts, repeats, project), labels, usual)


def _directions(rows: np.ndarray) -> np.ndarray:
    """The main right singular directions, by randomised subspace iteration."""
    width = min(DIRECTIONS, *rows.shape) if len(rows) else 1
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], width)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document, higher for label 1.  Null texts
    score like empty ones."""
    return map_columns(
        docs, ["doc_id", "text"], {"doc_id": "long", "score": "double"}, lambda: lambda ids, texts: (ids, model.scores(texts))
    )


def quality_job(spark, tables_dir: str) -> DataFrame:
    """Quality of ``documents``, learned from four fifths of ``labels``."""
    docs = load(spark, tables_dir, "documents")
    labels = load(spark, tables_dir, "labels").select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out(5, 0))))
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
