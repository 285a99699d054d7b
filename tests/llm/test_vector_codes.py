"""Vector codes against the same rounds done with whole comparisons."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from arclake.llm.vector_codes import assign, codebook_digest, compress_vectors, with_label_error


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Lloyd's rounds in plain Python, comparing every part with every entry."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max(1, -(-max((len(r[1]) for r in rows), default=0) // parts))
    whole = [[math.floor(4096 * x) for x in r[1]] for r in rows]
    whole = [v + [0] * (parts * width - len(v)) for v in whole]
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], whole[i]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], books[p])[1]].append(v[p])
            for entry, found in members.items():
                books[p][entry] = [sum(x) // len(found) for x in zip(*found)]
    out, of_label = [], defaultdict(int)
    for row, v in zip(rows, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        error = sum(d for d, _ in found)
        of_label[row[2]] += error
        out.append((row[0], bytes(i for _, i in found), error, row[2]))
    numbers = [x for book in books for entry in book for x in entry]
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    return sorted((i, code, error, of_label[label]) for i, code, error, label in out), digest


def check(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, code string").repartition(3)
    codes, books = compress_vectors(frame, **options)
    got = sorted((r.vec_id, bytes(r.code), r.error, r.label_error) for r in with_label_error(codes).collect())
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label, _ in rows]
    assert (got, codebook_digest(books)) == plain_codes(rows, **options)


def test_many_vectors(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.3) for _ in range(32)] for _ in range(20)]
    rows = [(i * 3, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([None, 1, 2]), "x") for i in range(700)]
    check(spark, rows)


def test_ties_and_odd_rows(spark):
    rng = random.Random(2)
    # a coarse grid gives many equal distances; a third of the rows are one vector
    rows = [(i, [rng.randrange(-2, 3) / 4096 for _ in range(16)], i % 4, None) for i in range(300)]
    rows += [(1000 + i, [1 / 4096] * 16, None, None) for i in range(150)]
    rows += [(5, rows[5][1], 0, None), (5, rows[6][1], 0, None)]
    rows += [(2000, None, 1, None), (2001, [None] + [0.0] * 15, 1, None), (2002, [math.nan] * 16, 1, None),
             (2003, [math.inf] + [0.0] * 15, 1, None), (2004, [0.5] * 11, 1, None), (2005, [], 1, None)]
    check(spark, rows)


def test_few_or_no_rows(spark):
    check(spark, [(7, [0.1, -0.2, 0.3], 1, None), (8, [0.1, 0.2, -0.3], 1, None)], parts=2, entries=4, rounds=3)
    none = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    codes, books = compress_vectors(none)
    assert with_label_error(codes).count() == 0 and books.size == 0


def test_only_moved_entries_are_compared():
    """Stored distances of fixed entries are trusted, so a wrong one shows."""
    book = np.array([[0], [10], [20]])
    entry, distance = np.array([0, 1, 1]), np.array([999, 4, 0])
    assign(np.array([[1], [12], [19]]), book, np.array([False, False, True]), entry, distance)
    assert entry.tolist() == [2, 1, 1] and distance.tolist() == [361, 4, 0]
