"""Similar strings against edit distances of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from arclake.operators.similar_strings import similar_strings
from arclake.plans import quality


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(texts, most):
    texts = sorted(set(texts) - {None}, key=lambda t: t.encode())
    return sorted(
        (a, b, n) for i, a in enumerate(texts) for b in texts[i + 1:]
        if abs(len(a) - len(b)) <= most and 0 < (n := edits(a, b)) <= most
    )


def changed(rng, text, times):
    for _ in range(times):
        at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
        text = text[:at] + rng.choice(["", "x", "é"]) + text[at + (kind > 0):]
    return text


@pytest.mark.parametrize("most", [1, 2, 3])
def test_random_strings(spark, most):
    rng = random.Random(most)
    short = ["".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(150)]
    names = ["".join(rng.choices("abcdefgh ", k=rng.randrange(6, 20))) for _ in range(40)]
    long = ["".join(rng.choices("abcd", k=n)) for n in (61, 63, 64, 65, 66, 67, 68, 70, 150, 400)]
    texts = short + names + long + [changed(rng, rng.choice(names + long), rng.randrange(most + 2)) for _ in range(150)] + [None, "a", "a"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "a string, key int")
    assert sorted(tuple(r) for r in similar_strings(frame, "a", most).collect()) == all_pairs(texts, most)


def test_names_of_a_snapshot(spark, sf001):
    from arclake.functions.names import _key
    from arclake.plans import silver

    rows = silver.silver_characters_job(spark, sf001).select("id", "name").dropna().collect()
    ids = {}
    for row in rows:
        ids.setdefault(_key(row.name), set()).add(row.id)
    want = [(a, b, n, len(ids[a]), len(ids[b])) for a, b, n in all_pairs(ids, 2)]
    got = quality.similar_names_job(spark, sf001)
    assert want and sorted(tuple(r) for r in got.collect()) == want
    assert "Cartesian" not in (plan := got._jdf.queryExecution().toString()) and "NestedLoop" not in plan


def test_nothing_to_compare(spark):
    frame = spark.createDataFrame([(None,)], "a string")
    assert similar_strings(frame, "a").count() == 0
    assert similar_strings(spark.range(3).select(F.lit("same").alias("a")), "a").count() == 0
