"""Source targets against round-by-round redistribution, and the words taken."""

import random
import re
from collections import defaultdict

import pytest

from arclake.llm.mixing import cycling_weight, mix_sources, repeated_documents


def redistribute(sizes, weights, epochs):
    """Clamp and share the excess again until no source is above its limit."""
    total, target, capped = sum(sizes.values()), {}, set()
    while True:
        left = total - sum(epochs * sizes[s] for s in capped)
        share = sum(weights[s] for s in sizes if s not in capped)
        target = {s: epochs * sizes[s] if s in capped else left * weights[s] / share for s in sizes}
        over = {s for s in sizes if target[s] > epochs * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        capped |= over


def test_random_sources(spark):
    rng = random.Random(4)
    rows = []
    for k, source in enumerate([None, "a", "B", "é", "z", "hot", "tiny"]):
        for i in range({5: 3000, 6: 3}.get(k, 200)):
            words = rng.randrange(0, 40)
            rows.append((len(rows), " ".join(["w x"] * words) if words else rng.choice([None, "", " \n"]), source, 7))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    out = mix_sources(docs, cycling_weight(1, 2, 3)).select("row.doc_id", "row.source", "size", "source_size", "target", "taken")
    got = out.collect()
    assert sorted(got) == sorted(out.collect())
    assert len(got) == len(rows)
    names = sorted({r[2] for r in rows}, key=lambda s: (s is None, s))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = redistribute(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in names:
        assert abs(taken[s] - want[s]) <= 5
    mixed = repeated_documents(docs, cycling_weight(1, 2, 3)).collect()
    assert sum(r.words for r in mixed) == sum(taken.values())
    assert all(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) == r.words for r in mixed)
    assert all(rows[r.doc_id][1].startswith(r.text) for r in mixed)


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, None), (1, " ", "a")], "doc_id bigint, text string, source string")
    assert [r.taken for r in mix_sources(docs, cycling_weight(1)).collect()] == [0, 0]
    assert mix_sources(docs.limit(0), cycling_weight(1)).count() == 0
