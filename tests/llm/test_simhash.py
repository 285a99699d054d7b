"""Fingerprints against a plain count of bits, and groups against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from arclake.llm.simhash import close_links, fingerprint, keep_one_per_group, near_duplicates
from arclake.operators.components import star_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits=3):
    """Smallest value reachable in steps of at most ``max_bits`` bits."""
    label = {v: v for v in values}
    moved = True
    while moved:
        moved = False
        for a in values:
            near = min(label[b] for b in values if (a ^ b).bit_count() <= max_bits)
            if near < label[a]:
                label[a], moved = near, True
    return label


def test_fingerprints():
    rng = random.Random(1)
    for size in (0, 1, 2, 3, 4, 50, 900):
        text = " ".join(rng.choice(["Ab", "É", "c", "dd", "x1"]) for _ in range(size))
        assert fingerprint(text) == plain_fingerprint(text)
    assert fingerprint(None) == fingerprint(" \n\t") == 0
    assert fingerprint("A\tb\nc") == fingerprint("a b  C")


@pytest.mark.parametrize("leaf,block", [(2048, 8192), (20, 8192), (20, 15)])
def test_links_connect_what_all_pairs_do(spark, leaf, block):
    rng = random.Random(leaf + block)
    values = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(values)[:4]:  # families around four fingerprints
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = {v: int(np.uint64(v).astype(np.int64)) for v in values}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "bits bigint")
    found = {r.node: r.component for r in star_components(close_links(frame, 3, leaf, block)).collect()}
    want = groups(values)
    together = {}
    for value, root in want.items():
        together.setdefault(root, set()).add(found.get(signed[value], signed[value]))
    assert all(len(names) == 1 for names in together.values())
    assert len(set().union(*together.values())) == len(together)


def test_documents(spark):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (3, text.upper(), "x"), (9, None, "x"), (8, " ", "x"), (None, text, "x"), (1, "alone here now", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, 3), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 8]
    assert near_duplicates(docs.limit(0)).count() == 0
