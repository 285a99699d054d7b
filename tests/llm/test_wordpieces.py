"""Piece counts against a plain longest-match split."""

import random

from arclake.llm.wordpieces import PieceAutomaton, token_counts


def longest_match(word, pieces, prefix):
    at, count = 0, 0
    while at < len(word):
        start = prefix if at else b""
        end = next((e for e in range(len(word), at, -1) if start + word[at:e] in pieces), None)
        if end is None:
            return -1
        at, count = end, count + 1
    return count


def test_random_vocabularies():
    rng = random.Random(6)
    word = lambda n: bytes(rng.choices(b"abc", k=rng.randint(1, n)))
    for prefix in (b"", b"##"):
        for _ in range(300):
            pieces = {word(5) for _ in range(rng.randrange(25))} | {prefix + word(5) for _ in range(rng.randrange(25))}
            automaton = PieceAutomaton.build(pieces, prefix)
            for _ in range(40):
                w = word(12)
                assert automaton.count(w) == longest_match(w, pieces, prefix), (pieces, w)
    assert automaton.count(b"") == 0


def test_documents(spark):
    pieces = [bytes([b]) for b in range(256)] + [b" the", b"the", b"th"]
    rows = [(1, "the the", "a"), (1, "the the", "a"), (2, None, "b"), (3, "", None), (None, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = sorted(((r.doc_id or 0), r.n_tokens, r.n_words, r.n_unknown) for r in token_counts(docs, pieces).collect())
    assert got == [(0, 300_000, 1, 0), (1, 2, 2, 0), (1, 2, 2, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    few = token_counts(docs.where("doc_id = 1"), [b"the"]).first()
    assert (few.n_tokens, few.n_unknown) == (2, 1)
