"""Byte counts against regular expressions, and the audit against applying
the filters one after another."""

import random
import re
from itertools import permutations

import numpy as np

from arclake.llm.byte_words import BLOCK_BYTES, WordCounter, first_words
from arclake.llm.filter_audit import failed_filters, interaction_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def count(texts):
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    return WordCounter("#$%&*|").count(np.frombuffer(b"".join(data), np.uint8), offsets).tolist()


def test_random_texts():
    rng = random.Random(3)
    letters = "aaabAé語😀#|  \x1f" + " \t\n\v\f\r" * 2
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)] + ["", "", "a"]
    assert count(texts) == [plain_counts(t) for t in texts]
    assert count([]) == [] and count([""]) == [[0] * 5]


def test_long_texts():
    rng = random.Random(4)
    words = ["w" * rng.randrange(1, 200) + str(i) for i in range(3000)]
    long = " ".join(rng.choices(words, k=20_000))
    one = "xyZ" * BLOCK_BYTES
    texts = ["a b a", long, "c", one, f"{one} {one} {one}x", " " * (3 * BLOCK_BYTES), "d d"]
    assert count(texts) == [plain_counts(t) for t in texts]


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    from arclake.llm import byte_words

    ones = np.ones(2 * BLOCK_BYTES, np.uint64)  # makes a word's hash the sum of its bytes
    monkeypatch.setattr(byte_words, "_POWERS", ones)
    monkeypatch.setattr(byte_words, "_INVERSES", ones)
    data = np.frombuffer(b"abc bca cab abc aad" + bytes(8), np.uint8)
    begin = np.arange(0, 20, 4)
    assert first_words(data, begin, begin + 3, np.zeros(5, int)).sum() == 4


def plain_audit(docs, labels):
    """Apply all orders of the filters to the documents."""
    seen, failed = {}, []
    for doc_id, source, text in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words, different, capitals, points, symbols = plain_counts(text)
        fails = {f for f, bad in zip("ABCDE", [
            words < 50, 100 * different < 65 * words, 100 * capitals > 5 * points, symbols > 0, text in seen]) if bad}
        seen[text] = doc_id
        failed.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    rows, shapley = {}, {}
    for part in {f[0] for f in failed}:
        of_part = [f for f in failed if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = of_part
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                before, left = left, [f for f in left if name not in f[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), sum(name in f[1] for f in of_part) - len(gone),
                    sum(f[1] == {name} for f in of_part), sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone))
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def test_audit(spark):
    rng = random.Random(5)
    texts = [None, "", "short", "COPY " * 60, "a#b " * 3]
    for _ in range(60):
        words = [rng.choice(["x", "Yy", "ZZZ", "#1", "é"]) + str(rng.randrange(90)) for _ in range(rng.choice([20, 60, 90]))]
        texts.append(" ".join(words))
    docs = [(i, rng.choice([None, "", "a", "b"]), rng.choice(texts)) for i in rng.sample(range(1000), 400)]
    labels = {d[0]: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d in docs if rng.random() < 0.6}
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, source string, text string, fails string")
    marks = spark.createDataFrame([(i, *l) for i, l in labels.items()], "doc_id bigint, quality int, toxic int")
    got = interaction_audit(failed_filters(frame.repartition(3)), marks.unionByName(marks.limit(5)))
    assert sorted(tuple(r) for r in got.collect()) == plain_audit(docs, labels)
    assert interaction_audit(failed_filters(frame.limit(0)), marks).count() == 0
