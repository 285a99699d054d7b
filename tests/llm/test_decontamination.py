"""Benchmark passages in documents, against planted and edited copies."""

import random

import numpy as np
import pytest

from arclake.llm.decontamination import BenchmarkIndex, align, benchmark_overlaps, drop_contaminated, folded


def sentence(rng, words):
    return " ".join("".join(rng.choices("abdeginorst", k=rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def fewest_edits(segment, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(segment, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_alignment_in_a_full_band_is_the_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(200):
        segment, text = rng.integers(0, 3, rng.integers(1, 12)), rng.integers(0, 3, rng.integers(0, 15))
        edits, end = align(segment, text, -len(segment), len(text))
        assert edits == fewest_edits(segment, text)
        assert fewest_edits(segment, text[:end]) == edits


def test_edited_copies_are_found():
    rng = random.Random(7)
    items = [(i, sentence(rng, 40)) for i in range(30)]
    index = BenchmarkIndex.build(items)
    for item, text in items:
        copy = list(text.upper())
        for at in range(20, len(copy), 45):  # an edit in every 45 characters
            copy[at:at + 1] = rng.choice([[], ["q"], [copy[at], "q"]])
        found = index.find(sentence(rng, 300) + "\n\n" + "".join(copy) + " " + sentence(rng, 50))
        assert list(found) == [item]
    assert not any(index.find(sentence(rng, 400)) for _ in range(50))


def test_quotes_from_any_place_are_found():
    rng = random.Random(9)
    items = [(i, sentence(rng, 60)) for i in range(20)]
    index = BenchmarkIndex.build(items)
    for item, text in items * 5:
        at = rng.randint(0, len(text) - 81)
        assert list(index.find(f"{sentence(rng, 50)} {text[at:at + 81]} {sentence(rng, 50)}")) == [item]


def test_copies_with_a_tenth_edited_are_found():
    # Made-up passages, damaged on purpose: up to 6 edits in 64 characters, at any place and side by side.
    rng = random.Random(10)
    items = [(i, sentence(rng, 60)[:64 - i % 2 * 16].strip().ljust(64 - i % 2 * 16, "x")) for i in range(40)]
    index = BenchmarkIndex.build(items)
    for item, text in items * 5:
        copy = list(text)
        places = rng.sample(range(len(copy)), len(copy) // 10) if rng.random() < 0.7 else range(20, 20 + len(copy) // 10)
        for at in places:
            copy[at] = rng.choice(["", "q", copy[at] + "q"])
        around = f"{sentence(rng, 9)} {''.join(copy)} {sentence(rng, 9)}"
        found = index.find(around)
        assert list(found) == [item]
        assert found[item][1] == fewest_edits(folded(text)[0].tolist(), folded(around)[0].tolist())


def test_passages_do_not_run_over_from_text_to_text():
    rng = random.Random(11)
    text = sentence(rng, 60)[:64]
    index = BenchmarkIndex.build([(1, text)])
    assert index.find_all([text[:32], text[32:], None, text, ""]) == [{}, {}, {}, {0: (1, 0, 0, 64)}, {}]


def test_all_segments_and_texts_as_by_plain_comparison():
    """Copies with edits around the limit, some within it and some beyond."""
    rng = random.Random(13)
    items = [(i, sentence(rng, 60)[:n]) for i, n in enumerate([41, 48, 55, 63, 64, 65, 80, 97, 130, 64, 72, 90])]
    index = BenchmarkIndex.build(items)
    texts = []
    for _, text in items * 4:
        copy = list(text)
        for at in rng.sample(range(len(copy)), rng.randrange(len(copy) // 6)):
            copy[at] = rng.choice(["", "q", copy[at] + "q"])
        texts.append(f"{sentence(rng, 5)} {''.join(copy)} {sentence(rng, 5)}")
    want = []
    for text in texts:
        codes, found = folded(text)[0].tolist(), {}
        for (item, part), budget in zip(index.segments, index.budget):
            edits = fewest_edits(part.tolist(), codes)
            if edits <= budget:
                n, total = found.get(item, (0, 0))
                found[item] = n + 1, total + edits
        want.append(found)
    assert [{i: hit[:2] for i, hit in found.items()} for found in index.find_all(texts)] == want
    assert sum(map(len, want)) > 20 and {} in want


def test_items_of_every_length_are_found():
    texts = ["Define photosynthesis", "What is the capital of France", "Yes.", "Photosynthesis", "2+2?", "é", "...", ""]
    index = BenchmarkIndex.build(list(enumerate(texts)))
    for item, text in list(enumerate(texts))[:6]:
        assert item in index.find(text) and item in index.find(f"An answer.\n{text.upper()}\nMore")
    assert index.find("So: what is the capitol of France? Paris.") == {1: (1, 1, 4, 33)}
    # single and very short words mean nothing inside a sentence
    assert index.find("Yes, photosynthesis is 2+2.") == {} and index.find("... \n\n") == {}
    assert index.find("a\n yes!\nyes") == {2: (2, 0, 3, 11)}


def test_short_items_are_found_unchanged_and_whole():
    items = [(1, "Who wrote Faust?"), (2, "Yes, surely."), (3, "日本の首都はどこですか")]
    index = BenchmarkIndex.build(items)
    texts = ["Who wrote Faust", "He asked: who wrote\nFaust? Goethe.", "Who wrote Fausta?", "Who wrotes Faust?", "Yes, surely.",
             "問題:日本の首都はどこですか。", "次の日本の首都はどこですかと", "Anywho wrote Faust? Now, who wrote Faust?"]
    assert [list(found) for found in index.find_all(texts)] == [[0], [0], [], [], [1], [2], [2], [0]]


def test_many_kinds_of_characters():
    rng = random.Random(12)
    letters = [chr(c) for c in range(0x4E00, 0x4F00)]  # more than are told apart in bulk
    items = [(i, "".join(rng.choices(letters, k=100))) for i in range(20)]
    index = BenchmarkIndex.build(items)
    for item, text in items:
        assert index.find("".join(rng.choices(letters, k=300)) + text[:50] + text[52:])[item][2:] == (300, 398)


@pytest.mark.parametrize("block", [1_000_000, 500])
def test_documents(spark, block):
    rng = random.Random(8)
    items = [(i, sentence(rng, 30)) for i in range(6)] + [(6, None), (7, "Yes."), (None, sentence(rng, 30))]
    plain = sentence(rng, 200)
    texts = [plain, f"{plain} {items[2][1]}", f"{items[0][1]}\n{items[1][1]}", items[8][1], None, "", "Yes.", plain * 200 + items[5][1]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = benchmark_overlaps(docs, benchmark, block).collect()
    assert sorted((r.doc_id, -1 if r.item_id is None else r.item_id) for r in got) == [
        (1, 2), (1, 2), (2, 0), (2, 1), (3, -1), (6, 7), (7, 5)]
    for r in got:
        if r.item_id is not None:
            assert texts[r.doc_id][r.start:r.end].rstrip(".") == items[r.item_id][1].rstrip(".")
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark, block).collect()) == [0, 4, 5]
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
