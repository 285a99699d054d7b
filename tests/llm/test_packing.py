"""Packed sequences, put together again, are the documents' tokens."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from arclake.llm.packing import ByteTokenizer, Packer, pack_documents


def test_documents_come_back(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["alpha", "Beta", "é語", "12", "<|endoftext|>", "  "]) for _ in range(n))
    rows = [(i, text(rng.choice([0, 5, 60, 400, 1500])), "x") for i in range(500)]
    rows += [(900, None, "x"), (901, "", None), (902, " " * 1_200_000 + "end", None), (903, "word " * 200_000, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, window string").repartition(2)
    packed = pack_documents(frame, os.environ["TOKENIZER_DIR"], step_tokens=4096).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, padding, groups = {}, 0, {}
    assert len({r.sequence_id for r in packed}) == len(packed)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) <= r.window and r.window in (128, 256, 512, 1024)
        padding += r.window - len(ids)
        groups.setdefault(r.step_group, []).append(r)
        at = 0
        for piece in r.pieces:
            assert piece.offset == at
            at += piece.length
            found.setdefault(piece.doc_id, []).append((piece.start, ids[piece.offset:at].tolist(), piece.doc_tokens))
        assert at == len(ids)
    assert padding < 2 * 128
    for doc_id, content, _ in rows:
        pieces = sorted(found.pop(doc_id))
        want = tokenizer.encode(content or "", add_special_tokens=False).ids + [0]
        assert sum((p[1] for p in pieces), []) == want
        assert [p[0] for p in pieces] == [sum(len(q[1]) for q in pieces[:i]) for i in range(len(pieces))]
        assert {p[2] for p in pieces} == {len(want)}
    assert not found
    for rows in groups.values():
        assert len({r.window for r in rows}) == 1 and sum(r.window for r in rows) <= 4096
    assert pack_documents(frame.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_short_documents_stay_in_short_windows():
    packer = Packer((1024, 512, 256, 128))
    sequences = []
    for doc, length in enumerate([1000, 500, 250, 120] * 50 + [3000]):
        sequences += packer.add(doc, np.zeros(length, np.uint32))
    sequences += packer.finish()
    assert sum(len(p[2]) for _, pieces in sequences for p in pieces) == 1870 * 50 + 3000
    assert all(sum(len(p[2]) for p in pieces) == window for window, pieces in sequences[:-1])
    assert {window for window, _ in sequences} == {1024, 512, 256, 128}
    # a whole document of a tier opens each of its windows
    assert sum(window == 1024 for window, _ in sequences) == 50 + 2 + 1


def test_ranks_and_tokenizer_agree():
    both = ByteTokenizer(os.environ["TOKENIZER_DIR"])
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x3000), 10, 32, 32])) for _ in range(80))
        assert both.ids(text).tolist() == both.whole.encode(text, add_special_tokens=False).ids
