"""Formatted chats read back exactly; texts here are made up for the tests."""

import hashlib
import random

from arclake.llm.chat_format import INSTRUCTION_TEMPLATE, chat_digests, format_chats

PIECES = [*INSTRUCTION_TEMPLATE.control_strings(), "\\", "\\-", "-", "<", "[", "/", "s>", " ", "\n", "é", "hi", "", "$1", "[INST"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_random_chats_read_back(spark):
    rng = random.Random(2)
    rows, chats = [], {}
    for conv in range(150):
        chats[conv] = []
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "system", "tool", "<|text|>x", None])
            text = None if rng.random() < 0.1 else "".join(rng.choices(PIECES, k=rng.randrange(9)))
            rows.append((conv, turn, role, text, "extra"))
            chats[conv].append((role or "", text or ""))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, segments string")
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert set(got) == set(chats)
    for conv, said in chats.items():
        loss = "".join(t for r, t in said if r == "assistant")
        row = got[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in said)), said
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_order_segments_and_nothing(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"), (2, 0, "assistant", "a"),
            (3, 0, "user", "u"), (3, 0, "user", "u")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in format_chats(turns).collect()}
    assert [got[i].valid_order for i in (1, 2, 3)] == [True, False, False]
    assert "".join(s.text for s in got[1].segments) == "<<SYS>>\ns\n<</SYS>>\n\n[INST] u [/INST]<s>a</s>"
    assert [s.text for s in got[1].segments if s.loss] == ["a"]
    assert format_chats(turns.limit(0)).count() == 0
