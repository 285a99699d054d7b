"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie.  Where no longer piece can follow, a failure link
leads to the node for the characters still unmatched, and a number says how
many pieces the longest-match split has finished by then.  Following links
and adding numbers gives a word's length in pieces; the pieces themselves
are never built and no character is read twice.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from dataclasses import dataclass, field

import regex
from pyspark.sql import DataFrame

from arclake.llm.batches import map_columns
from arclake.sources.tables import load

#: How byte-level vocabularies split text into words, which pieces don't cross.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose lengths a task remembers, and the longest that it does.
MEMORY_WORDS = 200_000
MEMORY_CHARS = 40


@dataclass
class PieceAutomaton:
    """Trie with failure links.  Node 0 begins a word; ``inner`` begins the
    pieces inside one.  ``fail`` is -1 where a word can't be split."""

    child: dict[int, int] = field(default_factory=dict)  # node * 256 + byte
    fail: list[int] = field(default_factory=list)
    popped: list[int] = field(default_factory=list)
    inner: int = 0

    @classmethod
    def build(cls, pieces, inner_prefix: bytes = b"") -> PieceAutomaton:
        """``pieces`` are byte strings; those inside words begin with
        ``inner_prefix`` (empty: the same pieces everywhere)."""
        trie = cls()
        ends: dict[int, bool] = {}

        def grow(piece: bytes, node: int) -> int:
            for byte in piece:
                node = trie.child.setdefault(node * 256 + byte, len(trie.child) + 1)
            return node

        pieces = {p for p in pieces if p and p != inner_prefix}
        trie.inner = grow(inner_prefix, 0)
        for piece in pieces:
            ends[grow(piece, 0)] = True
        size = len(trie.child) + 1
        below: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for key, node in trie.child.items():
            below[key >> 8].append((key & 255, node))
        trie.fail, trie.popped = [-1] * size, [0] * size
        # by depth; what stands below the inner start is matched from there
        todo = deque(dict.fromkeys((0, trie.inner)))
        seen = set(todo)
        while todo:
            parent = todo.popleft()
            for byte, node in below[parent]:
                if node in seen:
                    continue
                seen.add(node)
                todo.append(node)
                if node in ends:
                    trie.fail[node], trie.popped[node] = trie.inner, 1
                    continue
                at, count = trie.fail[parent], trie.popped[parent]
                while at >= 0 and at * 256 + byte not in trie.child:
                    count += trie.popped[at]
                    at = trie.fail[at]
                if at >= 0:
                    trie.fail[node], trie.popped[node] = trie.child[at * 256 + byte], count
        return trie

    def count(self, word: bytes) -> int:
        """Pieces of the word's longest-match split; -1 if there is none."""
        child, fail, popped = self.child, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (after := child.get(node * 256 + byte)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return -1
            node = after
        while node != self.inner:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return -1 if word else 0
        return total


class TokenCounter:
    """Counts the pieces of texts; remembers the lengths of short words."""

    def __init__(self, automaton: PieceAutomaton, words: str = WORDS):
        self.automaton, self.find, self.known = automaton, regex.compile(words).findall, {}

    def count(self, text: str | None) -> tuple[int, int, int]:
        """Tokens, words, and words that can't be split (one token each)."""
        tokens = unknown = 0
        words = self.find(text or "")
        known = self.known
        for word in words:
            size = known.get(word)
            if size is None:
                size = self.automaton.count(word.encode("utf-8", "surrogatepass"))
                if len(word) <= MEMORY_CHARS:
                    if len(known) >= MEMORY_WORDS:
                        known.clear()
                    known[word] = size
            if size < 0:
                unknown += 1
                size = 1
            tokens += size
        return tokens, len(words), unknown


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a vocabulary file with a base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, pieces: list[bytes], inner_prefix: bytes = b"", words: str = WORDS) -> DataFrame:
    """``doc_id, n_tokens, n_words, n_unknown`` of every document: pieces in
    the longest-match split of the whole text.  Null texts have none."""
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton.build(pieces, inner_prefix))

    def start():
        counter = TokenCounter(automaton.value, words)
        return lambda ids, texts: (ids, *zip(*(counter.count(t) for t in texts)))

    schema = {"doc_id": "long", "n_tokens": "long", "n_words": "long", "n_unknown": "long"}
    return map_columns(docs, ["doc_id", "text"], schema, start)


def token_counts_job(spark, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of ``documents`` under a byte-level vocabulary (default: the
    50,000 pieces in the folder that ``TOKENIZER_DIR`` names)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(load(spark, tables_dir, "documents"), read_ranks(path))
