"""Counts over UTF-8 texts in one pass over their bytes.

A table gives each byte's class.  The classes drive a machine with two
states, between words and inside one, whose changes mark where words begin
and end.  The words then go into a hash table that compares their bytes, so
that words with equal hashes are still told apart.

All of a block's texts go through each step together, as numpy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: What a byte can be.  The order matters: from OTHER on, bytes are parts of words.
SPACE, OTHER, CAPITAL, SYMBOL, CONTINUATION = range(5)
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes handled at a time; longer texts are cut after white space.
BLOCK_BYTES = 1 << 19
#: Words up to this many bytes are compared eight bytes at a time.
SHORT_WORD = 64
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POWERS = np.cumprod(np.full(2 * BLOCK_BYTES, _FACTOR, np.uint64))
_INVERSES = np.cumprod(np.full(2 * BLOCK_BYTES, pow(_FACTOR, -1, 2**64), np.uint64))


def byte_classes(symbols: str) -> np.ndarray:
    """The class of each byte, given the ASCII characters that are symbols."""
    table = np.full(256, OTHER, np.uint8)
    table[list(WHITE_SPACE)] = SPACE
    table[ord("A"):ord("Z") + 1] = CAPITAL
    table[list(symbols.encode("ascii"))] = SYMBOL
    table[0x80:0xC0] = CONTINUATION
    return table


def _same(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``length`` bytes at ``a`` equal those at ``b``.  ``data``
    has eight bytes to spare at its end."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    for at in range(0, SHORT_WORD, 8):
        left = np.flatnonzero(same & (length > at))
        if not len(left):
            break
        unused = np.maximum(8 * (at + 8 - length[left]), 0).astype(np.uint64)
        same[left] = (eights[a[left] + at] ^ eights[b[left] + at]) << unused == 0
    for i in np.flatnonzero(same & (length > SHORT_WORD)):
        n = length[i]
        same[i] = np.array_equal(data[a[i]:a[i] + n], data[b[i]:b[i] + n])
    return same


def first_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks one of each text's equal words, by inserting all of them into a
    table with open addressing, side by side.

    ``data`` has eight bytes to spare at its end."""
    if not len(begin):
        return np.zeros(0, bool)
    size = len(data)
    powers, inverses = _POWERS[:size], _INVERSES
    if size > len(_POWERS):  # a single word longer than a block
        powers = np.cumprod(np.full(size, _FACTOR, np.uint64))
        inverses = np.cumprod(np.full(size, pow(_FACTOR, -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers)])
    length = end - begin
    hashes = (sums[end] - sums[begin]) * inverses[begin] + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    bits = int(2 * len(begin)).bit_length()
    slot = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1, np.int64)
    first = np.zeros(len(begin), bool)
    waiting = np.arange(len(begin))
    while len(waiting):
        at = slot[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]  # if several words claim a slot, one gets it
        owner = table[at]
        first[waiting[owner == waiting]] = True
        alike = (hashes[owner] == hashes[waiting]) & (text[owner] == text[waiting]) & (length[owner] == length[waiting])
        pairs = np.flatnonzero(alike & (owner != waiting))
        alike[pairs] = _same(data, begin[owner[pairs]], begin[waiting[pairs]], length[waiting[pairs]])
        waiting = waiting[~alike]
        slot[waiting] = (slot[waiting] + 1) & (len(table) - 1)
    return first


class WordCounter:
    """Counts words, different words, capitals, code points and symbols."""

    def __init__(self, symbols: str):
        self.classes = byte_classes(symbols)

    def _scan(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bytes of each class per text; begin, end, text and first mark of
        each word.  ``data`` has eight spare bytes after its texts."""
        size, texts = offsets[-1], len(offsets) - 1
        text = np.repeat(np.arange(texts), np.diff(offsets))
        kind = self.classes[data[:size]]
        counts = np.bincount(text * 5 + kind, minlength=5 * texts).reshape(texts, 5)
        # the machine's state before and after each byte, and after the next
        # one; every text begins and ends between words
        after = kind != SPACE
        before, following = np.append(False, after[:-1])[:size], np.append(after[1:], False)[:size]
        edges = offsets[:-1][np.diff(offsets) > 0]
        before[edges] = False
        following[edges[1:] - 1] = False
        begin, end = np.flatnonzero(after & ~before), np.flatnonzero(after & ~following) + 1
        return counts, begin, end, text[begin], first_words(data, begin, end, text[begin])

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row ``words, different words, capitals, code points, symbols``
        for each text between two offsets into ``data``."""
        out = np.zeros((len(offsets) - 1, 5), np.int64)
        at = 0
        while at < len(out):
            upto = max(at + 1, np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right") - 1)
            if offsets[upto] - offsets[at] <= BLOCK_BYTES:
                counts, begin, _, text, first = self._scan(_spare(data[offsets[at]:offsets[upto]]), offsets[at:upto + 1] - offsets[at])
                words = np.bincount(text, minlength=upto - at)
                different = np.bincount(text[first], minlength=upto - at)
            else:
                counts, words, different = self._long(data[offsets[at]:offsets[upto]])
            points = counts.sum(axis=1) - counts[:, CONTINUATION]
            out[at:upto] = np.stack([words, different, counts[:, CAPITAL], points, counts[:, SYMBOL]], axis=1)
            at = upto
        return out

    def _long(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for one text, piece by piece; its different words are
        kept in a set."""
        counts, words, different = np.zeros((1, 5), np.int64), 0, set()
        for piece in _pieces(data):
            part, begin, end, _, first = self._scan(_spare(piece), np.array([0, len(piece)]))
            counts, words = counts + part, words + len(begin)
            different.update(piece[b:e].tobytes() for b, e in zip(begin[first], end[first]))
        return counts, np.array([words]), np.array([len(different)])


def _spare(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(8, np.uint8)])


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of at least a block, each ending after white space."""
    space, at = re.compile(rb"[\x20\x09-\x0D]"), 0
    while at < len(data):
        found = space.search(data, at + BLOCK_BYTES)
        upto = found.end() if found else len(data)
        yield data[at:upto]
        at = upto
