"""Benchmark passages in documents, by shared q-grams in diagonal bands.

Benchmark items are cut into overlapping segments, so that a quote counts
wherever it begins in the item.  A text contains a segment when the two align
with at most one edit for every eight characters but the first eight.

An edit spoils at most ``GRAM`` of a segment's overlapping q-grams.  So a part
of the text can only be within the edits allowed if enough q-grams of the
segment stand there on nearly the same diagonal (text place less segment
place).  They are counted in a band as wide as the edits can shift them, and
parts that reach the bound are verified by an alignment in that band.

Bands are counted only around pieces of eight characters that stand in the
text unchanged, which loses nothing: a segment has more pieces than edits.
In a whole segment the piece beside an intact one has at most one edit, and
thus an intact half, which is asked for too.

Short items must stand between words.  Single words and items of less than a
piece say too little inside a sentence: they count as lines of their own.

Letters count as lower case, and everything between letters and digits as
one space.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.llm.batches import keep_rows, map_columns
from arclake.sources.tables import load

#: Characters in a piece, and in half of one.
PIECE = 8
HALF = PIECE // 2
#: A segment has this many characters, or all of a shorter item, and the next
#: begins ``SEGMENT_STEP`` later: any 79 characters of an item hold a whole one.
#: Items of fewer than ``INNER_CHARS`` must begin and end with whole words.
SEGMENT_CHARS = 64
SEGMENT_STEP = 16
INNER_CHARS = 40
#: Characters in a counted q-gram.
GRAM = 6
#: From here on scripts write words without spaces; each character counts as one.
UNSPACED = 0x2E80
#: Benchmark characters indexed at a time (about 50 bytes each are sent to
#: every task); more take further passes over the documents.
BLOCK_CHARS = 1_000_000
FILTER_BITS = 22
#: Kinds of characters told apart while places are aligned in bulk.
KINDS = 64
#: Characters scanned and places aligned at a time.
SCAN_CHARS = 500_000
ALIGN_PLACES = 8192
#: Stands between texts, and no text contains it.
GAP = 0xFFFFFFFF

_KNOWN = 0x20000


def _fold_table() -> np.ndarray:
    """Code points to their lower-case letter or digit, others to a space."""
    table = np.full(_KNOWN, 32, np.uint32)
    for code in range(_KNOWN):
        if chr(code).isalnum():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


FOLD = _fold_table()


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The compared characters and the place of each in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < _KNOWN, FOLD[np.minimum(codes, _KNOWN - 1)], codes)
    space = codes == 32
    space[1:] &= codes[:-1] == 32
    places = np.flatnonzero(~space)
    return codes[places], places


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Numbers of longer runs from those of runs that follow at ``width``."""
    right = right[width:]
    return left[: len(right)] * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29)))


def _grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit number per run of ``HALF`` and of ``PIECE`` characters."""
    one = codes.astype(np.uint64)
    two = _joined(one, one, 1)
    half = _joined(two, two, 2)
    return half, _joined(half, half, HALF)


def _counted(codes: np.ndarray) -> np.ndarray:
    """One 32-bit number per run of ``GRAM`` characters."""
    one = codes.astype(np.uint64)
    two = _joined(one, one, 1)
    six = _joined(_joined(two, two, 2), two, 4)
    return (six >> np.uint64(32)).astype(np.uint32)


def _line(text: str) -> str:
    """The compared characters of a short text, without spaces at its ends."""
    return "".join(map(chr, folded(text)[0])).strip()


def _words(codes: np.ndarray) -> int:
    """Words of compared characters."""
    return len("".join(map(chr, codes)).split()) + int((codes >= UNSPACED).sum())


def _stands_alone(codes: np.ndarray, start: int, end: int) -> bool:
    """Whether no word goes on over the start or the end of this part."""
    ends = [(codes[start - 1], codes[start]), (codes[end - 1], codes[end])]
    return all(a == 32 or b == 32 or a >= UNSPACED or b >= UNSPACED for a, b in ends)


def align(segment: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Fewest edits that turn the segment into a part of the text, and where
    that part ends, over alignments on diagonals ``first`` to ``last`` (text
    place less segment place)."""
    width = last - first + 1
    far = len(segment) + len(text)
    steps = np.arange(width)
    cost = np.where((first + steps >= 0) & (first + steps <= len(text)), 0, far)
    for i, char in enumerate(segment):
        at = first + steps + i
        inside = (at >= 0) & (at < len(text))
        same = np.full(width, far)
        same[inside] = text[at[inside]] != char
        skipped = np.append(cost[1:], far) + 1  # the segment's character is missing
        cost = np.minimum(cost + same, skipped)
        cost = np.minimum.accumulate(cost - steps) + steps  # the text has further characters
    ends = first + steps + len(segment)
    cost = np.where((ends >= 0) & (ends <= len(text)), cost, far)
    best = int(np.argmin(cost))
    return int(cost[best]), int(ends[best])


@dataclass
class BenchmarkIndex:
    """Segments of benchmark items and the places of their pieces."""

    items: list[int]
    segments: list[tuple[int, np.ndarray]]  # place in ``items``, characters
    budget: np.ndarray  # edits allowed in each segment
    grams: np.ndarray  # distinct pieces
    first: np.ndarray  # their first entries in the following
    segment_of: np.ndarray
    place_of: np.ndarray
    beside: np.ndarray  # halves before and after the piece: far, near, near, far
    lines: dict[str, list[int]]  # places in ``items`` of those that count as lines of their own

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> BenchmarkIndex:
        segments, keys, own, place, beside, lines = [], [], [], [], [], {}
        for item, (_, text) in enumerate(rows):
            codes, _ = folded(text)
            if len(codes) < INNER_CHARS:  # a mark at an end is no part of the words
                codes = codes[int(codes[:1].sum() == 32):len(codes) - int(codes[-1:].sum() == 32)]
            if len(codes) < PIECE or _words(codes) < 2:
                if line := _line(text):
                    lines.setdefault(line, []).append(item)
                continue
            last = max(0, len(codes) - SEGMENT_CHARS)
            for at in [*range(0, last, SEGMENT_STEP), last]:
                part = codes[at:at + SEGMENT_CHARS]
                half, whole = _grams(part)
                places = np.arange(0, len(part) - PIECE + 1, PIECE)
                around = np.concatenate([np.zeros(PIECE, np.uint64), half, np.zeros(2 * PIECE, np.uint64)])
                own.append(np.full(len(places), len(segments), np.int32))
                place.append(places.astype(np.int32))
                keys.append(whole[places])
                beside.append(np.stack([around[places + d] for d in (0, HALF, 2 * PIECE, 2 * PIECE + HALF)], axis=1))
                segments.append((item, part))
        every = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(every, kind="stable")
        grams, first = np.unique(every[order], return_index=True)
        empty = np.zeros(0, np.int32)
        budget = np.array([len(part) // PIECE - 1 for _, part in segments], np.int64)
        return cls(
            [i for i, _ in rows], segments, budget, grams, np.append(first, len(every)),
            np.concatenate([empty, *own])[order], np.concatenate([empty, *place])[order],
            np.concatenate([np.zeros((0, 4), np.uint64), *beside])[order], lines,
        )

    @cached_property
    def likely(self) -> np.ndarray:
        """Whether a piece can begin with these ``FILTER_BITS``."""
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        return likely

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(part) for _, part in self.segments], np.int64)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The kind of each character.  The most frequent ones have their own,
        and the last is for those that no item contains."""
        chars, counts = np.unique(np.concatenate([part for _, part in self.segments]), return_counts=True)
        kinds = np.full(0x110001, KINDS - 1, np.uint8)
        kinds[chars[np.argsort(-counts, kind="stable")]] = np.arange(len(chars)) % (KINDS - 1)
        return kinds

    @cached_property
    def masks(self) -> np.ndarray:
        """For each segment and kind, the bits of the places where it stands.
        A segment's last character has the highest bit; below a short segment
        the bits are set for every kind, so they cost nothing."""
        masks = np.zeros((len(self.segments), KINDS), np.uint64)
        for segment, (_, part) in enumerate(self.segments):
            free = SEGMENT_CHARS - len(part)
            bits = np.uint64(1) << np.arange(free, SEGMENT_CHARS, dtype=np.uint64)
            np.bitwise_or.at(masks[segment], self.kinds[part], bits)
            masks[segment] |= np.uint64((1 << free) - 1)
        return masks.ravel()

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and where they would begin, for each piece that stands in
        the text beside one with an intact half."""
        half, whole = _grams(codes)
        at = np.flatnonzero(self.likely[whole >> np.uint64(64 - FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, whole[at]), len(self.grams) - 1)
        real = self.grams[slot] == whole[at]
        at, slot = at[real], slot[real]
        repeats = self.first[slot + 1] - self.first[slot]
        inner = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        entry, at = np.repeat(self.first[slot], repeats) + inner, np.repeat(at, repeats)
        segment = self.segment_of[entry]
        beside = self.beside[entry]
        enough = self.sizes[segment] < SEGMENT_CHARS
        # of the piece beside, the near half is in place or the far one moved by an edit at most
        for column, moves in enumerate([(-9, -8, -7), (-4,), (8,), (11, 12, 13)]):
            for move in moves:
                enough |= half[np.clip(at + move, 0, len(half) - 1)] == beside[:, column]
        begin = at[enough] - self.place_of[entry[enough]] + SEGMENT_CHARS
        begin, segment = np.divmod(np.unique(begin * len(self.segments) + segment[enough]), len(self.segments))
        return segment, begin - SEGMENT_CHARS

    @cached_property
    def counted(self) -> np.ndarray:
        """The q-grams of each segment, one row each; the rest of a short
        segment's row is zero."""
        grams = np.zeros((len(self.segments), SEGMENT_CHARS - GRAM + 1), np.uint32)
        for row, (_, part) in zip(grams, self.segments):
            row[:len(part) - GRAM + 1] = _counted(part)
        return grams

    def enough_shared(self, grams: np.ndarray, segment: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Whether the text around ``begin`` shares so many q-grams with each
        segment, on diagonals that its edits can reach, that it may be near.

        ``grams`` are those of the text, with ``2 * SEGMENT_CHARS`` before and
        after them."""
        wanted, budget = self.counted[segment], self.budget[segment]
        reach, width = PIECE - 1, wanted.shape[1]
        around = np.lib.stride_tricks.sliding_window_view(grams, width + 2 * reach)[begin + 2 * SEGMENT_CHARS - reach]
        shared = np.zeros(wanted.shape, bool)
        for shift in range(-reach, reach + 1):
            same = around[:, reach + shift:reach + shift + width] == wanted
            shared |= same & (abs(shift) <= budget)[:, None]
        shared &= np.arange(width) <= (self.sizes[segment] - GRAM)[:, None]
        return shared.sum(axis=1) >= self.sizes[segment] - GRAM + 1 - GRAM * budget

    def fewest_edits(self, kinds: np.ndarray, segment: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edits between each segment and the text near ``begin``, and where
        the aligned part ends.  Bit-parallel: the 64 bits of a number are one
        column of the alignment's table, as differences between its rows."""
        one, top = np.uint64(1), np.uint64(63)
        row = segment * KINDS
        slack = PIECE - 1
        cost = self.sizes[segment]
        up = ~np.uint64(0) << (SEGMENT_CHARS - cost).astype(np.uint64)
        down = np.zeros(len(row), np.uint64)
        cost = cost.astype(np.int8)
        best, end = cost.copy(), begin.copy()
        for step in range(-slack, SEGMENT_CHARS + slack):
            at = begin + step
            same = self.masks[row + kinds[np.clip(at, 0, len(kinds) - 1)]]
            across = (((same & up) + up) ^ up) | same
            more, less = down | ~(across | up), up & across
            cost += (more >> top).astype(np.int8) - (less >> top).astype(np.int8)
            more, less, same = more << one, less << one, same | down
            up, down = less | ~(same | more), more & same
            better = cost < best
            best[better], end[better] = cost[better], at[better] + 1
        return best, end

    def segments_in(self, codes: np.ndarray, starts: np.ndarray) -> list[dict[int, tuple[int, int, int]]]:
        """For each of the texts that begin at ``starts``, its segments with
        their edits, start and end."""
        best: list[dict[int, tuple[int, int, int]]] = [{} for _ in starts]
        kinds = self.kinds[np.minimum(codes, len(self.kinds) - 1)]
        segments, begins = self.places(codes)
        grams = np.pad(_counted(codes), 2 * SEGMENT_CHARS)
        for at in range(0, len(segments), ALIGN_PLACES):
            segment, begin = segments[at:at + ALIGN_PLACES], begins[at:at + ALIGN_PLACES]
            enough = self.enough_shared(grams, segment, begin)
            segment, begin = segment[enough], begin[enough]
            cost, end = self.fewest_edits(kinds, segment, begin)
            near = np.flatnonzero(cost <= self.budget[segment])
            near = near[np.argsort(cost[near], kind="stable")]
            texts = np.searchsorted(starts, end[near], side="right") - 1
            for text, k, least, until in zip(texts.tolist(), segment[near].tolist(), cost[near].tolist(), end[near].tolist()):
                if k in best[text] and best[text][k][0] <= least:
                    continue
                part, budget = self.segments[k][1], int(self.budget[k])
                start, edits = until - len(part), 0
                if not np.array_equal(codes[start:until], part):
                    # characters of one kind can differ, so the edits are counted again
                    edits, until = align(part, codes, start - budget, start + budget)
                    start = until - align(part[::-1], codes[:until][::-1], -budget, budget)[1]
                if len(part) < INNER_CHARS and not _stands_alone(codes, start, until):
                    continue
                if edits <= budget and (k not in best[text] or edits < best[text][k][0]):
                    best[text][k] = (edits, start, until)
        return best

    def find_all(self, texts: list[str | None]) -> list[dict[int, tuple[int, int, int, int]]]:
        """For each text the benchmark items in it, by their place in
        ``items``: segments found, their edits, and the start and end of all
        in the text."""
        out: list[dict[int, tuple[int, int, int, int]]] = []
        gap = np.full(PIECE, GAP, np.uint32)  # longer than any edits
        while len(out) < len(texts):
            parts, places, starts, size = [gap], [], [], PIECE
            for text in texts[len(out):]:
                codes, own = folded(text or "")
                parts += [codes, gap]
                places.append(own)
                starts.append(size)
                size += len(codes) + PIECE
                if size > SCAN_CHARS:
                    break
            if not self.segments:
                out += [{} for _ in starts]
                continue
            for own, start, best in zip(places, starts, self.segments_in(np.concatenate(parts), np.array(starts))):
                found: dict[int, tuple[int, int, int, int]] = {}
                for segment, (edits, low, high) in best.items():
                    item = self.segments[segment][0]
                    n, total, first, last = found.get(item, (0, 0, low, high))
                    found[item] = (n + 1, total + edits, min(first, low), max(last, high))
                out.append({
                    i: (n, e, int(own[max(a - start, 0)]), int(own[min(b - start, len(own)) - 1]) + 1)
                    for i, (n, e, a, b) in found.items()
                })
        if self.lines:
            for text, found in zip(texts, out):
                found.update(self._whole_lines(text or ""))
        return out

    def _whole_lines(self, text: str) -> dict[int, tuple[int, int, int, int]]:
        """The items that are lines of the text."""
        found: dict[int, tuple[int, int, int, int]] = {}
        at = 0
        for line in text.splitlines(keepends=True):
            for item in self.lines.get(_line(line), ()):
                places = folded(line)[1][np.flatnonzero(folded(line)[0] != 32)]
                n, _, first, _ = found.get(item, (0, 0, at + int(places[0]), 0))
                found[item] = n + 1, 0, first, at + int(places[-1]) + 1
            at += len(line)
        return found

    def find(self, text: str | None) -> dict[int, tuple[int, int, int, int]]:
        """The benchmark items in one text, as in ``find_all``."""
        return self.find_all([text])[0]


def benchmark_indexes(benchmark: DataFrame, block_chars: int = BLOCK_CHARS):
    """Indexes of ``item_id, text``, each over about ``block_chars`` characters
    at most, so that what is sent to the tasks stays bounded.  Null texts are
    left out."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = BenchmarkIndex.build(sorted(map(tuple, own.collect()), key=str))
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, segments, edits, start, end``: one row for each
    document row and benchmark item with at least one segment in its text.

    ``start`` and ``end`` (exclusive) are the code points between which the
    item's segments were found; ``edits`` adds up theirs, so an edit counts in
    each segment that it lies in.  Null, empty and
    very short texts contain nothing."""
    schema = {"doc_id": "long", "item_id": "long", "segments": "int", "edits": "int", "start": "int", "end": "int"}

    def scan(index):
        def start():
            def convert(ids, texts):
                rows = [
                    (doc, index.value.items[item], *hit)
                    for doc, found in zip(ids, index.value.find_all(texts)) for item, hit in found.items()
                ]
                return tuple(zip(*rows)) or ([],) * len(schema)

            return convert

        return map_columns(docs, ["doc_id", "text"], schema, start)

    out = docs.sparkSession.createDataFrame([], ", ".join(f"{n} {t}" for n, t in schema.items()))
    for index in benchmark_indexes(benchmark, block_chars):
        out = out.unionByName(scan(index))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents whose text contains no segment of a benchmark item."""
    for index in benchmark_indexes(benchmark, block_chars):
        docs = keep_rows(docs, "text", lambda index=index: lambda texts: [not found for found in index.value.find_all(texts)])
    return docs


def benchmark_overlap_job(spark, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return benchmark_overlaps(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
