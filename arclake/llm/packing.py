"""Packing documents into training sequences of several lengths.

Documents are tokenized and routed to the shortest context window that holds
them; what is longer than the longest window first fills whole windows of its
own.  Each tier of windows is then packed, the longest first: a document
leaves a gap of less than half its window, which the largest fitting pieces
from shorter tiers fill, and at last a piece cut to measure.  So windows are
full, and short documents don't sit in long windows more than needed.

Sequences of one length go to groups for training steps.  All groups of a
tier hold the same number of tokens, and sequences are dealt out so that
their attention cost (squared piece lengths) is about equal, too.

Every task packs the documents that it reads as they come, so no text or
token is moved between tasks, and at most one sequence a task stays unfilled.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.session import ship_package
from arclake.sources.tables import load

WINDOWS = (1024, 512, 256, 128)
#: Tokens of a step group, and how many groups are dealt out together.
STEP_TOKENS = 1 << 16
GROUPS_AT_ONCE = 4
#: Waiting tokens at which a task packs; more of them fit better together.
POOL_TOKENS = 1 << 20
#: Texts tokenized at a time.
SLICE_ROWS = 256
#: Ids of one task's sequences and groups lie this far from the next task's.
TASK_SPAN = 1 << 36
#: How the vocabulary's texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "array<struct<doc_id:bigint,start:bigint,length:int,doc_tokens:bigint,offset:int>>"
ARROW_PIECES = pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("doc_tokens", pa.int64()), ("offset", pa.int32())
]))


class ByteTokenizer:
    """Ids of the byte-level vocabulary ``<folder>/<name>``, kept as ranks
    (``.tiktoken``) and as a tokenizer (``.json``).

    Both give the same ids.  The ranks are several times faster, but their
    splitter gives up on very long runs of white space; such texts go through
    the tokenizer."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        special = {token.content: i for i, token in self.whole.get_added_tokens_decoder().items()}
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str | None) -> np.ndarray:
        try:
            return self.ranks.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


class Pool:
    """Waiting pieces by length.  A piece is ``doc_id, start, ids,
    doc_tokens``; the longest window bounds its length."""

    def __init__(self):
        self.pieces: dict[int, deque] = {}
        self.lengths = 0  # bit n is set if there are pieces of length n
        self.tokens = 0

    def add(self, piece: tuple) -> None:
        length = len(piece[2])
        self.pieces.setdefault(length, deque()).append(piece)
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, length: int) -> tuple:
        waiting = self.pieces[length]
        piece = waiting.popleft()
        if not waiting:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        return piece

    def longest(self, most: int) -> int:
        """The greatest length of at most ``most``; 0 if there is none."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)

    def cut(self, length: int) -> tuple:
        """The first ``length`` tokens of the shortest piece that is longer."""
        longer = self.lengths >> length + 1
        doc_id, start, ids, total = self.take(length + (longer & -longer).bit_length())
        self.add((doc_id, start + length, ids[length:], total))
        return doc_id, start, ids[:length], total


class Packer:
    """Packs pieces into sequences ``window, pieces``."""

    def __init__(self, windows: tuple[int, ...]):
        self.windows, self.pool = sorted(windows, reverse=True), Pool()

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple[int, list]]:
        """Whole windows of a long document at once; its rest has to wait."""
        longest = self.windows[0]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            yield longest, [(doc_id, start, ids[start:start + longest], len(ids))]
        if whole < len(ids):
            self.pool.add((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _fill(self, window: int, pieces: list) -> list:
        """Fill a window from the pool, which holds enough tokens."""
        gap = window - sum(len(piece[2]) for piece in pieces)
        while gap:
            length = self.pool.longest(gap)
            pieces.append(self.pool.take(length) if length else self.pool.cut(gap))
            gap -= len(pieces[-1][2])
        return pieces

    def pack(self) -> Iterator[tuple[int, list]]:
        """Sequences from what waits, as long as they can be filled."""
        for window, shorter in zip(self.windows, [*self.windows[1:], 0]):
            while self.pool.tokens >= window and (length := self.pool.longest(window)) > shorter:
                yield window, self._fill(window, [self.pool.take(length)])

    def finish(self) -> Iterator[tuple[int, list]]:
        """The last sequences, and the rest in a window that isn't full."""
        yield from self.pack()
        for window in self.windows:
            while self.pool.tokens >= window:
                yield window, self._fill(window, [])
        if rest := self.pool.tokens:
            yield self.windows[-1], self._fill(rest, [])


def _dealt(sequences: list, groups: int) -> list[list]:
    """Sequences in groups of about equal number and attention cost."""
    cost = [sum(len(piece[2]) ** 2 for piece in pieces) for _, pieces in sequences]
    order = sorted(range(len(sequences)), key=cost.__getitem__, reverse=True)
    rounds = [order[at:at + groups] for at in range(0, len(order), groups)]
    dealt = [[] for _ in range(groups)]
    for turn, places in enumerate(rounds):
        for group, place in enumerate(places):
            dealt[groups - 1 - group if turn % 2 else group].append(sequences[place])
    return dealt


def _grouped(sequences: Iterator[tuple[int, list]], step_tokens: int) -> Iterator[list]:
    """Step groups, each a list of sequences of one window."""
    waiting: dict[int, list] = {}
    for sequence in sequences:
        window = sequence[0]
        tier = waiting.setdefault(window, [])
        tier.append(sequence)
        if len(tier) == GROUPS_AT_ONCE * max(1, step_tokens // window):
            yield from _dealt(waiting.pop(window), GROUPS_AT_ONCE)
    for window, tier in waiting.items():
        yield from _dealt(tier, -(-len(tier) // max(1, step_tokens // window)))


def _batch(group: int, first: int, sequences: list) -> pa.RecordBatch:
    ids, pieces = [], []
    for _, parts in sequences:
        ids.append(np.concatenate([part[2] for part in parts]).astype("<u4").tobytes())
        offset, row = 0, []
        for doc_id, start, tokens, total in parts:
            row.append((doc_id, start, len(tokens), total, offset))
            offset += len(tokens)
        pieces.append([dict(zip(("doc_id", "start", "length", "doc_tokens", "offset"), piece)) for piece in row])
    return pa.RecordBatch.from_arrays(
        [pa.array(range(first, first + len(ids)), pa.int64()), pa.array([window for window, _ in sequences], pa.int32()),
         pa.array([group] * len(ids), pa.int64()), pa.array(ids, pa.binary()), pa.array(pieces, ARROW_PIECES)],
        ["sequence_id", "window", "step_group", "ids", "pieces"],
    )


def pack_documents(docs: DataFrame, tokenizers: str, end_id: int = 0, windows: tuple[int, ...] = WINDOWS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per training sequence made from ``doc_id, text``.

    ``ids`` holds the sequence's tokens as little-endian 32-bit numbers
    without padding, ``window`` the length to pad it to, ``step_group`` the
    sequences to train on together.  ``pieces`` says where the tokens are
    from: the document, its tokens before and in the piece, its tokens in
    all, and the piece's ``offset`` in the sequence.

    Every document ends with ``end_id``; null and empty texts hold nothing
    else.  Repeated rows are packed each for itself.  How documents come
    together depends on how the table is split over tasks: write the result
    once and read it from there, rather than compute it twice.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = ByteTokenizer(tokenizers), Packer(windows)

        def sequences() -> Iterator[tuple[int, list]]:
            for whole in batches:
                for at in range(0, whole.num_rows, SLICE_ROWS):
                    batch = whole.slice(at, SLICE_ROWS)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                        yield from packer.add(doc_id, np.append(tokenizer.ids(text), np.uint32(end_id)))
                    if packer.pool.tokens >= POOL_TOKENS:
                        yield from packer.pack()
            yield from packer.finish()

        first = TaskContext.get().partitionId() * TASK_SPAN
        group, sequence = first, first
        for rows in _grouped(sequences(), step_tokens):
            yield _batch(group, sequence, rows)
            group, sequence = group + 1, sequence + len(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, f"sequence_id bigint, window int, step_group bigint, ids binary, pieces {PIECES}"
    )


def packed_pieces_job(spark, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of all ``documents`` went (default for the vocabulary
    folder: the one that ``TOKENIZER_DIR`` names)."""
    packed = pack_documents(load(spark, tables_dir, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    rows = packed.select("sequence_id", "window", "step_group", "ids", F.inline("pieces"))
    ids = F.substring("ids", F.col("offset") * 4 + 1, F.col("length") * 4)
    return rows.select(
        "doc_id", "start", F.col("length").cast("bigint").alias("length"), F.crc32(ids).alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.col("offset").cast("bigint").alias("offset"), "window", "step_group",
    )
