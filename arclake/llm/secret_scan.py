"""Secrets in texts, found by one combined automaton in a single byte pass.

All rules are compiled into one deterministic automaton that reads each
text's UTF-8 bytes once and reports where a match of a rule can end.  Only
there, the rule's own backward automaton finds the leftmost start and its
forward automaton the longest end.  A match therefore is the leftmost,
longest one after the rule's previous match.

This needs rules where a match that starts earlier also ends once a later
one inside it does, as prefix-and-run patterns do.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from operator import length_hint

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.llm.automaton import Automaton, compile_patterns
from arclake.llm.batches import map_columns, replace_column
from arclake.sources.tables import load


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` matches that are shorter than ``min_length`` don't count,
    nor those with less than ``min_value`` characters after their ``head``.
    A match goes on over the ``tail`` if that follows; as only matches are
    searched for it, it may be long without multiplying the states."""

    kind: str
    pattern: str
    min_length: int = 0
    head: str = ""
    min_value: int = 0
    tail: str = ""


ASSIGN_HEAD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: What follows a private key's first line: everything up to its last line or,
#: where that is missing, header fields and lines of base64 characters.  Line
#: ends can also be written as backslash and n.
_BASE64 = "[A-Za-z0-9+/=]"
_BETWEEN = r"""([\x09-\x0d\x20"'>#*|]|\\[nrt])"""
_FIELD = r"[A-Za-z-]+:\x20*[A-Za-z0-9,-]+"
KEY_TAIL = (
    r"((-{0,4}[^-])*-----END ([A-Z0-9]+ )*PRIVATE KEY-----"
    rf"|(({_BETWEEN}+{_FIELD})+{_BETWEEN}+|{_BETWEEN}*){_BASE64}{{20,}}({_BETWEEN}+{_BASE64}{{20,}})*"
    rf"((\x0d?\x0a|\\n)\x20*{_BASE64}+)?)?"
)

#: Assigned credentials, access keys and long hex strings, then formats of
#: widely used services and key files.  Lengths are tested after a match where
#: that gives the same spans: counting them would multiply the states.
RULES = (
    SecretRule("assign", ASSIGN_HEAD + "[A-Za-z0-9+/_.=-]+", head=ASSIGN_HEAD, min_value=6),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{12,}", min_length=24),
    SecretRule("private_key", "-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY-----", tail=KEY_TAIL),
    SecretRule("code_host_token", "gh[oprsu]_[A-Za-z0-9]+", min_length=40),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", min_length=24),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _run(automaton: Automaton, data: bytes) -> int:
    """Bytes of ``data`` in the longest match from its start; -1 without one."""
    step, accepting, dead = automaton.step, automaton.accepting, automaton.dead
    state, longest = automaton.start, -1
    for i, byte in enumerate(data, 1):
        state = step[state + byte]
        if state >= accepting:
            longest = i
        elif state == dead:
            break
    return longest


class SecretScanner:
    """The compiled rules; ``scan`` gives a text's spans."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        self.rules = rules
        self.combined = compile_patterns([r.pattern for r in rules], anywhere=True)
        self.single = [compile_patterns([r.pattern], anywhere=True) for r in rules]
        self.forward = [compile_patterns([r.pattern + r.tail]) for r in rules]
        self.backward = [compile_patterns([r.pattern], backwards=True) for r in rules]
        self.heads = [compile_patterns([r.head]) if r.head else None for r in rules]

    @cached_property
    def rows(self) -> list[list]:
        """The combined transitions as one list per state, holding the next
        state's list for each byte and, last, the rules that end there."""
        step = self.combined.step
        rows = [[] for _ in self.combined.rules]
        for i, (row, rules) in enumerate(zip(rows, self.combined.rules)):
            row.extend(rows[goal >> 8] for goal in step[256 * i:256 * i + 256])
            row.append(rules)
        return rows

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points (end exclusive), by start,
        then in the rules' order."""
        data = (text or "").encode("utf-8", "surrogatepass")
        row, left = self.rows[self.combined.start >> 8], iter(data)
        ended = [0] * len(self.rules)
        read_on: list[tuple[int, int] | None] = [None] * len(self.rules)
        found = []
        for byte in left:
            row = row[byte]
            if row[256]:
                end = len(data) - length_hint(left)
                for k in row[256]:
                    if end > ended[k] and self._ends(k, data, end, read_on):
                        self._match(k, data, end, ended, found)
                        read_on[k] = self.single[k].start, ended[k]
        if found and not data.isascii():
            # the first byte of each character counts, the others don't
            firsts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
            chars = np.concatenate([[0], np.cumsum(firsts)])
            found = [(int(chars[start]), k, int(chars[end])) for start, k, end in found]
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]

    def _ends(self, k: int, data: bytes, end: int, read_on: list[tuple[int, int] | None]) -> bool:
        """Whether a match of rule ``k`` that starts after its previous one ends
        at ``end``.

        The combined automaton also knows matches that began inside the
        previous one.  So the rule's own automaton reads on from there, each
        byte once."""
        if read_on[k] is None:
            return True
        automaton, (state, at) = self.single[k], read_on[k]
        step = automaton.step
        for byte in memoryview(data)[at:end]:
            state = step[state + byte]
        read_on[k] = state, end
        return state >= automaton.accepting

    def _match(self, k: int, data: bytes, end: int, ended: list[int], found: list) -> None:
        """Note the match of rule ``k`` that can end at ``end``."""
        rule = self.rules[k]
        back = _run(self.backward[k], _Reversed(data, ended[k], end))
        start = end - back
        size = _run(self.forward[k], memoryview(data)[start:])
        ended[k] = start + size
        if size < rule.min_length:
            return
        if rule.head and size - _run(self.heads[k], memoryview(data)[start:start + size]) < rule.min_value:
            return
        found.append((start, k, start + size))


class _Reversed:
    """The bytes from ``end`` back to ``start``, read without a copy."""

    def __init__(self, data: bytes, start: int, end: int):
        self.data, self.start, self.end = data, start, end

    def __iter__(self):
        data = self.data
        return (data[i] for i in range(self.end - 1, self.start - 1, -1))


def secret_spans(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row: the secrets in the whole text, in
    code points.  Null and empty texts have none."""

    scanner = SecretScanner(rules)  # compiled once and sent to the tasks

    def start():
        return lambda ids, texts: (ids, [scanner.scan(t) for t in texts])

    return map_columns(docs, ["doc_id", "text"], {"doc_id": "long", "spans": SPANS}, start)


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; spans that
    overlap give one mask.  All rows and columns stay."""

    scanner = SecretScanner(rules)

    def start():
        def masked(text):
            spans = scanner.scan(text)
            if not spans:
                return text
            parts, at, until = [], 0, 0
            for _, begin, end in spans:
                if begin >= until:
                    parts += [text[at:begin], mask]
                until = at = max(until, end)
            return "".join([*parts, text[at:]])

        return lambda texts: [masked(t) for t in texts]

    return replace_column(docs, "text", start)


def _listed(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of assigned credentials, access keys and hex
    strings, a digest of those spans, and all spans as text."""
    spans = secret_spans(docs)
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def secret_scan_job(spark, tables_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table."""
    return secret_digests(load(spark, tables_dir, "documents"))
