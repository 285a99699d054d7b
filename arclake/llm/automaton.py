"""Byte automata compiled from regular expressions.

A pattern is parsed to a small syntax tree, the tree to a nondeterministic
automaton, and that by subset construction and minimisation to a transition
array with one entry per state and byte.  Supported syntax: literals,
``\\xHH`` and escaped characters, ``[...]`` classes with ranges and ``^``,
groups, ``(?i:...)`` for letters in either case, ``|``, ``? * +`` and
``{m}``, ``{m,}``, ``{m,n}``.  Patterns match bytes, so they should be ASCII.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

ALL_BYTES = (1 << 256) - 1


class Parser:
    """Recursive descent over one pattern; trees are nested tuples."""

    def __init__(self, pattern: str):
        self.left, self.fold = list(pattern), False

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.left[:1] == ["|"]:
            self.left.pop(0)
            parts.append(self.sequence())
        return ("or", parts) if len(parts) > 1 else parts[0]

    def sequence(self) -> tuple:
        parts = []
        while self.left and self.left[0] not in "|)":
            parts.append(self.repeated(self.atom()))
        return ("then", parts)

    def repeated(self, item: tuple) -> tuple:
        head = re.match(r"[?*+]|\{(\d+)(,?)(\d*)\}", "".join(self.left[:12]))
        if not head:
            return item
        del self.left[: head.end()]
        if head[1] is None:
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[head[0]]
        else:
            low = int(head[1])
            high = int(head[3]) if head[3] else None if head[2] else low
        return ("times", item, low, high)

    def atom(self) -> tuple:
        c = self.left.pop(0)
        if c == "(":
            outer = self.fold
            if self.left[:2] == ["?", "i"]:
                self.fold = True
                del self.left[:3]
            tree = self.alternatives()
            self.left.pop(0)
            self.fold = outer
            return tree
        if c == "[":
            return ("byte", self.byte_class())
        return ("byte", self.folded(1 << self.code(c)))

    def code(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.left.pop(0)
        if c != "x":
            return ord(c)
        return int(self.left.pop(0) + self.left.pop(0), 16)

    def byte_class(self) -> int:
        negated = self.left[:1] == ["^"]
        if negated:
            self.left.pop(0)
        found = 0
        while self.left[0] != "]":
            low = high = self.code(self.left.pop(0))
            if self.left[0] == "-" and self.left[1] != "]":
                self.left.pop(0)
                high = self.code(self.left.pop(0))
            for code in range(low, high + 1):
                found |= 1 << code
        self.left.pop(0)
        return ALL_BYTES & ~found if negated else self.folded(found)

    def folded(self, mask: int) -> int:
        if self.fold:
            for code in range(ord("a"), ord("z") + 1):
                if mask >> code & 1 or mask >> (code - 32) & 1:
                    mask |= 1 << code | 1 << (code - 32)
        return mask


@dataclass
class Nondeterministic:
    """States with empty moves and moves on byte sets (bit masks)."""

    free: list[list[int]] = field(default_factory=list)
    moves: list[list[tuple[int, int]]] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, tree: tuple, at: int, backwards: bool) -> int:
        """Append the tree's moves from state ``at``; returns their end."""
        kind = tree[0]
        if kind == "byte":
            end = self.state()
            self.moves[at].append((tree[1], end))
            return end
        if kind == "then":
            for part in reversed(tree[1]) if backwards else tree[1]:
                at = self.add(part, at, backwards)
            return at
        if kind == "or":
            end = self.state()
            for part in tree[1]:
                self.free[self.add(part, at, backwards)].append(end)
            return end
        _, item, low, high = tree
        for _ in range(low):
            at = self.add(item, at, backwards)
        if high is None:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(item, loop, backwards)].append(loop)
            return loop
        end = self.state()
        self.free[at].append(end)
        for _ in range(high - low):
            at = self.add(item, at, backwards)
            self.free[at].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


@dataclass
class Automaton:
    """Minimal deterministic automaton.

    States are multiples of 256 and ``step[state + byte]`` is the next one.
    States from ``accepting`` on accept; ``rules[state >> 8]`` lists which
    patterns then end here.  ``dead`` is the state no match leaves, or -1.
    """

    step: list[int]
    start: int
    accepting: int
    rules: list[tuple[int, ...]]
    dead: int


def compile_patterns(patterns: list[str], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for all patterns.

    ``anywhere`` lets a match begin at every byte instead of the first only;
    ``backwards`` reads the patterns from their end.
    """
    nfa = Nondeterministic()
    start = nfa.state()
    ends = {}
    for rule, pattern in enumerate(patterns):
        own = nfa.state()
        nfa.free[start].append(own)
        ends[nfa.add(Parser(pattern).alternatives(), own, backwards)] = rule
    masks = {mask for moves in nfa.moves for mask, _ in moves}
    # bytes that no move tells apart share a column while states are built
    columns: dict[tuple, list[int]] = {}
    for code in range(256):
        columns.setdefault(tuple(m >> code & 1 for m in masks), []).append(code)
    samples = [codes[0] for codes in columns.values()]

    first = nfa.closure([start])
    index, todo, table = {first: 0}, [first], []
    for states in todo:
        row = []
        for code in samples:
            goal = {nxt for s in states for mask, nxt in nfa.moves[s] if mask >> code & 1}
            reached = nfa.closure(goal | ({start} if anywhere else set()))
            if reached not in index:
                index[reached] = len(index)
                todo.append(reached)
            row.append(index[reached])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]

    # refine classes of states until all in a class move to the same classes
    names: dict = {}
    group = [names.setdefault(a, len(names)) for a in accepts]
    while True:
        names = {}
        finer = [names.setdefault((group[s], *(group[t] for t in row)), len(names)) for s, row in enumerate(table)]
        if len(names) == len(set(group)):
            break
        group = finer
    member = {g: s for s, g in reversed(list(enumerate(group)))}
    order = sorted(member, key=lambda g: (bool(accepts[member[g]]), member[g]))
    number = {g: i * 256 for i, g in enumerate(order)}
    step = [0] * (256 * len(order))
    dead = -1
    for g in order:
        row = [number[group[t]] for t in table[member[g]]]
        for codes, goal in zip(columns.values(), row):
            for code in codes:
                step[number[g] + code] = goal
        if not accepts[member[g]] and all(goal == number[g] for goal in row) and not anywhere:
            dead = number[g]
    rules = [accepts[member[g]] for g in order]
    return Automaton(step, number[group[0]], 256 * sum(not r for r in rules), rules, dead)
