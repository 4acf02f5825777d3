"""Deterministic automata over bytes, for many patterns at once.

``compile_patterns`` turns regular expressions into one minimal automaton that
accepts wherever a match of any of them ends.  ``Automaton.accepted`` runs it over
a buffer in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 512


@dataclass
class Automaton:
    """``table[state * width + classes[byte]]`` is the next state times ``width``.

    States from ``accepting`` on (also times ``width``) accept; 0 is the start.
    """

    table: np.ndarray
    classes: np.ndarray
    width: int
    accepting: int

    def accepted(self, data: np.ndarray) -> np.ndarray:
        """Positions of the bytes after which the automaton accepts.

        The buffer is cut into lanes that advance together.  A lane whose
        predecessor ended in another state than assumed runs again from that
        state, until all agree; this is the same as one run from the first byte.
        """
        lanes = -(-len(data) // STEPS)
        padded = np.full(lanes * STEPS, 10, np.uint8)
        padded[: len(data)] = data
        codes = np.ascontiguousarray(self.classes[padded].reshape(lanes, STEPS).T)
        hits = np.zeros((STEPS, lanes), bool)
        entry, end = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        todo = np.arange(lanes)
        while len(todo):
            whole = len(todo) == lanes
            state = entry[todo]
            for i in range(STEPS):
                row = codes[i] if whole else codes[i, todo]
                state = self.table[state + row]
                if whole:
                    np.greater_equal(state, self.accepting, out=hits[i])
                else:
                    hits[i, todo] = state >= self.accepting
            end[todo] = state
            true = np.concatenate([entry[:1], end[:-1]])
            todo = np.flatnonzero(true != entry)
            entry = true
        step, lane = np.nonzero(hits)
        found = np.sort(lane * STEPS + step)
        return found[found < len(data)]


class _Pattern:
    """States with byte and empty moves, built from one regular expression.

    Knows literals, escapes, classes, groups, ``|`` and the repeats ``?``, ``*``,
    ``+``, ``{n}`` and ``{n,}``.
    """

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        self.text, self.at = pattern, 0
        ends = self.choice()
        if self.at < len(pattern):
            raise ValueError(f"unbalanced pattern: {pattern}")
        return ends

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            first, last = self.sequence()
            self.empty[start].append(first)
            self.empty[last].append(end)
            if self.peek() != "|":
                return start, end
            self.take()

    def sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self.peek() not in ("", "|", ")"):
            begin = self.at
            piece = self.piece()
            stop, (least, more) = self.at, self.repeat()
            after = self.at
            pieces = [piece]
            while len(pieces) < max(least, 1):  # each repeat needs states of its own
                self.at = begin
                pieces.append(self.piece())
            assert self.at in (stop, after)
            self.at = after
            for first, last in pieces:
                self.empty[end].append(first)
                end = self.state()
                self.empty[last].append(end)
            if more:
                self.empty[last].append(first)
            if not least:
                self.empty[first].append(end)
        return start, end

    def repeat(self) -> tuple[int, bool]:
        """The least count, and whether more may follow."""
        sign = self.peek()
        if sign and sign in "?*+":
            self.take()
            return int(sign == "+"), sign != "?"
        if sign == "{":
            end = self.text.index("}", self.at)
            least, comma, most = self.text[self.at + 1 : end].partition(",")
            if most:
                raise ValueError("an upper bound on repeats is not supported")
            self.at = end + 1
            return int(least), bool(comma)
        return 1, False

    def piece(self) -> tuple[int, int]:
        if self.peek() == "(":
            self.take()
            ends = self.choice()
            self.take()
            return ends
        start, end = self.state(), self.state()
        self.moves[start].append((self.bytes(), end))
        return start, end

    def bytes(self) -> frozenset:
        if self.peek() != "[":
            return frozenset([self.one()])
        self.take()
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.one()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.one()
            found.update(range(low, high + 1))
        self.take()
        return frozenset(found)

    def one(self) -> int:
        sign = self.take()
        if sign == "\\":
            sign = self.take()
            if sign == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(sign)


def compile_patterns(patterns: list[str]) -> Automaton:
    """One minimal automaton that finds all ``patterns`` anywhere in a text."""
    nfa = _Pattern()
    ends = [nfa.add(p) for p in patterns]
    begin, final = [a for a, _ in ends], {b for _, b in ends}

    closed: dict[int, frozenset] = {}

    def closure(state: int) -> frozenset:
        if state not in closed:
            seen, todo = {state}, [state]
            while todo:
                for x in nfa.empty[todo.pop()]:
                    if x not in seen:
                        seen.add(x)
                        todo.append(x)
            # only states that read a byte or accept tell sets apart
            closed[state] = frozenset(x for x in seen if nfa.moves[x] or x in final)
        return closed[state]

    # bytes that all patterns treat alike form a class
    sets = sorted({s for m in nfa.moves for s, _ in m}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
    width = len(kinds)
    sample = [int(np.flatnonzero(classes == k)[0]) for k in range(width)]

    # subset construction; every state can also begin a new match
    start = frozenset().union(*(closure(a) for a in begin))
    numbers, table, order = {start: 0}, [], [start]
    for subset in order:
        moves = [(s, closure(t)) for x in subset for s, t in nfa.moves[x]]
        row = []
        for b in sample:
            to = start.union(*(t for s, t in moves if b in s))
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row.append(numbers[to])
        table.append(row)
    table = np.array(table)

    # minimisation: split by acceptance, then by where each class leads, until nothing changes
    group = np.array([bool(x & final) for x in order]).astype(int)
    while True:
        _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer.ravel()
    accepts = np.zeros(group.max() + 1, bool)
    accepts[group] = [bool(x & final) for x in order]
    # number the start state first and the accepting ones last
    rank = np.lexsort([np.arange(len(accepts)) != group[0], accepts])
    number = np.argsort(rank)
    first = np.unique(group, return_index=True)[1]
    small = number[group[table[first]]][rank]
    return Automaton((small * width).astype(np.int32).ravel(), classes, width, int((~accepts).sum()) * width)
