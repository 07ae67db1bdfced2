"""Regular expressions compiled together into one deterministic byte automaton.

The expressions are turned into states with empty moves, these into a
deterministic table by subset construction, and the table is made as small as
possible by merging states that accept the same continuations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from re import _constants as op
from re import _parser as parser

import numpy as np

BYTES = 256


class _Moves:
    """Byte moves and empty moves between numbered states."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.empty.append([])
        return len(self.steps) - 1

    def add(self, items: Iterable, start: int, backward: bool, fold: bool = False) -> int:
        """Append what the parsed ``items`` match behind ``start``; return the state after it.

        With ``fold`` a letter stands for both its cases.
        """
        for kind, value in (reversed(list(items)) if backward else items):
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                end = self.state()
                self.steps[start].append((_accepted(kind, value, fold), end))
            elif kind is op.SUBPATTERN:
                _, flags, _, body = value
                end = self.add(body, start, backward, fold or bool(flags & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, start, backward, fold)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.add(body, end, backward, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[end].append(loop)
                    self.empty[self.add(body, loop, backward, fold)].append(loop)
                    end = loop
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.empty[end].append(after)
                        end = self.add(body, end, backward, fold)
                    self.empty[end].append(after)
                    end = after
            else:
                raise ValueError(f"a rule can't use {kind}")
            start = end
        return start

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """``states`` and all that empty moves reach from them."""
        found, queue = set(states), list(states)
        while queue:
            for after in self.empty[queue.pop()]:
                if after not in found:
                    found.add(after)
                    queue.append(after)
        return frozenset(found)


def _accepted(kind, value, fold: bool) -> frozenset[int]:
    """The byte values that one item of a parsed expression matches."""
    parts = value if kind is op.IN else [(op.NEGATE, None), (op.LITERAL, 10)] if kind is op.ANY else [(op.LITERAL, value)]
    found: set[int] = set()
    for part, x in parts:
        if part is op.RANGE:
            found |= set(range(x[0], x[1] + 1))
        elif part is op.LITERAL:
            found.add(x)
        elif part is not op.NEGATE:
            raise ValueError(f"a rule can't use {part}")
    if fold:
        found = {ord(case) for x in found for case in (chr(x).lower(), chr(x).upper())}
    negated = kind is op.NOT_LITERAL or parts[0][0] is op.NEGATE
    return frozenset(range(BYTES)) - found if negated else frozenset(found)


def _smallest(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states with the same accepted rules and equal successors until nothing changes."""
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    # The start state gets number 0.
    swap = np.arange(len(first))
    swap[[0, finer[0]]] = swap[[finer[0], 0]]
    first = first[swap]
    return swap[finer][table[first]], accepts[first]


def compiled(patterns: Sequence[str], anywhere: bool = False, backward: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(transitions, accepts) of all ``patterns`` at once, starting in state 0.

    ``transitions[state, byte]`` is the next state; bit k of ``accepts[state]``
    says that pattern k matches up to here.  With ``anywhere`` a match may begin
    at any byte; ``backward`` reads text and patterns from their ends.
    Patterns are ASCII and made of literals, classes, groups, alternatives
    and greedy repetitions.
    """
    moves = _Moves()
    start = moves.state()
    ends = {}
    for k, pattern in enumerate(patterns):
        own = moves.state()
        moves.empty[start].append(own)
        ends[moves.add(parser.parse(pattern, re.ASCII), own, backward)] = 1 << k
    numbers, queue, rows, accepts = {}, [], [], []

    def number(targets: frozenset[int]) -> int:
        """The deterministic state that stands for ``targets`` and what empty moves reach."""
        if targets not in numbers:
            states = moves.closure(targets)
            if states not in numbers:
                numbers[states] = len(queue)
                queue.append(states)
            numbers[targets] = numbers[states]
        return numbers[targets]

    number(frozenset([start]))
    while len(rows) < len(queue):
        states = queue[len(rows)]
        targets: list[set[int]] = [{start} if anywhere else set() for _ in range(BYTES)]
        for state in states:
            for accepted, after in moves.steps[state]:
                for byte in accepted:
                    targets[byte].add(after)
        rows.append([number(frozenset(target)) for target in targets])
        accepts.append(sum(bit for end, bit in ends.items() if end in states))
    return _smallest(np.array(rows), np.array(accepts))


def linked_rows(transitions: np.ndarray, accepts: np.ndarray) -> tuple[bytes, list]:
    """(classes, start row) of the automaton as linked lists that Python steps through quickly.

    Bytes that no state tells apart form a class: ``text.translate(classes)``
    is what the rows read.  Entry ``class`` of a row is the next row, the last
    entry the accepted patterns.  None stands for the state from which nothing
    can match any more.
    """
    dead = (accepts == 0) & (transitions == np.arange(len(accepts))[:, None]).all(axis=1)
    columns, classes = np.unique(transitions, axis=1, return_inverse=True)
    rows = [None if gone else [] for gone in dead]
    for row, after, accepted in zip(rows, columns.tolist(), accepts.tolist(), strict=True):
        if row is not None:
            row.extend([rows[state] for state in after] + [accepted])
    return classes.ravel().astype(np.uint8).tobytes(), rows[0]
