"""One deterministic automaton for several regular expressions, run over many texts at once.

The expressions are turned into a nondeterministic automaton, determinised by
subset construction and minimised. The result is a transition array over byte
classes, which numpy applies to thousands of text pieces in step: every byte
is looked at once for all expressions together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_parse, _ops = re._parser.parse, re._constants
#: Pieces that are scanned side by side are cut near this many bytes.
PIECE = 2048
#: Below this many unfinished pieces a plain loop is faster than numpy.
FEW = 24


class _Fragments:
    """States of the nondeterministic automaton: free moves, and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[np.ndarray, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def step(self, at: int, allowed: np.ndarray) -> int:
        to = self.state()
        self.moves[at] = (allowed, to)
        return to

    def add(self, items, at: int, fold: bool) -> int:
        """Append parsed expression ``items`` behind state ``at``; returns the state behind them."""
        for op, value in items:
            start = self.state()
            self.free[at].append(start)
            if op in (_ops.LITERAL, _ops.NOT_LITERAL, _ops.IN, _ops.ANY):
                at = self.step(start, _bytes(op, value, fold))
            elif op is _ops.SUBPATTERN:
                _, on, off, inner = value
                at = self.add(inner, start, (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
            elif op is _ops.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(end)
                at = end
            elif op in (_ops.MAX_REPEAT, _ops.MIN_REPEAT):
                least, most, inner = value
                at = start
                for _ in range(least):
                    at = self.add(inner, at, fold)
                if most is _ops.MAXREPEAT:
                    hub = self.state()
                    self.free[at].append(hub)
                    self.free[self.add(inner, hub, fold)].append(hub)
                    at = hub
                else:
                    end = self.state()
                    self.free[at].append(end)
                    for _ in range(most - least):
                        at = self.add(inner, at, fold)
                        self.free[at].append(end)
                    at = end
            else:
                raise ValueError(f"the automaton has no {op}")
        return at


def _bytes(op, value, fold: bool) -> np.ndarray:
    allowed = np.zeros(256, bool)
    if op is _ops.ANY:
        allowed[:] = True
        allowed[10] = False
        return allowed
    negate = op is _ops.NOT_LITERAL
    for kind, part in [(_ops.LITERAL, value)] if op is not _ops.IN else value:
        if kind is _ops.NEGATE:
            negate = True
        elif kind is _ops.LITERAL:
            allowed[part] = True
        elif kind is _ops.RANGE:
            allowed[part[0]:part[1] + 1] = True
        else:
            raise ValueError(f"the automaton has no {kind}")
    if fold:
        upper = allowed[65:91] | allowed[97:123]
        allowed[65:91] = allowed[97:123] = upper
    return ~allowed if negate else allowed


@dataclass(frozen=True)
class Automaton:
    classes: np.ndarray   # of each byte
    following: np.ndarray  # next state, by state * number of classes + class
    found: np.ndarray     # bits of the expressions that end in a state
    resets: np.ndarray    # bytes that lead from every state to state 0

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """The pieces of texts in which something is found: first byte, end, and the bits of the expressions.

        A piece ends with its text or behind a byte after which nothing is under way, so no match lies across two pieces.
        """
        if not len(data):
            return []
        marks = np.flatnonzero(self.resets[data]) + 1
        wanted = np.arange(PIECE, len(data), PIECE)
        near = np.searchsorted(marks, wanted)
        cuts = marks[near[near < len(marks)]]
        starts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], cuts[cuts < len(data)]]))
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        begin, left = starts[order], lengths[order]
        seen = np.zeros(len(begin), np.uint32)
        width = int(self.classes.max()) + 1
        codes = self.classes[data]
        state, k = np.zeros(len(begin), np.int64), 0
        active = len(begin)
        while active > FEW:
            state = self.following[state[:active] * width + codes[begin[:active] + k]]
            seen[:active] |= self.found[state]
            k += 1
            active = int(np.searchsorted(-left[:active], -k, "left"))
        if active:
            table, found = self.following.tolist(), self.found.tolist()
            for i in range(active):
                s, bits = int(state[i]), 0
                for c in codes[begin[i] + k:begin[i] + left[i]].tobytes():
                    s = table[s * width + c]
                    bits |= found[s]
                seen[i] |= bits
        hit = np.flatnonzero(seen)
        return list(zip(begin[hit].tolist(), (begin + left)[hit].tolist(), seen[hit].tolist()))

    @cached_property
    def _plain(self) -> tuple[list[int], list[int], int, int]:
        width = int(self.classes.max()) + 1
        stays = (self.following.reshape(-1, width) == np.arange(len(self.found))[:, None]).all(axis=1)
        dead = np.flatnonzero(stays & (self.found == 0))
        return self.following.tolist(), self.found.tolist(), width, int(dead[0]) if len(dead) else -1

    def matches(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """Matches from left to right that don't overlap, each as long as can be: start, end, and the bits of the expressions.

        For an automaton whose expressions begin where it is started.
        """
        table, found, width, dead = self._plain
        codes = self.classes[data]
        starts, codes = np.flatnonzero(self.following[codes] != dead).tolist(), codes.tobytes()
        out, end = [], 0
        for start in starts:
            if start < end:
                continue
            state, bits = 0, 0
            for at in range(start, len(codes)):
                state = table[state * width + codes[at]]
                if state == dead:
                    break
                if found[state]:
                    end, bits = at + 1, found[state]
            if bits:
                out.append((start, end, bits))
        return out


def compile_all(expressions: list[str], anywhere: bool = True) -> Automaton:
    """The minimal automaton for all ``expressions``: at any place of a text, or only where it is started."""
    nfa = _Fragments()
    root = nfa.state()
    ends = {}
    for k, text in enumerate(expressions):
        parsed = _parse(text, re.ASCII)
        ends[nfa.add(parsed, root, bool(parsed.state.flags & re.IGNORECASE))] = 1 << k
    sets = np.unique(np.array([m[0] for m in nfa.moves if m]), axis=0)
    _, first, classes = np.unique(sets, axis=1, return_index=True, return_inverse=True)
    classes = classes.reshape(-1)
    width = len(first)
    moves = [(np.flatnonzero(m[0][first]).tolist(), m[1]) if m else None for m in nfa.moves]

    def closed(states) -> frozenset:
        todo, out = list(states), set(states)
        while todo:
            for x in nfa.free[todo.pop()]:
                if x not in out:
                    out.add(x)
                    todo.append(x)
        return frozenset(x for x in out if moves[x] or x in ends)

    closures: dict[int, frozenset] = {}
    start = closed([root])
    index, queue, rows = {start: 0}, [start], []
    for subset in queue:
        targets: list[set] = [set(start if anywhere else ()) for _ in range(width)]
        for x in subset:
            if moves[x]:
                on, to = moves[x]
                if to not in closures:
                    closures[to] = closed([to])
                for c in on:
                    targets[c] |= closures[to]
        row = []
        for t in map(frozenset, targets):
            if t not in index:
                index[t] = len(queue)
                queue.append(t)
            row.append(index[t])
        rows.append(row)
    table = np.array(rows)
    found = np.array([sum(ends.get(x, 0) for x in s) for s in queue], np.uint32)
    # States are alike while they report the same and lead to states that are alike.
    label, count = np.unique(found, return_inverse=True)[1].reshape(-1), 0
    while count != (count := int(label.max()) + 1):
        label = np.unique(np.column_stack([label, label[table]]), axis=0, return_inverse=True)[1].reshape(-1)
    label = (label - label[0]) % count
    keep = np.unique(label, return_index=True)[1]
    small = label[table[keep]]
    return Automaton(classes.astype(np.uint8), small.reshape(-1), found[keep], (small == 0).all(axis=0)[classes])
