"""Semi-Markov conditional random field over short texts: segments are scored as a whole, and the best cut into segments is chosen.

A text is cut into tokens: runs of letters, runs of digits, and single other characters. A segment is
either one token outside of any entity or an entity of at most ``LONGEST`` tokens. Entities are scored by
features of their whole span, such as the pattern of their digit groups or a valid check digit, and by
what stands around them. Dynamic programming over all segments gives the best labelling and, in training, the chances of all others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

LONGEST = 24
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]", re.DOTALL)
_MARKS = " -.()+/[]@_:"
#: Values that each feature is hashed to.
_VALUES = 1 << 12
_FEATURES = 9


def tokens(text: str) -> np.ndarray:
    """The n + 1 borders of the tokens of a text."""
    return np.array([0, *(m.end() for m in _TOKEN.finditer(text))])


def span_features(text: str, at: np.ndarray) -> np.ndarray:
    """For every token and length, the features of the entity that starts there: an array (token, length - 1, feature).

    Sums from the start of the text give those of any span, so no span is read again.
    """
    n = len(at) - 1
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    digit = (chars >= 48) & (chars < 58)
    first = chars[at[:-1]]
    numeric, letters = (first >= 48) & (first < 58), ((first | 32) >= 97) & ((first | 32) < 123)
    kind = np.where(numeric, 1, np.where(letters, 2, 3 + np.array([_MARKS.find(text[a]) for a in at[:-1]]) + 1))
    size = np.minimum(np.diff(at), 20)
    low = np.repeat(np.arange(n)[:, None], LONGEST, 1)
    high = np.minimum(low + np.arange(1, LONGEST + 1), n)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[high] - sums[low]

    value = np.where(digit, chars.astype(np.int64) - 48, 0)
    number = np.append(0, np.cumsum(digit))
    twice = value * 2 - 9 * (value > 4)
    even = np.append(0, np.cumsum(np.where(number[1:] % 2 == 0, twice, value) * digit))
    odd = np.append(0, np.cumsum(np.where(number[1:] % 2 == 1, twice, value) * digit))
    a, b = at[low], at[high]
    digits = number[b] - number[a]
    check = np.where(number[b] % 2 == 0, odd[b] - odd[a], even[b] - even[a]) % 10 == 0  # every second digit from the right is doubled
    large = np.array([bool(is_number) and (e - s > 3 or int(text[s:e]) > 255) for s, e, is_number in zip(at[:-1], at[1:], numeric)], bool)
    marks = sum((count(kind == 4 + k) > 0).astype(np.int64) << k for k in range(len(_MARKS)))
    # The pattern of token kinds and digit group sizes as a polynomial, shifted to the span's start.
    base = 0x9E3779B97F4A7C15
    powers = np.array([pow(base, k, 2**64) for k in range(n + 1)], np.uint64)
    back = np.array([pow(base, -k, 2**64) for k in range(n + 1)], np.uint64)
    code = (kind * 32 + np.where(numeric, size, 0)).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(code * powers[:n], dtype=np.uint64))
    pattern = ((sums[high] - sums[low]) * back[low]) >> np.uint64(40)
    around = np.concatenate([[0], kind, [0]])
    columns = [np.zeros_like(digits), np.minimum(digits, 24), np.minimum(count(numeric), 9) * 10 + np.minimum(count(letters), 9), marks,
               kind[low] * 32 + kind[high - 1], around[low] * 32 + around[high + 1], pattern.astype(np.int64),
               ((digits >= 12) & (digits <= 19)) * 1 + 2 * check, np.minimum(count(numeric), 5) * 2 + (count(large) > 0)]
    return np.stack([c.astype(np.int64) % _VALUES + k * _VALUES for k, c in enumerate(columns)], axis=-1)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class SemiMarkov:
    """Weights of the span features and of the steps between neighbouring segments; kind 0 is outside of entities."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def new(cls, kinds: tuple[str, ...]) -> SemiMarkov:
        return cls(kinds, np.zeros((len(kinds), _FEATURES * _VALUES)), np.zeros((len(kinds) + 1,) * 2))

    def scores(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of all segments of some texts: an array (text, token, length - 1, kind).

        Texts have ``sizes`` tokens; behind them only tokens outside of entities follow.
        """
        ends = np.arange(features.shape[1])[:, None] + np.arange(1, LONGEST + 1)
        out = np.full((*features.shape[:3], len(self.kinds) + 1), -np.inf)
        out[:, :, 0, 0] = 0
        inside = ends <= sizes[:, None, None]
        out[..., 1:][inside] = self.weights[:, features[inside]].sum(axis=-1).T
        return out

    def best(self, features: np.ndarray) -> list[tuple[int, int, int]]:
        """The entities (first token, end, kind) of the best labelling."""
        n = len(features)
        scores = self.scores(features[None], np.array([n]))[0]
        total = np.full((n + 1, len(self.kinds) + 1), -np.inf)
        came = np.zeros((n + 1, len(self.kinds) + 1, 2), int)
        total[0, 0] = 0
        for i in range(n):
            before = total[i][:, None] + self.steps
            which, start = before.argmax(axis=0), before.max(axis=0)
            reach = scores[i, :n - i] + start
            ends = slice(i + 1, i + 1 + len(reach))
            better = reach > total[ends]
            total[ends] = np.where(better, reach, total[ends])
            came[ends][better] = np.stack([np.full(reach.shape, i), np.broadcast_to(which, reach.shape)], -1)[better]
        found, at, kind = [], n, int(total[n].argmax())
        while at:
            start, last = came[at, kind]
            if kind:
                found.append((int(start), at, kind))
            at, kind = int(start), int(last)
        return found[::-1]

    def chances(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For some texts the logarithm of the sum over all labellings, the expected number of each segment, and that of each step."""
        scores, n = self.scores(features, sizes), features.shape[1]
        shape = (len(features), n + 1, len(self.kinds) + 1)
        ahead = np.full(shape, -np.inf)  # all labellings up to a border whose last segment has a kind
        ahead[:, 0, 0] = 0
        enter = np.full(shape, -np.inf)
        for j in range(n + 1):
            if j:
                i = np.arange(max(0, j - LONGEST), j)
                ahead[:, j] = _sum_exp(enter[:, i] + scores[:, i, j - i - 1], 1)
            enter[:, j] = _sum_exp(ahead[:, j, :, None] + self.steps, 1)
        after = np.full(shape, -np.inf)  # all labellings behind a border, given the kind before it
        after[:, n] = 0
        leave = np.full((len(features), n, shape[2]), -np.inf)
        for i in range(n - 1, -1, -1):
            j = np.arange(min(LONGEST, n - i))
            leave[:, i] = _sum_exp(scores[:, i, j] + after[:, i + 1 + j], 1)
            after[:, i] = _sum_exp(self.steps + leave[:, i, None], 2)
        whole = _sum_exp(ahead[:, n], 1)
        ends = np.minimum(np.arange(n)[:, None] + np.arange(1, LONGEST + 1), n)
        segments = np.exp(enter[:, :n, None] + scores + after[:, ends] - whole[:, None, None, None])
        steps = np.exp(ahead[:, :n, :, None] + self.steps + leave[:, :, None] - whole[:, None, None, None]).sum(axis=(0, 1))
        return whole, segments, steps

    def learn(self, examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 360, rate: float = 0.2, decay: float = 1e-3) -> None:
        """Fit the weights to texts with their entities (first token, end, kind) by so many adaptive gradient steps, at least."""
        ready = sorted(((span_features(text, tokens(text)), entities) for text, entities in examples if text), key=lambda e: len(e[0]))
        parts = [ready[k:k + 48] for k in range(0, len(ready), 48)]  # texts of similar length
        grown, stepped = np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)
        rounds = -(-steps // max(1, len(parts)))
        for part in (parts[k] for turn in range(rounds) for k in np.random.default_rng(turn).permutation(len(parts))):
            sizes = np.array([len(f) for f, _ in part])
            features = np.zeros((len(part), sizes.max(), LONGEST, _FEATURES), np.int64)
            for k, (f, _) in enumerate(part):
                features[k, :len(f)] = f
            slope, turnover = -decay * self.weights, -decay * self.steps
            _, segments, taken = self.chances(features, sizes)
            turnover -= taken
            for kind in range(1, len(self.kinds) + 1):
                likely = np.nonzero(segments[..., kind] > 1e-4)
                slope[kind - 1] -= np.bincount(features[likely].ravel(), np.repeat(segments[..., kind][likely], _FEATURES), slope.shape[1])
            for k, (_, entities) in enumerate(part):
                at = last = 0
                for a, b, kind in [*entities, (features.shape[1], 0, 0)]:
                    if a > at:
                        turnover[last, 0] += 1
                        turnover[0, 0] += a - at - 1
                        last = 0
                    if kind:
                        turnover[last, kind] += 1
                        slope[kind - 1][features[k, a, b - a - 1]] += 1
                        at, last = b, kind
            grown += slope ** 2
            stepped += turnover ** 2
            self.weights += rate * slope / np.sqrt(grown)
            self.steps += rate * turnover / np.sqrt(stepped)
