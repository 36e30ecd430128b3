"""Stretches of words that repeat with a period, such as text stuck in a loop.

The suffix automaton of the words has one state for each set of places where
word sequences end. Read word by word, the path from the whole text so far up the
suffix links holds all sequences that end here; link-cut access gives that path
the new end as its colour and meets, stretch by stretch, the ends at which those
sequences occurred last. Where such an end lies no further back than the
sequence is long, both occurrences touch: a square. Squares of one period with a
common start are one run, which ends where its last square does.

Only stretches whose word triples all come back as they do within runs are read
this way; for most texts nothing is left of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every run is at least this many words and this many periods long.
MIN_WORDS, MIN_PERIODS = 6, 4
# Texts whose results are handed over together.
BATCH_TEXTS = 256


class SuffixLinks:
    """Suffix links of the automaton of ``codes``, cut into paths that ended last at the same word."""

    def __init__(self, codes: list[int]):
        self.length, self.parent, self.prefixes = self._automaton(codes)
        states = len(self.length)
        # each path is a splay tree ordered by depth; ``parent`` of its root leads to the path above
        self.upper, self.lower = [0] * states, [0] * states
        self.ended = [-1] * states  # known at the root of each path's tree

    @staticmethod
    def _automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
        """Longest sequence and suffix link of every state (from 1, the empty one), and each prefix's state."""
        length, link, step = [0, 0], [0, 0], [{}, {}]
        prefixes, last = [], 1
        for code in codes:
            new = len(length)
            length.append(length[last] + 1)
            link.append(1)
            step.append({})
            at = last
            while at and code not in step[at]:
                step[at][code] = new
                at = link[at]
            if at:
                known = step[at][code]
                if length[known] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[known])
                    step.append(step[known].copy())
                    link[known] = copy
                    while at and step[at].get(code) == known:
                        step[at][code] = copy
                        at = link[at]
                    known = copy
                link[new] = known
            prefixes.append(new)
            last = new
        return length, link, prefixes

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        top = x
        while True:
            p = parent[x]
            if not p or (upper[p] != x and lower[p] != x):
                break
            g = parent[p]
            inner = g and (upper[g] == p or lower[g] == p)
            if not inner:
                top = p
            turns = (x,) if not inner else (p, x) if (upper[g] == p) == (upper[p] == x) else (x, x)
            for y in turns:
                q = parent[y]
                above = parent[q]
                if upper[q] == y:
                    moved = upper[q] = lower[y]
                    lower[y] = q
                else:
                    moved = lower[q] = upper[y]
                    upper[y] = q
                if moved:
                    parent[moved] = q
                if upper[above] == q:
                    upper[above] = y
                elif lower[above] == q:
                    lower[above] = y
                parent[q], parent[y] = y, above
            if inner and not (parent[x] and (upper[parent[x]] == x or lower[parent[x]] == x)):
                top = g
        if top != x:
            self.ended[x] = self.ended[top]

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Let all sequences on the way up from ``state`` end at ``end``.

        Yields (end, length) of what they recolour: where they ended last, and
        the longest of them that did.
        """
        at, below = state, 0
        while at > 1:
            self._splay(at)
            if self.ended[at] >= 0:
                yield self.ended[at], self.length[at]
            if self.lower[at]:
                self.ended[self.lower[at]] = self.ended[at]
            self.lower[at], below = below, at
            at = self.parent[at]
        self.ended[below] = end
        self._splay(state)


def runs_by_squares(codes: list[int]) -> dict[tuple[int, int], int]:
    """The length of every maximal run of two periods or more, by (start, smallest period)."""
    links, found = SuffixLinks(codes), {}
    for end, state in enumerate(links.prefixes):
        for before, length in links.access(state, end):
            period = end - before
            if period <= length:
                found[end - length - period + 1, period] = length + period
    return found


def _worth_reading(codes: np.ndarray, start: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """(start, codes) of stretches that may hold runs.

    In a run every word triple occurs three times or more, one period apart, and
    the period is at most a quarter of the stretch. Texts are cut where that fails.
    """
    if len(codes) < MIN_WORDS:
        return
    # equal triples have equal keys; should others share one, a stretch is read in vain
    keys = (codes[:-2] * 0x9E3779B97F4A7C1 + codes[1:-1]) * 0x2545F4914F6CDD1 + codes[2:]
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    near = np.concatenate([[False], again & (np.diff(order) <= len(codes) // MIN_PERIODS), [False]])
    often = np.concatenate([[False, False], again[1:] & again[:-1], [False, False]])
    marked = np.zeros(len(keys) + 2, bool)
    marked[order + 1] = (near[1:] | near[:-1]) & (often[:-2] | often[1:-1] | often[2:])
    edges = np.flatnonzero(marked[1:] != marked[:-1])
    for a, b in zip(edges[::2], edges[1::2] + 2):
        if 4 * (b - a) > 3 * len(codes):
            yield start + int(a), codes[a:b]
        else:
            yield from _worth_reading(codes[a:b], start + int(a))


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs of at least 6 words and 4 periods, by start and period."""
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = []
    for at, part in _worth_reading(codes):
        for (start, period), length in runs_by_squares(part.tolist()).items():
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append((at + start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words but for what each run says after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


_RESULT = "n_runs long, start long, length long, period long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def document_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document's text, and the text with each run cut down to its first period.

    Returns doc_id, n_runs, the run with most periods (start, length, period;
    the earliest and then shortest period among equals; NULLs without a run),
    runs (all of them by start and period) and collapsed (the kept words, joined
    by spaces). Words are what stands between ASCII white space, numbered from 0.
    A NULL or empty text has no runs and an empty collapsed text. One row per
    row of ``docs``; columns other than doc_id and text are not read.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_runs", "start", "length", "period", "runs", "collapsed"]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        types = [pa.int64()] * 4 + [pa.list_(run), pa.string()]
        for batch in batches:
            for part in (batch.slice(at, BATCH_TEXTS) for at in range(0, batch.num_rows, BATCH_TEXTS)):
                out = []
                for text in part.column(1):
                    words = text.as_py().split()
                    runs = periodic_runs(words)
                    longest = max(runs, key=lambda r: Fraction(r[1], r[2]), default=(None, None, None))
                    told = [dict(zip(names[1:4], r)) for r in runs]
                    out.append((len(runs), *longest, told, b" ".join(without_repeats(words, runs)).decode()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *names])

    return rows.mapInArrow(read, f"doc_id {dict(rows.dtypes)['doc_id']}, {_RESULT}")
