"""Runs of words that repeat themselves, found while the text is being read.

Words are appended to a stream that is divided into aligned blocks of 8, 16, 32, ... words.
Each completed block is a catcher: it compares itself with the latest words whenever they
lie between one and two block lengths behind its own start (for the smallest blocks, closer
too).  Where they are equal, a square begins, a stretch followed by its copy.  Squares
of one period that touch are one run, which grows to both sides as far as words one period
apart agree, and further with every word appended later.

A run of at least three periods and 24 words holds a whole block and its copy of every such
distance, so none is missed.  Hashes of all prefixes make each comparison one subtraction; what
they find is compared word by word before it is reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST_BLOCK = 8
PERIODS = 3
SHORTEST = PERIODS * SMALLEST_BLOCK
# Words that one stream takes at once, unless a single text is longer.
STREAM_WORDS = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word number."""
    x = words.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) + _BASE
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


class SquareCatcher:
    """Finds the runs of a growing sequence of word numbers.

    A run is a stretch with smallest period ``q`` and at least ``max(24, 3 * q)`` words that
    cannot be extended.  ``longest`` bounds the length of any run, which saves the larger blocks.
    """

    def __init__(self, longest: float = float("inf")):
        self.longest = max(longest, SHORTEST)
        self.words = np.empty(0, np.int64)
        self.prefix = np.zeros(1, np.uint64)
        self.power = _powers(1)
        self.found: dict[tuple[int, int], int] = {}  # (start, period) -> end
        self.growing: list[tuple[int, int]] = []  # (start, period) of stretches that reach the last word

    def append(self, words: np.ndarray) -> None:
        """Read on: growing stretches grow, and completed blocks compare with the new words."""
        old, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        if len(self.power) <= n:
            self.power = _powers(2 * n + 1)
        added = np.cumsum(_mixed(words) * self.power[old:n], dtype=np.uint64)
        self.prefix = np.concatenate([self.prefix, self.prefix[-1] + added])
        known = np.array(self.growing, np.int64).reshape(-1, 2)
        starts, periods = [known[:, 0]], [known[:, 1]]
        size = SMALLEST_BLOCK
        while size < n and PERIODS * size <= self.longest:
            # From one block further back, to tell where a stretch of equal blocks begins.
            later = np.arange(max(0, old - 2 * size + 1), n - size + 1)
            for behind in (0, 1) if size == SMALLEST_BLOCK else (1,):
                first = (later // size - behind) * size
                caught = (first >= 0) & (first < later)
                caught[caught] = self._same(first[caught], later[caught], size)
                begins = caught & (later > old - size)
                begins[size:] &= ~caught[:-size]
                starts.append(first[begins])
                periods.append(later[begins] - first[begins])
            size *= 2
        self.growing = []
        self._measure(np.concatenate(starts), np.concatenate(periods))

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the ``size`` words from ``a`` equal those from ``b``, a later place."""
        left, right = self.prefix[a + size] - self.prefix[a], self.prefix[b + size] - self.prefix[b]
        return left * self.power[b - a] == right

    def _agreeing(self, a: np.ndarray, q: np.ndarray, forward: bool) -> np.ndarray:
        """How many words in a row, from ``a`` on or before it, equal those ``q`` later."""
        least, most = np.zeros(len(a), np.int64), (len(self.words) - q - a if forward else a)
        while (least < most).any():
            middle = (least + most + 1) // 2
            begin = a if forward else a - middle
            same = self._same(begin, begin + q, middle)
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least

    def _measure(self, a: np.ndarray, q: np.ndarray) -> None:
        """Note the whole stretch of period ``q`` around each place ``a``."""
        n, words = len(self.words), self.words
        start = a - self._agreeing(a, q, False)
        end = a + self._agreeing(a, q, True) + q
        order = np.lexsort([q, end, start])
        start, end, q = start[order], end[order], q[order]
        opens = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
        least = q[np.maximum.accumulate(np.where(opens, np.arange(len(q)), 0))]
        # Beside a shorter period that it is a multiple of, a period says nothing new.
        keep = opens | ((q > least) & (end - start < least + q))
        for s, e, p in set(zip(start[keep].tolist(), end[keep].tolist(), q[keep].tolist())):
            if e == n:
                self.growing.append((s, p))
            if e - s >= max(SHORTEST, PERIODS * p):
                alone = (s == 0 or words[s - 1] != words[s + p - 1]) and (e == n or words[e] != words[e - p])
                if alone and np.array_equal(words[s : e - p], words[s + p : e]):
                    self.found[s, p] = e
                else:  # Different words with one hash: look at all words.
                    self._compare_all(p)

    def _compare_all(self, p: int) -> None:
        differ = np.flatnonzero(np.concatenate([[True], self.words[:-p] != self.words[p:], [True]]))
        for s, e in zip(differ[:-1].tolist(), (differ[1:] - 1 + p).tolist()):
            if e - s >= max(SHORTEST, PERIODS * p):
                self.found[s, p] = e

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run, by start and period."""
        smallest = {}
        for (s, p), e in self.found.items():
            smallest[s, e] = min(p, smallest.get((s, e), p))
        return sorted((s, e - s, p) for (s, e), p in smallest.items())


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words; all are read as one stream."""
    number = defaultdict(count().__next__)
    # A number of its own ends each text, so no run reaches across.
    ends = np.cumsum([len(words) + 1 for words in texts])
    stream = [n for words in texts for n in (*map(number.__getitem__, words), number[object()])]
    catcher = SquareCatcher(max(map(len, texts), default=0))
    catcher.append(np.array(stream, np.int64))
    found = [[] for _ in texts]
    runs = catcher.runs()
    for text, (start, length, period) in zip(np.searchsorted(ends, [r[0] for r in runs], "right").tolist(), runs):
        found[text].append((start - int(ends[text]) + len(texts[text]) + 1, length, period))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped)]


def periodic_runs(text: str | Column) -> Column:
    """A struct of a text's ``n_words``, its ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and ``period`` in words, by
    start and period.  ``collapsed`` joins the remaining words by one space.  Words are separated by
    ASCII white space.  A null or empty text has no run and an empty collapsed text.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, runs, collapsed, waiting, held = [], [], [], [], 0
            for i, text in enumerate(batch, 1):
                words = (text.as_py() or b"").split()
                waiting.append(words)
                held += len(words)
                if held >= STREAM_WORDS or i == len(batch):
                    found = runs_of_texts(waiting)
                    sizes += map(len, waiting)
                    runs += found
                    collapsed += [b" ".join(without_repeats(*pair)) for pair in zip(waiting, found)]
                    waiting, held = [], 0
            columns = [pa.array(sizes, pa.int64()), _lists(runs, run_type), pa.array(collapsed, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return find((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _lists(runs: list[list[tuple[int, int, int]]], kind: pa.DataType) -> pa.Array:
    flat = np.array([r for some in runs for r in some], np.int64).reshape(-1, 3)
    offsets = np.cumsum([0, *map(len, runs)])
    values = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
