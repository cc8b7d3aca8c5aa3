"""Periodic runs of words, such as boilerplate or loops that repeat one passage.

A run is a stretch of words that repeats with a smallest period, at least three
times and over at least ``MIN_WORDS`` words, and that no neighbouring word
extends.  Runs are found from longest common extensions (LCE): how far two places
of a text go on with equal words.

* Only suffixes at places of a difference cover are sorted.  For any two places
  there is an offset below ``PERIOD`` that takes both to such places, so an LCE
  compares fewer than ``PERIOD`` words and then asks for the smallest common prefix
  between two ranks, which a sparse table answers at once.
* A run of period p holds two equal words p apart at some multiple of 2p.  Trying
  these places for every p takes n/2 + n/4 + n/6 ... steps, and extending such a pair in both
  directions gives the whole run.

Texts are put behind one another, each closed by a number that occurs once, so that
short texts share the array work.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

# Every difference modulo 31 occurs between two of these.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

# Words searched together, and pairs of places compared at once.
GROUP_WORDS = 1 << 18
PAIRS = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _offsets() -> np.ndarray:
    """[a, b]: the smallest offset that takes places a and b (modulo PERIOD) into the cover."""
    inside = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
    return (inside[:, None, :] & inside[None, :, :]).argmax(axis=2)


OFFSETS = _offsets()


class Extensions:
    """Longest common extensions to the right between places of ``words``, whose last word is unique."""

    def __init__(self, words: np.ndarray):
        self.words, size = words, len(words)
        places = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
        self.slot = np.full(size + PERIOD, -1, np.int64)
        self.slot[places] = np.arange(len(places))
        # Names of the next PERIOD words, then of twice as many, until all differ; 0 stands for what lies behind the end.
        padded = np.append(words.astype(np.int64) + 1, np.zeros(PERIOD, np.int64))
        names = padded[places]
        for k in range(1, PERIOD):
            names = np.unique(names * (int(padded.max()) + 1) + padded[places + k], return_inverse=True)[1].astype(np.int64)
        levels, step = [names + 1], PERIOD
        while len(places) and levels[-1].max() < len(places):
            after = np.where(places + step < size, self.slot[np.minimum(places + step, size)], -1)
            behind = np.where(after >= 0, levels[-1][after], 0)
            levels.append(np.unique(levels[-1] * (len(places) + 1) + behind, return_inverse=True)[1].astype(np.int64) + 1)
            step *= 2
        self.rank = levels[-1] - 1
        self.table = [self._neighbours(places, levels)]
        while (half := 1 << len(self.table) - 1) * 2 <= len(self.table[0]):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each sorted suffix and the next one."""
        order = np.argsort(self.rank)
        a, b = places[order[:-1]].copy(), places[order[1:]].copy()
        start, size = a.copy(), len(self.words)
        for level in range(len(levels) - 1, -1, -1):
            live = np.flatnonzero((a < size) & (b < size))
            same = live[levels[level][self.slot[a[live]]] == levels[level][self.slot[b[live]]]]
            a[same] += PERIOD << level
            b[same] += PERIOD << level
        return a - start + self._compare(a, b, np.full(len(a), PERIOD))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, up to ``most``, one by one."""
        found, live, size = np.zeros(len(a), np.int64), np.arange(len(a)), len(self.words)
        for k in range(PERIOD):
            live = live[(most[live] > k) & (np.maximum(a[live], b[live]) + k < size)]
            live = live[self.words[a[live] + k] == self.words[b[live] + k]]
            if not len(live):
                break
            found[live] += 1
        return found

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each of the places ``a`` and the other place ``b`` on."""
        offset = OFFSETS[a % PERIOD, b % PERIOD]
        found = self._compare(a, b, offset)
        on = np.flatnonzero((found == offset) & (np.maximum(a, b) + offset < len(self.words)))
        first, last = self.rank[self.slot[a[on] + offset[on]]], self.rank[self.slot[b[on] + offset[on]]]
        low, high = np.minimum(first, last), np.maximum(first, last)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            some = level == k
            table = self.table[k]
            found[on[some]] += np.minimum(table[low[some]], table[high[some] - (1 << int(k))])
        return found


def _grid(sizes: np.ndarray, least: int):
    """(place, period) pairs to try, for texts in descending order of size that lie behind one another."""
    ends = np.cumsum(sizes + 1)
    periods = np.arange(1, int(sizes[0]) // MIN_REPEATS + 1)
    # Texts that are too short for a period lie behind the others.
    fitting = np.searchsorted(-sizes, -np.maximum(least, MIN_REPEATS * periods), side="right")
    strides = np.maximum((MIN_REPEATS - 1) * periods, least - periods)
    steps = np.where(fitting > 0, -(-ends[np.maximum(fitting, 1) - 1] // strides), 0)
    total = np.cumsum(steps)
    at = 0
    while at < len(periods):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, side="right")))
        number = np.arange(int(steps[at:to].sum())) - np.repeat(np.cumsum(steps[at:to]) - steps[at:to], steps[at:to])
        yield number * np.repeat(strides[at:to], steps[at:to]), np.repeat(periods[at:to], steps[at:to])
        at = to


def find_runs(texts: list[np.ndarray], least: int = MIN_WORDS) -> list[np.ndarray]:
    """For each text, given as word numbers from 0, its runs as rows of (start, length, period), by start, then period."""
    none = np.zeros((0, 3), np.int64)
    found = [none] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= least), key=lambda i: -len(texts[i]))
    if not order:
        return found
    sizes = np.array([len(texts[i]) for i in order])
    closing = max(int(texts[i].max()) for i in order) + 1
    words = np.concatenate([np.append(texts[i], closing + k) for k, i in enumerate(order)])
    begins, size = np.cumsum(sizes + 1) - sizes - 1, len(words)
    right = left = None
    runs = [none]
    for place, period in _grid(sizes, least):
        inside = place + period < size
        place, period = place[inside], period[inside]
        equal = words[place] == words[place + period]
        place, period = place[equal], period[equal]
        if not len(place):
            continue
        if right is None:
            right, left = Extensions(words), Extensions(np.append(words[::-1], closing + len(order)))
        after = right.common(place, place + period)
        before = left.common(size - 1 - place, size - 1 - place - period) - 1
        length = before + after + period
        long = length >= np.maximum(least, MIN_REPEATS * period)
        runs.append(np.stack([place - before, length, period], axis=1)[long])
    rows = np.concatenate(runs)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A multiple of the smallest period gives the same stretch again.
    new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)) if len(rows) else np.zeros(0, bool)
    rows = rows[new]
    owner = np.searchsorted(begins, rows[:, 0], side="right") - 1
    rows[:, 0] -= begins[owner]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], owner))]
    cuts = np.searchsorted(np.sort(owner), np.arange(len(order) + 1))
    for k, i in enumerate(order):
        found[i] = rows[cuts[k]:cuts[k + 1]]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with one period of each run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def _results(ids: list, split: list[list[bytes]]) -> pa.RecordBatch:
    numbers = defaultdict(count().__next__)
    found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split])
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]
    runs = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum([len(r) for r in found])), pa.int32()),
        pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=fields),
    )
    texts = pa.array([collapse(w, r) for w, r in zip(split, found, strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(w) for w in split], pa.int64()), runs, texts],
        names=["doc_id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row.

    Words are what white space separates; NULL and blank texts have none, so neither runs.  ``runs`` holds
    (start, length, period) in words, by start, then period.  ``collapsed`` is the text's words joined by single spaces,
    without those that any run only repeats.  Rows that repeat a doc_id, or have none, are treated one by one.
    """

    def search(batches):
        ids, split, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                split.append((text.as_py() or b"").split())
                held += len(split[-1]) + 1
                if held >= GROUP_WORDS:
                    yield _results(ids, split)
                    ids, split, held = [], [], 0
        if ids:
            yield _results(ids, split)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        search, f"doc_id long, n_words long, runs {RUNS}, collapsed binary"
    ).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: number of runs, the one repeated most, and digests of all runs and of the collapsed text.

    The run repeated most has the greatest length by period; ties go to the smaller start, then the smaller period.
    """
    runs = F.col("runs")
    # Lengths and periods are compared by cross products, so that the order is exact.
    most = F.aggregate(
        runs, F.get(runs, F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    top = F.when(F.size(runs) > 0, most)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_top", top).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
