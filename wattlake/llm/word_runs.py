"""Periodic runs of words, found on a grammar that writes each repeated passage once.

Re-Pair turns texts into a grammar: the most frequent pairs of neighbouring
symbols become new symbols, until no pair repeats; what is left is paired up
into a balanced tree. Every run of words then crosses the boundary between the
two halves of some symbol. It is looked for there once per symbol, however often
the symbol occurs, and carried over to all places the symbol stands for. Pieces
of a run found in smaller symbols are merged into the whole.

All pairs that are more frequent than those they overlap are replaced in one
round, so a text needs few rounds and many texts are treated together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.text import encode, mix, powers, word_hashes

REPEATS, SHORTEST = 4, 6  # a run holds its period so often, and so many words, at least
BATCH_WORDS = 300_000  # texts treated together hold about so many words
RUNS = "runs array<struct<start: long, length: long, period: long>>"


class Words:
    """Words of several texts in a row, with comparison of any two stretches in constant time."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * powers("base", len(words)), out=self.sums[1:])
        self.powers = powers("base", len(words) + 1)

    def same(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``shift`` further on."""
        left = self.sums[at + length] - self.sums[at]
        return left * self.powers[shift] == self.sums[at + shift + length] - self.sums[at + shift]

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``shift`` further on, ``most`` at most."""
        found = np.zeros(len(at), dtype=np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = found + (1 << bit)
            fits = np.flatnonzero(longer <= most)
            start = at[fits] - (longer[fits] if back else 0)
            found[fits] += self.same(start, shift[fits], longer[fits]) * np.int64(1 << bit)
        return found

    def crossing(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs across the middle of each stretch: number of the stretch, start, end and period.

        A run holds two periods on one side of the middle at least.
        """
        found = []
        for left in (False, True):
            room = np.minimum((middle - start if left else end - middle) // 2, (end - start) // REPEATS)
            room[end - start < SHORTEST] = 0
            which = np.repeat(np.arange(len(start)), room)
            period = np.arange(len(which)) - np.repeat(np.cumsum(room) - room, room) + 1
            at = middle[which] - (period + 1 if left else 0)
            hit = self.words[at] == self.words[at + period]
            which, period, at = which[hit], period[hit], at[hit]
            hit = self.same(at - (period - 1 if left else 0), period, period)
            which, period, at = which[hit], period[hit], at[hit]
            low = at - self.reach(at, period, at - start[which], back=True)
            high = at + period + self.reach(at, period, end[which] - period - at)
            long = high - low >= np.maximum(SHORTEST, REPEATS * period)
            found.append((which[long], low[long], high[long], period[long]))
        return tuple(np.concatenate(x) for x in zip(*found))


def rules(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Symbols of the grammar of all texts, a round at a time.

    For each place of a new symbol: the symbol's number in the round, and where
    its left half starts, its right half starts and it ends.
    """
    _, symbol = np.unique(words, return_inverse=True)
    known = len(words)
    start, end = np.arange(known), np.arange(1, known + 1)
    last = np.zeros(known, dtype=bool)  # of its text
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    fresh = ~last  # places whose pair with the next symbol may repeat
    while not last.all():
        at = np.flatnonzero(fresh)
        _, which, count = np.unique(symbol[at] * known + symbol[np.minimum(at + 1, len(symbol) - 1)],
                                    return_inverse=True, return_counts=True)
        fresh[at[count[which] < 2]] = False  # pairs of old symbols never become more frequent
        rank = np.zeros(len(symbol) + 2, dtype=np.uint64)  # with a border on each side
        if fresh.any():
            at, which = at[count[which] > 1], which[count[which] > 1]
            rank[at + 1] = (count[which].astype(np.uint64) << np.uint64(32)) + (mix(which.astype(np.uint64)) >> np.uint64(32))
        else:
            rank[1:-1] = ~last
        own = rank[1:-1]
        # Equal neighbours, as in "ha ha ha", take turns.
        begins = np.maximum.accumulate(np.where(own != rank[:-2], np.arange(len(own)), 0))
        taken = np.flatnonzero((own > 0) & (own >= rank[:-2]) & (own >= rank[2:])
                               & ((np.arange(len(own)) - begins) % 2 == 0))
        _, rule = np.unique(symbol[taken] * known + symbol[taken + 1], return_inverse=True)
        yield rule, start[taken], start[taken + 1], end[taken + 1]

        symbol[taken] = known + rule
        known += len(taken)
        end[taken], last[taken] = end[taken + 1], last[taken + 1]
        if rank.max() > 1:
            fresh[taken] = True
            fresh[np.maximum(taken - 1, 0)] = True
        left = np.ones(len(symbol), dtype=bool)
        left[taken + 1] = False
        symbol, start, end, last, fresh = (x[left] for x in (symbol, start, end, last, fresh))
        fresh &= ~last


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of texts given as word hashes in a row: start, end and period, sorted by start and period."""
    text, found = Words(words), [np.zeros((0, 3), dtype=np.int64)]
    for rule, start, middle, end in rules(words, sizes):
        _, first = np.unique(rule, return_index=True)
        which, low, high, period = text.crossing(start[first], middle[first], end[first])
        if not len(which):
            continue
        # To every place that the symbol stands for.
        order = np.argsort(rule, kind="stable")
        places = np.bincount(rule)
        times = places[which]
        each = np.repeat(np.arange(len(which)), times)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)
        moved = start[order[(np.cumsum(places) - places)[which[each]] + nth]] - start[first][which[each]]
        found.append(np.stack([low[each] + moved, high[each] + moved, period[each]], axis=1))
    start, end, period = np.concatenate(found).T

    # A piece lies within the whole run of its period; a multiple of the smallest period gives the same run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * np.int64(len(words) + 1)) - period * np.int64(len(words) + 1)
    whole = np.ones(len(start), dtype=bool)
    whole[1:] = (period[1:] != period[:-1]) | (end[1:] > reach[:-1])
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def describe(texts: list[bytes]) -> tuple[list, list]:
    """Per text its runs and what is left when each run keeps one period only."""
    hashes = [word_hashes(t) for t in texts]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    runs = find_runs(np.concatenate(hashes), sizes) if sizes.sum() else np.zeros((0, 3), dtype=np.int64)
    bounds = np.searchsorted(runs[:, 0], np.append(starts, sizes.sum()))
    listed, collapsed = [], []
    for i, text in enumerate(texts):
        words, own = text.split(), runs[bounds[i]:bounds[i + 1]] - [starts[i], starts[i], 0]
        if len(own):
            kept = np.ones(len(words), dtype=bool)
            for start, end, period in own:
                kept[start + period:end] = False
            words = [words[j] for j in np.flatnonzero(kept)]
        listed.append([{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()])
        collapsed.append(b" ".join(words).decode())
    return listed, collapsed


def collapse(texts: pd.Series) -> pd.DataFrame:
    raw = [encode(t) for t in texts]
    part = np.cumsum([len(t) // 6 for t in raw]) // BATCH_WORDS
    runs, collapsed = [], []
    for one in np.unique(part):
        found = describe(raw[slice(*np.searchsorted(part, [one, one + 1]))])
        runs += found[0]
        collapsed += found[1]
    return pd.DataFrame({"runs": runs, "collapsed": collapsed})


def word_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    A run is a stretch of words that repeats its first ``period`` words
    REPEATS times or more, SHORTEST words at least, and that no neighbouring
    word continues. ``docs`` needs doc_id and text; other columns are ignored.
    One row per input row: doc_id, runs (by start, then period) and collapsed
    (words joined by one space). Null, empty and blank texts have no runs and
    an empty collapsed text. Repeated rows and rows without doc_id are treated
    one by one; an empty table gives no rows.
    """
    found = F.pandas_udf(collapse, f"{RUNS}, collapsed string")
    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
