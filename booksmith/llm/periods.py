"""Finds stretches of a text that repeat with a period, and takes the repetitions out.

A run is a stretch of words in which words a period apart are the same, and that can't be made longer.
Runs come from the suffixes of a text: those with the longest common beginnings are united first, and
whenever two places become neighbours in one class while their distance lies within the common length,
a period starts there.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from booksmith.llm.batches import RangeHash, mix, text_blocks, word_bounds


@dataclass(frozen=True)
class RunLimits:
    """A run has at least `words` words and at least `periods` times its period."""

    words: int = 6
    periods: int = 4

    def __post_init__(self):
        if self.periods < 2 or self.words < self.periods:
            raise ValueError("a run needs two periods at least, and a word for each")

    def least_beyond(self, periods: int) -> int:
        """How many words every run has at least besides that many of its periods."""
        near = self.words // self.periods
        return min(max(self.words, self.periods * period) - periods * period for period in (near, near + 1))


def _near_recurrences(names: np.ndarray, firsts: np.ndarray, limits: RunLimits) -> np.ndarray:
    """Marks the words that may lie in a run, by a test that no run fails.

    Every short piece of a run comes back in it a period away, and the period is short for a stretch of so
    many such pieces. Taking places out can make others fail; a few rounds find nearly all.
    """
    piece = limits.least_beyond(2) + 1
    marked = np.zeros(len(names), dtype=bool)
    if len(names) < piece:
        return marked
    of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    count = len(names) - piece + 1
    key = mix(of[:count].astype(np.uint64))
    for i in range(piece):
        key = mix(key ^ names[i:i + count])
    at = np.flatnonzero(of[:count] == of[piece - 1:])
    for _ in range(4):
        if not len(at):
            break
        order = np.argsort(key[at], kind="stable")
        near, same = at[order], key[at[order]]
        gap = np.where(same[1:] == same[:-1], near[1:] - near[:-1], len(names) + 1)
        gap = np.concatenate(([len(names) + 1], gap, [len(names) + 1]))
        distance = np.empty(len(at), dtype=np.int64)
        distance[order] = np.minimum(gap[1:], gap[:-1])
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(of[at]) > 0)) + 1
        length = np.diff(np.concatenate(([0], breaks, [len(at)])))
        kept = distance <= (np.repeat(length, length) + piece - 1) // limits.periods
        at = at[kept]
    for i in range(piece + 1):  # and the word after, which ends the run
        marked[np.minimum(at + i, len(names) - 1)] = True
    return marked


def _suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and how many words each shares with the one before it.

    `ends` tells for every place where its part of the text ends; suffixes of different parts share nothing.
    Places are ranked by their first word, then by the first two, four and so on.
    """
    size, step = len(words), 1
    place = np.arange(size)
    _, rank = np.unique(ends * size + words, return_inverse=True)
    ranks = []
    while True:
        # What lies beyond the end ranks lowest.
        ranks.append(np.append(rank, -1).astype(np.int32))
        key = rank.astype(np.int64) * (size + 1) + ranks[-1][np.minimum(place + step, size)] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if rank[order[-1]] == size - 1:
            break
        step *= 2
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(size, dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][np.minimum(left, size)] == ranks[k][np.minimum(right, size)]) << np.int64(k)
        shared[1:] += same
        left, right = left + same, right + same
    return order, shared


def _runs(words: np.ndarray, ends: np.ndarray, limits: RunLimits) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in some parts of a text."""
    if not len(words):
        return []
    order, shared = _suffixes(words, ends)
    pairs = np.flatnonzero(shared >= limits.least_beyond(1))
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    before = np.concatenate(([-1], words[:-1]))
    before[np.flatnonzero(np.diff(ends, prepend=-1))] = -1
    before, found = before.tolist(), []
    classes: dict[int, list[int]] = {}
    for a, b, common in zip(order[pairs - 1].tolist(), order[pairs].tolist(), shared[pairs].tolist(), strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        joined = small if len(small) == 1 else set(small)
        if 16 * len(small) < len(large) or len(small) == 1:
            for place in small:
                insort(large, place)
        else:
            large.extend(small)
            large.sort()
        for place in small if len(large) > 2 else large:
            classes[place] = large
        for place in small:
            at = bisect_left(large, place)
            for i in (at - 1, at):
                if i < 0 or i + 1 == len(large) or (large[i] in joined and large[i + 1] in joined):
                    continue
                start, period = large[i], large[i + 1] - large[i]
                # A run counts where it starts: further on, the words before both places are the same.
                if (period * (limits.periods - 1) <= common and period + common >= limits.words
                        and (before[start] < 0 or before[start] != before[start + period])):
                    found.append((start, period + common, period))
    return sorted(set(found))


def find_runs(data: np.ndarray, rows: np.ndarray, limits: RunLimits) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Word starts and ends, the first word of each row, and the runs of a block of texts, by word number in the block."""
    starts, ends, firsts = word_bounds(data, rows)
    at = np.flatnonzero(_near_recurrences(RangeHash(data)(starts, ends), firsts, limits))
    # Hashes only choose where to look: there words are told apart by their letters.
    names: dict[bytes, int] = {}
    words = np.array([names.setdefault(data[s:e].tobytes(), len(names)) for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], dtype=np.int64)
    breaks = np.flatnonzero((np.diff(at) > 1) | np.isin(at[1:], firsts)) + 1
    lengths = np.diff(np.concatenate(([0], breaks, [len(at)])))
    runs = _runs(words, np.repeat(np.cumsum(lengths), lengths), limits)
    return starts, ends, firsts, [(int(at[s]), length, period) for s, length, period in runs]


def collapse_runs(text: Column | str, limits: RunLimits = RunLimits()) -> Column:
    """For each whole text a struct of its `runs`, the `text` without repetitions and its number of words, `n_words`.

    A run has a `start` (number of its first word, from 0), a `length` and a `period`, all in words; runs
    are ordered by start, then period. Of every run the first period stays and the other words go, unless
    no run drops them. The words that stay are joined by single spaces. White space is tab to carriage
    return and the blank; a null or blank text has no words and no runs.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string,n_words:bigint>")
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_collapsed_block(data, rows, limits) for data, rows in text_blocks(texts)]
            runs, kept, counts = ([x for part in parts for x in part[i]] for i in range(3))
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["runs", "text", "n_words"])

    return collapsed(text)


def _collapsed_block(data: np.ndarray, rows: np.ndarray, limits: RunLimits) -> tuple[list[list[dict]], list[str], list[int]]:
    starts, ends, firsts, runs = find_runs(data, rows, limits)
    of_row: list[list[dict]] = [[] for _ in firsts[1:]]
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    for start, length, period in runs:
        row = int(np.searchsorted(firsts, start, side="right")) - 1
        of_row[row].append({"start": start - int(firsts[row]), "length": length, "period": period})
        change[start + period] += 1
        change[start + length] -= 1
    stays = np.cumsum(change[:-1]) == 0
    # The bytes of each word that stays and one blank after it; the last blank of a row is cut off.
    lengths = np.where(stays, ends - starts + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    source = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
    out = np.append(data, np.uint8(32))[source]
    out[bounds[1:][stays] - 1] = 32
    kept = out.tobytes()
    texts = [kept[a:max(a, b - 1)].decode() for a, b in zip(bounds[firsts[:-1]].tolist(), bounds[firsts[1:]].tolist(), strict=True)]
    return of_row, texts, np.diff(firsts).tolist()
