"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Each word is toxic or clean. Its evidence comes from the hashes of the word and of its beginnings,
which also catch inflected forms. The forward-backward algorithm turns evidence and the weights of
neighbouring states into a probability for every word; the words' probabilities give the document's
score and the character ranges that caused it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.batches import LOWER, RangeHash, text_blocks, word_bounds
from booksmith.llm.training import labelled_sample

BUCKETS = 1 << 20
#: Bytes of a word's beginnings that count as evidence besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
_GAP = np.ones(256, dtype=bool)
_GAP[65:91] = _GAP[97:123] = _GAP[128:] = False
#: Words between two points where the chain's state is carried over; a matter of speed only.
_STRIDE = 64


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: byte bounds, evidence buckets (a column each) and row bounds."""

    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    @property
    def opens(self) -> np.ndarray:
        """Whether a word is the first of its text."""
        first = np.zeros(len(self.starts), dtype=bool)
        first[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        return first


def words_of(data: np.ndarray, rows: np.ndarray) -> Words:
    lower = LOWER[data]
    # Latin capitals with accents: the second byte after 0xC3 is 32 less than the small letter's.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    lower[accented] += 32
    starts, ends, bounds = word_bounds(lower, rows, _GAP)
    hashes = RangeHash(lower)
    whole = hashes(starts, ends)
    # A word shorter than a beginning stands for itself.
    parts = [whole] + [np.where(ends - starts >= n, hashes(starts, np.minimum(starts + n, len(data))), whole) for n in BEGINNINGS]
    salted = [((p + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32) for i, p in enumerate(parts)]
    return Words(starts, ends, np.column_stack(salted), bounds)


def chain_messages(evidence: np.ndarray, opens: np.ndarray, moves: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages (two columns each, scaled) of texts laid end to end.

    The words are cut into strides that advance together. The product of a stride's transfer matrices
    carries the exact state across it, so the result is that of one pass over each whole text.
    """
    count = len(evidence)
    strides = -(-count // _STRIDE)
    padded = np.zeros(strides * _STRIDE)
    padded[:count] = np.exp(np.clip(evidence, -30, 30))
    padded[count:] = 1
    fresh = np.ones(len(padded), dtype=bool)
    fresh[:count] = opens
    step = np.empty((_STRIDE, 2, 2, strides))
    for i in range(2):
        for j in range(2):
            weight = np.where(fresh, start[j], moves[i, j]) * (padded if j else 1)
            step[:, i, j] = weight.reshape(strides, _STRIDE).T
    across = np.zeros((2, 2, strides))
    across[0, 0] = across[1, 1] = 1
    for s in step:
        across = np.stack([across[:, 0] * s[0, j] + across[:, 1] * s[1, j] for j in range(2)], axis=1)
        across /= across.sum(axis=(0, 1))
    enter, leave = np.ones((2, strides)), np.ones((2, strides))
    (aa, ab), (ba, bb) = across.tolist()
    x, y = 0.5, 0.5
    for k in range(strides):
        enter[:, k] = x, y
        x, y = x * aa[k] + y * ba[k], x * ab[k] + y * bb[k]
        x, y = x / (x + y), y / (x + y)
    x, y = 0.5, 0.5
    for k in range(strides - 1, -1, -1):
        leave[:, k] = x, y
        x, y = aa[k] * x + ab[k] * y, ba[k] * x + bb[k] * y
        x, y = x / (x + y), y / (x + y)
    forward, backward = np.empty((_STRIDE, 2, strides)), np.empty((_STRIDE, 2, strides))
    state = enter
    for k in range(_STRIDE):
        state = state[0] * step[k, 0] + state[1] * step[k, 1]
        state = forward[k] = state / state.sum(axis=0)
    state = leave
    for k in range(_STRIDE - 1, -1, -1):
        backward[k] = state
        state = step[k, :, 0] * state[0] + step[k, :, 1] * state[1]
        state = state / state.sum(axis=0)
    return tuple(m.transpose(2, 0, 1).reshape(-1, 2)[:count] for m in (forward, backward))


@dataclass(frozen=True)
class ToxicityModel:
    #: Evidence for toxic against clean, by bucket.
    weights: np.ndarray
    #: Factors for each pair of neighbouring states, and for the first state.
    moves: np.ndarray
    start: np.ndarray
    #: Turns a constant, the most toxic word's log-odds and the log of the toxic word count into log-odds.
    summary: np.ndarray

    def word_chances(self, words: Words) -> np.ndarray:
        """The probability that each word is toxic."""
        forward, backward = chain_messages(self.weights[words.buckets].sum(axis=1), words.opens, self.moves, self.start)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def document_chances(self, chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_summary(chances, bounds) @ self.summary))


def _summary(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    most, total = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    full = np.diff(bounds) > 0
    if full.any():
        most[full] = np.maximum.reduceat(chances, bounds[:-1][full])
        total[full] = np.add.reduceat(chances, bounds[:-1][full])
    most = np.clip(most, 1e-4, 1 - 1e-4)
    return np.column_stack([np.ones(len(most)), np.log(most / (1 - most)), np.log1p(total)])


def _joined(parts: list[Words]) -> Words:
    """The words of several blocks as one; their byte bounds stay those within each block."""
    counts = np.concatenate([np.diff(p.bounds) for p in parts])
    return Words(*[np.concatenate([getattr(p, name) for p in parts]) for name in ("starts", "ends", "buckets")], np.concatenate(([0], np.cumsum(counts))))


def mark_words(words: Words, toxic: np.ndarray, least_share: float = 0.9, chance: float = 0.01) -> np.ndarray:
    """Which words of toxic texts are toxic, judged by where their evidence occurs.

    A bucket marks its words if at least `least_share` of its contexts lie in toxic texts, and more than
    accident explains: of the buckets that pass this test, a share of `chance` is expected to do so by
    accident (Benjamini and Hochberg's procedure), so words of rare languages pass too. A context is the
    following word. Contexts are counted rather than texts, so that the ordinary words of a much copied
    text aren't taken for toxic.
    """
    of = np.repeat(toxic, np.diff(words.bounds))
    following = np.append(words.buckets[1:, 0], 0).astype(np.int64)
    marked = np.zeros(len(of), dtype=bool)
    for column in words.buckets.T:
        contexts = np.unique((column.astype(np.int64) * BUCKETS + following) * 2 + of)
        all_contexts, toxic_contexts = (np.bincount(contexts[part] // (2 * BUCKETS), minlength=BUCKETS) for part in (slice(None), contexts % 2 == 1))
        usual = np.clip((contexts % 2).mean(), 1e-6, 1 - 1e-6)
        share = np.clip(toxic_contexts / np.maximum(all_contexts, 1), 1e-9, 1 - 1e-9)
        surprise = all_contexts * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual))) * (share > usual)
        tests = np.count_nonzero(all_contexts)
        ranked = np.sort(surprise)[::-1][:tests]
        passing = ranked[ranked >= np.log(tests / chance / np.arange(1, tests + 1))]
        telling = (share >= least_share) & (surprise >= passing.min(initial=np.inf))
        marked |= telling[column]
    return marked & (of == 1)


def _fit_chain(parts: list[Words], marks: np.ndarray, steps: int = 25, rate: float = 0.3, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximises the marks' likelihood by gradient steps with per-weight rates.

    Each step adds up the slopes of all blocks, so that only one block's messages are in memory.
    """
    seen_buckets = np.zeros(BUCKETS, dtype=bool)
    for words in parts:
        seen_buckets[words.buckets] = True
    used = np.flatnonzero(seen_buckets)
    places = np.zeros(BUCKETS, dtype=np.int32)
    places[used] = np.arange(len(used))
    blocks = [(places[words.buckets], words.opens, part_marks)
              for words, part_marks in zip(parts, np.split(marks, np.cumsum([len(p.starts) for p in parts])[:-1]), strict=True)]
    # The last entries are the logs of the state factors: four moves and two starts.
    values = np.zeros(len(used) + 6)
    values[-5] = values[-1] = -2.0
    squares = np.full(len(values), 1e-8)
    for _ in range(steps):
        slope = penalty * values * len(marks) ** 0.5
        for buckets, opens, part_marks in blocks:
            _add_slope(slope, values, buckets, opens, part_marks)
        squares += slope ** 2
        values -= rate * slope / np.sqrt(squares)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = values[:-6]
    return weights, np.exp(values[-6:-2]).reshape(2, 2), np.exp(values[-2:])


def _add_slope(slope: np.ndarray, values: np.ndarray, buckets: np.ndarray, opens: np.ndarray, marks: np.ndarray) -> None:
    """Adds what one block of whole texts contributes to the slope at `values`."""
    if not len(marks):
        return
    after = np.flatnonzero(~opens)
    seen = np.bincount(2 * marks[after - 1] + marks[after], minlength=4)
    seen_first = np.bincount(marks[opens].astype(int), minlength=2)
    moves, start = np.exp(values[-6:-2]).reshape(2, 2), np.exp(values[-2:])
    evidence = sum(values[column] for column in buckets.T)
    forward, backward = chain_messages(evidence, opens, moves, start)
    both = forward * backward
    chance = both[:, 1] / both.sum(axis=1)
    pairs = forward[after - 1][:, :, None] * moves * (backward[after] * np.column_stack([np.ones(len(after)), np.exp(np.clip(evidence[after], -30, 30))]))[:, None]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    error = chance - marks
    for column in buckets.T:
        slope[:-6] += np.bincount(column, error, len(slope) - 6)
    slope[-6:-2] += pairs.sum(axis=0).ravel() - seen
    slope[-2:] += np.array([(1 - chance[opens]).sum(), chance[opens].sum()]) - seen_first


def _fit_summary(rows: np.ndarray, truth: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    values = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ values))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(values))
        values -= np.linalg.solve(curve, rows.T @ (chance - truth) + penalty * values)
    return values


def fit(texts: list[str], toxic: list[int], shift: float = 0.0) -> ToxicityModel:
    """Trains the field and the document score on all texts.

    `shift` is added to the log-odds of every document.
    """
    truth = np.array(toxic, dtype=np.int64)
    parts = [words_of(data, rows) for data, rows in text_blocks(pa.array(texts, pa.string()))]
    if not any(len(p.starts) for p in parts):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.ones((2, 2)), np.ones(2), np.array([shift, 0, 0]))
    field = ToxicityModel(*_fit_chain(parts, mark_words(_joined(parts), truth)), np.zeros(3))
    found = [_summary(field.word_chances(p) if len(p.starts) else np.zeros(0), p.bounds) for p in parts]
    summary = _fit_summary(np.concatenate(found), truth)
    summary[0] += shift
    return ToxicityModel(field.weights, field.moves, field.start, summary)


def train(documents: DataFrame, labels: DataFrame | None = None, rows_per_label: int = 2000) -> ToxicityModel:
    """Fits a model on a sample of whole texts with label 0 or 1, bounded by rows; see `labelled_sample` for the tables.

    The labels are those of documents; `mark_words` finds the toxic words. The texts drawn must fit on the
    driver: lower the bound for a corpus of books. Without rows, every document is scored 0.5.
    """
    sample = labelled_sample(documents, rows_per_label, labels)
    rows = sorted(tuple(r) for r in sample.texts.collect())
    return fit([t for t, _ in rows], [label for _, label in rows], sample.log_odds_shift()) if rows else fit(["", ""], [0, 1])


def detect(text: Column | str, model: ToxicityModel, least_chance: float = 0.5) -> Column:
    """For each whole text a struct of `score` (0 to 1) and `spans`.

    `spans` has the character ranges (`start`, `end`, end exclusive) of neighbouring words that are
    toxic with a probability of `least_chance` or more. A null text is scored as the empty text.
    """
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def detected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, spans = [np.zeros(0)], []
            for data, rows in text_blocks(texts):
                words = words_of(data, rows)
                chances = model.word_chances(words) if len(words.starts) else np.zeros(0)
                scores.append(model.document_chances(chances, words.bounds))
                spans += _spans(data, rows, words, chances >= least_chance)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(kind))], ["score", "spans"])

    return detected(text)


def _spans(data: np.ndarray, rows: np.ndarray, words: Words, toxic: np.ndarray) -> list[list[dict[str, int]]]:
    """Per text, the character ranges of its runs of toxic words."""
    found: list[list[dict[str, int]]] = [[] for _ in range(len(rows) - 1)]
    if not toxic.any():
        return found
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    opens = words.opens
    heads = np.flatnonzero(toxic & (opens | ~np.concatenate(([False], toxic[:-1]))))
    tails = np.flatnonzero(toxic & (np.append(opens[1:], True) | ~np.append(toxic[1:], False)))
    texts = np.searchsorted(rows, words.starts[heads], side="right") - 1
    offsets = characters[rows[texts]]
    for t, a, b in zip(texts, characters[words.starts[heads]] - offsets, characters[words.ends[tails]] - offsets, strict=True):
        found[t].append({"start": int(a), "end": int(b)})
    return found
