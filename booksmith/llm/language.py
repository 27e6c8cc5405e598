"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

The subwords are runs of two to four bytes inside a word, its borders included. The embeddings and
the softmax layer are trained together by stochastic gradient descent; a part of the sample is kept
aside to calibrate the probabilities and the score under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.batches import release_memory, row_sums, text_blocks
from booksmith.llm.training import labelled_sample

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: Letters of any script are ASCII letters or bytes of a longer character.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


#: Texts lower-cased at once, so that a task needs no second copy of a whole batch.
LOWERED_ROWS = 500


def _lowered_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for first in range(0, len(texts), LOWERED_ROWS):
        yield from text_blocks(pc.utf8_lower(pc.fill_null(texts.slice(first, LOWERED_ROWS), "")))


def subword_buckets(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, the hash buckets of a block's subwords and their row bounds.

    `data` is lower-case text. A byte that is no letter stands for a word border.
    """
    letter = _LETTER[data]
    symbols = np.where(letter, data, 32).astype(np.uint32)
    for length in (2, 3, 4):
        if len(data) < length:
            continue
        spans = len(data) - length + 1
        hashed = np.zeros(spans, dtype=np.uint32)
        whole = np.ones(spans, dtype=bool)
        for i in range(length):
            hashed = hashed * np.uint32(0x01000193) + symbols[i:i + spans]
            if 0 < i < length - 1:
                whole &= letter[i:i + spans]
        whole &= letter[:spans] | letter[length - 1:]
        # No subword reaches from one row into the next.
        crossing = (rows[1:-1, None] - np.arange(1, length)).ravel()
        whole[crossing[(crossing >= 0) & (crossing < spans)]] = False
        at = np.flatnonzero(whole)
        hashed = hashed[at] * np.uint32(0x9E3779B1) + np.uint32(length)
        yield ((hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(17)).astype(np.int64), np.searchsorted(at, rows)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: For each bucket its embedding times the softmax weights: what one subword adds to each language.
    weights: np.ndarray
    bias: np.ndarray
    #: Multiplies the scores, so that probabilities match observed accuracy.
    sharpness: float
    #: A prediction of a lower probability is rejected.
    least_score: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        """One row per text and one column per language, before calibration."""
        found = [np.zeros((0, len(self.languages)))]
        for data, rows in _lowered_blocks(texts):
            total, count = np.zeros((len(rows) - 1, len(self.languages))), np.zeros(len(rows) - 1)
            for buckets, bounds in subword_buckets(data, rows):
                total += row_sums(self.weights[buckets], bounds)
                count += np.diff(bounds)
            found.append(total / np.maximum(count, 1)[:, None] + self.bias)
        return np.concatenate(found)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(self.logits(texts) * self.sharpness)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _subword_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The buckets of each text's subwords and how often each occurs, as two- and four-byte numbers."""
    for texts in batches:
        buckets, counts = [], []
        for data, rows in _lowered_blocks(texts):
            parts = list(subword_buckets(data, rows))
            for i in range(len(rows) - 1):
                found = np.unique(np.concatenate([np.zeros(0, np.int64), *[b[at[i]:at[i + 1]] for b, at in parts]]), return_counts=True)
                buckets.append(found[0].astype(np.uint16).tobytes())
                counts.append(found[1].astype(np.uint32).tobytes())
        yield pa.StructArray.from_arrays([pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())], ["buckets", "counts"])
    release_memory()


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dimensions: int = 16, epochs: int = 8, rate: float = 0.5,
        rejected_share: float = 0.001, seed: int = 42) -> LanguageModel:
    """Trains on three quarters of the examples and calibrates on the rest.

    An example is a text's distinct subword buckets and the share of its subwords in each.
    `rejected_share` is the share of rightly labelled calibration texts that may be rejected.
    """
    random = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    truth = np.array([languages.index(x) for x in labels])
    order = random.permutation(len(examples))
    held, trained = order[:len(order) // 4], order[len(order) // 4:]
    embeddings = random.normal(0, 1 / dimensions, (BUCKETS, dimensions))
    softmax, bias = random.normal(0, 1, (dimensions, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(trained):
            buckets, shares = examples[i]
            mean = shares @ embeddings[buckets]
            error = _softmax((mean @ softmax + bias)[None])[0]
            error[truth[i]] -= 1
            towards = softmax @ error
            softmax -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # A text's subwords share its gradient; the factor makes up for their small shares.
            embeddings[buckets] -= step * 20 * shares[:, None] * towards
    model = LanguageModel(languages, (embeddings @ softmax).astype(np.float32), bias, 1.0, 0.0)
    if not len(held):
        return model
    logits = np.array([examples[i][1] @ model.weights[examples[i][0]] for i in held]) + bias
    losses = {s: -np.log(_softmax(logits * s)[np.arange(len(held)), truth[held]] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    sharpness = float(min(losses, key=losses.get))
    chances = _softmax(logits * sharpness)
    right = chances.argmax(axis=1) == truth[held]
    least = float(np.quantile(chances.max(axis=1)[right], rejected_share, method="lower")) if right.any() else 0.0
    return LanguageModel(languages, model.weights, bias, sharpness, min(least, 0.5))


def train(documents: DataFrame, rows_per_language: int = 1500) -> LanguageModel:
    """Fits a model on a sample of the rows (`text`, `label`), bounded by rows; see `labelled_sample`.

    Subwords are counted where the texts are. A text of any length has at most BUCKETS different counts,
    so what reaches the driver is bounded too.
    """
    counted = F.arrow_udf(_subword_counts, "struct<buckets:binary,counts:binary>")
    found = labelled_sample(documents, rows_per_language).texts.select("label", counted("text").alias("found")).select("label", "found.*").collect()
    if not found:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    found.sort()
    counts = [np.frombuffer(r["counts"], np.uint32) for r in found]
    examples = [(np.frombuffer(r["buckets"], np.uint16), (c / max(1, c.sum())).astype(np.float32)) for r, c in zip(found, counts, strict=True)]
    return fit(examples, [r["label"] for r in found])


def identify(text: Column | str, model: LanguageModel) -> Column:
    """For each whole text a struct of `language`, `score` (0 to 1) and `rejected`.

    A null text, one without any letter, and any text under a model that has learned no language get
    the language `und`, the score 0 and are rejected.
    """
    @F.arrow_udf("struct<language:string,score:double,rejected:boolean>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                lettered = np.zeros(len(texts), dtype=bool)
            chances = model.probabilities(texts) if model.languages else np.zeros((len(texts), 1))
            best = np.where(lettered, chances.argmax(axis=1), len(model.languages))
            score = np.where(lettered, chances.max(axis=1, initial=0), 0.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(~lettered | (score < model.least_score))],
                                             ["language", "score", "rejected"])
        release_memory()

    return identified(text)
