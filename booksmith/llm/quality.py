"""Text quality by gradient-boosted trees over statistics of the whole document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm import boosting
from booksmith.llm.batches import RangeHash, row_sums, text_blocks, word_bounds
from booksmith.llm.training import labelled_sample

#: Kinds of bytes whose shares are features.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!", "?", "'\"", "()[]{}<>",
          "#$%&*@^~", "|/\\_=+-`"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _letters in enumerate(_KINDS):
    _KIND[np.frombuffer(_letters.encode(), np.uint8)] = _i
_LINE_END = np.zeros(256, dtype=bool)
_LINE_END[[10, 13]] = True


def _repeated_share(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the share of items that occurred before in it, and the share of its commonest item."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    heads = np.flatnonzero(new)
    most = np.zeros(len(bounds) - 1)
    np.maximum.at(most, rows[order][heads], np.diff(np.append(heads, len(order))))
    count = np.maximum(np.diff(bounds), 1)
    return 1 - np.bincount(rows[order][heads], minlength=len(bounds) - 1) / count, most / count


def document_statistics(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One row of features per text of a block."""
    documents, width = len(rows) - 1, len(_KINDS) + 1
    of = np.repeat(np.arange(documents), np.diff(rows))
    size = np.maximum(np.diff(rows), 1)
    kinds = np.bincount(of * width + _KIND[data], minlength=documents * width).reshape(documents, width)
    hashes = RangeHash(data)
    starts, ends, firsts = word_bounds(data, rows)
    words, lengths = np.maximum(np.diff(firsts), 1), ends - starts
    repeated_words, top_word = _repeated_share(hashes(starts, ends), firsts)
    line_starts, line_ends, line_firsts = word_bounds(data, rows, _LINE_END)
    lines = np.maximum(np.diff(line_firsts), 1)
    repeated_lines, top_line = _repeated_share(hashes(line_starts, line_ends), line_firsts)
    mean_length = row_sums(lengths.astype(float), firsts) / words
    inner = _KIND[data[starts]] if len(starts) else np.zeros(0, np.int64)
    last = _KIND[data[ends - 1]] if len(ends) else np.zeros(0, np.int64)
    return np.column_stack([
        np.log1p(np.diff(rows)), np.log1p(np.diff(firsts)), np.log1p(np.diff(line_firsts)), kinds / size[:, None],
        mean_length, np.sqrt(np.maximum(row_sums(lengths.astype(float) ** 2, firsts) / words - mean_length ** 2, 0)),
        repeated_words, top_word, repeated_lines, top_line, words / lines,
        row_sums((lengths == 1).astype(int), firsts) / words, row_sums((inner == 1).astype(int), firsts) / words,
        row_sums(((last >= 5) & (last <= 8)).astype(int), firsts) / words, row_sums((last > 8).astype(int), firsts) / words,
    ])


def statistics(texts: pa.Array) -> np.ndarray:
    blocks = [document_statistics(data, rows) for data, rows in text_blocks(texts)]
    return np.concatenate(blocks) if blocks else np.zeros((0, 0))


def train(documents: DataFrame, labels: DataFrame | None = None, rows_per_label: int = 6000) -> boosting.BoostedTrees:
    """Fits trees on a sample of texts with label 0 or 1, bounded by rows; see `labelled_sample` for the tables.

    The statistics are taken where the texts are; only they reach the driver. The base score is moved to the
    labels' true shares. Without rows, every score is 0.5.
    """
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    sample = labelled_sample(documents, rows_per_label, labels)
    found = sample.texts.select("label", features("text").alias("features")).toArrow()
    if not found.num_rows:
        return boosting.BoostedTrees(0.0, np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)))
    truth = found["label"].to_numpy().astype(float)
    rows = found["features"].combine_chunks().flatten().to_numpy().reshape(len(truth), -1)
    # In an order of their own, so that sums come out the same however the rows arrive.
    order = np.lexsort((truth, *rows.T))
    trees = boosting.fit(rows[order], truth[order])
    return replace(trees, base=trees.base + sample.log_odds_shift())


def score(text: Column | str, trees: boosting.BoostedTrees) -> Column:
    """The probability (double) that each whole text has label 1; null is scored as the empty text."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(trees.predict(statistics(texts)) if len(texts) else np.zeros(0))

    return scored(text)
