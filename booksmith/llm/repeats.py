"""Removal of long passages that occurred earlier in the corpus.

A passage is repeated if it holds a window of words that also starts earlier. Recompression cuts equal
windows alike, so each window is filed under the least symbol that its own words settle. Only windows
whose symbol occurs more than once are compared by their whole content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.batches import RangeHash, text_blocks, word_bounds
from booksmith.llm.recompression import recompress
from booksmith.llm.sizes import broadcast_if_small
from booksmith.llm.staging import staged

#: Rounds of recompression. More rounds settle longer symbols, but fewer of them in a window.
ROUNDS = 1
#: Repeated symbols (8 bytes each) that every executor can hold; more are joined by a shuffle.
SYMBOLS_BROADCAST = 3_000_000
_PLACE = np.uint64((1 << 32) - 1)


def _window_symbols(words: np.ndarray, firsts: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For each window start the position of its least settled symbol, and that symbol's name."""
    symbols = recompress(words, firsts, ROUNDS)
    hashes = RangeHash(words)
    inside = (symbols.low >= 0) & (symbols.high - symbols.low <= window) & (symbols.high < 1 << 59)
    low, high = symbols.low[inside], symbols.high[inside]
    # A symbol's rank is its content's hash; the last bits hold its place, so the first of equals wins.
    content = hashes(low, high)
    ranks = (content & ~_PLACE) | np.arange(len(low), dtype=np.uint64)
    begin = np.append(0, np.cumsum(np.bincount(low, minlength=len(words))))[starts]
    end = np.cumsum(np.bincount(high, minlength=len(words) + 1))[starts + window]
    count = np.maximum(end - begin, 0)
    least = np.full(len(starts), np.iinfo(np.uint64).max)
    level, table = 0, ranks
    while len(table) and (count >> level).any():
        here = (count >> level) == 1
        least[here] = np.minimum(table[begin[here]], table[end[here] - (1 << level)])
        table = np.minimum(table[:-(1 << level)], table[1 << level:]) if len(table) > 1 << level else table[:0]
        level += 1
    found = count > 0
    chosen = (least[found] & _PLACE).astype(np.int64)
    names = hashes(starts, starts + window)
    names[found] = content[chosen]
    return names


def _windows(data: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word names, each text's first word, the starts of all windows and the text of each."""
    begins, ends, firsts = word_bounds(data, rows)
    words = RangeHash(data)(begins, ends)
    count = np.maximum(np.diff(firsts) - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(firsts[:-1], count)
    return words, firsts, starts, text


def _stretches(words: np.ndarray, firsts: np.ndarray, starts: np.ndarray, text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's windows change their symbol, and the symbols from there on."""
    symbols = _window_symbols(words, firsts[:-1][np.diff(firsts) > 0], starts, window)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    return heads, symbols[heads].view(np.int64)


def window_symbols(text: Column, window: int) -> Column:
    """The symbols (array of bigint) under which a text's windows are filed, one for each stretch of windows."""
    @F.arrow_udf("array<bigint>")
    def filed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int64()))]
            for data, rows in text_blocks(texts):
                words, firsts, starts, text = _windows(data, rows, window)
                heads, symbols = _stretches(words, firsts, starts, text, window) if len(starts) else (starts, starts)
                parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text[heads], np.arange(len(rows))), pa.int32()), pa.array(symbols, pa.int64())))
            yield pa.concat_arrays(parts)

    return filed(text)


def window_stretches(text: Column, window: int) -> Column:
    """A text's windows, in stretches that share a symbol: `symbol`, first `start`, and the `windows`' hashes."""
    kind = pa.struct([("symbol", pa.int64()), ("start", pa.int32()), ("windows", pa.list_(pa.int64()))])

    @F.arrow_udf("array<struct<symbol:bigint,start:int,windows:array<bigint>>>")
    def stretches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.list_(kind))]
            for data, rows in text_blocks(texts):
                words, firsts, starts, text = _windows(data, rows, window)
                if not len(starts):
                    parts.append(pa.array([[]] * (len(rows) - 1), pa.list_(kind)))
                    continue
                heads, symbols = _stretches(words, firsts, starts, text, window)
                windows = pa.ListArray.from_arrays(pa.array(np.append(heads, len(starts)), pa.int32()), pa.array(RangeHash(words)(starts, starts + window).view(np.int64)))
                found = pa.StructArray.from_arrays([pa.array(symbols), pa.array((starts - firsts[text])[heads], pa.int32()), windows], fields=list(kind))
                parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text[heads], np.arange(len(rows))), pa.int32()), found))
            yield pa.concat_arrays(parts)

    return stretches(text)


def _seen_before(values: np.ndarray) -> np.ndarray:
    """The places whose value also stands earlier."""
    in_order = np.sort(values)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(twice):
        return twice.astype(np.int64)
    places = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values)
    first = np.unique(values[places], return_index=True)[1]
    return np.delete(places, first)


def without_windows(text: Column, starts: Column, window: int) -> Column:
    """The text's words less those in the windows at `starts` or in a window that starts earlier in the text.

    A struct of `text` (words joined by one blank), `n_words` and `n_removed`.
    """
    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def shortened(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in batches:
            kept_texts, counts, gone, row = [], [], [], 0
            for data, rows in text_blocks(texts):
                words, firsts, begins, text = _windows(data, rows, window)
                repeated = np.zeros(len(words) + 1, dtype=np.int64)
                if len(begins):
                    hashes = RangeHash(words)(begins, begins + window)
                    repeated[begins[_seen_before(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]] = 1
                for i in range(len(rows) - 1):
                    if (elsewhere := removed[row + i]).is_valid:
                        repeated[firsts[i] + elsewhere.values.to_numpy()] = 1
                row += len(rows) - 1
                # A word is covered if a repeated window starts at it or less than a window before.
                total = np.cumsum(repeated)
                covered = total[:-1] - np.concatenate((np.zeros(window, np.int64), total))[:len(words)] > 0
                whole = data.tobytes()
                for i in range(len(rows) - 1):
                    tokens = whole[rows[i]:rows[i + 1]].split()
                    drop = covered[firsts[i]:firsts[i + 1]]
                    counts.append(len(tokens))
                    gone.append(int(drop.sum()))
                    kept_texts.append(b" ".join([t for t, d in zip(tokens, drop.tolist(), strict=True) if not d] if gone[-1] else tokens).decode())
            yield pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_words", "n_removed"])

    return shortened(text, starts)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """One row per document: `doc_id`, `text` without its repeated passages, `n_words`, `n_removed`.

    Words are parted by ASCII white space. A word goes if a window of `window` words covers it whose
    words also start in a document with a smaller id, or earlier in the same document. Windows are
    judged on the given texts, so the first occurrence always stays. Documents without an id come after
    all others, and rows that share an id don't count as earlier than each other. A null text has no
    words. Other columns are ignored.
    """
    rank = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    # Tells rows apart that share an id but not a text.
    tag = F.pmod(F.xxhash64("text"), F.lit(1 << 31)).cast("int")
    stretches = docs.select(rank.alias("rank"), tag.alias("tag"), F.inline(window_stretches(F.col("text"), window)))
    filed = docs.select(F.explode(window_symbols(F.col("text"), window)).alias("symbol"))
    symbols = staged(filed.groupBy("symbol").count().where("count > 1").select("symbol"), "symbols")
    places = (stretches.join(broadcast_if_small(symbols, SYMBOLS_BROADCAST), "symbol")
              .select("rank", "tag", "start", F.posexplode("windows").alias("offset", "words"))
              .select("rank", "tag", (F.col("start") + F.col("offset")).alias("start"), "words"))
    firsts = places.groupBy("words").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last").select("words", "first")
    repeated = (places.join(firsts, "words").where("first < rank").groupBy("rank", "tag").agg(F.collect_list("start").alias("starts")))
    return (docs.select("doc_id", rank.alias("rank"), tag.alias("tag"), "text").join(repeated, ["rank", "tag"], "left")
            .select("doc_id", without_windows(F.col("text"), F.col("starts"), window).alias("kept"))
            .select("doc_id", "kept.text", "kept.n_words", "kept.n_removed"))
