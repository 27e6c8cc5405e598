"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary file.

The distinct words of a block of texts form a trie. Its depth-first traversal keeps, for every prefix on the
path, the last token of the prefix's encoding. The last token of a longer prefix follows from those
shorter ones, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from booksmith.llm.batches import release_memory, text_blocks

#: Encoded words that a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000
#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 2 << 20
#: Tokens whose text is put together at once.
BLOCK_TOKENS = 1 << 20
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Endings that are words of their own after an apostrophe.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    # Surrogates aren't characters; they are left out and their places skipped.
    low, high = "".join(map(chr, range(0xD800))), "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for characters, first in ((low, 0), (high, 0xE000)):
            for found in regex.finditer(pattern, characters):
                kinds[first + found.start():first + found.end()] = kind
    return kinds


def word_starts(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where the vocabulary's words start in UTF-8 bytes; every byte belongs to a word.

    A word is a run of letters, of numbers or of other signs, with one blank before it if there is one.
    White space before that, or at an end, is a word too, and so are a few endings with an apostrophe.
    `cuts` are places, both ends included, that no word crosses.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _kinds()[points]
    cut = np.zeros(len(points) + 1, dtype=bool)
    cut[np.searchsorted(at, cuts)] = True
    starts = cut[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~cut[1:-1]) + 1
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == 32]] = False
    quotes = np.flatnonzero(starts & (points == 39))
    for ending in _ENDINGS:
        found = quotes[quotes + len(ending) < len(points)]
        for i, letter in enumerate(ending, 1):
            found = found[(points[found + i] == ord(letter)) & ~cut[found + i]]
        starts[found + 1] = False
        found = found + len(ending) + 1
        starts[found[found < len(points)]] = True
    return at[starts]


def _byte_letters() -> dict[str, int]:
    """The vocabulary file writes each byte as a printable letter: itself, or one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes words into token ids and ids back into bytes."""

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        letters = _byte_letters()
        as_bytes = {t: bytes(letters[c] for c in t) for t in stored["model"]["vocab"]}
        self.ids = {as_bytes[t]: i for t, i in stored["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self._lengths = {i: len(b) for b, i in self.ids.items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = (as_bytes[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self._rank[pair] = rank
            self._halves.setdefault(self.ids[left + right], (rank, *pair))
        self._stands: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    @cached_property
    def _special_words(self) -> regex.Pattern | None:
        return regex.compile(b"|".join(regex.escape(t.encode()) for t in self.special)) if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one edge of a token while it is merged, each with the merge that ends it."""
        found, ends = [], float("inf")
        while True:
            found.append((token, ends))
            if token not in self._halves:
                return found
            ends, token = self._halves[token][0], self._halves[token][side]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are left as they are, so that no merge crosses their border."""
        pair = left, right
        if (known := self._stands.get(pair)) is None:
            rights = self._edge(right, 1)
            known = self._stands[pair] = not any(
                (rank := self._rank.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self._edge(left, 2) for b, b_ends in rights)
        return known

    def _encode_words(self, words: set[str]) -> None:
        """Adds the words' encodings to the known ones, in the depth-first order of their trie."""
        ids, lengths, stands, apart = self.ids, self._lengths, self._stands, self._stays_apart
        path, last = b"", [-1]
        for word, key in sorted((w.encode(), w) for w in words):
            size = len(word)
            shared = min(len(path), size)
            while path[:shared] != word[:shared]:
                shared -= 1
            del last[shared + 1:]
            for end in range(shared + 1, size + 1):
                # Exactly one token fits on to the encoding of what is before it, so the order is free.
                for start in range(end - 1, -1, -1):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if not start:
                        break
                    pair = last[start], token
                    fits = stands.get(pair)
                    if apart(*pair) if fits is None else fits:
                        break
                last.append(token)
            found, end = [], size
            while end:
                token = last[end]
                found.append(token)
                end -= lengths[token]
            found.reverse()
            self._known[key] = tuple(found)
            path = word

    def _lookup(self, words: list[str]) -> list[tuple[int, ...]]:
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._stands = {}, {}
        self._known.update({s: (i,) for s, i in self.special.items()})
        if new := {w for w in words if w not in self._known}:
            self._encode_words(new)
        return [self._known[w] for w in words]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; null has none."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *self.encode_blocks(texts)])

    def encode_blocks(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The same in parts of a bounded size, or of one text."""
        for data, rows in text_blocks(texts, BLOCK_BYTES):
            special = [m.span() for m in self._special_words.finditer(data.tobytes())] if self._special_words else []
            # A match across two texts is none.
            special = [x for a, b in special if np.searchsorted(rows, a, side="right") == np.searchsorted(rows, b) for x in (a, b)]
            starts = word_starts(data, np.concatenate((rows, np.array(special, dtype=rows.dtype))))
            if special:
                inside = np.searchsorted(special, starts, side="right")
                starts = starts[(inside % 2 == 0) | np.isin(starts, special)]
            bounds = np.append(starts, len(data)).astype(np.int32)
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
            found = self._lookup(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            counts = np.fromiter(map(len, found), np.int64, len(found))
            tokens = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
            which = words.indices.to_numpy()
            ends = np.concatenate(([0], np.cumsum(counts[which])))
            ids = tokens[np.arange(ends[-1]) + np.repeat((np.cumsum(counts) - counts)[which] - ends[:-1], counts[which])]
            yield pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, rows)], pa.int32()), pa.array(ids))

    @cached_property
    def _piece_table(self) -> pa.Array:
        return pa.array([self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)], pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each row of token ids; bytes that are no text become replacement characters."""
        return pa.concat_arrays([pa.array([], pa.string()), *self.decode_blocks(ids)])

    def decode_blocks(self, ids: pa.ListArray) -> Iterator[pa.Array]:
        """The same in parts of a bounded size, or of one text."""
        bounds, first = ids.offsets.to_numpy(), 0
        while first < len(ids):
            last = int(np.searchsorted(bounds, bounds[first] + BLOCK_TOKENS, side="right")) - 1
            last = min(len(ids), max(first + 1, last))
            yield self._decode_rows(ids.values, bounds[first:last + 1])
            first = last

    def _decode_rows(self, ids: pa.Array, bounds: np.ndarray) -> pa.Array:
        pieces = self._piece_table.take(ids.slice(bounds[0], bounds[-1] - bounds[0]))
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(pieces) + 1]
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends[bounds - bounds[0]]), data or pa.py_buffer(b""))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
        return texts.cast(pa.string())


def encode(text: Column | str, vocabulary_file: str) -> Column:
    """Token ids (array of int) of each whole text; null and the empty text have none.

    `vocabulary_file` is a JSON tokenizer file on the driver; its content travels with the job. The
    strings of its special tokens become those tokens wherever they occur in a text.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(vocabulary)
        for texts in batches:
            yield from codec.encode_blocks(texts)
        del codec
        release_memory()

    return encoded(text)


def decode(ids: Column | str, vocabulary_file: str) -> Column:
    """The text of each array of token ids, special tokens included; null becomes the empty text."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(vocabulary)
        for rows in batches:
            yield from codec.decode_blocks(pc.fill_null(rows, []))
        del codec
        release_memory()

    return decoded(ids)
