"""Symbols that name equal parts of texts alike, by recompression of the word sequence.

Every round gives one new symbol to each run of equal neighbouring symbols, and then one to each pair
of neighbours whose first belongs to one half of all symbols and whose second to the other half. Which
half a symbol is in, and the new names, follow from the symbols' content alone. So two equal passages
are cut alike, wherever they stand, except near their ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from booksmith.llm.batches import mix

#: Stands in for a border that depends on what lies outside the text.
_OUTSIDE = 1 << 60


@dataclass(frozen=True)
class Symbols:
    """`names` of the symbols in text order; each is settled by the words from `low` up to `high`.

    Wherever these words occur, they are cut in the same way there.
    """

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def _neighbours(self, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbol before has as `low`, and the one after as `high`."""
        before, after = np.append(-_OUTSIDE, self.low[:-1]), np.append(self.high[1:], _OUTSIDE)
        before[firsts] = -_OUTSIDE
        after[firsts[1:] - 1] = _OUTSIDE
        return before, after


def _merge(symbols: Symbols, firsts: np.ndarray, heads: np.ndarray, names: np.ndarray, alone: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Keeps one symbol for each head, which takes in what follows up to the next head.

    `alone` marks the symbols whose separation from both neighbours has to be seen to be known.
    """
    before, after = symbols._neighbours(firsts)
    at = np.flatnonzero(heads)
    last = np.append(at[1:], len(heads)) - 1
    low = np.where(alone[at], before[at], symbols.low[at])
    high = np.where(alone[at], after[last], symbols.high[last])
    return Symbols(names, low, high), np.searchsorted(at, firsts)


def recompress(words: np.ndarray, firsts: np.ndarray, rounds: int = 1) -> Symbols:
    """The symbols of texts laid end to end; `words` are word names and `firsts` each text's first word."""
    place = np.arange(len(words))
    symbols = Symbols(words, place, place + 1)
    for number in range(rounds):
        names = symbols.names
        new = np.ones(len(names), dtype=bool)
        new[1:] = names[1:] != names[:-1]
        new[firsts] = True
        heads = np.flatnonzero(new)
        length = np.diff(np.append(heads, len(names))).astype(np.uint64)
        # Even a single symbol is known to be no part of a run only by its neighbours.
        symbols, firsts = _merge(symbols, firsts, new, np.where(length > 1, mix(names[heads] + length), names[heads]), new)
        names = symbols.names
        leads = mix(names + np.uint64(number)) >> np.uint64(63) == 0
        joined = np.zeros(len(names), dtype=bool)
        joined[1:] = leads[:-1] & ~leads[1:]
        joined[firsts] = False
        pairs = np.append(joined[1:], False)
        following = np.append(names[1:], np.uint64(0))
        paired = np.where(pairs, mix(names * np.uint64(3) + mix(following)), names)
        symbols, firsts = _merge(symbols, firsts, ~joined, paired[~joined], ~pairs)
    return symbols
