"""SimHash fingerprints of whole texts, and the groups of texts whose fingerprints differ in few bits.

Fingerprints are compared through an inverted index over their bytes. Two fingerprints that differ in
at most `max_bits` bits have at least 8 - `max_bits` equal bytes, so they share a posting list for
some combination of byte positions. Within a list, the equal bytes of each pair are tallied, pairs
that reach the guaranteed number stay, and their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.batches import LOWER, release_memory, row_sums, text_blocks, word_bounds
from booksmith.llm.components import connected_components
from booksmith.llm.staging import staged

#: Fingerprints compared in one task group; a longer posting list is compared block against block.
LIST_BLOCK = 1000


def _single_spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with one blank after each, and their bounds there."""
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    new_starts = new_ends - lengths
    out = np.full(int(new_ends[-1]) + 1 if len(new_ends) else 0, 32, dtype=np.uint8)
    shift = np.repeat(starts - new_starts, lengths)
    at = np.arange(len(shift)) + np.repeat(np.arange(len(starts)), lengths)
    out[at] = data[at + shift]
    return out.tobytes(), new_starts, new_ends


def fingerprints_of(data: np.ndarray, rows: np.ndarray, shingle_words: int) -> np.ndarray:
    """One 64-bit fingerprint per row of a block of texts."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, rows)
    joined, starts, ends = _single_spaced(data, starts, ends)
    words = np.diff(firsts)
    shingles = np.where(words >= shingle_words, words - shingle_words + 1, np.minimum(words, 1))
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    heads = np.repeat(firsts[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    tails = np.minimum(heads + shingle_words, np.repeat(firsts[1:], shingles)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[heads].tolist(), ends[tails].tolist(), strict=True)])
    return np.packbits(_bit_counts(hashes, bounds) * 2 > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _bit_counts(hashes: bytes, bounds: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in each row's hashes.

    Eight one-byte counters are added as one integer; runs of 255 hashes cannot overflow them.
    """
    counters = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).view(np.uint64)
    runs = -(-np.diff(bounds) // 255)
    run_bounds = np.concatenate(([0], np.cumsum(runs)))
    run_starts = np.repeat(bounds[:-1] - 255 * run_bounds[:-1], runs) + 255 * np.arange(run_bounds[-1])
    if not len(run_starts):
        return np.zeros((len(runs), 64), dtype=np.int64)
    return row_sums(np.add.reduceat(counters, run_starts, axis=0).view(np.uint8).astype(np.int64), run_bounds)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The SimHash (bigint) of each whole text over its word shingles; zero for null or wordless texts.

    Words are parted by ASCII white space and A-Z is lower-cased. Repeated shingles count each time;
    a text with fewer words than a shingle is one shingle. A bit is set if it is set in over half of
    the shingles' XXH64 hashes.
    """
    @F.arrow_udf("bigint")
    def fingerprinted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprints_of(data, rows, shingle_words) for data, rows in text_blocks(texts)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
        release_memory()

    return fingerprinted(text)


def near_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what the near pairs among some distinct fingerprints join, at most one per fingerprint."""
    left, links = prints.view(np.uint64), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            differing = left ^ (here := reached.pop())
            equal_bytes = (differing[:, None].view(np.uint8) == 0).sum(axis=1)
            near = (equal_bytes >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            links += [(int(here.view(np.int64)), int(x)) for x in left[near].view(np.int64)]
            reached += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (`a`, `b`) between distinct fingerprints; their components are those of all near pairs.

    `prints` has one bigint column `fingerprint` without repeats. A posting list of over LIST_BLOCK
    entries is dealt to tasks as pairs of blocks, so no task holds a whole long list.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7, or no byte need be equal")
    # Of any 7 byte positions, near fingerprints agree in 7 - max_bits at least.
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(7 if max_bits < 7 else 8), max(1, 7 - max_bits))]
    lists = F.array(*[F.struct(F.lit(i).cast("smallint").alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                      for i, m in enumerate(masks)])
    postings = prints.select("fingerprint", F.inline(lists))
    blocks = (postings.groupBy("positions", "bytes").count().where("count > 1")
              .select("positions", "bytes", F.ceil(F.col("count") / LIST_BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Spark judges the postings by the size of the stored fingerprints, a small part of theirs, and would broadcast them.
    dealt = (postings.hint("merge").join(blocks, ["positions", "bytes"])
             .select("positions", "bytes", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("against"))
             .groupBy("positions", "bytes", F.least("own", "against").alias("one"), F.greatest("own", "against").alias("two"))
             .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def linked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for groups in batches:
            yield pa.array([[{"a": a, "b": b} for a, b in near_links(g.values.to_numpy(), max_bits)] for g in groups], kind)

    return dealt.select(F.inline(linked("prints"))).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (bigint) and `component_id`.

    Two documents are linked if their fingerprints differ in at most `max_bits` bits; `component_id`
    is the least id that a document reaches over links. Documents with equal fingerprints count as
    one node, so a large group of copies costs no more than one text. Repeated rows stay repeated. A
    null id is never the least unless the whole group has none. Other columns are ignored.
    """
    printed = staged(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "simhash")
    distinct = staged(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = members.groupBy("root").agg(F.min("first_id").alias("least_id"))
    linked = members.join(least, "root").select("fingerprint", "least_id")
    groups = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
