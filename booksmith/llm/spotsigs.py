"""Document fingerprints from SpotSigs: short chains of content words that follow common words.

Common words are spread evenly over natural text and rare in menus and lists, so the chains after them
stand for the text itself. Short texts and lists have few chains, and an edit can break all of them, so
the single content words count as well. A document is the set of the hashes of both, whatever its length,
and documents are compared by the Jaccard likeness of these sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from booksmith.llm.expressions import let, lower_ascii

#: Common function words of English, German, French and Spanish.
COMMON_WORDS = """a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu als
au aux dans des du en est et la le les par pas pour que qui sur un une
como con de del el las los no para por se su una y""".split()


def signatures(text: Column, chain_words: int = 2) -> Column:
    """The sorted set (array of bigint) of the hashes of a whole text's chains and content words.

    A chain is what follows a common word up to the next one, `chain_words` words at most. The case of
    A-Z doesn't matter. A text without content words has the one hash of the empty text, as null has.
    """
    def parts(words: Column) -> Column:
        marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(COMMON_WORDS), "|").otherwise(w)), " ")
        following = F.transform(F.split(marked, r"\| ?"), lambda c: F.substring_index(c, " ", chain_words))
        # What stands before the first common word follows none.
        chains = F.slice(following, F.lit(2), F.size(following))
        return F.concat(chains, words)

    found = let(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), parts)
    left_out = F.array(*[F.xxhash64(F.lit(w)) for w in ["", *COMMON_WORDS]])
    hashes = F.sort_array(F.array_except(F.transform(found, lambda x: F.xxhash64(x)), left_out))
    return let(hashes, lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(F.xxhash64(F.lit("")))))


def as_text(signature_set: Column) -> Column:
    """A fingerprint to store: the hashes as hexadecimal digits, parted by blanks."""
    return F.array_join(F.transform(signature_set, lambda s: F.lower(F.hex(s))), " ")


def length_partition(signature_set: Column, least: float) -> Column:
    """The partition of a set by its length; sets two partitions apart are less alike than `least`."""
    return F.floor(F.log(F.size(signature_set).cast("double")) / F.log(F.lit(1 / least)))


def likeness(one: Column, other: Column, least: float = 0.001) -> Column:
    """The Jaccard likeness (0 to 1) of two signature sets; less than `least` counts as 0.

    The sets are intersected only if they lie in neighbouring length partitions and the shorter is
    long enough to reach `least`; no longer set could be that alike.
    """
    near = F.abs(length_partition(one, least) - length_partition(other, least)) <= 1
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    jaccard = shared / (F.size(one) + F.size(other) - shared)
    return F.when(near & (shorter >= least * longer) & (jaccard >= least), jaccard).otherwise(F.lit(0.0))
