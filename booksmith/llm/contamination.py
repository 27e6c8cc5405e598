"""Passages of benchmark items in a corpus, found through a positional inverted index.

The postings (word, document, position) of all words that items use are stored once. Every window of an
item is looked up by the rarest of its words: a posting less the word's offset in the window is where the
window would start. These starts are then intersected with the postings of the window's other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.expressions import lower_ascii
from booksmith.llm.sizes import broadcast_if_small, is_small
from booksmith.llm.staging import staged

#: Terms or documents (a word or two numbers each) that every executor can hold, under 100 MB.
KEYS_BROADCAST = 1_000_000
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(text), _GAPS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """`phrase` (array of words) and `item_id` of every window; an item with fewer words is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), window).alias("phrase")).distinct())


def stored_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index: `doc` (`doc_id`, `text_hash`), `term` and `position`, from 0, in the shared folder.

    It is written straight from the scan, without a shuffle. It holds the words listed in `terms`, or every
    word of the corpus if that list is too long for all executors to hold.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    postings = docs.select(doc, F.posexplode(words_of(F.col("text"))).alias("position", "term"))
    return staged(postings.join(F.broadcast(terms), "term", "left_semi") if is_small(terms) else postings, "postings")


def ranked_terms(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """For each phrase its `terms` (`count` in the corpus, `term`, `offset` from the start), rarest first."""
    terms = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    counted = terms.join(postings.groupBy("term").count(), "term", "left")
    # A word that the corpus lacks rules its phrases out.
    return (counted.groupBy("phrase_id").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset"))).alias("terms"))
            .where(F.col("terms")[0]["count"] > 0))


def intersect(starts: DataFrame, postings: DataFrame, lookups: DataFrame, most_terms: int, narrow_by: str, window: int, slack: int) -> DataFrame:
    """The `starts` (`doc`, `phrase_id`, `start`) where the phrase's `most_terms` rarest words stand in place.

    `exact` tells whether each has its own place, or is only met within `slack` words around the window.
    Only postings of the wanted terms or documents (`narrow_by` "term" or "doc") are shuffled, if their
    list is one that all executors can hold, else all postings.
    """
    own = F.col("start") + F.col("part.offset")
    around = F.greatest(F.col("start") - slack, F.lit(0))
    places = [F.struct(F.lit(True).alias("exact"), own.alias("first"), own.alias("last"))]
    if slack:
        places.append(F.struct(F.lit(False).alias("exact"), around.alias("first"), (around + F.size("terms") + 2 * slack - 1).alias("last")))
    # Positions are met by blocks, so that a common word of a long text isn't compared with all its places.
    block = window + 2 * slack if slack else 1
    found = ["doc", "phrase_id", "start"]
    wanted = (starts.join(lookups, "phrase_id").select(*found, "terms", F.explode(F.slice("terms", 1, most_terms)).alias("part"))
              .select(*found, F.least(F.size("terms"), F.lit(most_terms)).alias("needed"), "part.offset", "part.term", F.inline(F.array(*places)))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block), F.floor(F.col("last") / block)))))
    wanted = staged(wanted, "wanted")
    keys = staged(wanted.select(narrow_by).distinct(), "wanted-keys")
    if is_small(keys, KEYS_BROADCAST):
        postings = postings.join(F.broadcast(keys), narrow_by, "left_semi")
    met = (postings.withColumn("block", F.floor(F.col("position") / block))
           .join(broadcast_if_small(wanted), ["doc", "term", "block"]).where("position between first and last"))
    return (met.groupBy(*found, "needed", "exact").agg(F.size(F.collect_set("offset")).alias("terms")).where("terms = needed")
            .groupBy(*found).agg(F.max("exact").alias("exact")))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of `items` (`item_id`, `text`) occur in `docs` (`doc_id`, `text`).

    Returns `doc_id`, `text_hash`, `start` (words before the match), `length` (in words), `phrase` and
    `exact`, once for each phrase and place. With `slack` over 0, places also match where all words of
    the window stand in any order within `slack` words around it; `exact` tells them apart. Texts that
    are null or have no words match nothing; repeated rows match once.
    """
    distinct = item_windows(items, window).select("phrase").distinct()
    phrases = broadcast_if_small(staged(distinct.withColumn("phrase_id", F.monotonically_increasing_id()), "phrases"))
    postings = stored_postings(docs, staged(phrases.select(F.explode("phrase").alias("term")).distinct(), "terms"))
    lookups = broadcast_if_small(staged(ranked_terms(phrases, postings), "lookups"))
    rarest = lookups.select("phrase_id", F.col("terms")[0]["term"].alias("term"), F.col("terms")[0]["offset"].alias("offset"))
    starts = (postings.join(rarest, "term").select("doc", "phrase_id", (F.col("position") - F.col("offset")).alias("start"))
              .where(F.lit(slack > 0) | (F.col("start") >= 0)).distinct())
    # Two rare words rule out most starts, so that common words are looked up in few documents only.
    for most_terms, narrow_by in ((2, "term"), (window, "doc")):
        starts = intersect(starts, postings, lookups, most_terms, narrow_by, window, slack)
    return (starts.join(phrases, "phrase_id")
            .select("doc.doc_id", "doc.text_hash", F.greatest("start", F.lit(0)).alias("start"), F.size("phrase").alias("length"), "phrase", "exact").distinct())


def covered_words(ranges: Column) -> Column:
    """How many words some ranges (`start`, `length`) cover together."""
    empty = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("covered"))

    def add(state: Column, part: Column) -> Column:
        end = F.greatest(part["start"] + part["length"], state["until"])
        return F.struct(end.alias("until"), (state["covered"] + end - F.greatest(part["start"], state["until"])).alias("covered"))

    # A range that ends within what is covered adds nothing: its end is moved to `until`.
    return F.aggregate(F.array_sort(ranges), empty, lambda s, p: F.when(p["start"] + p["length"] <= s["until"], s).otherwise(add(s, p)))["covered"]


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: `doc_id`, `text_hash`, `n_words`, `n_hit`, `item_ids`.

    `n_hit` counts the words inside any occurrence of an item's window, and `item_ids` (strings, sorted)
    names the items. Repeated rows stay repeated; a null text has no words; columns other than the id
    and the text are ignored.
    """
    found = staged(find_passages(docs, items, window), "passages")
    place = ["doc_id", "text_hash"]
    hits = found.groupBy(*place).agg(covered_words(F.collect_set(F.struct("start", "length"))).alias("n_hit"))
    named = (found.select(*place, "phrase").distinct().join(item_windows(items, window), "phrase")
             .groupBy(*place).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    per_text = hits.alias("h").join(named.alias("n"), F.col("h.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("h.text_hash") == F.col("n.text_hash")), "left")
    per_text = per_text.select("h.doc_id", "h.text_hash", "n_hit", "item_ids")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (counted.alias("d").join(per_text.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("d.text_hash") == F.col("t.text_hash")), "left")
            .select("d.doc_id", "d.text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
