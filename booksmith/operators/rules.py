"""Category rules learned from ledger history.

A rule gives each (account, item, transaction type) its most frequent
category pair.  Both steps are aggregations with map-side combine, so a key
or pair that holds a large share of the rows is collapsed before any shuffle:
first the votes per pair, then the winner per key.  No window or single task
ever sees all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booksmith.schemas import PAIR_COLUMNS, RULE_KEYS
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings

VOTE_COLUMNS = RULE_KEYS + PAIR_COLUMNS


def category_votes(ledger: DataFrame) -> DataFrame:
    """Rows per (account, item, txn_type, category, subcategory), compared exactly."""
    return ledger.groupBy(*VOTE_COLUMNS).agg(F.count(F.lit(1)).alias("votes"))


def _winner_order(votes: DataFrame) -> F.Column:
    # Most votes first; among ties a non-blank pair, then category and subcategory ascending.
    return F.struct(
        (-F.col("votes")).alias("neg_votes"),
        (F.col("category") == "").alias("blank"),
        F.col("category").alias("category"),
        F.col("subcategory").alias("subcategory"),
    )


def top_category(votes: DataFrame) -> DataFrame:
    """The winning pair of each key, with its votes (ties settled deterministically)."""
    best = votes.groupBy(*RULE_KEYS).agg(F.min(_winner_order(votes)).alias("w"))
    return best.select(*RULE_KEYS,
                       F.col("w.category").alias("category"),
                       F.col("w.subcategory").alias("subcategory"),
                       (-F.col("w.neg_votes")).alias("votes"))


def exclude_event_rules(rules: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop keys whose winner is the excluded subcategory; the runner-up is not promoted."""
    return rules.where(~F.col("subcategory").eqNullSafe(settings.excluded_rule_subcategory))


def learn_rules(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usual category pair of each (account, item, txn_type), one row per key."""
    return exclude_event_rules(top_category(category_votes(ledger)), settings)


def sort_rules(rules: DataFrame) -> DataFrame:
    """Rules for listing: most votes first."""
    return rules.orderBy(F.desc("votes"), *RULE_KEYS)


def number_rules(rules: DataFrame, buckets: int = 64) -> DataFrame:
    """Rules with their `position` in the listing, 1 for the most used.

    Rules of equal votes are spread over hash buckets and numbered inside them. Only the table of
    bucket sizes, bounded by the distinct vote counts, passes through one task.
    """
    placed = rules.withColumn("bucket", F.pmod(F.xxhash64(*RULE_KEYS), F.lit(buckets)))
    sizes = placed.groupBy("votes", "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy(F.desc("votes"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("votes", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("votes", "bucket").orderBy(*RULE_KEYS))
    return (placed.withColumn("inside", inside).join(offsets, ["votes", "bucket"])
            .select((F.col("offset") + F.col("inside")).alias("position"), *VOTE_COLUMNS, "votes"))


def _with_top(votes: DataFrame) -> DataFrame:
    # Votes of one key are few (one row per pair), so a window over the key is small.
    w = Window.partitionBy(*RULE_KEYS)
    return votes.withColumn("top_votes", F.max("votes").over(w)) \
        .where(F.col("votes") == F.col("top_votes"))


def tied_rule_keys(votes: DataFrame) -> DataFrame:
    """Every pair that shares the top vote count of its key with another pair."""
    top = _with_top(votes)
    w = Window.partitionBy(*RULE_KEYS)
    return (top.withColumn("n_tied", F.count(F.lit(1)).over(w))
            .where(F.col("n_tied") >= 2)
            .select(*VOTE_COLUMNS, "votes", "n_tied"))


def keys_without_rule(votes: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keys where an excluded pair is among the top pairs; ``certain`` if all top pairs are."""
    excluded = F.col("subcategory") == settings.excluded_rule_subcategory
    top = _with_top(votes)
    return (top.groupBy(*RULE_KEYS)
            .agg(F.max("top_votes").alias("top_votes"),
                 F.max(excluded.cast("int")).alias("any_excluded"),
                 F.min(excluded.cast("int")).alias("all_excluded"))
            .where(F.col("any_excluded") == 1)
            .select(*RULE_KEYS, "top_votes", (F.col("all_excluded") == 1).alias("certain")))
