"""How well the learned category rules would have done, month by month.

For every month, the rules are those that the ledger's earlier months would have given. Votes are first
counted per key, pair and month; only these counts are then folded forward, so no task sees the rows of
a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booksmith.operators.rules import VOTE_COLUMNS
from booksmith.schemas import PAIR_COLUMNS, RULE_KEYS
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings


def votes_before(ledger: DataFrame) -> DataFrame:
    """Rows per key, pair and month (`n_rows`), each with the leading pair of the key before that month.

    `leader` has the pair, its `votes`, and how many pairs have as many (`n_leading`; if over 1, the pair is
    any of them). It is null where the key has no earlier rows. Rows without a date are left out.
    """
    counts = (ledger.where(F.col("txn_date").isNotNull())
              .groupBy(*VOTE_COLUMNS, F.trunc("txn_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_rows")))
    by_key = counts.repartition(*RULE_KEYS).withColumn("at", F.year("month") * 12 + F.month("month"))
    # A pair's running votes rise with every month it occurs in, so it reaches each number once. The most
    # votes up to a month are then the highest number reached, and the pairs that reached it are tied.
    running = by_key.withColumn("votes", F.sum("n_rows").over(Window.partitionBy(*VOTE_COLUMNS).orderBy("at")))
    reached = running.withColumn("n_leading", F.row_number().over(Window.partitionBy(*RULE_KEYS, "votes").orderBy("at", *PAIR_COLUMNS)))
    earlier = Window.partitionBy(*RULE_KEYS).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return reached.select(*VOTE_COLUMNS, "month", "n_rows", F.max(F.struct("votes", "n_leading", *PAIR_COLUMNS)).over(earlier).alias("leader"))


def backtest_rules(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per month, how many fully categorised rows the rules of the time would have got right.

    A row is `n_tied` if several pairs led, `n_no_rule` if none did or the leader gives no rule (a blank
    category, or the subcategory that is excluded from rules), else `n_correct` or `n_wrong`.
    """
    leader = F.col("leader")
    outcome = (F.when(leader["n_leading"] > 1, "n_tied")
               .when(leader.isNull() | (leader["category"] == "") | (leader["subcategory"] == settings.excluded_rule_subcategory), "n_no_rule")
               .when((leader["category"] == F.col("category")) & (leader["subcategory"] == F.col("subcategory")), "n_correct")
               .otherwise("n_wrong"))
    scored = votes_before(ledger).where((F.col("category") != "") & (F.col("subcategory") != "")).withColumn("outcome", outcome)
    counts = [F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n_rows"))), F.lit(0)).alias(name) for name in ("n_correct", "n_wrong", "n_tied", "n_no_rule")]
    return scored.groupBy("month").agg(F.sum("n_rows").alias("n_scored"), *counts)
