"""Checks on the inputs and outputs of the refresh: rows it drops, risks, drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booksmith.functions.dates import parse_date
from booksmith.functions.text import blank_text
from booksmith.schemas import DEDUP_KEYS, MONEY
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first check that holds, else null."""
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quarantine_feed_rows(raw_feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exported lines that cannot be folded in: bad date, no amount, unknown account."""
    known = accounts.select("account", F.lit(True).alias("_known"))
    joined = raw_feed.join(known, "account", "left")
    reason = first_reason(
        (parse_date(F.col("txn_date").cast("string")).isNull(), "bad_date"),
        (F.col("signed_amount").isNull(), "no_amount"),
        (F.col("_known").isNull(), "unknown_account"),
    )
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("export_file", F.col("txn_date").cast("string").alias("txn_date"), "account",
                    "description", F.col("signed_amount").cast("double").alias("signed_amount"), "reason"))


def quarantine_ledger_rows(raw_ledger: DataFrame) -> DataFrame:
    """Ledger rows that cleaning drops or damages: no id, bad date, no amount."""
    reason = first_reason(
        (F.col("id").isNull(), "no_id"),
        (parse_date(F.col("txn_date").cast("string")).isNull(), "bad_date"),
        (F.col("signed_amount").isNull(), "no_amount"),
    )
    return (raw_ledger.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", F.col("txn_date").cast("string").alias("txn_date"), "account", "item",
                    F.col("signed_amount").cast("double").alias("signed_amount"), "reason"))


def unknown_account_rows(ledger: DataFrame, feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per source and account missing from the metadata: rows, total and date span."""
    known = accounts.select("account")

    def summarise(rows: DataFrame, source: str) -> DataFrame:
        # Summed before the join, so that a busy account is one row there.
        return (rows.groupBy("account")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum("signed_amount").cast(MONEY).alias("total"),
                     F.min("txn_date").alias("first_date"),
                     F.max("txn_date").alias("last_date"))
                .join(known, "account", "left_anti")
                .select(F.lit(source).alias("source"), "account", "n_rows", "total", "first_date", "last_date"))

    return summarise(ledger, "ledger").unionByName(summarise(feed, "feed"))


def unbooked_balances(balances: DataFrame, accounts: DataFrame, ledger: DataFrame,
                      settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Reported balances that can never become an adjustment, with the reason."""
    acc = accounts.select("account", "account_type", F.lit(True).alias("_known"))
    booked = ledger.select("account").distinct().withColumn("_has_rows", F.lit(True))
    joined = balances.join(acc, "account", "left").join(booked, "account", "left")
    reason = first_reason(
        (F.col("_known").isNull(), "unknown_account"),
        (~F.coalesce(F.col("account_type").isin(*settings.reconciled_account_types), F.lit(False)),
         "not_reconcilable"),
        (F.col("_has_rows").isNull(), "no_history"),
        (F.col("balance").isNull(), "no_balance"),
    )
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("account", "balance", "as_of", "reason"))


def lagging_accounts(ledger: DataFrame, accounts: DataFrame,
                     settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Appendable accounts whose latest booked date trails the ledger's by the lookback or more."""
    latest = ledger.select(F.max("txn_date")).scalar()
    last = ledger.groupBy("account").agg(F.max("txn_date").alias("last_date"))
    appendable = accounts.where(F.col("account_type") != settings.excluded_feed_account_type) \
        .select("account", "account_type")
    behind = F.datediff(latest, F.col("last_date"))
    return (appendable.join(last, "account", "left")
            .where(F.col("last_date").isNull() | (behind >= settings.lookback_days))
            .select("account", "account_type", "last_date",
                    F.when(F.col("last_date").isNotNull(), behind).cast("int").alias("days_behind")))


ATTRIBUTES = ["account_type", "owner", "statement_day", "pay_in_full"]


def attribute_drift(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows per (account, attribute) whose stored value differs from the current metadata.

    Rows are counted per account and stored attributes before they meet the
    metadata, so a busy account is a few rows in the join.
    """
    current = accounts.select("account", *[F.col(c).alias(f"_cur_{c}") for c in ATTRIBUTES])
    stored = ledger.groupBy("account", *ATTRIBUTES).agg(F.count("*").alias("_rows"))
    joined = stored.join(current, "account", "inner")

    def differs(c: str) -> Column:
        if c in ("account_type", "owner"):
            return blank_text(F.col(c), ()) != blank_text(F.col(f"_cur_{c}"), ())
        return ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))

    counts = joined.groupBy("account").agg(*[F.sum(F.when(differs(c), F.col("_rows")).otherwise(0)).alias(c) for c in ATTRIBUTES])
    stacked = counts.unpivot("account", ATTRIBUTES, "attribute", "n_rows")
    return stacked.where(F.col("n_rows") > 0)


def missed_late_rows(feed: DataFrame, accounts: DataFrame, ledger: DataFrame,
                     settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exported transactions dated on or before the cutoff that the ledger does not hold."""
    cutoff = ledger.select(F.date_sub(F.max("txn_date"), settings.lookback_days)).scalar()
    appendable = accounts.where(F.col("account_type") != settings.excluded_feed_account_type).select("account")
    candidates = (feed.where(F.col("txn_date").isNotNull() & (F.col("txn_date") <= cutoff)
                             & F.col("signed_amount").isNotNull())
                  .groupBy("txn_date", "account", "description", "signed_amount")
                  .agg(F.count(F.lit(1)).alias("n_feed_rows"))
                  .join(appendable, "account", "left_semi")
                  .select("txn_date", "account", "description", "signed_amount", "n_feed_rows"))
    booked = ledger.select("txn_date", "account", F.col("item").alias("description"), "signed_amount")
    return candidates.join(booked, ["txn_date", "account", "description", "signed_amount"], "left_anti")


def export_overlap(feed: DataFrame) -> DataFrame:
    """Per export file, how many of its lines no earlier export delivered.

    Lines are first counted per (transaction, file) with map-side combine, so
    a transaction has at most one row per file however often it repeats; the
    first file of each transaction is then found by a window over those few
    rows, and only that file's count is new.
    """
    key = ["txn_date", "account", "description", "signed_amount"]
    per_file = feed.groupBy(*key, "exported_at", "export_file").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*key)
    first = F.min(F.struct("exported_at", "export_file")).over(w)
    marked = per_file.withColumn("_first", first).withColumn(
        "is_first", (F.col("_first.exported_at") == F.col("exported_at"))
        & (F.col("_first.export_file") == F.col("export_file")))
    return (marked.groupBy("export_file", "exported_at")
            .agg(F.sum("n").alias("n_rows"),
                 F.sum(F.when(F.col("is_first"), F.col("n")).otherwise(F.lit(0))).alias("n_new"))
            .withColumn("n_repeat", F.col("n_rows") - F.col("n_new")))


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions whose row count a refresh changed: added, removed or resized."""
    # Both sides are counted in one grouping, so every transaction is shuffled only once.
    sides = before.select(*DEDUP_KEYS, F.lit(1).alias("_before"), F.lit(0).alias("_after")) \
        .unionByName(after.select(*DEDUP_KEYS, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    return (sides.groupBy(*DEDUP_KEYS).agg(F.sum("_before").alias("n_before"), F.sum("_after").alias("n_after"))
            .where(F.col("n_before") != F.col("n_after"))
            .withColumn("change", F.when(F.col("n_before") == 0, F.lit("added"))
                        .when(F.col("n_after") == 0, F.lit("removed")).otherwise(F.lit("resized"))))


def verify_reconciled(refreshed: DataFrame, balances: DataFrame,
                      settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Booked total against reported balance for every reconcilable account after a refresh."""
    totals = (refreshed.where(F.col("account_type").isin(*settings.reconciled_account_types))
              .groupBy("account").agg(F.sum("signed_amount").cast(MONEY).alias("booked_total")))
    return (totals.join(balances.where(F.col("balance").isNotNull()).select("account", "balance"),
                        "account", "inner")
            .select("account", "booked_total", "balance",
                    (F.col("booked_total") == F.col("balance")).alias("matches")))


def estimate_rule_keys(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct rule keys and voted pairs."""
    keys = F.xxhash64("account", "item", "txn_type")
    pairs = F.xxhash64("account", "item", "txn_type", "category", "subcategory")
    return ledger.agg(F.approx_count_distinct(keys, relative_error).cast("double").alias("keys"),
                      F.approx_count_distinct(pairs, relative_error).cast("double").alias("pairs"))


def hot_items(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of the rows, with their share.

    Counting per item is an aggregation with map-side combine, so the hot
    items themselves never meet in one task; the row total is a scalar
    subquery over the same scan.
    """
    n = ledger.select(F.count(F.lit(1))).scalar()
    return (ledger.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
            .select("item", (F.col("_n") / n).cast("double").alias("share"))
            .where(F.col("share") >= min_share))


def respelled_duplicates(ledger: DataFrame) -> DataFrame:
    """Transactions booked under several spellings of an item that differ only in case or spacing."""
    folded = F.trim(F.regexp_replace(F.lower("item"), r"\s+", " "))
    # The spellings of one folded item are few, and grouping them as a set needs a single shuffle.
    return (ledger.groupBy("txn_date", "account", "signed_amount", folded.alias("folded_item"))
            .agg(F.size(F.collect_set("item")).cast("long").alias("n_spellings"), F.count("item").alias("n_rows"))
            .where("n_spellings > 1"))
