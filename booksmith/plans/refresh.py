"""The ledger refresh: fold recent exports into the master ledger.

Order matters and follows the bookkeeping rules: rules are learned from the
ledger before anything is appended, duplicates are removed after
categorising, and balances are reconciled on the deduplicated rows.

The plan is lazy up to one lineage cut: the deduplicated ledger is written
once to the shared folder and read back, because three later steps read it
(reconciliation totals, the per-date block counts of the numbering and the
final write).  Re-running those from the written table is cheaper than
re-running the joins, and a lost executor only costs the recomputation of
its own blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booksmith.operators.categorise import auto_categorise
from booksmith.operators.dedup import dedup_keep_notes
from booksmith.operators.ids import assign_ids
from booksmith.operators.ingest import admit_after, appendable_type, conform_feed, lookback_cutoff
from booksmith.operators.reconcile import reconcile
from booksmith.operators.rules import learn_rules
from booksmith.schemas import ACCOUNT_ATTRIBUTES, LEDGER_COLUMNS, REFRESHED_COLUMNS
from booksmith.session import new_output_dir
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings
from booksmith.sources.tables import account_attributes

# Row order inside one date when numbering: the workbook's natural reading order.
ID_ORDER = ["account", "item", "signed_amount", "note"]


def fold_feed(ledger: DataFrame, feed: DataFrame, accounts: DataFrame,
              settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """History plus admitted feed lines, with current account attributes.

    One inner join with the accounts table serves both sources: it drops
    rows of unknown accounts and refreshes the stored attributes of all
    history.  Feed lines additionally need an appendable account type and
    a date after the lookback cutoff.
    """
    cutoff = lookback_cutoff(ledger, settings)
    history = ledger.select(*[c for c in LEDGER_COLUMNS if c not in ACCOUNT_ATTRIBUTES]) \
        .withColumn("_source", F.lit(0))
    recent = conform_feed(feed.where(admit_after(cutoff)), settings).withColumn("_source", F.lit(1))
    attrs = account_attributes(accounts)
    joined = history.unionByName(recent).join(attrs, "account", "inner") \
        .where((F.col("_source") == 0) | appendable_type(settings))
    blanked = {c: F.coalesce(F.col(c), F.lit("")) for c, kind in joined.dtypes if kind == "string"}
    return joined.select(*[blanked[c].alias(c) if c in blanked else F.col(c)
                           for c in REFRESHED_COLUMNS], "_source")


def categorised_and_deduplicated(ledger: DataFrame, feed: DataFrame, accounts: DataFrame,
                                 settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Folded rows with blank categories filled and duplicates removed.

    Among unnoted duplicates the survivor is the ledger's row before a feed
    line, then the lowest old id; so a re-import never displaces a
    hand-set category.
    """
    rules = learn_rules(ledger, settings)
    folded = fold_feed(ledger, feed, accounts, settings)
    filled = auto_categorise(folded, rules, settings)
    return dedup_keep_notes(filled, preferred=["_source", "id"]).drop("_source")


def _folder(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as that file system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


@dataclass
class RefreshResult:
    ledger: DataFrame
    path: str


def refresh_ledger(spark: SparkSession, ledger: DataFrame, feed: DataFrame, accounts: DataFrame,
                   balances: DataFrame, output_dir: str | None = None,
                   settings: RefreshSettings = DEFAULT_SETTINGS,
                   write_csv: bool = True, replace: bool = False) -> RefreshResult:
    """Run the whole refresh and write the new ledger to a folder of its own.

    The previous ledger is never overwritten: the new one goes to
    ``output_dir`` (a fresh folder under the shared folder by default), so a
    failed run leaves the old ledger in place.  A folder that already holds a
    ledger is refused unless ``replace`` is set, as a repeated stream batch
    does with its own folder.  Returns the written ledger read back, typed,
    and the folder.
    """
    from booksmith.sources.csv_files import read_ledger_csv, write_ledger_csv

    output_dir = output_dir or new_output_dir(spark, "ledger")
    target = f"{output_dir}/{'ledger.csv' if write_csv else 'ledger.parquet'}"
    if not replace and _folder(spark, target)[0].exists(_folder(spark, target)[1]):
        raise ValueError(f"{target} already holds a ledger")
    stage_dir = new_output_dir(spark, "refresh-stage")
    categorised_and_deduplicated(ledger, feed, accounts, settings).write.parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)
    adjustments = reconcile(staged, balances, accounts, settings).withColumn("id", F.lit(None).cast("long"))
    complete = staged.unionByName(adjustments)
    numbered = assign_ids(complete, ID_ORDER, buckets=settings.id_buckets).select(*REFRESHED_COLUMNS)
    if not write_csv:
        numbered.write.mode("overwrite").parquet(target)
    else:
        write_ledger_csv(numbered, target, REFRESHED_COLUMNS)
    files, path = _folder(spark, stage_dir)
    files.delete(path, True)
    if not write_csv:
        return RefreshResult(spark.read.parquet(target), target)
    return RefreshResult(read_ledger_csv(spark, target, REFRESHED_COLUMNS), target)
