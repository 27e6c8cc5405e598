"""Incremental ledger refresh: each trigger folds the export files that arrived since the last one.

The stored ledger is the state.  Each trigger runs the batch refresh on the
newest committed ledger before it and on that trigger's files, and writes the
result to a folder named by the trigger's batch id; earlier folders are never
touched, so a failed trigger leaves the last ledger in place.  The stream's
checkpoint records which files each batch holds, so after a restart the
first unfinished batch is replayed with the same files and overwrites only
its own folder: no file is folded twice or skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from booksmith.plans.refresh import refresh_ledger
from booksmith.schemas import REFRESHED_COLUMNS
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings
from booksmith.sources.csv_files import read_ledger_csv
from booksmith.sources.tables import clean_ledger
from booksmith.streaming.sources import fold_exports
from booksmith.streaming.store import batch_folder, committed_batches

LEDGER_FILE = "ledger.csv"
DONE_MARKER = f"{LEDGER_FILE}/_SUCCESS"


@dataclass
class IncrementalRefresh:
    spark: SparkSession
    store: str
    initial_ledger: DataFrame
    accounts: DataFrame
    balances: DataFrame
    settings: RefreshSettings = DEFAULT_SETTINGS

    def ledger_before(self, batch_id: int) -> DataFrame:
        """The newest committed ledger written by an earlier batch, else the initial ledger."""
        earlier = [b for b in committed_batches(self.spark, self.store, DONE_MARKER) if b < batch_id]
        if not earlier:
            return self.initial_ledger
        path = f"{batch_folder(self.store, earlier[-1])}/{LEDGER_FILE}"
        return clean_ledger(read_ledger_csv(self.spark, path, REFRESHED_COLUMNS), self.settings)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        refresh_ledger(self.spark, self.ledger_before(batch_id), batch, self.accounts, self.balances,
                       output_dir=batch_folder(self.store, batch_id), settings=self.settings, replace=True)

    def current(self) -> DataFrame:
        """The stored ledger as of the last committed batch (the initial ledger if none)."""
        done = committed_batches(self.spark, self.store, DONE_MARKER)
        if not done:
            return self.initial_ledger
        return read_ledger_csv(self.spark, f"{batch_folder(self.store, done[-1])}/{LEDGER_FILE}",
                               REFRESHED_COLUMNS)


def incremental_refresh(spark: SparkSession, feed_dir: str, store: str, checkpoint: str,
                        initial_ledger: DataFrame, accounts: DataFrame, balances: DataFrame,
                        max_files_per_trigger: int | None = None,
                        settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fold every export file now in ``feed_dir`` into the stored ledger and return it.

    Runs the stream with ``availableNow``: all files present at start are
    processed (in batches of ``max_files_per_trigger`` files when given) and
    the query stops.  Call again later to fold files that arrived since.
    """
    job = IncrementalRefresh(spark, store, initial_ledger, accounts, balances, settings)
    fold_exports(spark, feed_dir, checkpoint, job.fold, max_files_per_trigger).awaitTermination()
    return job.current()
