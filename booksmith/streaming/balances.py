"""Typed balances appended to a balance store as stored pages arrive.

Extraction is stateless and narrow, so the file sink's commit log alone
makes the output exactly-once: a restarted query skips committed batches and
rewrites an unfinished one, and readers of the store see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booksmith.operators.pages import extract_balance_rows, snapshot_balances
from booksmith.streaming.sources import page_stream

SNAPSHOT_COLUMNS = ["page_id", "position", "account", "balance", "as_of"]


def stream_balance_snapshots(spark: SparkSession, pages_dir: str, store: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    rows = snapshot_balances(extract_balance_rows(page_stream(spark, pages_dir, max_files_per_trigger)), tz)
    query = (rows.select(*SNAPSHOT_COLUMNS).writeStream.format("parquet").outputMode("append")
             .option("path", store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(store)
