"""A ledger kept in parts by calendar month, to which rows are only ever added.

Every addition goes to a folder of its own, with one part for each month that it touches; rows without a
date have a part too. The ledger is all finished additions together. Files that are there stay as they
are, and an addition that fails is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booksmith.schemas import LEDGER_COLUMNS, LEDGER_FIELDS
from booksmith.streaming.store import batch_folder, committed_batches, last_batch

_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LEDGER_FIELDS] + [T.StructField("month", T.DateType())])


def add_rows(rows: DataFrame, store: str) -> None:
    """Adds ledger rows as one addition."""
    parts = rows.select(*LEDGER_COLUMNS, F.trunc("txn_date", "month").alias("month"))
    parts.write.partitionBy("month").parquet(batch_folder(store, last_batch(rows.sparkSession, store) + 1))


def read_months(spark: SparkSession, store: str) -> DataFrame:
    """The ledger's rows with their `month`; a filter on it skips the files of other months."""
    folders = [batch_folder(store, b) for b in committed_batches(spark, store, "_SUCCESS")]
    if not folders:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).option("basePath", store).parquet(*folders).select(*LEDGER_COLUMNS, "month")
