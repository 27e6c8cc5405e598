"""Duplicate removal that never drops an annotated row.

Rows are grouped by (txn_date, account, item, signed_amount), nulls grouping
together.  Every row with a note is kept; a group without one keeps exactly
one row.  The noted rows need no shuffle at all.  The survivor of each
unnoted group comes from an aggregation with map-side combine, so even a
group holding a large share of all rows is collapsed inside the map tasks
instead of being gathered in one task, as a ranking window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booksmith.schemas import DEDUP_KEYS


def survivor_order(columns: list[str], preferred: list[str] | None = None) -> list[str]:
    """Columns in the order that decides which unnoted duplicate survives.

    ``preferred`` come first (such as a source rank or the old id); the rest
    follow, so the choice is the same on every run and partitioning.
    """
    preferred = [c for c in (preferred or []) if c in columns]
    return preferred + [c for c in columns if c not in preferred and c not in DEDUP_KEYS]


def dedup_keep_notes(rows: DataFrame, preferred: list[str] | None = None) -> DataFrame:
    columns = rows.columns
    noted_flag = F.col("note") != ""
    noted = rows.where(noted_flag)
    order = survivor_order(columns, preferred)
    survivors = (rows.groupBy(*DEDUP_KEYS)
                 .agg(F.max(noted_flag).alias("_has_noted"),
                      F.min(F.struct(*[F.col(c) for c in order])).alias("_row"))
                 .where(~F.col("_has_noted"))
                 .select(*DEDUP_KEYS, *[F.col(f"_row.{c}").alias(c) for c in order]))
    return noted.unionByName(survivors.select(*columns))


def dedup_report(rows: DataFrame) -> DataFrame:
    """Groups of two or more rows, with how many the removal keeps and drops."""
    n_noted = F.sum((F.col("note") != "").cast("long"))
    return (rows.groupBy(*DEDUP_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"), n_noted.alias("n_noted"))
            .where(F.col("n_rows") >= 2)
            .withColumn("n_kept", F.when(F.col("n_noted") > 0, F.col("n_noted")).otherwise(F.lit(1).cast("long")))
            .withColumn("n_dropped", F.col("n_rows") - F.col("n_kept")))
