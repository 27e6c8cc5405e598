"""Each document together with the text of the next one by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents that are ordered together, about, and how many such ranges there are at most.
RANGE_ROWS, MOST_RANGES = 500, 10_000


def range_of(value: Column, cuts: list) -> Column:
    """How many of the sorted cuts are at most `value`; found in two steps of about sqrt(cuts) comparisons."""
    step = max(1, int(len(cuts) ** 0.5))
    coarse = F.size(F.filter(F.array(*map(F.lit, cuts[step - 1::step])), lambda c: c <= value))
    fine = F.slice(F.array(*map(F.lit, cuts)), coarse * step + 1, F.lit(step))
    return coarse * step + F.size(F.filter(fine, lambda c: c <= value))


def with_next_text(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` (null as empty), `n_chars` and `next_text` of every document.

    The next document is the one with the next higher id; the last is followed by the first, and a
    single document by itself. Rows without an id come last, and rows that share an id follow each
    other in the order of their texts. Ranges of ids, cut at approximate quantiles, are ordered apart;
    only the first text of each range is carried over to the range before.
    """
    ranges = min(MOST_RANGES, 1 + docs.count() // RANGE_ROWS)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    cuts = sorted(set(cuts or [0]))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(range_of(F.col("doc_id"), cuts)).alias("range"))
    # At most MOST_RANGES + 2 rows from here to the join.
    least = placed.groupBy("range").agg(F.min("doc_id").alias("least_id"))
    firsts = (placed.join(F.broadcast(least.withColumnRenamed("range", "least_range")), (F.col("range") == F.col("least_range")) & F.col("doc_id").eqNullSafe(F.col("least_id")))
              .groupBy("range").agg(F.min("text").alias("first_text")))
    in_order = Window.partitionBy(F.lit(0)).orderBy("range")
    carried = firsts.select("range", F.coalesce(F.lead("first_text").over(in_order), F.first("first_text").over(in_order)).alias("carried_text"))
    following = F.lead("text").over(Window.partitionBy("range").orderBy(F.col("doc_id").asc_nulls_last(), "text"))
    return (placed.withColumn("following", following).join(carried, "range")
            .select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), F.coalesce("following", "carried_text").alias("next_text")))
