"""Bounded samples of labelled texts for the models that are fitted on the driver."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booksmith.llm.staging import staged


@dataclass(frozen=True)
class LabelledSample:
    #: The distinct texts drawn: `text`, `label`.
    texts: DataFrame
    #: How many distinct texts were drawn of each label, and how many rows of the whole table have it.
    drawn: dict[Any, int]
    rows: dict[Any, int]

    def log_odds_shift(self) -> float:
        """What to add to a two-class score fitted on the sample so that it fits the labels' true shares."""
        if len(self.rows) < 2:
            return 0.0
        first, second = sorted(self.rows)
        return math.log(self.rows[second] / self.rows[first]) - math.log(max(1, self.drawn.get(second, 0)) / max(1, self.drawn.get(first, 0)))


def labelled_sample(documents: DataFrame, rows_per_label: int, labels: DataFrame | None = None) -> LabelledSample:
    """About `rows_per_label` distinct texts of every label, or all where there are fewer.

    `documents` has the columns `text` and `label`; or `text` and `doc_id`, with the labels apart in `labels`
    (`doc_id`, `label`; of several labels of one document the greatest counts). Rows with a null are not used.
    A text is drawn by its hash, so the sample depends on neither order nor partitioning, and copies of a
    text count once. Only hashes and ids are shuffled; texts are read for what was drawn.
    """
    hashed = documents.where(F.col("text").isNotNull()).withColumn("text_hash", F.xxhash64("text"))
    if labels is None:
        hashed = hashed.select("text_hash", "label")
    else:
        known = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").alias("label"))
        hashed = hashed.select("text_hash", "doc_id").join(known, "doc_id").select("text_hash", "label")
    distinct = staged(hashed.where(F.col("label").isNotNull()).groupBy("text_hash", "label").agg(F.count("*").alias("rows")), "labelled")
    counts = distinct.groupBy("label").agg(F.count("*").alias("texts"), F.sum("rows").alias("rows")).collect()
    share = F.coalesce(*[F.when(F.col("label") == r["label"], F.lit(rows_per_label / r["texts"])) for r in counts], F.lit(0.0))
    # The draw is bounded by the rows asked for, so every task can hold its hashes.
    drawn = distinct.where(F.pmod("text_hash", F.lit(1 << 40)) / float(1 << 40) < share).select("text_hash", "label")
    texts = (documents.where(F.col("text").isNotNull()).select("text", F.xxhash64("text").alias("text_hash"))
             .join(F.broadcast(drawn), "text_hash").select("text", "label").distinct())
    found = Counter({r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()})
    return LabelledSample(texts, dict(found), {r["label"]: r["rows"] for r in counts})
