"""Cleans the corpus step by step: each stage works on what the one before it kept.

Every stage is a function of the session, the documents so far and the folder of tables. `run` writes
each stage's result to the shared folder and reads it back, so a lost executor repeats one stage at
most, and the number of files follows from the data of each stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booksmith.llm import contamination, disclosure, language, simhash, tokens
from booksmith.llm.staging import staged
from booksmith.session import table_path


def _row_key() -> Column:
    """Tells documents apart that share an id, or have none, but not repeated rows. Rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64("text").alias("text_hash"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets `lang` to the language found in the text; documents without a recognisable one go.

    The model learns from the languages that the documents already have. Null texts and texts without a
    letter go; repeated rows stay repeated. An empty table, or one without any known language, gives no rows.
    """
    model = language.train(docs.select("text", F.col("lang").alias("label")))
    found = docs.withColumn("_found", language.identify("text", model))
    return found.where(~F.col("_found.rejected")).withColumn("lang", F.col("_found.language")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates, once if its row is repeated.

    Documents without an id stay if nothing with an id is near them. Different texts that share an id are
    different documents. All texts that are null or have no words form one group.
    """
    keyed = docs.withColumn("_key", _row_key())
    groups = simhash.near_duplicate_groups(keyed, shingle_words=3, max_bits=3, id_column="_key")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a ten-word window of a benchmark item.

    Null texts hold none and stay, as do repeated rows. Another text under the id of a dropped one stays too.
    """
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = contamination.find_passages(docs, items, window=10)
    dropped = found.select(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_hash").alias("_key")).distinct()
    return docs.withColumn("_key", _row_key()).join(dropped, "_key", "left_anti").select(docs.columns)


def protect_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal values, and the terms that reveal them, by the name of their kind.

    Every row stays, repeated ones too; `n_chars` is counted anew.
    """
    found = disclosure.find_disclosures(docs)
    cleaned = found.withColumn("text", disclosure.sanitise(F.col("text"), F.col("spans")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left; null and empty texts have none."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (docs.select("doc_id", "lang", "source", tokens.encode("text", vocabulary).alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", protect_personal_data),
    ("tokens", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes the whole `documents` table through all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
