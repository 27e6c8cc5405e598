"""Corpus jobs bound to a folder of tables (`<name>.parquet`): one function for each operator.

Each function applies its operator with production settings to the whole table and returns digests or
scores that can be compared between runs; the operators themselves return texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booksmith.llm import contamination, disclosure, language, pages, periods, quality, repeats, simhash, spotsigs, tokens, toxicity, url_filters, whitening
from booksmith.session import table_path

ADDRESS_RULES = [url_filters.Rule(url_filters.ALLOW, "com/"), url_filters.Rule(url_filters.BLOCK, "example.com/en/"),
                 url_filters.Rule(url_filters.ALLOW, "www.example.com/en/"), url_filters.Rule(url_filters.BLOCK, "net/es/"),
                 url_filters.Rule(url_filters.BLOCK, "net/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(parts: int, held_out: int) -> Column:
    """Whether a document is held out of training: a fixed part of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))


def _known_labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """`doc_id` and `label` of the documents that may be learned from."""
    return _table(spark, tables_dir, "labels").where(~_in_fold(4, 2)).select("doc_id", F.col(label).alias("label"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    ids = _table(spark, tables_dir, "documents").select("doc_id", tokens.encode("text", _vocabulary_file()).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(tokens.decode("ids", _vocabulary_file()), 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(~_in_fold(3, 1)).select("text", F.col("lang").alias("label")))
    return (docs.select("doc_id", _in_fold(3, 1).alias("held_out"), language.identify("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the least document that it reaches over near ones."""
    found = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good text, learned from three quarters of the labels."""
    trees = quality.train(_table(spark, tables_dir, "documents"), _known_labels(spark, tables_dir, "quality"))
    return (_table(spark, tables_dir, "documents").select("doc_id", _in_fold(4, 2).alias("held_out"), quality.score("text", trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, disclosure.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal values in every document, and of the terms that reveal them."""
    found = disclosure.find_disclosures(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    values = F.filter("spans", lambda s: s["kind"] < len(disclosure.PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(disclosure.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(values), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in ten-word windows of benchmark items, and of which."""
    found = contamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of twenty or more words that occurred earlier are gone."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being toxic and its toxic spans, learned from three quarters of the labels."""
    model = toxicity.train(_table(spark, tables_dir, "documents"), _known_labels(spark, tables_dir, "toxic"))
    return (_table(spark, tables_dir, "documents").select("doc_id", _in_fold(4, 2).alias("held_out"), toxicity.detect("text", model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.spans"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of `text` and of its `edited` version, and how like the first is to that version and to `next_text`."""
    sets = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       *[spotsigs.signatures(F.col(c)).alias(f"{c}_set") for c in ("text", "edited", "next_text")])
    return sets.select("doc_id", "n_chars", "edited_sha256", spotsigs.as_text(F.col("text_set")).alias("fingerprint"), spotsigs.as_text(F.col("edited_set")).alias("edited_fingerprint"),
                       spotsigs.likeness(F.col("text_set"), F.col("edited_set")).alias("near_edited"), spotsigs.likeness(F.col("text_set"), F.col("next_text_set")).alias("near_next"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    found = _table(spark, tables_dir, "pages").select("page_id", "url", pages.main_text("html", pages.fit()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def filter_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every stored web page may be used, by its address."""
    model = url_filters.train(url_filters.labelled_addresses(spark))
    judged = url_filters.judge(_table(spark, tables_dir, "pages").select("page_id", "url"), ADDRESS_RULES, model)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """For each document its periodic runs: how many, the longest, a digest of all, and one of the text without repetitions.

    Of equally long runs the first counts, then the one with the shortest period. Without a run its fields are null.
    """
    found = docs.select("doc_id", periods.collapse_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading components of all distinct ones, scaled to unit variance.

    Entries are cut to 1/256 first, so that sums are exact. `deviation` is the squared distance from the mean,
    times the squared number of distinct vectors; it is null where it exceeds a long.
    """
    stored = _table(spark, tables_dir, "embeddings")
    levels = stored.select("vec_id", F.when(whitening.usable(F.col("embedding")), F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))).alias("levels"))
    model = whitening.fit(levels, "levels", components=4)
    apart = F.zip_with("levels", F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>"), lambda x, s: x * F.lit(model.count) - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (levels.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whiten("levels", model)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
