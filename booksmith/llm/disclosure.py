"""Personal data in texts: the values themselves, and the terms that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A name or place that keeps
occurring beside such a value reveals it even where the value is removed. How much a term reveals is
estimated over the corpus: its pointwise mutual information with the value, as a share of the value's
own information. Terms above a threshold are protected like the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.expressions import let, lower_ascii
from booksmith.llm.sizes import broadcast_if_small
from booksmith.llm.staging import staged

#: Each kind's pattern. Possessive repeats and look-behinds keep the scan linear and change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can hold no match.
_SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A span's `kind` is the position in this list.
KINDS = [*PATTERNS, "term"]
SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"
#: Characters on either side of a value in which terms are looked for, and those that tell contexts apart.
CONTEXT_CHARS, NEAREST_CHARS = 60, 12


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(short, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, pattern: Column, kind: str) -> Column:
    """The valid matches of a pattern; each starts where the text before it and earlier matches end."""
    def located(found: Column) -> Column:
        nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["before"])
            end = start + F.length(part["value"])
            span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value")))
            return F.struct(end.alias("at"), F.when(_valid(kind, part["value"]), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        # The part after the last match has no value and is left out.
        parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("before"), found.alias("value"))
        return F.when(F.size(found) > 0, F.aggregate(parts, nothing, step)["spans"]).otherwise(F.array().cast(SPANS))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), located)


def value_spans(text: Column) -> Column:
    """The personal values of a whole text by start, then kind; offsets in characters, end exclusive.

    Matches are leftmost and don't overlap others of their kind. IP parts are at most 255, cards have 12
    to 19 digits and pass the Luhn check, phones have 9 to 15 digits. A null text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    found = [F.when(F.contains(whole, F.lit(_SIGNS[k])), _spans(whole, F.lit(p), k)).otherwise(F.array().cast(SPANS)) for k, p in PATTERNS.items()]
    return F.sort_array(F.concat(*found), asc=True)


def _terms(text: Column) -> Column:
    """The distinct words of three or more characters, in lower case for A-Z."""
    return F.array_distinct(F.filter(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: F.length(w) >= 3))


def revealing_terms(docs: DataFrame, least_share: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """Terms (column `term`) that reveal at least `least_share` of some value's information.

    `docs` has `doc_id` and `text`. A term counts only if it stands beside the value in
    `least_contexts` places that differ in their nearest characters or in the whole text around them. A
    signature thus counts once for every letter that ends with it, but copies of one text count once.
    """
    text = F.coalesce("text", F.lit(""))

    def context(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)).cast("int") + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)).cast("int"))
        after = F.substring(text, span["end"].cast("int") + 1, F.lit(CONTEXT_CHARS))
        nearest = F.xxhash64(F.right(before, F.lit(NEAREST_CHARS)), F.left(after, F.lit(NEAREST_CHARS)))
        return F.struct(span["value"].alias("value"), nearest.alias("nearest"), _terms(F.concat_ws(" ", before, after)).alias("terms"))

    beside = staged(docs.select("doc_id", value_spans(F.col("text")).alias("spans"), "text").where(F.size("spans") > 0)
                    .select("doc_id", F.xxhash64("text").alias("whole"), F.inline(F.transform("spans", context))), "values")
    pairs = (beside.select("doc_id", "value", "whole", "nearest", F.explode("terms").alias("term")).groupBy("value", "term")
             .agg(F.count_distinct("whole", "nearest").alias("contexts"), F.count_distinct("doc_id").alias("together")).where(F.col("contexts") >= least_contexts))
    value_docs = beside.groupBy("value").agg(F.count_distinct("doc_id").alias("value_docs"))
    beside_docs = beside.select("doc_id", F.explode("terms").alias("term")).groupBy("term").agg(F.count_distinct("doc_id").alias("beside_docs"))
    own = -F.log(F.col("value_docs") / F.lit(docs.count()))

    def telling(term_docs: str) -> Column:
        return (own > 0) & (F.log(F.col("together") / F.col(term_docs)) + own >= least_share * own)

    # A term stands in no fewer documents than it does beside values, so common words go without being counted.
    pairs = staged(pairs.join(value_docs, "value").join(beside_docs, "term").where(telling("beside_docs")), "pairs")
    if pairs.isEmpty():
        return pairs.select("term")
    wanted = broadcast_if_small(staged(pairs.select("term").distinct(), "terms"))
    term_docs = docs.select(F.explode(_terms(F.col("text"))).alias("term")).join(wanted, "term").groupBy("term").agg(F.count("*").alias("term_docs"))
    return pairs.join(term_docs, "term").where(telling("term_docs")).select("term").distinct()


def find_disclosures(docs: DataFrame, least_share: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """The rows and columns of `docs` (with `doc_id` and `text`), and `spans`: values and revealing terms.

    A term that overlaps a value isn't listed. A `spans` column that `docs` already has is replaced.
    Null and empty texts have no spans; repeated rows stay repeated.
    """
    terms = staged(revealing_terms(docs, least_share, least_contexts), "revealing")
    values = value_spans(F.col("text"))
    if terms.isEmpty():
        return docs.withColumn("spans", values)
    place = F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id")
    holders = (docs.select(place[0].alias("_one"), place[1].alias("_two"), F.explode(_terms(F.col("text"))).alias("_term"))
               .join(broadcast_if_small(terms.withColumnRenamed("term", "_term")), "_term").groupBy("_one", "_two").agg(F.collect_set("_term").alias("_terms")))
    holders = broadcast_if_small(staged(holders, "holders"))
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
    pattern = F.concat(F.lit(f"(?<!{word}|[A-Z])(?:"), F.array_join("_terms", "|"), F.lit(f")(?!{word}|[A-Z])"))

    def both(base: Column) -> Column:
        named = F.filter(_spans(lower_ascii(F.col("text")), pattern, "term"), lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
        return F.sort_array(F.concat(base, named))

    keyed = docs.withColumns({"_one": place[0], "_two": place[1]})
    return (keyed.join(holders, ["_one", "_two"], "left")
            .withColumn("spans", F.when(F.col("_terms").isNull(), values).otherwise(let(values, both)))
            .drop("_one", "_two", "_terms"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind, such as `[EMAIL]`; null stays null.

    Where spans overlap, the earlier one's name stands for both.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        name = F.when(span["start"] >= state["at"], F.element_at(names, span["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["text"], between, name).alias("text"))

    cleaned = let(F.aggregate(spans, start, step), lambda s: F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)
