"""Allows or blocks web addresses: by listed rules where one fits, else by a learned judgement.

The judgement is a logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled addresses; `labelled_addresses` makes one, and any other with the columns `url`
and `label` (1: block) can take its place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booksmith.llm.expressions import lower_ascii

ALLOW, BLOCK = "allow", "block"
#: Words in hosts and paths of sites that corpora leave out: adult, gambling, pharmacy, spam, adverts, malware.
UNWANTED = """adult porn xxx sex nude escort camgirls casino poker bets betting slots jackpot lottery roulette pills viagra pharma meds spam ads
adserver banners clicks track tracker popunder malware warez torrent crack keygen payday replica""".split()
#: Words of sites that corpora keep; some contain an unwanted word.
WANTED = """news weather recipes library museum garden travel history science school university music sport health books city forum wiki docs blog
essex sussex adsorption roads readers heads railtrack alphabet better crackers medicine shelters gallery theatre kitchen nature""".split()
#: The most frequent letter pairs of English. Names put together from them stand for the many hosts whose name says nothing.
PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le".split()


@dataclass(frozen=True)
class Rule:
    """`prefix` is a host and the beginning of a path, as in `example.com/en/`; the rule holds for all subdomains."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, start = self.prefix.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case; empty if there is none."""
    return lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What stands between the host and a `?`, a `#` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of `prefix` and `verdict`, or null. Equally long ones count in the order given."""
    fitting = [F.when(r.fits(host, path), F.struct(F.lit(r.prefix).alias("prefix"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.prefix))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<prefix:string,verdict:string>"))


def _pieces(host: Column, path: Column) -> Column:
    """Runs of three to five characters of host and path. A dot stands before the host, and all digits count as one."""
    text = F.translate(F.concat(F.lit("."), host, path), "123456789", "000000000")
    return F.concat(*[F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)) for length in (3, 4, 5)])


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """Made-up addresses (`url`) with `label` 1 where the host holds an unwanted word, else 0.

    All words stand in hosts and paths of the same shapes, so that only the word tells the labels apart.
    """
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, PAIRS))).alias("first")).select("first", F.explode(F.array(*map(F.lit, PAIRS))).alias("second"))
    neutral = names.select(F.concat("first", "second", F.reverse("first")).alias("word"), F.lit(0).alias("label"))
    known = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(int(w in UNWANTED)).alias("label")) for w in UNWANTED + WANTED])
    shapes = F.array(*map(F.lit, ["www.%s.example.com/en/1", "%s-win.example.net/de/20", "blog.the%s.example.org/", "m.free-%s.example.com/fr/300.html",
                                  "%s-online.example.org/es/4", "my-%s-farm.example.net/index", "cheap-%s.example.com/", "%s.example.net/en/7/"]))
    return (spark.range(1).select(F.inline(known)).union(neutral).select("*", F.explode(shapes).alias("shape"))
            .select(F.concat(F.lit("https://"), F.replace("shape", F.lit("%s"), F.col("word"))).alias("url"), "label"))


def train(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Fits the regression on a small table of `url` and `label` (1: block, 0: allow); rows with a null are left out."""
    known = labelled.where(F.col("url").isNotNull() & F.col("label").isNotNull())
    pieces = known.select(_pieces(host_of(F.col("url")), path_of(F.col("url"))).alias("pieces"), F.col("label").cast("double").alias("label"))
    return Pipeline(stages=[HashingTF(numFeatures=buckets, binary=True, inputCol="pieces", outputCol="counts"),
                            LogisticRegression(featuresCol="counts", labelCol="label", regParam=1e-5, standardization=False)]).fit(pieces.coalesce(1))


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel, url: str = "url") -> DataFrame:
    """All rows and columns with `host`, `path`, `rule` (its prefix, or null) and `verdict` added.

    Columns that already have one of these names are replaced. A null address, or one without `://`, has an
    empty host and path, meets no rule and is judged by the model like any other.
    """
    parts = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = model.transform(parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("pieces", _pieces(F.col("host"), F.col("path"))))
    own = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select(*own, "host", "path", F.col("rule.prefix").alias("rule"), F.coalesce("rule.verdict", learned).alias("verdict"))
