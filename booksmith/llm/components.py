"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booksmith.llm.staging import staged


def _joined_to_least(links: DataFrame) -> DataFrame:
    """Every link of a node together with the node's least neighbour.

    The least neighbour is an aggregate joined back, not a window, so a node with very many links is
    combined in the map tasks and its join partition can be split.
    """
    return links.join(links.groupBy("node").agg(F.min("other").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Gives every linked node the least node that it can reach.

    `links` has two columns of one orderable type, in any order and with repeats; rows with a null
    are ignored. Returns one row per node that has a link to another, roots included: `node`, `root`. The links are
    rewired in turn towards the least neighbour among all and among the smaller neighbours of each
    node, until every component is a star around its root; that takes about log(size) rounds.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = staged(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        wide = (_joined_to_least(both).where("other > node")
                .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        near = _joined_to_least(staged(wide, "links"))
        stars = staged(near.select("node", F.col("least").alias("other"))
                       .unionByName(near.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other")))
                       .distinct(), "links")
    rooted = stars.select("node", F.col("other").alias("root"))
    return rooted.unionByName(rooted.select(F.col("root").alias("node"), "root").distinct())
