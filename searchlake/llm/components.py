"""Connected components of a link table, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.sources.workspace import stored


def _toward_least(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Re-link every ``b`` of a node ``a`` to the least node around ``a``. The
    least is a partial aggregate joined back, so a node with very many links is
    never gathered in one task."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least, "a")
    moved = moved.where(F.col("b") > F.col("a")) if keep_larger_only else moved
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``): the
    root is the least node reachable. Self-links and repeated links don't
    matter; an empty table gives an empty result.

    Each round links nodes to the least node near them, first from the smaller
    side, then from the larger, and stores the links in the shared folder. The
    rounds end when the links are stars around the roots; their number grows
    with the logarithm of the longest chain."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_toward_least(_toward_least(both, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
