"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def _relabel(frame: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    found = parents.select(F.col("id").alias("_id"), F.col("root").alias("_root"))
    return (frame.join(found, F.col(column) == F.col("_id"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_id", "_root"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (``a``, ``b``): the smallest id that links reach.

    Each pass hooks every node to its smallest neighbour, follows the hooks to
    their ends and shrinks the graph to those ends, until no link is left.  Links
    with a NULL end and links of a node with itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")).select(
            "id", F.least("id", "root").alias("root")).checkpoint()
        while True:
            jumped = _relabel(parents.withColumn("_was", F.col("root")), "root", parents).checkpoint()
            parents = jumped.drop("_was")
            if jumped.where("root <> _was").isEmpty():
                break
        labels = parents if labels is None else _relabel(labels, "root", parents).checkpoint()
        links = _relabel(_relabel(links, "a", parents), "b", parents).where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("root"))
