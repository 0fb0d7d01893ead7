"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Give every id in ``links`` (a, b) the smallest id it is linked with,
    directly or over others, as (id, component).

    In each round every id moves to that of its neighbours and itself with most
    links, and the links move along, so that a star shrinks to its centre at
    once.  A hash that changes with the round decides ties, so that a long chain
    shrinks by a constant factor each time.  Ids without a link to
    another id are not in the result; null ids and self links are ignored.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    moved, rounds = None, 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        degrees = both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("links"))
        rank = F.struct("links", F.xxhash64("b", F.lit(rounds)).alias("h"), "b")
        reached = both.join(degrees, "b").select("a", rank.alias("r")).union(degrees.select("b", rank))
        target = reached.groupBy(F.col("a").alias("id")).agg(F.max("r").alias("to"))
        target = materialize(target.select("id", F.col("to.b").alias("to")), "moves")
        if moved is None:
            moved = target.select("id", F.col("to").alias("root"))
        else:
            moved = moved.join(target.withColumnsRenamed({"id": "root"}), "root", "left").select(
                "id", F.coalesce("to", "root").alias("root")
            )
        edges = (
            edges.join(target.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(target.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = materialize(edges, "links")
        rounds += 1
    if moved is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    moved = materialize(moved, "roots")
    least = materialize(moved.groupBy("root").agg(F.min("id").alias("component")), "components")
    return moved.join(least, "root").select("id", "component")
