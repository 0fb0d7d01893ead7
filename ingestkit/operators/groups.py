"""Groups of linked values, found by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.session import materialize


def _fingerprint(edges: DataFrame):
    """Changes whenever the set of edges does."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def linked_groups(links: DataFrame) -> DataFrame:
    """Give every value in ``links`` (a, b) the smallest value it is linked with,
    directly or through others, as (member, least).

    Values may have any type that can be sorted, structs included, and are never
    NULL.  Each round hangs a value's larger neighbours, then its smaller ones, on the
    least of them, until every group is a star around its least value.  Values
    linked only with themselves, and least values, are no members.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        edges = materialize(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(moved.union(least).distinct(), "links")
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("a").alias("member"), F.col("b").alias("least"))
