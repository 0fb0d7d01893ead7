"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Vectors are dealt into shards of bounded size.  Median splits along the widest
dimension give leaves, each with a tight bounding box.  A query visits leaves in
order of the largest score its box allows, and stops when none can reach its kth
score.  A first search in one shard gives that bound for all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import materialize

SHARD_VECTORS = 8192
LEAF_VECTORS = 128
QUERY_BLOCK = 512

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _leaves(points: np.ndarray) -> np.ndarray:
    """An order of the points in which each run of LEAF_VECTORS is a leaf.
    Splits are by rank, so equal points never make a leaf larger."""
    order, open_parts = np.arange(len(points)), [(0, len(points))]
    while open_parts:
        a, b = open_parts.pop()
        if b - a <= LEAF_VECTORS:
            continue
        part = order[a:b]
        widest = np.argmax(np.ptp(points[part], axis=0))
        half = -(-(b - a) // (2 * LEAF_VECTORS)) * LEAF_VECTORS
        order[a:b] = part[np.argpartition(points[part, widest], half - 1)] if half < b - a else part
        if half < b - a:
            open_parts += [(a, a + half), (a + half, b)]
    return order


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int) -> pd.DataFrame:
    """The k best points of one shard for each query that reach its bound."""
    order = _leaves(points)
    ids, points = ids[order], points[order]
    starts = np.arange(0, len(points), LEAF_VECTORS)
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    limits = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    nothing = -(1 << 62)
    scores = np.full((len(queries), k), nothing)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    visits = np.argsort(-limits, axis=1, kind="stable")
    for step in range(len(starts)):
        # Every query takes its next best leaf, as long as that can matter.
        leaf = visits[:, step]
        needed = np.maximum(bound, scores[:, -1])
        active = np.flatnonzero(limits[np.arange(len(queries)), leaf] >= needed)
        if not len(active):
            break
        for one in np.unique(leaf[active]):
            rows = active[leaf[active] == one]
            span = slice(starts[one], starts[one] + LEAF_VECTORS)
            new = (queries[rows] @ points[span].T).astype(np.int64)
            own = np.broadcast_to(ids[span], new.shape)
            new = np.where(own == query_ids[rows, None], nothing, new)
            scores[rows], found[rows] = _top(np.c_[scores[rows], new], np.c_[found[rows], own], k)
    row, rank = np.nonzero((scores > nothing) & (scores >= bound[:, None]))
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": found[row, rank], "score": scores[row, rank]})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers as doubles: sums below 2 to the 53rd are exact."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other rows for every row
    that ``queries`` selects.

    Components x count as floor(256 * x), and the score is their inner product;
    ties go to the smaller vec_id.  ``vectors`` has a unique vec_id and an
    embedding.  Vectors that are null, empty or hold a null or non-finite
    component take no part; vectors of other lengths than the query's are no
    candidates.  Scores must stay below 2 to the 53rd.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    points = vectors.withColumn("is_query", F.coalesce(queries, F.lit(False))).where(sound)
    points = materialize(points.select("vec_id", "is_query", F.size("embedding").alias("length"), whole.alias("point")), "whole-vectors")

    sizes = points.groupBy("length").agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked"))
    parts = lambda n, most: F.ceil(F.col(n) / most).cast("int")
    sizes = materialize(sizes.select("length", parts("n", SHARD_VECTORS).alias("shards"), parts("asked", QUERY_BLOCK).alias("blocks")), "vector-lengths")
    dealt = points.join(sizes, "length").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards").cast("long")).cast("int"))
    candidates = dealt.select("length", "shard", "vec_id", "point")
    asked = dealt.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("blocks").cast("long")).cast("int"))
    # A block of queries starts in one shard and then visits all the others.
    home = F.pmod("block", "shards").cast("int")
    asked = materialize(asked.select("length", "shards", "block", home.alias("home"), F.col("vec_id").alias("query_id"), "point"), "queries")

    def search(keys: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and asked.num_rows:
            ids, matrix = shard["vec_id"].to_numpy(), _matrix(shard["point"])
            for first in range(0, asked.num_rows, QUERY_BLOCK):
                part = asked.slice(first, QUERY_BLOCK)
                found.append(_search(ids, matrix, part["query_id"].to_numpy(), _matrix(part["point"]), part["bound"].to_numpy(), k))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        return pa.Table.from_pandas(pd.concat(found), schema, preserve_index=False) if found else schema.empty_table()

    def visit(wanted: DataFrame) -> DataFrame:
        # One group is one shard and one block of queries, so both are bounded.
        key = ["length", "shard", "block"]
        blocks = wanted.select(*(F.col(c).alias(c) for c in key)).distinct()
        shard_side = candidates.join(blocks, ["length", "shard"])
        return shard_side.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInArrow(search, _FOUND)

    none = F.lit(-(2**63)).cast("long")
    first = materialize(visit(asked.withColumnRenamed("home", "shard").withColumn("bound", none)), "first-shard")
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(none).alias("bound"))
    rest = (
        asked.join(bounds, "query_id", "left")
        .withColumn("bound", F.coalesce("bound", none))
        .withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)")))
        .where("shard <> home")
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    return (
        first.union(visit(rest))
        .groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
    )


def top_k_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five best partners of every fiftieth vector of a tables folder."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
