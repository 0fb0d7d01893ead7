"""Mix sources to target weights by nested hash thresholds, without a sort.

Every document has a fixed hash.  A source takes all documents whose hash lies
under its threshold, so a larger target only adds documents.  Histograms of
words by source and hash bucket show in which bucket the threshold falls; only
that bucket is dealt into finer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.session import materialize

#: A hash bucket is split into this many finer ones.
BUCKETS = 4096
#: Rounds of splitting: 2 to the 48th buckets hold at most a few documents each.
LEVELS = 4
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, have the repeated ``weights`` and
    split ``share`` times all sizes.  No target exceeds ``most`` times its
    source's size; what others leave is split again by weight.  One window
    holds one narrow row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(most)
    level = F.col("limit") / F.col("weight")
    # Sources fill up in order of limit / weight.  Those before the first one
    # that stays below its limit are full, and the rest share what is left.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    per_weight = left / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full_at", level)
        .withColumn("per_weight", per_weight)
        .withColumn("place", F.row_number().over(filling))
        .withColumn("per_weight", F.min(F.when(F.col("per_weight") <= F.col("full_at"), F.struct("place", "per_weight"))).over(Window.partitionBy())["per_weight"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("per_weight"), "limit")).alias("target"))
    )


def _hash(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit("mix"))


def _times(hashed: Column) -> Column:
    """How often the plan of a document's source takes it."""
    under = F.shiftrightunsigned(hashed, 64 - (BUCKETS.bit_length() - 1) * LEVELS) < F.coalesce("plan.path", F.lit(0))
    return F.col("plan.whole") + under.cast("long")


def _sizes(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash(F.col("doc_id")).alias("hash")),
        "document-sizes",
    )


def _plan(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """One row per source: how often it is taken whole, and the threshold
    (path) under which a document is taken once more."""
    per_source = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    plan = source_targets(per_source, share, most, weights)
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = materialize(plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))

    # The threshold as a bucket path: all hashes before it are taken.
    bits = BUCKETS.bit_length() - 1
    bounds = plan.select(F.col("source").alias("bound_source"), "rest", F.lit(0).cast("long").alias("path"))
    for level in range(1, LEVELS + 1):
        path = F.shiftrightunsigned("hash", 64 - bits * level)
        inside = sizes.where("size > 0").withColumn("bucket", path)
        if level > 1:
            inside = inside.join(
                bounds, same("source", "bound_source") & (F.shiftright("bucket", bits) == F.col("path")), "left_semi"
            )
        counts = inside.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("bucket")
        counts = counts.withColumn("upto", F.sum("words").over(running)).join(bounds, same("source", "bound_source"))
        # The last bucket of the finest level is taken if that ends nearer.
        spare = F.lit(0) if level < LEVELS else F.col("words") / 2
        cut = F.col("upto") - spare > F.col("rest")
        crossing = counts.groupBy("bound_source").agg(
            F.min(F.when(cut, F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest")))).alias("cut"),
            F.max("bucket").alias("last"),
        )
        bounds = crossing.select(
            "bound_source",
            F.coalesce("cut.rest", F.lit(0.0)).alias("rest"),
            F.coalesce("cut.bucket", F.col("last") + 1).alias("path"),
        )
        bounds = materialize(bounds, "thresholds")
    plan = plan.join(bounds.drop("rest"), same("source", "bound_source"), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "path"
    )
    return materialize(plan, "mix-plan")


def mix_sources(documents: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document: doc_id, size in words, source_size, target and
    taken, the words that the mix takes from it.

    A document is taken whole, as often as its source's target holds the source
    whole, and once more if its hash is under the source's threshold.  Empty
    and null texts have size 0 and add nothing.  A source without words has
    target 0.  Only doc_id, source and text are used, and rows with one doc_id
    are taken or left together.
    """
    sizes = _sizes(documents)
    plan = _plan(sizes, share, most, weights).alias("plan")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("hash"))).alias("taken")
    )


def mixed_documents(documents: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``documents``, each as often as ``mix_sources`` takes it, with
    their own columns.  Texts without words stay out.  A document's source and
    hash decide, so texts meet only the plan, which has one row per source."""
    plan = _plan(_sizes(documents), share, most, weights).alias("plan")
    worded = documents.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("documents")
    met = worded.join(plan, F.col("documents.source").eqNullSafe(F.col("plan.plan_source")))
    row, times = F.struct(F.col("documents.*")), _times(_hash(F.col("documents.doc_id"))).cast("int")
    return met.select(F.explode(F.array_repeat(row, times)).alias("row")).select("row.*")


def mix_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents of a tables folder."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
