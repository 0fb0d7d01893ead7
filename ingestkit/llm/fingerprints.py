"""Bottom-k sketches of shingle hashes as document fingerprints.

A sketch holds the k smallest distinct hashes of a text's five-word shingles, in
order.  The sketch of several parts' shingles is the merge of the parts'
sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5
_RANGE = float(1 << 64)


def sketch(text: Column, k: int = K) -> Column:
    """The k smallest shingle hashes.  A text with fewer than five words counts
    as one shingle; without words, or null, it has an empty sketch."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
        smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
        return F.when(F.size(words) > 0, smallest).otherwise(F.array().cast("array<bigint>"))

    # A one-element transform evaluates the word list once.
    return F.transform(F.array(found), of)[0]


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    top = (F.element_at(a, -1).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / top)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the union's shingles that both have, 0 to 1.  Two
    empty sketches are alike."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1."""
    alike = resemblance(a, b, k)
    common = alike * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / distinct_shingles(a, k), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """Sixteen hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprints(documents: DataFrame, k: int = K) -> DataFrame:
    """One row per document: doc_id, sketch, and the estimated number of
    distinct shingles.  A null text counts as empty."""
    return documents.select("doc_id", sketch(F.col("text"), k).alias("sketch")).withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def _range_starts(documents: DataFrame) -> list[int]:
    """Where ranges of doc_id begin that hold about equally many documents; at
    most four numbers per shuffle partition."""
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").where("doc_id is not null").repartitionByRange(ranges, "doc_id")
    starts = ids.withColumn("part", F.spark_partition_id()).groupBy("part").agg(F.min("doc_id").alias("start"))
    return sorted(r.start for r in starts.collect()) or [0]


def edited_fingerprints(documents: DataFrame, k: int = K) -> DataFrame:
    """Compare every document with an edited copy of it and with the next one.

    The edited text has its last half replaced by as many code points from the
    start of the next document in doc_id order, or by all it has; the first
    document follows the last.  Needs unique doc_id; a null text counts as empty.

    Texts move once, into ranges of doc_id that are ordered one by one.  The first
    document of each range also visits the end of the range before it.
    """
    starts = _range_starts(documents)
    part = F.greatest(F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("doc_id"))), F.lit(1)) - 1
    before = F.pmod(F.col("part") - 1, F.lit(len(starts)))
    own, visit = F.struct("part", F.lit(False).alias("visits")), F.struct(before.alias("part"), F.lit(True).alias("visits"))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part")).select(
        "doc_id", "text", F.explode(F.when(F.col("doc_id").isin(starts), F.array(own, visit)).otherwise(F.array(own))).alias("place")
    )
    order = Window.partitionBy("part").orderBy("visits", "doc_id")
    length = F.char_length("text")
    edited = F.expr("concat(left(text, n_chars - n_chars div 2), left(next_text, n_chars div 2))")
    return (
        placed.select("doc_id", "text", "place.*")
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("n_chars", length)
        .withColumn("edited", F.when(F.col("visits"), F.lit("")).otherwise(edited))
        .select("part", "visits", "doc_id", F.col("n_chars").cast("long").alias("n_chars"), sketch(F.col("text"), k).alias("sketch"), F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("edited"), k).alias("edited_sketch"))
        .withColumn("next_sketch", F.lead("sketch").over(order))
        .where(~F.col("visits"))
        .select("doc_id", "n_chars", "sketch", "next_sketch", "edited_sha256", "edited_sketch")
    )


def edited_fingerprints_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents of a tables folder and of edited copies."""
    found = edited_fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
