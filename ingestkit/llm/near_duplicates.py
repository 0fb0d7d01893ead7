"""Near-duplicate documents by a chosen-path similarity join of shingle sets.

Every document becomes the set of its five-word shingles.  Documents with equal
sets are one from there on.  Each of several trees deals the sets to nodes by a
path of minwise tokens, so that sets that share three quarters of their shingles
often meet.  In a large node all are first compared with its most central set: copies
that were each edited on their own resemble their original more than each other, and
so meet over it.  This goes on while it joins many sets.  Then all sets of a node
that are still apart are compared with each other, whatever its size: texts around the same boilerplate
share most tokens, so longer paths would not part them.  Two sketches drop hopeless
pairs: one bit per token, and the parity of a set's shingles in each of many bins, which
never differs in more bins than the sets differ in shingles.  The rest are confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.components import components
from ingestkit.llm.words import bare, mix, pieces, shingles, words
from ingestkit.session import materialize

#: Independent trees, and the minwise tokens of their paths.  A
#: pair at the least similarity shares no such path once in 6,000 cases.
TREES = 16
START = 3
#: Minwise tokens of a set; paths use the first half.
TOKENS = 128
#: A node with more sets than this outside its main component is compared with one
#: of its sets first.
FEW_OUTSIDE = 32
#: Central sets are tried again while at least this share of their pairs is similar.
LEAST_GAIN = 0.1
#: The comparisons of a large node are dealt out in blocks of about so many sets.
BLOCK = 1000
#: Tokens whose bits agree in a pair worth confirming.  At a similarity of
#: 0.75, 112 of 128 do on average; fewer than 96 happen 3 times in 100,000.
LEAST_AGREEING = 96
#: Bins whose parities tell how far two sets differ, in words of 64.  Sets of up to
#: about a thousand shingles are told apart well; larger ones fill the bins.
PARITY_WORDS = 16

_SEEDS = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
_SETS = "doc_id bigint, n_shingles bigint, low bigint, high bigint, bits_a bigint, bits_b bigint, tokens array<int>, parity array<bigint>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The distinct shingles of each row, in pieces of bounded size."""
    for batch in batches:
        ids, texts = bare(batch.column(0)), bare(batch.column(1))
        for piece in pieces(texts):
            hashes, rows = shingles(words(piece))
            found = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
            yield ids.slice(piece.first, len(found)), found


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, found in _sets(batches):
        sizes = np.array([len(x) for x in found])
        full = np.flatnonzero(sizes)
        low, high = np.zeros((2, len(found)), np.uint64)
        bits = np.zeros((len(found), TOKENS), np.uint8)
        tokens = np.zeros((len(found), TOKENS), np.uint32)
        parity = np.zeros(len(found) * PARITY_WORDS, np.uint64)
        if len(full):
            every = np.concatenate(found)
            start = np.r_[0, np.cumsum(sizes[full])[:-1]]
            low[full] = np.add.reduceat(every, start)
            high[full] = np.add.reduceat(mix(every), start)
            short = (every >> np.uint64(32)).astype(np.uint32)
            bin_word = ((every >> np.uint64(6)) % np.uint64(PARITY_WORDS)).astype(np.int64)
            np.bitwise_xor.at(parity, np.repeat(np.arange(len(found)) * PARITY_WORDS, sizes) + bin_word, np.uint64(1) << (every % np.uint64(64)))
            for k in range(TOKENS):
                least = np.minimum.reduceat((short ^ _SEEDS[k]) * (_SEEDS[TOKENS + k] | np.uint32(1)), start)
                tokens[full, k] = least
                bits[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
        packed = np.packbits(bits, axis=1).view(np.int64)
        kept = np.ascontiguousarray(tokens[:, : TOKENS // 2]).view(np.int32)
        lists = [
            pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * (len(values) // max(len(found), 1)), values)
            for values in (kept.ravel(), parity.view(np.int64))
        ]
        columns = [sizes, low.view(np.int64), high.view(np.int64), packed[:, 0], packed[:, 1]]
        yield pa.RecordBatch.from_arrays(
            [ids, *(pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns), *lists],
            ["doc_id", "n_shingles", "low", "high", "bits_a", "bits_b", "tokens", "parity"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, found in _sets(batches):
        ends = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64))], ["id", "shingles"]
        )


def _alike(similarity: float) -> Column:
    """Whether the sizes, bits and parities of the sketches x and y allow the similarity."""
    differing = F.bit_count(F.expr("x.bits_a ^ y.bits_a")) + F.bit_count(F.expr("x.bits_b ^ y.bits_b"))
    apart = reduce(Column.__add__, [F.bit_count(F.expr(f"x.parity[{k}] ^ y.parity[{k}]")) for k in range(PARITY_WORDS)])
    return (
        (differing <= TOKENS - LEAST_AGREEING)
        & (F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n"))
        & (apart * (1 + similarity) <= (F.col("x.n") + F.col("y.n")) * (1 - similarity))
    )


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) worth confirming."""
    side = lambda s, sketch: sketches.select(F.col("id").alias(s), F.col("sketch").alias(sketch))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").where(_alike(similarity)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(shared >= similarity * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def _across(rows: DataFrame, joined: DataFrame, *ids: str) -> DataFrame:
    """Add the component of each id column; an id without links is its own."""
    for i in ids:
        own = joined.select(F.col("id").alias(i), F.col("component").alias(f"of_{i}"))
        rows = rows.join(own, i, "left").withColumn(f"of_{i}", F.coalesce(f"of_{i}", i))
    return rows


def _full_sets_of(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The whole shingle set of every id in the pairs (a, b)."""
    # Stored first: with its size known, Spark can send it to the texts.
    wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted-sets")
    texts = documents.join(wanted, "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_full_sets, "id bigint, shingles array<bigint>").dropDuplicates(["id"]), "shingle-sets")


def _mixed(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """The sets (path, id) of all nodes that hold more than one component, with each
    set's component, the node's main one, and how many sets are outside that."""
    rows = materialize(_across(rows, joined, "id"), "node-sets")
    parts = rows.groupBy("path", "of_id").agg(F.count("*").alias("n"))
    nodes = parts.groupBy("path").agg(F.max_by("of_id", F.struct("n", "of_id")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    return materialize(rows.join(materialize(nodes.where("outside > 0"), "mixed-nodes"), "path"), "mixed-sets")


def _every_pair(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs worth confirming among all pairs of a node's sets that are in different
    components.  The sketches come along, so that the join itself drops the rest."""
    members = members.join(sketches, "id")
    blocks = F.floor(F.col("outside") / BLOCK) + 1
    x = members.where("of_id <> main").select("path", F.pmod(F.xxhash64("id"), blocks).alias("block"), F.col("of_id").alias("of_x"), F.col("sketch").alias("x"))
    y = members.select("path", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "main", F.col("of_id").alias("of_y"), F.col("sketch").alias("y"))
    once = (F.col("of_x") != F.col("of_y")) & ((F.col("of_y") == F.col("main")) | (F.col("x.id") < F.col("y.id")))
    return x.join(y, ["path", "block"]).where(once & _alike(similarity)).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def _centres(rows: DataFrame) -> DataFrame:
    """The most central set of each node (path), as ``centre``: the one whose bits
    differ least from those that most of the node's sets have.  ``rows`` has path and
    the sketch of a set."""
    bit = lambda k: F.shiftright("sketch.bits_a", k).bitwiseAND(F.lit(1))
    usual = rows.groupBy("path").agg(F.count("*").alias("size"), *[F.sum(bit(k)).alias(f"ones_{k}") for k in range(64)]).where("size > 1")
    mask = reduce(Column.bitwiseOR, [F.shiftleft((F.col(f"ones_{k}") * 2 > F.col("size")).cast("long"), k) for k in range(64)])
    usual = materialize(usual.select("path", mask.alias("usual")), "usual-bits")
    order = F.struct(F.bit_count(F.expr("sketch.bits_a ^ usual")), F.xxhash64("sketch.id"))
    return rows.join(usual, "path").groupBy("path").agg(F.min_by("sketch.id", order).alias("centre"))


def _with_centre(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Pairs of each node's central set with its others."""
    met = rows.join(centres, "path").where("id <> centre")
    return met.select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct()


def joined_sets(documents: DataFrame, summaries: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The component of every set that is similar to another one, as (id,
    component).

    The first tree joins most sets of a wide group over one comparison each.  After
    that only sets in different components are compared, for more links within one
    would change nothing.
    """
    sketch = F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits_a", "bits_b", "parity")
    sketches = summaries.select(F.col("doc_id").alias("id"), sketch.alias("sketch"))
    tokens = summaries.select(F.col("doc_id").alias("id"), "tokens")
    roots = [F.xxhash64(F.lit(t), F.slice("tokens", 1 + t * START, START)) for t in range(TREES)]
    tree = sketches.join(tokens.select("id", roots[0].alias("path")), "id")
    seen = materialize(_likely(_with_centre(tree, _centres(tree)), sketches, similarity), "likely-pairs")
    links = materialize(_confirmed(seen, _full_sets_of(seen, documents), similarity), "found-links")
    joined = materialize(components(links), "joined")

    members, wide = _mixed(tokens.select(F.explode(F.array(*roots)).alias("path"), "id"), joined), True
    while True:
        if wide:
            apart = members.where((F.col("outside") > FEW_OUTSIDE) & (F.col("of_id") != F.col("main"))).join(sketches, "id")
            met = materialize(_with_centre(members, _centres(apart)), "central-pairs")
            likely = _likely(met, sketches, similarity)
        else:
            likely = _every_pair(members, sketches, similarity)
        likely = materialize(likely.distinct().join(seen, ["a", "b"], "left_anti"), "likely-pairs")
        seen = seen.union(likely)
        found = materialize(_confirmed(likely, _full_sets_of(likely, documents), similarity), "found-links")
        linked = found.count()
        if linked:
            links = links.union(found)
            joined = materialize(components(links), "joined")
        if not wide:
            return joined
        if linked:
            members = _mixed(members.select("path", "id"), joined)
        wide = linked >= LEAST_GAIN * met.count() > 0


def near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets' intersection is at least
    ``similarity`` of the union.  component_id is the smallest doc_id reachable
    over links, and kept marks that document.  A text without words, or null,
    has no shingles and no links.  Of documents only doc_id and text are used;
    rows that repeat a doc_id with the same text are one document.
    """
    documents = documents.select("doc_id", "text")
    every = materialize(documents.mapInArrow(_summaries, _SETS), "summaries")
    digest = ["n_shingles", "low", "high"]
    groups = every.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("doc_id"))
    groups = materialize(groups.where("doc_id is not null"), "equal-sets")
    distinct = materialize(every.join(groups, [*digest, "doc_id"], "left_semi").dropDuplicates(["doc_id"]), "distinct-sets")
    groups = _across(groups, joined_sets(documents, distinct, similarity), "doc_id").select(*digest, F.col("of_doc_id").alias("component_id"))
    return (
        every.select("doc_id", *digest)
        .join(materialize(groups, "groups"), digest, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(False)))
    )


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents of a tables folder."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
