"""Interpolated modified Kneser-Ney bigram model, counted and scored in Spark.

Tasks count word pairs of their texts and Spark adds the counts up.  The model is
a folder of sorted hash arrays on shared storage: one entry per word, and one per
word pair.  Workers map the arrays into memory and search
them, so a model may be larger than a worker's memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.words import Piece, bare, pieces, words
from ingestkit.session import materialize, scratch_path

#: Texts are counted and scored in pieces of this many bytes.
_PIECE = 2 << 20
_END = np.uint64(0x656E642D6F662D74)
_BEGIN = np.uint64(0x626567696E2D6F66)
_HALF = np.uint64(32)

_WORD = np.dtype([("count", "<i8"), ("lower", "<f8"), ("total", "<i8"), ("backoff", "<f8")])


class Model(NamedTuple):
    """Where the arrays lie, and what all texts share."""

    words: str
    pairs: str
    train_tokens: int
    vocabulary: int
    unseen: float
    discounts: tuple[float, float, float]


def _tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's words and one end, the token before each, and row starts.  A
    pair is written as the upper halves of its two hashes."""
    found = words(piece)
    rows = found.rows + np.arange(len(found.rows))
    tokens = np.full(rows[-1], _END)
    tokens[np.arange(len(found.hashes)) + np.repeat(np.arange(len(rows) - 1), np.diff(found.rows))] = found.hashes
    before = np.r_[_BEGIN, tokens[:-1]]
    before[rows[:-1]] = _BEGIN
    return tokens, (before >> _HALF << _HALF) | (tokens >> _HALF), rows


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(bare(batch.column(0)), _PIECE):
            tokens, pairs, _ = _tokens(piece)
            for pair, keys in ((False, tokens), (True, pairs)):
                key, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), pair)), pa.array(key.view(np.int64)), pa.array(n)], ["pair", "key", "n"])


def _discounts(seen: list[int]) -> list[float]:
    """The discounts of counts 1, 2 and 3 or more, from how many entries were
    seen 1, 2, 3 and 4 times.  Where too few are known, half a count each."""
    if not all(seen):
        return [0.5, 0.5, 0.5]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(k + 1 - (k + 2) * y * seen[k + 1] / seen[k], 0.01), k + 0.99) for k in range(3)]


def _write_arrays(df: DataFrame, folder: str, values: np.dtype, shards: int) -> str:
    """Write rows of a long key and values as arrays sorted by unsigned key: one
    file of keys and one of values for each range of keys."""
    columns = [c for c in df.columns if c != "key"]
    shards = 1 << (shards - 1).bit_length()
    shard = F.shiftrightunsigned("key", 64 - 10).cast("int") % 1024 * shards / 1024

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        out = np.zeros(len(keys), values)
        for name in values.names or ():
            out[name] = table[name].to_numpy()
        if not values.names:
            out[:] = table[columns[0]].to_numpy()
        k = table["shard"][0].as_py()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        for kind, data in (("keys", keys[order]), ("values", out[order])):
            with store.open_output_stream(f"{path}/{k:05d}.{kind}") as file:
                file.write(data.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([len(keys)])], ["shard", "n"])

    dealt = df.withColumn("shard", F.floor(shard).cast("long"))
    dealt.groupBy("shard").applyInArrow(lambda t: pa.Table.from_batches(list(write(iter(t.to_batches()))), pa.schema([("shard", pa.int64()), ("n", pa.int64())])), "shard bigint, n bigint").write.format("noop").mode("overwrite").save()
    return folder


class _Arrays:
    """Sorted arrays of a folder, mapped into memory."""

    def __init__(self, folder: str, values: np.dtype):
        store, path = fs.FileSystem.from_uri(folder)
        names = sorted(x.path for x in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if x.path.endswith(".keys"))
        self.values = values
        self.shards = [(self._map(store, n, np.dtype("<u8")), self._map(store, n[:-4] + "values", values)) for n in names]
        self.first = np.array([k[0] for k, _ in self.shards], np.uint64)

    @staticmethod
    def _map(store: fs.FileSystem, path: str, dtype: np.dtype) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        copy = tempfile.TemporaryFile()  # has no name, so that nothing is left behind
        with store.open_input_stream(path) as file:
            while data := file.read(1 << 24):
                copy.write(data)
        copy.flush()
        return np.memmap(copy, dtype, "r")

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The values of sorted keys, zero where a key is absent."""
        found = np.zeros(len(wanted), self.values)
        cuts = np.r_[np.searchsorted(wanted, self.first), len(wanted)]
        for k, (keys, values) in enumerate(self.shards):
            part = wanted[cuts[k] : cuts[k + 1]]
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            hit = keys[at] == part
            found[cuts[k] : cuts[k + 1]][hit] = values[at[hit]]
        return found


def train(documents: DataFrame) -> Model:
    """Count all texts and write the model under the session's shared folder.
    A null text counts as empty; it still has one end."""
    spark = documents.sparkSession
    counts = documents.select("text").mapInArrow(_counts, "pair boolean, key bigint, n bigint")
    counts = materialize(counts.groupBy("pair", "key").agg(F.sum("n").alias("n")), "ngram-counts")
    tokens, pairs = counts.where("not pair").select("key", "n"), counts.where("pair").select("key", "n")
    times = lambda n, *of: [F.count_if(F.col(n) == k).alias(f"{n}{k}") for k in of]
    stated = tokens.agg(F.sum("n").alias("N"), F.count("*").alias("V")).first()
    train_tokens, vocabulary = stated["N"] or 0, stated["V"]
    one, two, more = _discounts([0, 0, 0, 0]) if not vocabulary else _discounts(list(pairs.agg(*times("n", 1, 2, 3, 4)).first()))

    # By a word's half hash: how many words it follows, and what follows it.
    after = pairs.groupBy(F.expr("key & 4294967295").alias("half")).agg(F.count("*").alias("lefts"))
    follow = pairs.groupBy(F.shiftrightunsigned("key", 32).alias("half")).agg(
        F.sum("n").alias("total"),
        (one * F.count_if(F.col("n") == 1) + two * F.count_if(F.col("n") == 2) + more * F.count_if(F.col("n") > 2)).alias("saved"),
    )
    after = materialize(after, "left-contexts")
    kinds = after.agg(F.sum("lefts").alias("all"), *times("lefts", 1, 2, 3, 4), F.count_if(F.col("lefts") > 2).alias("many")).first()
    d = _discounts([kinds[f"lefts{k}"] for k in (1, 2, 3, 4)])
    links = max(kinds["all"] or 0, 1)
    unseen = (d[0] * kinds["lefts1"] + d[1] * kinds["lefts2"] + d[2] * kinds["many"]) / links / (vocabulary + 1) if vocabulary else 1.0
    discount = F.when(F.col("lefts") == 1, d[0]).when(F.col("lefts") == 2, d[1]).otherwise(d[2])
    begin = spark.createDataFrame([(int(_BEGIN.view(np.int64)), 0)], "key bigint, n bigint")
    stats = (
        tokens.union(begin)
        .withColumn("half", F.shiftrightunsigned("key", 32))
        .join(after, "half", "left")
        .join(follow, "half", "left")
        .select(
            "key",
            F.col("n").alias("count"),
            F.coalesce((F.col("lefts") - discount) / links + unseen, F.lit(unseen)).alias("lower"),
            F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce(F.col("saved") / F.col("total"), F.lit(1.0)).alias("backoff"),
        )
    )
    folder = scratch_path(spark, "kneser-ney")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Model(
        _write_arrays(stats, f"{folder}/words", _WORD, shards),
        _write_arrays(pairs, f"{folder}/pairs", np.dtype("<i8"), shards),
        train_tokens,
        vocabulary,
        unseen,
        (one, two, more),
    )


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, n_tokens, n_known (tokens seen in
    training), base_score (log10 under add-one unigrams) and score (log10 under
    the model).  A null or empty text is one end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats, pair_counts = _Arrays(model.words, _WORD), _Arrays(model.pairs, np.dtype("<i8"))
        one, two, more = model.discounts
        for batch in batches:
            ids = bare(batch.column(0))
            for piece in pieces(bare(batch.column(1)), _PIECE // 2):
                tokens, pairs, rows = _tokens(piece)
                distinct, at = np.unique(np.r_[_BEGIN, tokens], return_inverse=True)
                word = stats.find(distinct)
                here, before = at[1:], np.r_[at[0], at[1:-1]]
                before[rows[:-1]] = at[0]
                keys, which = np.unique(pairs, return_inverse=True)
                n = pair_counts.find(keys)[which]
                lower = np.where(word["lower"] > 0, word["lower"], model.unseen)[here]
                total = word["total"][before]
                backoff = np.where(total > 0, word["backoff"][before], 1.0)
                kept = np.where(n > 2, n - more, np.where(n == 2, n - two, np.where(n == 1, n - one, 0.0)))
                chance = kept / np.maximum(total, 1) + backoff * lower
                count = word["count"][here]
                base = np.log10((count + 1) / (model.train_tokens + model.vocabulary + 1))
                sums = [np.add.reduceat(x, rows[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(piece.first, len(rows) - 1), pa.array(np.diff(rows)), *map(pa.array, sums)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def held_out_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents of a tables folder with a model of six sevenths of
    them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train(documents.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
