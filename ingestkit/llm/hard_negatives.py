"""Hard negatives for contrastive training: rows of another label that score close
to an anchor's positives.

Every vector is rotated and stored as signs, one bit per dimension, with the
alignment of those signs and the vector.  What the signs leave over is coded
the same way, several times.  Counting common bits estimates an inner product, and
by Cauchy-Schwarz the rest can add at most the product of the two lengths.  Only rows
whose interval can still matter are scored with whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import materialize

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these hundredths of the positive's.
LEAST_SHARE, MOST_SHARE = 30, 90
#: Sign codes of each vector; each one leaves about 0.6 of the length before it.
CODES = 8
#: So many codes are read before any row is ruled out.
CODES_AT_ONCE = 3
#: Anchors are rotated too, and rounded to so many bits.
ANCHOR_BITS = 8
#: Vectors or anchors that one task holds at once, at most and (for small tables) at least.
MOST_VECTORS, LEAST_VECTORS = 65536, 2048

_CODED = "vec_id bigint, label bigint, is_anchor boolean, point array<int>, codes array<bigint>, aligned array<double>"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as 64-bit words."""
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 8), np.uint8)
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words[..., : packed.shape[-1]] = packed
    return words.view("<u8")


def encode(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sign codes of each row (rows, codes, words) and their alignments: the
    inner products with the signs as vectors of length one."""
    unit = 1 / np.sqrt(points.shape[1])
    rest, codes, aligned = points, [], []
    for _ in range(CODES):
        rest = rest @ rotation(points.shape[1])
        signs = np.where(rest >= 0, unit, -unit)
        along = (rest * signs).sum(axis=1)
        rest = rest - along[:, None] * signs
        codes.append(_pack(signs > 0))
        aligned.append(along)
    return np.stack(codes, axis=1), np.stack(aligned, axis=1)


class Shard(NamedTuple):
    """Vectors of whole numbers with their codes (codes, words, rows), the number
    of bits in each and their alignments (codes, rows), and squared lengths."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    codes: np.ndarray
    ones: np.ndarray
    aligned: np.ndarray
    squares: np.ndarray

    def of_label(self, label: int) -> Shard:
        rows = self.labels == label
        return Shard(*(part[rows] if part is self.points else part[..., rows] for part in self))


def shard_of(ids: np.ndarray, labels: np.ndarray, points: np.ndarray, codes: np.ndarray, aligned: np.ndarray) -> Shard:
    codes = np.ascontiguousarray(codes.transpose(1, 2, 0))
    squares = np.einsum("ij,ij->i", points, points, dtype=np.float64)
    return Shard(ids, labels, points, codes, np.bitwise_count(codes).sum(axis=1, dtype=np.int32), np.ascontiguousarray(aligned.T), squares)


def _common_bits(code: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """For each row, the sum of the anchor's values where the row has a bit."""
    total = np.zeros(code.shape[1], np.int32)
    for plane in planes[::-1]:
        total <<= 1
        for word, wanted in zip(code, plane):
            total += np.bitwise_count(word & wanted)
    return total


def candidates(anchor: np.ndarray, shard: Shard, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> np.ndarray:
    """Those of the allowed rows that can be among the k with the highest inner
    product inside one of the windows (lowest and highest score)."""
    size, shift = len(anchor), 2 ** (ANCHOR_BITS - 1)
    length = np.linalg.norm(anchor)
    rows, turned = slice(None), anchor
    squares, estimate, slack = shard.squares, 0.0, 1e-3
    left = squares
    for level in range(CODES):
        turned = turned @ rotation(size)
        step = max(np.abs(turned).max(), 1e-9) / (shift - 1)
        rounded = np.rint(turned / step).astype(np.int64)
        planes = _pack((rounded + shift) >> np.arange(ANCHOR_BITS)[:, None] & 1)
        aligned = shard.aligned[level][rows]
        signed = 2 * (_common_bits(shard.codes[level][:, rows], planes) - shift * shard.ones[level][rows]) - rounded.sum()
        estimate = estimate + aligned * (signed * (step / np.sqrt(size)))
        left = left - aligned**2
        slack = slack + np.linalg.norm(turned - rounded * step) * np.abs(aligned)
        if level < CODES_AT_ONCE - 1:
            continue
        # What the codes leave over, and what rounding the anchor lost; the small
        # terms are far above the rounding errors of the sums.
        width = length * np.sqrt(np.maximum(left, 0) + 1e-9 * squares) + slack
        least, most = estimate - width, estimate + width
        wanted = np.zeros(len(estimate), bool)
        for lowest, highest in windows:
            certain = least[allowed & (least >= lowest) & (most <= highest)]
            if len(certain) >= k:
                lowest = max(lowest, np.partition(certain, -k)[-k])
            wanted |= (most >= lowest) & (least <= highest)
        kept = np.flatnonzero(wanted & allowed)
        rows = kept if isinstance(rows, slice) else rows[kept]
        allowed, squares, estimate, left, slack = (part[kept] for part in (allowed, squares, estimate, left, slack))
    return rows


def best(anchor: np.ndarray, shard: Shard, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window, the ids and scores of its k best rows, ties to the smaller id."""
    rows = candidates(anchor, shard, allowed, windows, k)
    scores = (shard.points[rows].astype(np.float64) @ anchor).astype(np.int64)
    order = np.lexsort((shard.ids[rows], -scores))
    ids, scores = shard.ids[rows[order]], scores[order]
    for number, (lowest, highest) in enumerate(windows):
        inside = np.flatnonzero((scores >= lowest) & (scores <= highest))[:k]
        yield number, ids[inside], scores[inside]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("point").to_pylist()
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        for length in np.unique(lengths):
            own = batch.filter(pa.array(lengths == length))
            codes, aligned = encode(_matrix(pa.chunked_array([own.column("point")])).astype(np.float64))
            rows = [list(codes.reshape(len(own), -1).view(np.int64)), list(aligned)]
            types = [pa.list_(pa.int64()), pa.list_(pa.float64())]
            coded = [pa.array(column, kind) for column, kind in zip(rows, types)]
            yield pa.RecordBatch.from_arrays([*own.columns, *coded], names=[*own.schema.names, "codes", "aligned"])


def _search(shard: pa.Table, anchors: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The k best rows of a shard for each anchor and window."""
    found = []
    if shard.num_rows and anchors.num_rows:
        ids, labels, points = shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["point"])
        codes = _matrix(shard["codes"]).view(np.uint64).reshape(len(ids), CODES, -1)
        held = shard_of(ids, labels, points, codes, _matrix(shard["aligned"]))
        by_label: dict[int, Shard] = {}
        queries = _matrix(anchors["point"]).astype(np.float64)
        for anchor_id, label, query, windows in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), queries, anchors["windows"].to_pylist()):
            if same_label and label not in by_label:
                by_label[label] = held.of_label(label)
            part = by_label[label] if same_label else held
            allowed = part.ids != anchor_id if same_label else part.labels != label
            for number, near, scores in best(query, part, allowed, [(w["lowest"], w["highest"]) for w in windows], k):
                found.append((np.full(len(near), anchor_id), np.full(len(near), number, np.int32), near, scores))
    if not found:
        return _FOUND.empty_table()
    return pa.table([np.concatenate(column) for column in zip(*found)], schema=_FOUND)


class _Grid(NamedTuple):
    """Vectors dealt into shards and anchors into blocks, each of bounded size."""

    coded: DataFrame
    shards: int
    blocks: int

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The k best rows for each anchor and window.  Anchors go to all shards;
        a vector is copied only if the anchors fill several blocks."""
        key = ["length", "shard", "block"]
        deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
        every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        length = F.size("point").alias("length")
        vectors = self.coded.select("vec_id", "label", "point", "codes", "aligned", length, deal(self.shards, 0).alias("shard"), every(self.blocks).alias("block"))
        own = [F.col(c).alias(c) for c in ("vec_id", "label", "point", "windows")]
        asked = anchors.select(*own, length, deal(self.blocks, 1).alias("block"), every(self.shards).alias("shard"))
        run = lambda shard, block: _search(shard, block, same_label, k)
        found = vectors.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(run, "anchor_id bigint, window int, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _grid(coded: DataFrame) -> _Grid:
    size = coded.agg(F.count("*").alias("vectors"), F.count_if("is_anchor").alias("anchors")).first()
    tasks = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = min(MOST_VECTORS, max(LEAST_VECTORS, -(-size["vectors"] // tasks)))
    parts = lambda rows, most: max(1, -(-rows // most))
    return _Grid(coded, parts(size["vectors"], each), parts(size["anchors"], MOST_VECTORS))


def mine(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components x count as floor(256 * x), and a score is their inner product.  The
    positives of an anchor are its best other rows of the same label.  Each
    positive's negatives are the best rows of other labels that score between 30 and
    90 hundredths of it.  Ties go to the smaller vec_id; there can be fewer rows,
    or none.

    ``vectors`` has vec_id, embedding and label, and ``anchors`` selects rows of it.
    Rows with a null label, or a vector that is null, empty or holds a null or
    non-finite component take no part; neither do vectors of other lengths than
    the anchor's.  Of rows that share a vec_id the one with the smallest label, then
    vector, counts.  Scores must stay below 2 to the 53rd.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite)
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("int"))
    rows = vectors.where(sound).select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"), point.alias("point")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    coded = materialize(rows.mapInArrow(_encode_batches, _CODED), "coded-vectors")
    grid = _grid(coded)

    window = lambda lowest, highest: F.struct(lowest.cast("double").alias("lowest"), highest.cast("double").alias("highest"))
    asked = coded.where("is_anchor")
    unlimited = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = grid.search(asked.withColumn("windows", unlimited), True, positives)
    hit = F.struct(F.col("rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = materialize(near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(hit)).alias("hits")), "positives")

    share = lambda hit, hundredths: hit["positive_score"] * hundredths / 100
    windows = F.transform("hits", lambda h: window(F.ceil(share(h, LEAST_SHARE)), F.floor(share(h, MOST_SHARE))))
    asked = asked.join(near, F.col("vec_id") == F.col("anchor_id")).withColumn("windows", windows)
    hard = grid.search(asked, False, negatives)
    pairs = near.select(F.col("anchor_id").alias("of_anchor"), F.posexplode("hits").alias("number", "hit"))
    return hard.join(pairs, (F.col("anchor_id") == F.col("of_anchor")) & (F.col("window") == F.col("number"))).select(
        "anchor_id", "hit.positive_id", "rank", F.col("vec_id").alias("negative_id"), "hit.positive_score", F.col("score").alias("negative_score")
    )
