"""Text quality by a factorisation machine.

A text's features are its hashed words and ranges of statistics of its structure
and length.  Every pair of features interacts through low-rank factors, and the
sum over all pairs takes linear time: half of the squared sum less the sum of
squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.samples import held_out, labelled_sample, with_labels
from ingestkit.llm.words import Piece, bare, pieces, words

WORD_FEATURES = 1 << 14
RANGES = 12
FACTORS = 6
EPOCHS = 12
TRAINING_TEXTS = 4000

_KIND = np.zeros(256, np.int64)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[33:127] = 1
_KIND[48:58] = 2
_KIND[65:91] = 3
_KIND[97:123] = 4
_KIND[128:] = 5
_KINDS = 6


class Machine(NamedTuple):
    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _statistics(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, where each text's words begin, and each text's statistics:
    length, shares of kinds of characters, words and lines, and repetition."""
    found = words(piece)
    n = len(piece.offsets) - 1
    row = np.repeat(np.arange(n), np.diff(piece.offsets))
    size = np.maximum(np.diff(piece.offsets), 1)
    kinds = np.bincount(row * _KINDS + _KIND[piece.data], minlength=n * _KINDS).reshape(n, _KINDS) / size[:, None]
    lines = np.bincount(row[piece.data == 10], minlength=n)
    count = np.diff(found.rows)
    of_word = np.repeat(np.arange(n), count)
    again = np.r_[False, (found.hashes[1:] == found.hashes[:-1]) & (of_word[1:] == of_word[:-1])] if len(of_word) else np.zeros(0, bool)
    different = np.unique((of_word.astype(np.uint64) << np.uint64(40)) | (found.hashes >> np.uint64(24)))
    distinct = np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=n)
    last = piece.data[found.end - 1] if len(found.end) else np.zeros(0, np.uint8)
    marked = np.bincount(of_word[_KIND[last] == 1], minlength=n)
    words_n = np.maximum(count, 1)
    statistics = np.c_[
        np.log1p(size), kinds, lines / size, size / words_n, np.bincount(of_word[again], minlength=n) / words_n, distinct / words_n, marked / words_n
    ]
    return (found.hashes >> np.uint64(50)).astype(np.int64), found.rows, statistics


def _ranges(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One feature per statistic: the range that it lies in."""
    inside = np.stack([np.searchsorted(e, s, "right") for e, s in zip(edges, statistics.T)], 1)
    return WORD_FEATURES + np.arange(len(edges)) * RANGES + inside


def _sum(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        out[full] = np.add.reduceat(values, rows[full], axis=0)
    return out


def _forward(hashed: np.ndarray, rows: np.ndarray, ranges: np.ndarray, m: Machine) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of label 1, the factor sums, and the value of each word's feature;
    a text's words weigh one statistic together."""
    value = 1 / np.maximum(np.diff(rows), 1)
    factors = m.factors[hashed]
    sums = _sum(factors, rows) * value[:, None] + m.factors[ranges].sum(1)
    squares = _sum((factors**2).sum(1), rows) * value**2 + (m.factors[ranges] ** 2).sum((1, 2))
    linear = m.bias + _sum(m.weights[hashed], rows) * value + m.weights[ranges].sum(1)
    return 1 / (1 + np.exp(-np.clip(linear + ((sums**2).sum(1) - squares) / 2, -30, 30))), sums, value


def fit(texts: pa.Array, labels: list[int], epochs: int = EPOCHS) -> Machine:
    """Learn from whole texts labelled 1 or 0, by adaptive gradient steps."""
    y = np.array([float(x == 1) for x in labels])
    parts = [_statistics(p) for p in pieces(texts)]
    statistics = np.concatenate([p[2] for p in parts]) if parts else np.zeros((1, 12))
    edges = np.quantile(statistics, np.arange(1, RANGES) / RANGES, axis=0).T
    rate = (y.sum() + 0.5) / (len(y) + 1)
    size = WORD_FEATURES + len(edges) * RANGES
    rng = np.random.default_rng(0)
    m = Machine(edges, float(np.log(rate / (1 - rate))), np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    square = np.full((size, 1 + FACTORS), 1e-4)
    done = np.cumsum([0, *(len(p[2]) for p in parts)])
    for _ in range(epochs):
        for (hashed, rows, stats), first in zip(parts, done):
            for a in range(0, len(stats), 128):
                b = min(a + 128, len(stats))
                own, cut = hashed[rows[a] : rows[b]], rows[a : b + 1] - rows[a]
                ranges = _ranges(stats[a:b], edges)
                chance, sums, value = _forward(own, cut, ranges, m)
                miss = (chance - y[first + a : first + b]) / (b - a)
                row = np.r_[np.repeat(np.arange(b - a), np.diff(cut)), np.repeat(np.arange(b - a), ranges.shape[1])]
                x = np.r_[np.repeat(value, np.diff(cut)), np.ones(ranges.size)]
                slots, at = np.unique(np.r_[own, ranges.ravel()], return_inverse=True)
                slope = np.empty((len(slots), 1 + FACTORS))
                slope[:, 0] = np.bincount(at, miss[row] * x) + 1e-5 * m.weights[slots]
                for f in range(FACTORS):
                    v = m.factors[slots, f]
                    slope[:, 1 + f] = np.bincount(at, miss[row] * x * (sums[row, f] - v[at] * x)) + 1e-4 * v
                square[slots] += slope**2
                step = 0.05 * slope / np.sqrt(square[slots])
                m.weights[slots] -= step[:, 0]
                m.factors[slots] -= step[:, 1:]
    return m


def score(documents: DataFrame, model: Machine) -> DataFrame:
    """doc_id and the chance (0 to 1) that each whole text has label 1.  A null
    text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = bare(batch.column(0))
            for piece in pieces(bare(batch.column(1))):
                hashed, rows, statistics = _statistics(piece)
                chance, _, _ = _forward(hashed, rows, _ranges(statistics, model.edges), model)
                yield pa.RecordBatch.from_arrays([ids.slice(piece.first, len(chance)), pa.array(chance)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents of a tables folder, learned from the labels of
    four fifths of them."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(*labelled_sample(with_labels(documents, labels, "quality"), TRAINING_TEXTS))
    return score(documents, model).select("doc_id", held_out(5).alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"))
