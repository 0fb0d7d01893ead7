"""Toxic texts by a subsequence string-kernel support vector machine.

The kernel of two words counts the three-letter subsequences that they share, less
the more letters lie between; so an insult keeps most of its likeness when
letters are put into it or left out.  A support vector machine with a Nyström map on
landmark words tells insults from other words.  As the kernel is an inner
product over subsequences, the landmarks' part in a decision folds into one
weight per subsequence, and whole texts are scored in linear time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.samples import held_out, labelled_sample, with_labels
from ingestkit.llm.words import Piece, bare, pieces, words

#: Places of a subsequence's second and third letter after its first.
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
#: What each letter in between leaves of a subsequence's weight.
DECAY = 0.6
LANDMARKS = 200
TRAINING_WORDS = 6000
TRAINING_TEXTS = 6000
#: Letters beyond ASCII are dealt over this many symbols by the end of their code
#: point, where upper and lower case mostly agree.
_FAR_SYMBOLS = 16
_SYMBOLS = 27 + _FAR_SYMBOLS
#: Letters count as lower case, and some digits as the letters they stand for.
#: Other characters don't part a word.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[[ord(c) for c in "013457@"]] = [ord(c) - 96 for c in "oieasta"]


class StringKernelSvm(NamedTuple):
    """A weight per subsequence, the bias, and how word scores make a text's."""

    weights: np.ndarray
    bias: float
    text: np.ndarray


def _symbols(data: np.ndarray) -> np.ndarray:
    """The symbol of each character at its first byte, 0 elsewhere."""
    symbols = _SYMBOL[data]
    first = np.flatnonzero(data >= 0xC0)
    last = first + 1 + (data[first] >= 0xE0) + (data[first] >= 0xF0)
    symbols[first] = 27 + data[np.minimum(last, len(data) - 1)] % _FAR_SYMBOLS
    return symbols


def _letters(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all words, the word of each, and where each text's words
    begin.  Neighbouring words of one letter are one word: "a b c" is "abc"."""
    found = words(piece)
    symbols = _symbols(piece.data)
    places = np.flatnonzero(symbols)
    word = np.searchsorted(found.start, places, "right") - 1
    single = np.bincount(word, minlength=len(found.start)) == 1
    joins = np.r_[False, single[1:] & single[:-1]]
    joins[found.rows[:-1][found.rows[:-1] < len(joins)]] = False
    number = np.cumsum(~joins) - 1
    return symbols[places], number[word], np.r_[0, number + 1][found.rows] if len(number) else found.rows


def _subsequences(symbols: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap: the places with a subsequence in one word, its code, its weight."""
    for second, third in _GAPS:
        if len(symbols) > third:
            at = np.flatnonzero(word[:-third] == word[third:])
            yield at, (symbols[at] * _SYMBOLS + symbols[at + second]) * _SYMBOLS + symbols[at + third], DECAY ** (third - 2)


def _word_scores(symbols: np.ndarray, word: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Kernel scores of n words, for each column of weights.  Each word is scaled
    to length one as if it had no subsequence twice."""
    sums, length = np.zeros((n, weights.shape[1])), np.zeros(n)
    for at, code, weight in _subsequences(symbols, word):
        length += np.bincount(word[at], minlength=n) * weight**2
        for c in range(weights.shape[1]):
            sums[:, c] += np.bincount(word[at], weights[code, c], n) * weight
    return sums / np.sqrt(np.maximum(length, 1e-9))[:, None]


def _of_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    piece = next(pieces(pa.array(texts), 1 << 40))
    symbols = _symbols(piece.data)
    places = np.flatnonzero(symbols)
    return symbols[places], np.searchsorted(piece.offsets, places, "right") - 1


def _telling_words(texts: list[str], labels: list[int]) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts, and others from clean texts."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, labels):
        seen[int(label == 1)].update({"".join(c for c in w if c.isalpha()) for w in text.lower().split()})
    n0, n1 = (max(sum(int(x == 1) == k for x in labels), 1) for k in (0, 1))
    clean, toxic = seen

    def strength(word: str) -> float:
        a, b = toxic[word], clean[word]
        share = (a + b) / (n0 + n1)
        part = lambda x, n: x * np.log(max(x, 1e-9) / (n * share))
        return 2 * (part(a, n1) + part(b, n0)) if a / n1 > 5 * b / n0 else 0.0

    marked = sorted((w for w in toxic if len(w) > 2 and toxic[w] > 2 and strength(w) > 16 + 0.02 * n1), key=lambda w: (-strength(w), w))
    others = sorted((w for w in clean if len(w) > 2 and 5 * toxic[w] / n1 <= 10 * clean[w] / n0), key=lambda w: (-clean[w], w))
    step = max(1, len(others) // TRAINING_WORDS)
    return marked, others[: TRAINING_WORDS // 4] + others[TRAINING_WORDS // 4 :: step]


def _pooled(piece: Piece, weights: np.ndarray, bias: float) -> np.ndarray:
    """Of each text: a constant, its highest word score, and the logarithm of one
    plus the number of words on the toxic side."""
    symbols, word, rows = _letters(piece)
    pooled = np.tile([1.0, -2.0, 0.0], (len(piece.offsets) - 1, 1))
    if rows[-1]:
        scores = np.clip(_word_scores(symbols, word, int(rows[-1]), weights[:, None])[:, 0] + bias, -2, 2)
        full = np.flatnonzero(np.diff(rows))
        pooled[full, 1] = np.maximum.reduceat(scores, rows[full])
        pooled[full, 2] = np.log1p(np.add.reduceat((scores > 0).astype(float), rows[full]))
    return pooled


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w)) * 0.1, x.T @ (y - p) - 0.1 * w)
    return w


def fit(texts: pa.Array, labels: list[int]) -> StringKernelSvm:
    """Learn from whole texts labelled 1 (toxic) or 0."""
    y = np.array([float(x == 1) for x in labels])
    size = _SYMBOLS**3
    marked, others = _telling_words(texts.to_pylist(), labels) if len(texts) else ([], [])
    if not marked or not others:
        rate = (y.sum() + 0.5) / (len(y) + 1)
        return StringKernelSvm(np.zeros(size), -1.0, np.array([np.log(rate / (1 - rate)), 0, 0]))
    # Insults with a letter put in or left out are insults too.
    bent = [w[:i] + c + w[i + k :] for w in marked for i in range(1, len(w)) for c, k in (("x", 0), ("", 1)) if len(w) > 4]
    chosen = marked + bent + others
    side = np.r_[np.ones(len(marked) + len(bent)), -np.ones(len(others))]
    landmarks = marked[: LANDMARKS // 2]
    landmarks = landmarks + others[:: max(1, len(others) // (LANDMARKS - len(landmarks)))][: LANDMARKS - len(landmarks)]
    symbols, word = _of_words(landmarks)
    table, length = np.zeros((size, len(landmarks))), np.zeros(len(landmarks))
    for at, code, weight in _subsequences(symbols, word):
        np.add.at(table, (code, word[at]), weight)
        np.add.at(length, word[at], weight**2)
    table /= np.sqrt(np.maximum(length, 1e-9))
    values, vectors = np.linalg.eigh(table.T @ table)
    useful = values > 1e-6 * values.max()
    nystroem = vectors[:, useful] / np.sqrt(values[useful])
    z = np.c_[_word_scores(*_of_words(chosen), len(chosen), table) @ nystroem, np.ones(len(chosen))]
    cost = np.where(side > 0, 10 * len(others) / len(side) / 2, 1.0)
    w = np.zeros(z.shape[1])
    for _ in range(20):  # Newton's method for the squared hinge loss
        inside = side * (z @ w) < 1
        part = z[inside] * cost[inside, None]
        w = np.linalg.solve(part.T @ z[inside] + np.eye(len(w)), part.T @ side[inside])
    weights, bias = table @ (nystroem @ w[:-1]), float(w[-1])
    pooled = np.concatenate([_pooled(piece, weights, bias) for piece in pieces(texts)])
    return StringKernelSvm(weights, bias, _logistic(pooled, y))


def score(documents: DataFrame, model: StringKernelSvm) -> DataFrame:
    """doc_id and the chance (0 to 1) that each whole text is toxic.  A null or
    empty text has no toxic word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = bare(batch.column(0))
            for piece in pieces(bare(batch.column(1))):
                chance = 1 / (1 + np.exp(-_pooled(piece, model.weights, model.bias) @ model.text))
                yield pa.RecordBatch.from_arrays([ids.slice(piece.first, len(chance)), pa.array(chance)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents of a tables folder, learned from the labels of
    four fifths of them."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(*labelled_sample(with_labels(documents, labels, "toxic"), TRAINING_TEXTS))
    return score(documents, model).select("doc_id", held_out(5).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
