"""Language of words and texts by a linear-chain conditional random field.

Each word gets a score per language from its affixes, its letter n-grams and the
word itself; learned transitions tie neighbouring words together.  The
forward-backward algorithm gives each word's probabilities, so that a text may
switch languages within a sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.samples import held_out, labelled_sample
from ingestkit.llm.words import Piece, bare, pieces, span_hashes

UNDETERMINED = "und"
#: Longest sequence that is labelled at once; a text is a row of sequences.
SEQUENCE_WORDS = 64
FEATURES = 1 << 16
ITERATIONS = 25
#: The model is fitted on about this many texts, and this many sequences of them.
TRAINING_TEXTS = 2000
TRAINING_SEQUENCES = 3000

#: Letters as they count; all other ASCII bytes part words.
_LETTER = np.zeros(256, np.uint64)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class Crf(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class _Features(NamedTuple):
    """n-gram features of all words, where each word's begin, further features
    (one row for each word), and where each text's words begin."""

    grams: np.ndarray
    start: np.ndarray
    single: np.ndarray
    rows: np.ndarray


def _slot(value: np.ndarray, kind: int) -> np.ndarray:
    return ((value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(kind * 0x632BE59BD9B4E019 % 2**64)) >> np.uint64(48)).astype(np.int64)


def _features(piece: Piece) -> _Features:
    letters = np.r_[np.uint64(0), _LETTER[piece.data], np.uint64(0)]
    edge = np.zeros(len(piece.data) + 1, bool)
    edge[piece.offsets] = True
    is_letter = letters[1:-1] > 0
    begins = is_letter & (edge[:-1] | (letters[:-2] == 0))
    start, end = np.flatnonzero(begins), np.flatnonzero(is_letter & (edge[1:] | (letters[2:] == 0))) + 1
    places = np.flatnonzero(is_letter)
    # Words' edges count as a letter, so the outer n-grams are affixes.
    grams = letters[places] << np.uint64(16) | letters[places + 1] << np.uint64(8) | letters[places + 2]
    three = lambda a, b, c: letters[a + 1] << np.uint64(16) | letters[b + 1] << np.uint64(8) | letters[c + 1]
    last = end - 1
    prefix = three(start, np.minimum(start + 1, last), np.minimum(start + 2, last))
    suffix = three(np.maximum(end - 3, start), np.maximum(end - 2, start), last)
    word = span_hashes(letters[1:-1].astype(np.uint8), start, end)
    single = np.stack([_slot(prefix, 1), _slot(suffix, 2), _slot(word, 3)], 1)
    return _Features(_slot(grams, 0), np.searchsorted(places, start), single, np.searchsorted(start, piece.offsets))


def _emissions(found: _Features, weights: np.ndarray) -> np.ndarray:
    if not len(found.start):
        return np.zeros((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[found.grams], found.start, axis=0) + weights[found.single].sum(1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of each state for sequences (n, steps, states) of scores;
    also the scaled forward and backward terms."""
    local = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        now = (back[:, t + 1] * local[:, t + 1]) @ step.T
        back[:, t] = now / now.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(2, keepdims=True), ahead, back * local


def _joined_words(texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of ``size`` words made of short texts in a row; the last one is
    filled up from the first texts."""
    grams = [g for text, start, _ in texts for g in np.split(text, start[1:])]
    single = np.concatenate([s for _, _, s in texts])
    for chosen in np.resize(np.arange(len(grams)), (-(-len(grams) // size), size)):
        words = [grams[w] for w in chosen]
        yield np.concatenate(words), np.cumsum([0, *map(len, words[:-1])]), single[chosen]


def fit(texts: pa.Array, languages: list[str], iterations: int = ITERATIONS) -> Crf:
    """Learn from texts of known language.  Sequences that join stretches of two
    texts teach how often, and between which languages, a text switches.  Short
    texts of one language are learned from in a row."""
    names = sorted(set(languages))
    if not names:
        return Crf([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
    half, rng = SEQUENCE_WORDS // 2, np.random.default_rng(0)
    parts, labels = [], []
    short: dict[int, list] = {}
    for piece in pieces(texts):
        found = _features(piece)
        ends = np.r_[found.start[1:], len(found.grams)]
        stretch = lambda a, b: (found.grams[found.start[a] : ends[b - 1]], found.start[a:b] - found.start[a], found.single[a:b])
        for r in range(len(piece.offsets) - 1):
            label, (first, last) = names.index(languages[piece.first + r]), found.rows[r : r + 2]
            if 0 < last - first < half:
                short.setdefault(label, []).append(stretch(first, last))
            for a in range(first, last - half + 1, half * 8):
                parts.append(stretch(a, a + half))
                labels.append(label)
    for label, few in short.items():
        parts.extend(_joined_words(few, half))
        labels.extend([label] * (len(parts) - len(labels)))
    if len(parts) < 2:
        return Crf(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names),) * 2, np.float32))
    # Half of the sequences go on in the same language, the others as it falls.
    order = rng.permutation(len(parts))[: 2 * TRAINING_SEQUENCES]
    calm = order[: len(order) // 2]
    order = np.r_[calm[np.argsort(np.array(labels)[calm], kind="stable")], order[len(order) // 2 :]][: len(order) // 2 * 2]
    grams = np.concatenate([parts[i][0] for i in order])
    sizes = np.array([len(parts[i][0]) for i in order])
    start = np.concatenate([parts[i][1] + s for i, s in zip(order, np.cumsum(sizes) - sizes)])
    found = _Features(grams, start, np.concatenate([parts[i][2] for i in order]), np.zeros(0))
    truth = np.repeat(np.array(labels)[order], half).reshape(-1, 2 * half)
    k, (n, steps) = len(names), truth.shape
    wanted = np.eye(k, dtype=np.float32)[truth]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (truth[:, :-1], truth[:, 1:]), 1)
    weights, transitions = np.zeros((FEATURES, k), np.float32), np.zeros((k, k), np.float32)
    of_gram = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(grams)]))
    slots = np.r_[grams, found.single.ravel()]
    word = np.r_[of_gram, np.repeat(np.arange(len(start)), found.single.shape[1])]
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(transitions)]
    for i in range(1, iterations + 1):
        chance, ahead, behind = forward_backward(_emissions(found, weights).reshape(n, steps, k), transitions)
        missing = (wanted - chance).reshape(-1, k)
        slope = np.stack([np.bincount(slots, missing[word, c], FEATURES) for c in range(k)], 1) / n - 1e-4 * weights
        joint = np.einsum("nti,ij,ntj->ntij", ahead[:, :-1], np.exp(transitions), behind[:, 1:])
        moves = (pairs - (joint / joint.sum((2, 3), keepdims=True)).sum((0, 1))) / n - 1e-3 * transitions
        for value, change, m, v in ((weights, slope, *moments[:2]), (transitions, moves, *moments[2:])):
            m += 0.1 * (change - m)
            v += 0.01 * (change**2 - v)
            value += 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return Crf(names, weights, transitions)


def word_languages(piece: Piece, model: Crf) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each word, and where each text's words begin."""
    found = _features(piece)
    scores, k = _emissions(found, model.weights), len(model.languages)
    counts = np.diff(found.rows)
    blocks = -(-counts // SEQUENCE_WORDS)
    first = np.r_[0, np.cumsum(blocks)][:-1] * SEQUENCE_WORDS
    place = np.repeat(first - found.rows[:-1], counts) + np.arange(len(scores))
    # Steps after a text's last word have equal scores and tell nothing.
    padded = np.zeros((int(blocks.sum()) * SEQUENCE_WORDS, k), np.float32)
    padded[place] = scores
    if not len(padded):
        return padded, found.rows
    chance, _, _ = forward_backward(padded.reshape(-1, SEQUENCE_WORDS, k), model.transitions)
    return chance.reshape(-1, k)[place], found.rows


def _of_texts(piece: Piece, model: Crf) -> tuple[np.ndarray, np.ndarray]:
    """Each text's share of words per language, and its clarity."""
    n = len(piece.offsets) - 1
    shares, clarity = np.zeros((n, len(model.languages))), np.zeros(n)
    if model.languages:
        chance, rows = word_languages(piece, model)
        full = np.flatnonzero(np.diff(rows))
        if len(full):
            shares[full] = np.add.reduceat(chance, rows[full], axis=0) / np.diff(rows)[full, None]
            clarity[full] = np.add.reduceat(chance.max(1), rows[full]) / np.diff(rows)[full]
    return shares, clarity


def with_clear_language(documents: DataFrame, model: Crf, least: float) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text has a letter and at least
    this clarity (see ``identify``).  They are judged where they are read, so no
    text is shuffled.  Null texts go; equal rows stay or go together."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clear = [_of_texts(piece, model)[1] >= least for piece in pieces(bare(batch.column(place)))]
            if clear:
                yield batch.filter(pa.array(np.concatenate(clear)))

    return documents.where(F.col("text").rlike(r"\p{L}")).mapInArrow(run, documents.schema)


def identify(documents: DataFrame, model: Crf) -> DataFrame:
    """doc_id, lang_pred, score, clarity and shares, for every whole text.

    ``shares`` maps each language to its part of the text's words; lang_pred has
    the largest and ``score`` is its size.  ``clarity`` is the mean of each word's
    highest probability, so it is also high where a text switches languages.  A
    text that is null or has no letter is ``und`` with score and clarity 0.
    """
    names = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lettered = bare(batch.column(0)), bare(batch.column(2)).to_numpy(zero_copy_only=False)
            for piece in pieces(bare(batch.column(1))):
                n = len(piece.offsets) - 1
                shares, clarity = _of_texts(piece, model)
                known = lettered[piece.first : piece.first + n].astype(bool) & (shares.sum(1) > 0)
                best = shares.argmax(1) if names else np.zeros(n, int)
                top = np.where(known, np.clip(shares.max(1, initial=0), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(piece.first, n),
                        pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                        pa.array(top),
                        pa.array(np.where(known, clarity, 0.0)),
                        pa.array([list(zip(names, s)) for s in shares.tolist()], pa.map_(pa.string(), pa.float64())),
                    ],
                    ["doc_id", "lang_pred", "score", "clarity", "shares"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return documents.select("doc_id", "text", lettered).mapInArrow(run, "doc_id bigint, lang_pred string, score double, clarity double, shares map<string, double>")


def train(documents: DataFrame) -> Crf:
    """Fit on a bounded sample of the documents whose ``lang`` is known."""
    return fit(*labelled_sample(documents.select("text", F.col("lang").alias("label")), TRAINING_TEXTS))


def languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents of a tables folder, learned from two thirds."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(documents, train(documents.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "shares")
