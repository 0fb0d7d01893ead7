"""Byte-pair encoding that reuses chunks shared across documents, and decoding.

Texts are cut into content-defined chunks: a cut is a place before a space where
the tokenizer splits in any context, and a rolling hash of the bytes names the
chunk.  A worker encodes each distinct chunk once and puts documents together
from the stored ids.  As every cut is a certain split, the ids agree with those
of the whole text at every join, and no join needs to be encoded again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.words import bare, pieces, span_hashes
from ingestkit.session import in_small_batches

#: Distinct chunks that a worker remembers before it starts anew.
REMEMBERED_CHUNKS = 400_000
#: Chunks encoded at one time; the tokenizer's answers take many times their room.
ENCODED_AT_ONCE = 2_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def certain_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of chunks: rows, and spaces after a character that is surely no
    white space (ASCII, or of two bytes from U+00C0 on)."""
    cut = np.zeros(len(data) + 1, bool)
    solid = ~_SPACE[data] & (data < 0x80)
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut[1:-1] = solid[:-1] & (data[1:] == 32)
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def _gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class ChunkEncoder:
    """Encodes pieces of a text column, each distinct chunk once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        # Hashes of the known chunks in ascending order, and the slot of each.
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and how many each row has."""
        start = certain_splits(data, offsets)
        end = np.r_[start[1:], len(data)]
        codes, distinct = pd.factorize(span_hashes(data, start, end))
        if len(self.slots) + len(distinct) > REMEMBERED_CHUNKS:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        slots = np.full(len(distinct), -1)
        met = np.flatnonzero(np.r_[self.known, np.uint64(0)][place] == distinct)
        met = met[place[met] < len(self.known)]
        slots[met] = self.slots[place[met]]
        new = np.flatnonzero(slots < 0)
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            found, lengths = [self.ids], []
            for i in range(0, len(new), ENCODED_AT_ONCE):
                texts = [raw[start[k] : end[k]].decode() for k in first[new[i : i + ENCODED_AT_ONCE]]]
                ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                lengths += map(len, ids)
                found.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths = np.array(lengths, np.int64)
            slots[new] = len(self.starts) + np.arange(len(new))
            added = new[np.argsort(distinct[new])]
            self.known = np.insert(self.known, place[added], distinct[added])
            self.slots = np.insert(self.slots, place[added], slots[added])
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
            self.lengths = np.r_[self.lengths, lengths]
            self.ids = np.concatenate(found)
        slots = slots[codes]
        length = self.lengths[slots]
        ids = self.ids[_gather(self.starts[slots], length)]
        upto = np.r_[0, np.cumsum(length)][np.r_[np.searchsorted(start, offsets[:-1]), len(start)]]
        return ids, np.diff(upto)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids``, the ids of each whole text as little-endian unsigned
    32-bit integers.  ``tokenizer`` is a byte-level tokenizer's JSON file on every
    worker.  A null or empty text has no ids; special tokens' names in a text
    get their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        for batch in batches:
            doc_ids = bare(batch.column(0))
            for piece in pieces(bare(batch.column(1))):
                ids, lengths = encoder.encode(piece.data, piece.offsets)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(piece.first, len(lengths)), _binary(ids.astype("<u4"), lengths * 4)], ["doc_id", "ids"]
                )

    return in_small_batches(documents).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for."""
    with open(tokenizer, encoding="utf-8") as file:
        stated = json.load(file)
    byte, table = _byte_of(), {i: t for t, i in stated["model"]["vocab"].items()}
    known = {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for i, t in table.items()}
    known |= {t["id"]: t["content"].encode() for t in stated["added_tokens"]}
    return [known.get(i, b"") for i in range(max(known) + 1)]


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to doc_id and ids.  Bytes that are no
    UTF-8 become U+FFFD; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer)
        flat = np.frombuffer(b"".join(table), np.uint8)
        lengths = np.array([len(x) for x in table])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = []
                for x in bare(part.column(1)):
                    ids = np.frombuffer(x.as_buffer(), "<u4") if x.is_valid else np.zeros(0, np.uint32)
                    texts.append(flat[_gather(starts[ids], lengths[ids])].tobytes().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*map(bare, part.columns), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")


def round_trip_job(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all documents of a tables folder: per document the
    number of ids and digests of the ids and of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
