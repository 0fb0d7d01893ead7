"""Remove lines that many documents share, such as menus and licence notes.

Two Bloom filters, of line hashes seen once and seen twice, are filled in one
pass over the texts.  A second pass looks every line up in the filter of those
seen twice.  Only the lines it finds are shuffled, as 16-byte digests, to confirm
in how many documents they stand and to choose the one that keeps them.  A full
filter never changes the result: it only lets more lines through to that step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.session import materialize

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
#: The filter that is sent to all workers has at most so many bits (64 MB).
MOST_BITS = 1 << 29
#: Bytes of text for each bit of a filter, up to that size.
BYTES_PER_BIT = 8
#: Bits that each line sets.
PROBES = 2
#: Filters are merged in parts of so many bits.
PART_BITS = 1 << 20
#: A line's documents are dealt over so many groups, as one line can be in most of them.
LINE_PARTS = 64

_SPACE = " \t\n\v\f\r"
_FILTER = pa.schema([("part", pa.int64()), ("once", pa.binary()), ("twice", pa.binary())])
_FOUND = pa.schema([("line", pa.binary()), ("doc_id", pa.int64()), ("edition", pa.int64()), ("places", pa.list_(pa.int32()))])


def line_places(text: str | None, least_chars: int = LEAST_CHARS) -> dict[bytes, list[int]]:
    """The digest of each long enough line of a text, and where it stands.  Space
    around a line and the case of A-Z don't count."""
    found: dict[bytes, list[int]] = {}
    for place, line in enumerate((text or "").split("\n")):
        key = line.strip(_SPACE)
        if len(key) >= least_chars:
            found.setdefault(hashlib.blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest(), []).append(place)
    return found


def _probes(digests: Iterable[bytes], bits: int) -> np.ndarray:
    """The bits that each digest sets, one row per digest."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return (halves[:, :1] + halves[:, 1:] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)


def _seen_again(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct bits, and those of them that occur more than once."""
    distinct, times = np.unique(bits, return_counts=True)
    return distinct, distinct[times > 1]


def _fill(texts: Iterator[pa.RecordBatch], bits: int, least_chars: int) -> Iterator[pa.RecordBatch]:
    """The bits that the documents of one task set once and twice, by part."""
    once, twice = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for batch in texts:
        lines = [_probes(line_places(text.as_py(), least_chars), bits).ravel() for text in batch.column(0)]
        if lines:
            distinct, again = _seen_again(np.concatenate(lines))
            twice = np.unique(np.concatenate([twice, again, np.intersect1d(once, distinct, assume_unique=True)]))
            once = np.union1d(once, distinct)
    parts = np.unique(once // np.uint64(PART_BITS))
    cut = lambda found: [
        (found[a:b] % np.uint64(PART_BITS)).astype("<u4").tobytes()
        for a, b in zip(*(np.searchsorted(found, (parts + np.uint64(k)) * np.uint64(PART_BITS)) for k in (0, 1)))
    ]
    yield pa.record_batch([pa.array(parts.astype(np.int64)), pa.array(cut(once), pa.binary()), pa.array(cut(twice), pa.binary())], schema=_FILTER)


def _merge(key: tuple, part: pa.Table) -> pa.Table:
    """Bits set by several tasks, or twice by one, as a packed part of the filter."""
    read = lambda name: np.frombuffer(b"".join(part[name].to_pylist()), "<u4")
    _, again = _seen_again(read("once"))
    bits = np.zeros(PART_BITS, bool)
    bits[again] = bits[read("twice")] = True
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})


def _filter_of_repeats(documents: DataFrame, least_chars: int) -> np.ndarray:
    """A Bloom filter, in packed bits, of all lines that more than one document
    holds.  At most MOST_BITS reach the driver."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(PART_BITS, 1 << (size // BYTES_PER_BIT).bit_length()))
    filled = documents.select("text").mapInArrow(lambda texts: _fill(texts, bits, least_chars), "part bigint, once binary, twice binary")
    parts = filled.groupBy("part").applyInArrow(_merge, "part bigint, bits binary").toArrow()
    packed = np.zeros((bits // PART_BITS, PART_BITS // 8), np.uint8)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        packed[part] = np.frombuffer(found, np.uint8)
    return packed.ravel()


def _suspected(documents: DataFrame, least_chars: int) -> DataFrame:
    """Lines that the filter holds: one row per line and document."""
    repeats = documents.sparkSession.sparkContext.broadcast(_filter_of_repeats(documents, least_chars))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = repeats.value
        for batch in batches:
            for doc_id, edition, text in zip(*(column.to_pylist() for column in batch.columns)):
                lines = line_places(text, least_chars)
                probes = _probes(lines, len(packed) * 8)
                held = (packed[probes >> np.uint64(3)] >> (probes & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)
                rows = [(line, doc_id, edition, places) for (line, places), found in zip(lines.items(), held) if found]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _FOUND.types)], schema=_FOUND)

    schema = "line binary, doc_id bigint, edition bigint, places array<int>"
    return documents.select("doc_id", _edition(), "text").mapInArrow(look_up, schema)


def _edition() -> Column:
    """Tells rows apart that share a doc_id but not a text."""
    return F.xxhash64("text").alias("edition")


def repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The lines to remove: doc_id, edition (a hash of the text) and places, the
    line numbers from 0, for each document that loses lines."""
    suspected = materialize(_suspected(documents, least_chars).withColumn("part", F.pmod("doc_id", F.lit(LINE_PARTS))), "suspected-lines")
    by_part = suspected.groupBy("line", "part").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
    lines = by_part.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("keeper"), F.collect_list("part").alias("parts"))
    confirmed = lines.where(F.col("documents") >= least_documents).select("line", "keeper", F.explode("parts").alias("part"))
    lost = suspected.join(confirmed, ["line", "part"]).where("doc_id <> keeper")
    return lost.groupBy("doc_id", "edition").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    """Texts without the lines at the given places."""
    kept = []
    for text, lost in zip(texts, places):
        gone = set() if lost is None else set(lost)
        kept.append(None if text is None else "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
    return pd.Series(kept, dtype=object)


def drop_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Documents without the lines that stand in at least ``least_documents`` of
    them, except in the document with the largest doc_id, which keeps all of its.

    Lines end at \\n and are compared without space around them and without
    regard to the case of A-Z; shorter ones than ``least_chars`` code points stay.
    All columns are kept, and n_lines (before) and n_dropped are added, or replaced
    if they are there.  A null or empty text counts as one empty line and becomes
    empty.  Rows that share a doc_id count as one document.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    lost = materialize(repeated_lines(documents, least_chars, least_documents), "lines-to-drop")
    joined = rows.join(lost, (F.col("id") == F.col("doc_id")) & (F.col("version") == F.col("edition")), "left")
    text, changed = F.coalesce("row.text", F.lit("")), F.col("places").isNotNull()
    # Only texts that lose lines go to Python.
    cut = _without(F.when(changed, text), "places")
    ends = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return joined.select(
        F.col("row").dropFields("n_lines", "n_dropped").withField("text", F.coalesce(cut, text)).alias("row"),
        (ends + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def line_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each document of a tables folder keeps, as a digest of its text."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
