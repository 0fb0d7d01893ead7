"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A classifier is fitted on about this many labelled texts at most.
SAMPLE_ROWS = 8000
#: Longer texts are left out of the sample, to bound its size.
SAMPLE_BYTES = 20_000


def labelled_sample(labelled: DataFrame, rows: int = SAMPLE_ROWS, longest: int = SAMPLE_BYTES) -> tuple[pa.Array, list]:
    """Texts and labels of about ``rows`` rows of (text, label), chosen by a hash
    of the text, so that the choice is the same in every run.  Equal rows count
    once, and there are never more than twice ``rows``.  Rows with a null in either
    column are left out."""
    usable = labelled.select("text", "label").where(F.col("text").isNotNull() & F.col("label").isNotNull() & (F.octet_length("text") <= longest))
    share = min(1.0, rows / max(labelled.where(F.col("label").isNotNull()).count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = chosen.distinct().orderBy(F.xxhash64("text"), "text", "label").limit(2 * rows)
    table = chosen.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    return table["text"].combine_chunks().cast(pa.large_string()) if table.num_rows else pa.array([], pa.large_string()), table["label"].to_pylist()


def held_out(every: int, remainder: int = 0):
    """Marks the documents that learning must not see: those whose checksum of
    doc_id leaves ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string")) % every == remainder


def with_labels(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """text and label of the labelled documents that learning may see."""
    known = labels.select(F.col("doc_id"), F.col(label).alias("label"))
    return documents.where(~held_out(5)).select("doc_id", "text").join(known, "doc_id").select("text", "label")
