"""Cleans a corpus and prepares it for training, stage by stage.

Each stage takes what the one before it kept, as a table with the columns of
documents; the last one adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm import bpe, language_crf, mixing, near_duplicates, secrets
from ingestkit.session import in_small_batches, materialize

#: A text stays if its words' likeliest languages have this probability on average.
LEAST_CLARITY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose words have no
    clear language.  Texts that switch languages stay."""
    return language_crf.with_clear_language(in_small_batches(docs), language_crf.train(docs), LEAST_CLARITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.  Rows without a
    doc_id stay."""
    # The documents to drop are few, so that Spark can often send them to the texts.
    dropped = near_duplicates.near_duplicates(in_small_batches(docs)).where("not kept").select("doc_id")
    return docs.join(materialize(dropped, "near-duplicates-to-drop"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with secrets masked and n_chars brought up to date."""
    return secrets.redact(docs, secrets.find_secrets(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources does; texts without words
    stay out.  A document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each text (little-endian unsigned 32-bit integers)."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
