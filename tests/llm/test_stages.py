"""Stages that clean documents, and models learned from short or non-Latin texts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ingestkit.llm import language_crf, mixing, near_duplicates, secrets, toxicity
from ingestkit.session import BATCH_BYTES, in_small_batches

#: The stages' own names, on a table that happens to have them too.
EXTRA = "plan string, whole bigint, found string, documents string, row int"
TAIL = ("a", None, "b", "c", 7)


def text_of(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(*r, *TAIL) for r in rows], f"doc_id bigint, source string, lang string, n_chars bigint, text string, {EXTRA}")


def test_mixed_documents_are_those_that_the_mix_takes(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["x", "y", "z", None]), None, 0, text_of(rng, rng.randint(1, 40))) for i in range(200)]
    rows += [(300, "x", None, 0, None), (301, "x", None, 0, " \n "), (302, "empty", None, 0, "")]
    docs = table(spark, rows)
    taken = {r.doc_id: r.taken // r.size for r in mixing.mix_sources(docs).where("taken > 0").collect()}
    got = corpus_pipeline.mix(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(r.doc_id for r in got.collect()) == taken
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0


def test_masking_keeps_other_columns(spark):
    # A password made up for the test.
    docs = table(spark, [(1, "s", "en", 20, 'password = "hun!ter22"'), (2, None, None, None, None), (None, "s", "en", 5, "plain")])
    got = corpus_pipeline.mask_secrets(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in got.collect()} == {(1, 'password = "[SECRET]"', 21), (2, None, None), (None, "plain", 5)}


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    long = text_of(rng, 60)
    docs = table(spark, [(1, "s", "en", 0, long), (2, "s", "en", 0, long + " end"), (3, "s", "en", 0, None), (4, "s", "en", 0, text_of(rng, 60))])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]


def test_clear_languages_stay_with_their_columns(spark):
    rng = random.Random(3)
    rows = [(i, "s", "xx" if i % 2 else "yy", 0, text_of(rng, 40, "abcdefgh" if i % 2 else "qrstuvwx")) for i in range(60)]
    docs = table(spark, [*rows, (100, "s", None, 0, None), (101, "s", None, 0, "12 34"), (102, "s", None, 0, "")])
    model = language_crf.train(docs)
    kept = language_crf.with_clear_language(docs, model, 0.5)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(*r, *TAIL) for r in rows}


def test_languages_are_learned_from_short_texts(spark):
    rng = random.Random(4)
    make = lambda i: text_of(rng, 4, "abcdefgh" if i % 2 else "qrstuvwx")
    model = language_crf.fit(pa.array([make(i) for i in range(400)]), ["xx" if i % 2 else "yy" for i in range(400)])
    tests = spark.createDataFrame([(i, make(i)) for i in range(50)], "doc_id bigint, text string")
    got = language_crf.identify(tests, model).collect()
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") and r.score > 0.8 for r in got)


def test_toxic_words_beyond_the_latin_alphabet(spark):
    rng = random.Random(5)
    # Words and insults made up for the test.
    letters, insult = "абвгдежзиклмнопрст", "хрюкозавр"
    texts = [text_of(rng, 30, letters) + (f" {insult}" if i % 4 == 0 else "") for i in range(300)]
    model = toxicity.fit(pa.array(texts), [int(i % 4 == 0) for i in range(300)])
    tests = [(0, text_of(rng, 30, letters)), (1, text_of(rng, 30, letters) + " " + "".join(letters[:12])), (2, text_of(rng, 30, letters) + f" {insult}"), (3, insult.upper())]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id bigint, text string"), model).collect()}
    assert min(got[2], got[3]) > 0.5 > max(got[0], got[1])


def test_more_than_a_hundred_insults_are_learned():
    rng = random.Random(6)
    # Insults made up for the test.
    insults = [text_of(rng, 1, "mnopqrstuvwxyz") + "zzy" for _ in range(150)]
    texts = [text_of(rng, 20) + " " + " ".join(insults[i % 15 :: 15] if i % 4 == 0 else []) for i in range(1200)]
    marked, _ = toxicity._telling_words(texts, [int(i % 4 == 0) for i in range(1200)])
    assert set(marked) >= set(insults)


@pytest.mark.parametrize("similarity", [0.5, 0.75])
def test_parities_never_part_similar_sets(spark, similarity):
    rng = random.Random(7)
    base = text_of(rng, 120).split()
    rows = []
    for i in range(40):
        words = list(base)
        for _ in range(i % 8):
            words[rng.randrange(len(words))] = text_of(rng, 1)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sketch = F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits_a", "bits_b", "parity")
    sides = [docs.mapInArrow(near_duplicates._summaries, near_duplicates._SETS).select(sketch.alias(s)) for s in "xy"]
    possible = {(r.a, r.b) for r in sides[0].join(sides[1], F.expr("x.id < y.id")).where(near_duplicates._alike(similarity)).select("x.id", "y.id").toDF("a", "b").collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    alike = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= max(similarity, 0.75) * len(sets[a] | sets[b])}
    assert alike and alike <= possible
    if similarity == 0.75:
        assert len(possible) < 1.5 * len(alike) + 20


def test_texts_go_to_workers_a_few_megabytes_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    docs = in_small_batches(spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text")))
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches), "n bigint")
    sizes = [r.n for r in sizes.collect()]
    assert sum(sizes) >= 4000 * 5000 and max(sizes) < 2 * BATCH_BYTES
    # A limit set by the user stays.
    spark.conf.set(key, "1000000")
    in_small_batches(docs)
    assert spark.conf.get(key) == "1000000"
    spark.conf.unset(key)
    if before is not None:
        spark.conf.set(key, before)
