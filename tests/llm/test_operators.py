"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ingestkit.llm import bpe, fingerprints, kneser_ney, language_crf, mixing, near_duplicates, quality, secrets, toxicity, vector_search
from ingestkit.llm.components import components
from ingestkit.llm.samples import labelled_sample

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
VOCABULARY = {"xx": "zor bal tik mun pov rez".split(), "yy": "éla oui dâme feu lune nuit".split()}


def prose(rng, n, lang="xx"):
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(VOCABULARY[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: plain, copied, empty, null and without letters."""
    rng = random.Random(1)
    rows = [(i, prose(rng, 40, "xx" if i % 2 else "yy"), "xx" if i % 2 else "yy", f"s{i % 4}", 0) for i in range(60)]
    near = rows[3][1].split()
    near[20] = "changed"
    rows += [(70, rows[3][1], "xx", None, 0), (71, " ".join(near), "xx", "s1", 0), (72, None, None, "s1", 0)]
    return rows + [(73, "", "xx", "s2", 0), (74, "12 34 --", None, "s2", 0), (75, "ab cd", "xx", "s3", 0), (76, "AB\tcd ", "xx", "s3", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("token", F.lit(1))


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text):
    w = tokens(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    least = {a: min([a, *(b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))]) for a in sets}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {a: (len(sets[a]), least[a], least[a] == a) for a in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_in_a_family_with_shared_boilerplate(spark):
    """Texts made up for the test: any two share about 0.68 of their shingles, and
    some pairs 0.76."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**9)}"
    shared, texts = [word() for _ in range(200)], []
    for _ in range(250):
        own = [word() for _ in range(46)]
        texts += [shared + own, shared + own[:14] + [word() for _ in range(32)]]
    sets = [shingle_set(" ".join(t)) for t in texts]
    assert all(100 * len(sets[i] & sets[i + 1]) >= 75 * len(sets[i] | sets[i + 1]) for i in range(0, 500, 2))
    assert 100 * len(sets[0] & sets[2]) < 70 * len(sets[0] | sets[2])
    family = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(family).collect()}
    assert got == {i: i - i % 2 for i in range(500)}


def test_near_duplicates_of_edited_copies_meet_over_their_original(spark):
    """Copies made up for the test: each shares 0.8 of its shingles with the original,
    and about 0.66 with any other copy."""
    rng = random.Random(6)
    original = [f"w{rng.randrange(10**9)}" for _ in range(300)]
    texts = [list(original)]
    for _ in range(400):
        copy = list(original)
        at = rng.randrange(30, 270)
        copy[at : at + 29] = [f"w{rng.randrange(10**9)}" for _ in range(29)]
        texts.append(copy)
    rows = [(1000 - i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {600}


@pytest.mark.parametrize("texts", [[None, ""], ["a b"], ["x" * 3_000_000], ["a b", "word " * 400_000, "c", None, "a b"]])
def test_near_duplicates_of_very_short_and_long_texts(spark, texts):
    rows = list(enumerate(texts))
    sets = {i: shingle_set(t) for i, t in rows}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    first = {i: min(j for j in sets if j == i or sets[i] and sets[j] == sets[i]) for i in sets}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), first[i]) for i in sets}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (51, 50), (60, 60), (None, 3)], "a bigint, b bigint")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(31)} | {(50, 50), (51, 50)}


def test_mix_fills_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    assert sum({r.source_size: r.target for r in got}.values()) <= 1.5 * sum(size.values()) + 1e-6
    source = {r[0]: r[3] for r in rows}
    for s in set(source.values()):
        own = [r for r in got if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(r[0] for r in rows)
    assert set(got) == set(order) and got[3].sketch == got[70].sketch and got[72].sketch == []
    prints = fingerprints.fingerprints(docs).where("doc_id in (3, 71)").orderBy("doc_id").collect()
    assert [r.distinct_shingles for r in prints] == [len(shingle_set(dict((x[0], x[1]) for x in rows)[r.doc_id])) for r in prints]
    pair = docs.where("doc_id = 3").select(fingerprints.sketch("text").alias("a")).crossJoin(docs.where("doc_id = 71").select(fingerprints.sketch("text").alias("b")))
    exact = len(shingle_set(rows[3][1]) & shingle_set(rows[61][1])) / len(shingle_set(rows[3][1]) | shingle_set(rows[61][1]))
    assert pair.select(fingerprints.resemblance(F.col("a"), F.col("b"))).first()[0] == pytest.approx(exact)


def test_language_model_sums_to_one_and_matches_counts(spark, docs, rows):
    model = kneser_ney.train(docs)
    counts = Counter(w for r in rows for w in [*tokens(r[1]), None])
    assert (model.train_tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    known = sorted(w for w in counts if w)
    tests = spark.createDataFrame([(0, ""), (1, "neverseen"), *((i + 2, w) for i, w in enumerate(known))], "doc_id bigint, text string")
    got = {r.doc_id: r for r in kneser_ney.score(tests, model).collect()}
    # First words and the end, after nothing: what follows each cancels out.
    after = {w: 10 ** r.score for w, r in zip(["", "neverseen", *known], (got[i] for i in range(len(got))))}
    assert after[""] > 0 and all(0 < p < 1 for p in after.values())
    assert got[1].n_known == 1 and got[2].n_known == 2
    assert got[2].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (model.train_tokens + model.vocabulary + 1)) for w in (known[0], None)))


def test_word_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "a b"), (1, "e d")], "doc_id bigint, text string")
    tests = spark.createDataFrame([(0, "a b"), (1, "a d")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in kneser_ney.score(tests, kneser_ney.train(docs)).collect()}
    assert got[0] > got[1] + 0.1


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 8)).round(2)
    vectors[100:400] = vectors[100]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(700, None), (701, [float("nan")] * 8), (702, [1.0, None]), (750, [1.0])]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<double>")
    got = sorted(tuple(r) for r in vector_search.top_k(df, F.col("vec_id") % 50 == 0).collect())
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert got == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")
def test_encoding_matches_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a   b  c", "x <|endoftext|> y<|endoftext|>z ", "  lead", "é ñ  \t\n tab", "日本 語   x", "it's 123  ", " ", "", None]
    library, encoder = Tokenizer.from_file(path), bpe.ChunkEncoder(path)
    for piece in bpe.pieces(pa.array(texts)):
        ids, lengths = encoder.encode(piece.data, piece.offsets)
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        assert [p.tolist() for p in parts] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_languages_of_texts_and_switched_words(docs, rows):
    model = language_crf.train(docs)
    got = {r.doc_id: r for r in language_crf.identify(docs, model).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows[:60])
    assert [(got[i].lang_pred, got[i].score) for i in (72, 73, 74)] == [("und", 0.0)] * 3
    rng = random.Random(5)
    mixed = pa.array([prose(rng, 12, "xx") + " " + prose(rng, 12, "yy")])
    chance, _ = language_crf.word_languages(next(language_crf.pieces(mixed)), model)
    assert (chance.argmax(1) == [0] * 12 + [1] * 12).mean() > 0.9


def test_texts_that_switch_languages_stay(spark, docs):
    rng = random.Random(6)
    third = "qar wex jid huq vyx gaz".split()
    other = lambda n: " ".join(rng.choice(third) + rng.choice(third) for _ in range(n))
    known = [(i, other(40), "zz", "s", 0) for i in range(100, 130)]
    mixed = [(i, f"{prose(rng, 20)} {prose(rng, 20, 'yy')} {other(20)}", None, "s", 0) for i in range(200, 210)]
    every = docs.drop("token").union(spark.createDataFrame(known + mixed, SCHEMA))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, every, "").collect()}
    assert kept >= set(range(200, 210)) and not kept & {72, 73, 74}


def test_sample_takes_a_frequent_text_once(spark):
    rows = [("often", 1)] * 500 + [(f"text {i}", i % 2) for i in range(100)]
    texts, labels = labelled_sample(spark.createDataFrame(rows, "text string, label int"), 600)
    assert len(texts) == len(labels) == 101 and texts.to_pylist().count("often") == 1


def test_toxic_words_are_found_when_bent(spark):
    rng = random.Random(2)
    # Insults made up for the test.
    texts = [prose(rng, 30) + (" grubbling snorkface" if i % 4 == 0 else "") for i in range(200)]
    model = toxicity.fit(pa.array(texts), [int(i % 4 == 0) for i in range(200)])
    tests = [(0, prose(rng, 30)), (1, prose(rng, 30) + " grubxbling"), (2, "s n o r k f a c e " + prose(rng, 30)), (3, None), (4, "")]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id bigint, text string"), model).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and max(got[0], got[3], got[4]) < 0.5


def test_quality_separates_junk(spark):
    rng = random.Random(3)
    make = lambda bad: prose(rng, 30).upper().replace(" ", "!! ") if bad else prose(rng, 30) + "."
    model = quality.fit(pa.array([make(i % 3 == 0) for i in range(300)]), [int(i % 3 > 0) for i in range(300)])
    tests = spark.createDataFrame([(i, make(i % 2 == 0)) for i in range(40)] + [(40, None), (41, "")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in quality.score(tests, model).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 1) for i in range(40)) and 0 <= got[40] == got[41] <= 1


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    data = [(i, f'some words token = "{key[i % 9:]}{i:04d}" and card {4000000000000000 + i} twice {4000000000000000 + i}') for i in range(40)]
    docs = spark.createDataFrame([*data, (90, None), (91, "")], "doc_id bigint, text string")
    found = secrets.find_secrets(docs)
    rows = found.collect()
    assert len(rows) == 120 and all(dict(data)[r.doc_id][r.start - 1 :].startswith(r.value) for r in rows)
    assert all(r.is_secret == ("token" in r.before[-12:]) for r in rows)
    clean = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert clean[3].count("[SECRET]") == 1 and "4000000000000003" in clean[3] and clean[90] is None and len(clean) == 42


def test_short_and_compound_named_secrets_are_masked(spark):
    # Credentials made up for the test.
    values = ["hunter{}x", "p@ss!w#{}$", "correct horse {} battery", "Zk{}tRb81LmQwe7T5uYx"]
    names = ["password = ", "DB_PASSWORD=", "client_secret: ", "aws_secret_access_key = "]
    data = [(i, f'set {names[i % 4]}"{values[i // 4 % 4].format(i)}" then see page 1234567890123456{i:03d} of hunters') for i in range(64)]
    data += [(100, "GITHUB_TOKEN=ab!9 and a cab!9 stays"), (101, "the secretary: Miss Marple")]
    docs = spark.createDataFrame(data, "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(docs, secrets.find_secrets(docs)).collect()}
    assert all(clean[i] == f'set {names[i % 4]}"[SECRET]" then see page 1234567890123456{i:03d} of hunters' for i in range(64))
    assert clean[100] == "GITHUB_TOKEN=[SECRET] and a cab!9 stays" and clean[101] == data[-1][1]


def test_findings_without_evidence_have_no_label(spark):
    # Credentials made up for the test.
    docs = spark.createDataFrame([(1, "GITHUB_TOKEN=Zk4tRb81LmQwe7T5uYx0"), (2, "we saw Zk4tRb81LmQwe7T5uYx0 there")], "doc_id bigint, text string")
    assert [(r.doc_id, r.label) for r in secrets.label_findings(secrets.candidates(docs)).collect()] == [(1, 1.0)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public tokenizer files")
def test_bpe_asks_for_few_chunks_at_once():
    encoder = bpe.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    asked, tokenizer = [], encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"word{i}" for i in range(5000))
    piece = next(bpe.pieces(pa.array([text])))
    assert encoder.encode(piece.data, piece.offsets)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(asked) == 5000 and max(asked) <= bpe.ENCODED_AT_ONCE
