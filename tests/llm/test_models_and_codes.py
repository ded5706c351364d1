"""Toxicity, fill-in-the-middle and vector codes against plain versions of themselves.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from teachload.llm import fill_in_middle, queries, toxicity, vector_codes


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- fill in the middle -----------------------------------------------------------------------


def plain_rearranged(doc_id, text):
    """Units, form, lengths of prefix and middle, and the result, by the definition."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draws = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draws[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    parts = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    lengths = len(parts[0]), len(parts[1])
    if h[3] % 100 < 20:
        return n, "spm", *lengths, f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    return n, "psm", *lengths, f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"


def odd_texts():
    r = random.Random(3)
    letters = ["a", "Zq", "é", "日本", " ", "\n", "😀", "<", ">", "x" * 40, "12", "́"]
    texts = ["".join(r.choice(letters) for _ in range(r.choice([1, 5, 60, 900, 4000]))) for _ in range(60)]
    return texts + [None, "", "a", "é", "one <S> two", "x" * 5000, "é" * 3000, "word " * 50_000, "same", "same"]


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i, t, "kept") for i, t in enumerate(odd_texts())] + [(None, "no id here", "kept"), (5, "a b c", "kept"), (5, "a b c", "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, cuts string")
    out = fill_in_middle.rearrange(df).withColumn("back", fill_in_middle.restored(F.col("fim.text"), F.col("fim.form"))).collect()
    expected = sorted((plain_rearranged(i, t) + (t or "", k) for i, t, k in rows), key=repr)
    assert sorted(((*r.fim, r.back, r.cuts) for r in out), key=repr) == expected
    assert {r.fim.form for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(df.where("false")).count() == 0


def test_cut_places_by_block():
    for text in filter(None, odd_texts()[:40]):
        places = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
        for block in (1, 3, 64):
            index = fill_in_middle.TextIndex(np.frombuffer(text.encode(), np.uint8), block)
            assert [index.point_of(i) for i in range(len(places))] == places


def test_document_query(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = queries.document_fill_in_middle(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *columns, text = plain_rearranged(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *columns, sha(text), sha(texts[r.doc_id] or ""))


# -- vector codes -----------------------------------------------------------------------------


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by trying every entry, in plain integers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def best(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(best(cut(v, p), books[p])[1], []).append(cut(v, p))
            for j, g in groups.items():
                books[p][j] = [sum(c) // len(g) for c in zip(*g)]
    found = {}
    for i, v, label in kept:
        pairs = [best(cut(v, p), books[p]) for p in range(parts)]
        found[i] = "".join(f"{j:02x}" for _, j in pairs), sum(d for d, _ in pairs), label
    return found, sha(",".join(str(c) for b in books for e in b for c in e))


@pytest.mark.parametrize("n", [5, 300])
def test_vector_codes(spark, tmp_path, n):
    r = random.Random(n)
    number = lambda: float(np.float32(round(r.gauss(0, 0.002), 4)))  # few different values, so ties are common
    rows = [(i, [number() for _ in range(16)], r.choice([None, 1, 2])) for i in range(n)]
    rows += [(-1, None, 1), (-2, [1.0] * 15 + [None], 1), (-3, [float("nan")] * 16, 2), (-4, [float("inf")] + [0.0] * 15, 2), (-5, [], 1)]
    rows += [(n, rows[3][1], 1), (n + 1, rows[3][1], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = plain_codes(rows)
    by_label = {}
    for _, error, label in expected.values():
        by_label[label] = by_label.get(label, 0) + error
    got = queries.embedding_codes(spark, str(tmp_path)).collect()
    assert len(got) == len(expected)
    for g in got:
        code, error, label = expected[g.vec_id]
        assert tuple(g) == (g.vec_id, code, error, by_label[label], digest)


def test_no_vectors_and_other_lengths(spark):
    df = spark.createDataFrame([(1, [0.5] * 10), (2, [0.25] * 10), (3, [0.5] * 3), (4, None)], "vec_id long, embedding array<double>")
    books = vector_codes.fit(df)
    assert books.length == 10 and books.entries.shape == (8, 2, 2)  # filled up with zeros
    codes = {r.vec_id: r.c for r in df.select("vec_id", vector_codes.encode(F.col("embedding"), books).alias("c")).collect()}
    assert codes[1] == ("00" * 8, 0) and codes[2] == ("01" * 5 + "00" * 3, 0) and codes[3] is None and codes[4] is None
    assert vector_codes.fit(df.where("false")) is None
    assert df.select(vector_codes.encode(F.col("embedding"), None).alias("c")).where("c is not null").count() == 0


# -- toxicity ---------------------------------------------------------------------------------


def test_network_output_is_the_plain_convolution():
    r = np.random.default_rng(2)
    texts = [toxicity.word_ids(np.frombuffer(" ".join(r.choice(list("abcdefgh"), n)).encode(), np.uint8)) for n in (0, 1, 2, 3, 50, 400)]
    model = toxicity.fit_network(texts * 8, np.array([0, 0, 1, 0, 1, 0] * 8, float), passes=2, least_texts=1)
    for ids in texts:
        x = np.concatenate([ids, np.full((3, toxicity.IDS), toxicity.PAD)])
        x = model.vectors[x].sum(1)
        values = []
        for w in toxicity.WIDTHS:
            values.append(np.max([sum(x[i + k] @ model.filters[w][k] for k in range(w)) for i in range(max(len(ids), 1))], axis=0))
        expected = np.maximum(np.concatenate(values) + model.offsets, 0) @ model.weights + model.bias
        assert model.output(ids, block=7) == pytest.approx(expected, abs=1e-4)


def test_words_of_very_long_texts():
    text = "Some Words, été! " * 200_000
    ids = toxicity.word_ids(np.frombuffer(text.encode(), np.uint8))
    assert len(ids) == 600_000 and len(np.unique(ids, axis=0)) == 3


def test_toxic_texts_are_found(spark, data_root):
    """Held-out accuracy on the labelled documents, and that held-out labels change nothing."""
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = {r.doc_id: r for r in queries.document_toxicity(spark, tables).collect()}
    held_out = {r.doc_id: r.toxic for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for i, r in found.items())
    share = lambda label: np.mean([found[i].predicted for i, t in held_out.items() if t == label])
    assert share(1) > 0.85 and share(0) < 0.02


def test_odd_rows_and_nothing_to_learn(spark):
    r = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(240):
        text = [r.choice(words) for _ in range(30)]
        if i % 2:
            text[r.randrange(30)] = "nasty!"
        rows.append((i, " ".join(text), None if i % 5 == 0 else "en", i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    labels = docs.select("doc_id", F.col("label").alias("toxic")).union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    model = toxicity.fit(docs, labels)
    odd = [None, "", "  ", "how NASTY, really", "a b c", "w1 " * 400_000 + "nasty"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "i int, text string")
    scores = {x.i: x.s for x in df.select("i", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert scores[3] >= 0.7 and scores[5] >= 0.7 and max(scores[i] for i in (0, 1, 2, 4)) < 0.7
    assert scores[0] == scores[1] == scores[2]
    assert toxicity.fit(docs, labels.where("toxic = 1")) is None and toxicity.fit(docs.where("false"), labels) is None
    assert [x.s for x in df.select(toxicity.score(F.col("text"), None).alias("s")).collect()] == [0.0] * len(odd)


def test_every_labelled_text_is_learned_from(spark):
    """A word that only texts outside the starting ones hold is learned as well, however long these texts are."""
    r = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(3000):
        text = [r.choice(words) for _ in range(20)]
        if i % 2:
            text[r.randrange(20)] = "nasty"
        rows.append((i, " ".join(text), "en", i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3, "doc_id")
    model = toxicity.fit(docs, docs, first_texts=150)
    known = toxicity.known_words(spark.createDataFrame([(toxicity.word_ids(np.frombuffer(b"rare " * 5000, np.uint8)).tobytes(),)] * 5, "words binary"))
    assert known.sum() == toxicity.IDS
    found = docs.select("toxic", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(x.s >= 0.7) == x.toxic for x in found]) > 0.97
    start = toxicity.Fitting.begin(known, 8, 6, np.random.default_rng(1))
    texts = spark.createDataFrame([(toxicity.word_ids(np.frombuffer(b"rare " * 5000, np.uint8)).tobytes(), i % 2) for i in range(40)], "words binary, toxic int")
    moved = toxicity.learn_from_all(start, texts, known, 0.5, rounds=1)
    assert (moved.seen_vectors > start.seen_vectors)[known].all() and not moved.vectors[~known].any()
