"""Each corpus operator against a plain version of itself, on small texts with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from teachload.llm import bpe, decontaminate, language, near_dedup, pii, quality, repeats, token_counts, token_store, warc
from teachload.llm.components import connected_components
from teachload.llm.elias_fano import EliasFano
from teachload.llm.segments import Memo, WordIds, long_stretches, words
from teachload.llm.word_hashes import words_hashed
from teachload.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 9))) for _ in range(n))


BASE = prose(1, 120)
TEXTS = [
    BASE, BASE, BASE.replace(" ", "  ").upper(), BASE + " and a new end", prose(2, 30) + " " + BASE[100:420] + " " + prose(3, 40),
    None, "", " \n\t ", "one two", "One two", "same line\nsame line\n\nsame line", "a b c d e f " * 12, "x" * 3000, "日本語 é <|endoftext|> ñ\x1c z",
    "card 4111 1111 1111 1111, mail me@example.org or call +49 (30) 123456-78; host 10.0.0.255 not 10.0.0.256", prose(4, 4000),
    "account DE89 3704 0044 0532 0130 00. 1.2.3.4.5.6.7.8 a@b.c_d@e.f social 123-45-6789", prose(5, 60),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "web", 7) for i, t in enumerate(TEXTS)] + [(None, BASE, None, None, 7), (0, BASE, None, "web", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_key int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_stretches_encode_like_the_whole_text():
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(JSON)
    r = random.Random(5)
    for _ in range(500):
        t = "".join(r.choice(["a", "the", " ", "  ", "\n", "\t", "12", "'s", ".", "é", "<|endoftext|>", "\x1c"]) for _ in range(12))
        for parts in (words(t), long_stretches(t, 3)):
            assert "".join(parts) == t
            assert [i for p in parts for i in tok.encode(p, add_special_tokens=False).ids] == tok.encode(t, add_special_tokens=False).ids


def test_remembered_words_encode_like_the_whole_text():
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(JSON)
    r = random.Random(6)
    memo = Memo(WordIds(tok, width=4, at_once=7), limit=40, longest=6)
    for _ in range(800):
        t = "".join(r.choice(["a", "the", " ", " ", "longer word", "\n", "\t", "12", "'s", "é", "日本", "<|endoftext|>", "\x1c", "\x85"]) for _ in range(30))
        assert np.frombuffer(b"".join(memo(words(t))), "<u4").tolist() == tok.encode(t, add_special_tokens=False).ids


def test_token_counts_and_cache(spark, docs, empty):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(JSON)
    cache = new_work_dir(spark, "cache")
    expected = Counter((r.doc_id, len(tok.encode(r.text or "", add_special_tokens=False))) for r in docs.collect())
    for _ in range(2):
        got = token_counts.count_tokens(docs, JSON, cache)
        assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == expected and "row_key" in got.columns
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(empty, JSON, cache).count() == 0


def test_bpe_round_trip(docs, empty):
    rows = bpe.encode_decode(docs, RANKS).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows) and len(rows) == len(TEXTS) + 2
    assert bpe.encode_decode(empty, RANKS).count() == 0


def test_very_long_white_space(spark):
    """Runs the split pattern cannot take at once; 20,000 characters show that their ids are the same."""
    encoding = bpe_encoding()
    for n in (20_000, 1_200_000):
        runs = [" " * n, "a" + " " * n + "b", "a\n" + "\n" * n + "!", "\u3000" * n + "1", "x \x1c" + " \t" * n]
        rows = bpe.encode_decode(spark.createDataFrame([(t,) for t in runs], "text string"), RANKS).collect()
        assert all(bytes(r.decoded) == r.text.encode() for r in rows)
        if n == 20_000:
            assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == [encoding.encode_ordinary(r.text) for r in rows]


def bpe_encoding():
    import base64

    import tiktoken

    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def plain_near_duplicates(texts):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return [(i, len(s), group.index(group[i])) for i, s in enumerate(sets)]


def edited(text: str, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("new" + str(r.random()) if r.random() < 0.03 else w for w in text.split(" "))


@pytest.mark.parametrize("last_pass_alone", [False, True])
def test_near_duplicates(spark, monkeypatch, last_pass_alone):
    """Also with every link left to the last pass, which otherwise finds only what the others miss."""
    monkeypatch.setattr(near_dedup, "CELL", 8)  # so that buckets are split into blocks
    if last_pass_alone:
        monkeypatch.setattr(near_dedup, "_best_links", lambda *_: spark.createDataFrame([], "a long, b long"))
    texts = TEXTS + [edited(BASE, s) for s in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(df).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == plain_near_duplicates(texts)
    assert near_dedup.near_duplicates(df.where("false")).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    """Also with repeated rows, an id shared by different texts, and groups without any id."""
    a, b, c, d = (prose(s, 60) for s in range(70, 74))
    rows = [(3, a), (3, a), (3, a + " end"), (5, a), (None, a), (3, b), (3, b), (None, c), (None, c), (None, c + " end"), (None, d), (8, ""), (9, None)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, place int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    got = Counter((r.doc_id, (r.text or "").removesuffix(" end")) for r in kept.collect())
    assert got == Counter([(3, a), (3, b), (None, c), (None, d), (8, ""), (9, "")])


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 50), (50, 70), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(21), 0), 50: 50, 70: 50, 100: 50} and len(got) == 24


def plain_repeats(texts):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        yield bytes(c for j, c in enumerate(t) if j not in gone), sum(j - 1 not in gone for j in gone)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_passages(spark, monkeypatch, crowd):
    """With few suffixes to a task, and with passages counted by hash instead."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = TEXTS + [prose(s, 20) + BASE[50 + s : 300 + 3 * s] + prose(s + 50, 20) for s in range(10, 30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.repeats.kept), r.repeats.n_spans) for r in repeats.remove_repeats(df).collect())
    assert got == [(i, *r) for i, r in enumerate(plain_repeats(texts))]
    assert repeats.remove_repeats(df.where("false")).count() == 0


def test_benchmark_items(spark, docs, empty):
    items = [(1, prose(9, 40)), (2, BASE[: BASE.index(" ", 200)]), (3, None), (4, "one two"), (5, prose(11, 7)), (6, prose(12, 30))]
    changed = prose(9, 40).split(" ")
    changed[10] = "other"
    del changed[20]
    texts = [(1, prose(20, 50) + " " + prose(9, 40)), (2, " ".join(changed)), (3, prose(21, 300)), (4, "so " + prose(11, 7)), (5, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 2):
        got = {r.doc_id: [(m.item_id, m.edits) for m in r.benchmark_items] for r in decontaminate.find_items(df, bench, block=block).collect()}
        assert got == {1: [(1, 0)], 2: [(1, 2)], 3: [], 4: [(5, 0)], 5: []}
    assert decontaminate.find_items(empty, bench).count() == 0
    assert decontaminate.find_items(df, bench.where("false")).where("size(benchmark_items) > 0").count() == 0


def test_short_and_quoted_items_are_found(spark):
    items = [(1, "red kite"), (2, "Seven kites fly over the hill."), (3, "..."), (4, " "), (5, "c++ code")]
    texts = [(1, "A RED kite!"), (2, "He said: “seven kites fly, over the (hill)” ..."), (3, "«c++» code, c code"), (4, "red, blue kite"), (5, "?")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    got = {r.doc_id: [tuple(m) for m in r.benchmark_items] for r in found.collect()}
    assert got == {1: [(1, 1, 2, 0)], 2: [(2, 2, 6, 0), (3, 8, 1, 0)], 3: [(5, 0, 2, 0)], 4: [], 5: []}


def test_one_benchmark_block_is_held_at_a_time(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(i, prose(1, 120)[9 * i :][:200]) for i in range(5)], "item_id long, text string")
    whole = decontaminate.find_items(docs, bench)
    held, most, send = set(), [], spark.sparkContext.broadcast

    def broadcast(value):
        sent = send(value)
        held.add(sent)
        most.append(len(held))
        destroy = sent.destroy
        sent.destroy = lambda *a: (held.discard(sent), destroy(*a))
        return sent

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast)
    parts = decontaminate.find_items(docs, bench, block=2)
    assert most == [1, 1, 1] and parts.columns == whole.columns
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def plain_match(item: list[str], text: list[str]) -> tuple[int, int, int]:
    """(edits, first word, number of words) of the nearest stretch, by edit distance from every word on."""
    best = (len(item), 0, 0)
    for first in range(len(text)):
        row = list(range(len(text) - first + 1))
        for i, word in enumerate(item, 1):
            last, row = row, [i]
            for j, other in enumerate(text[first:], 1):
                row.append(min(last[j - 1] + (word != other), last[j] + 1, row[j - 1] + 1))
        best = min(best, (min(row), first, row.index(min(row))))
    return best


@pytest.mark.parametrize("length", [10, 20, 30, 40, 50, 59])
def test_edited_items_are_all_found(length):
    """As many edits as allowed: a phrase dropped or put in near the start, or words changed anywhere."""
    limit = decontaminate.allowed_edits(length, 0.1)
    for seed in range(12):
        item = prose(1000 * length + seed, length).split()
        place, changed = length // 10, set(random.Random(seed).sample(range(length), limit))
        for edited in (
            item[:place] + item[place + limit :],
            item[:place] + prose(seed, limit).split() + item[place:],
            [w + "x" if i in changed else w for i, w in enumerate(item)],
        ):
            text = prose(seed + 50, 8).split() + edited + prose(seed + 90, 8).split()
            found = decontaminate.ItemIndex([(7, " ".join(item))], 0.1).find(words_hashed(np.frombuffer(" ".join(text).encode(), np.uint8)))
            edits, first, n_words = plain_match(item, text)
            assert edits <= limit and found == [(7, first, n_words, edits)]


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_pii(t: str) -> str:
    n_digits = lambda m: len(re.sub(r"\D", "", m))
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= n_digits(m) <= 19 and luhn(re.sub(r"\D", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= n_digits(m) <= 15),
    ]
    found = [(m.start(), k, m.end(), name) for k, (name, p, ok) in enumerate(rules) for m in re.finditer(p, t) if ok(m[0])]
    return ",".join(f"{name}:{a}:{b}" for a, _, b, name in sorted(found))


def test_personal_data(docs):
    df = docs.select("text", pii.find_pii(F.col("text")).alias("s"))
    base = pii.joined(F.filter("s", lambda s: s["kind"].isin(pii.BASE_NAMES)))
    rows = df.select("text", base.alias("base"), pii.joined(F.col("s")).alias("all"), pii.redacted(F.col("text"), F.col("s")).alias("clean")).collect()
    assert [r.base for r in rows] == [plain_pii(r.text or "") for r in rows]
    assert "iban:8:35" in rows[16].all and "ssn" in rows[16].all
    assert rows[14].clean == "card [CARD], mail [EMAIL] or call [PHONE]; host [IP] not 10.0.0.256" and rows[5].clean is None


def test_many_matches_in_one_text(spark):
    """Positions and redaction stay right over many blocks of matches."""
    parts = [f"user{i}@mail{i % 7}.org and 10.0.{i % 256}.{i % 99}, é{'x' * (i % 5)} " for i in range(20_000)]
    df = spark.createDataFrame([("".join(parts),), ("".join(parts[:65]),)], "text string").select("text", pii.find_pii(F.col("text")).alias("s"))
    rows = df.select("text", pii.joined(F.col("s")).alias("all"), pii.redacted(F.col("text"), F.col("s")).alias("clean")).collect()
    for r in rows:
        assert r.all == plain_pii(r.text)
        assert r.clean == re.sub(r"user\S+", "[EMAIL]", re.sub(r"10\.[0-9.]+", "[IP]", r.text))


def test_nothing_to_learn_and_numerals(spark, empty):
    assert language.fit(empty) is None
    df = spark.createDataFrame([("some words",), ("\u00bd \u00b2 \u2167",)], "text string")
    assert [r.p for r in df.select(language.predict(F.col("text"), None).alias("p")).collect()] == [("und", 0.0)] * 2
    assert language.has_letter("1 \u00bd a") and not language.has_letter("\u00bd \u00b2 \u2167 _1")


def test_languages(spark):
    """Two made-up alphabets stand for languages of two families."""
    speak = lambda letters, s: " ".join("".join(random.Random(s * 99 + i).choice(letters) for _ in range(5)) for i in range(30))
    rows = [(i, speak({"en": "abcde", "de": "cdeüf", "fr": "xyzéa"}[l], i), l) for i, l in enumerate(["en", "de", "fr"] * 40)]
    df = spark.createDataFrame(rows + [(998, None, "en"), (999, "12 34", None)], "id long, text string, lang string")
    model = language.fit(df.where("id < 90"))
    found = df.where("id >= 90").select("lang", "id", language.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == ("und" if r.id > 900 else r.lang) and 0 <= r.p.score <= 1 for r in found)


def plain_quality(t: str):
    w = WORD.findall(t)
    runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    repeated = {j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in t.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))


def test_quality(docs, empty):
    rows = quality.judge(docs).collect()
    assert Counter((r.text, tuple(r.quality)[:5]) for r in rows) == Counter((r.text, plain_quality(r.text or "")) for r in rows)
    assert len(rows) == len(TEXTS) + 2 and all(r.quality.base_failed or r.text for r in rows)
    assert quality.judge(empty).count() == 0


def test_limits_are_repeatable_and_change_gradually(spark):
    """A source that grows past any size keeps its limits almost unchanged, and row order is no matter."""
    rows = [("en", "big", "word " * (20 + i % 7) + "#" * (i % 3)) for i in range(900)]
    small = lambda n: [("en", "small", "longerword " * 15 + "#" * (i % 5)) for i in range(n)]
    limits = {}
    for n in (199, 200, 201):
        df = spark.createDataFrame(rows + small(n), "lang string, source string, text string")
        found = [sorted(map(tuple, quality.learn_limits(x).collect())) for x in (df, df.repartition(7))]
        assert found[0] == found[1]
        limits[n] = next(r for r in found[0] if r[1] == "small")[2:]
    for a, b in ((199, 200), (200, 201)):
        assert np.allclose(limits[a], limits[b], rtol=0.01)


def test_archive(spark):
    page = "<p>" + "é\r\n\r\n" * 30
    pages = [(3, "http://a/ b", page), (1, None, page), (2, "http://c", page), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", page)]
    path = new_work_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    index = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.describe(warc.read_records(spark, path)).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        again = html == page and i != 1
        assert index[i] == (len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", "1" if again else None)
    for r in warc.read_records(spark, path).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(rest) - 4


def test_elias_fano():
    for values in ([], [0], [0, 0, 5], [3, 900, 900, 10**12], list(np.cumsum(np.random.default_rng(1).integers(0, 3000, 5000)))):
        code = EliasFano.encode(np.array(values, np.int64))
        assert code.decode().tolist() == list(values)
        select = code.selector()
        assert [select(i) for i in range(0, len(values), 7)] == list(values)[::7]


def test_token_store(spark, docs, empty):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(JSON)
    path = new_work_dir(spark, "store")
    token_store.write_tokens(docs, path, JSON, segment_docs=3)
    rows = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    lengths = Counter((r.doc_id, len(tok.encode(r.text or "", add_special_tokens=False)) + 1) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == lengths
    for doc_id in (None, 0, 4, 16, 999):
        plain = [tok.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect() if r.doc_id == doc_id]
        assert sorted(r.token_ids for r in token_store.read_tokens(spark, path, doc_id).collect()) == sorted(plain)
    none = new_work_dir(spark, "store")
    token_store.write_tokens(empty, none, JSON)
    assert token_store.read_documents(spark, none).count() == 0


def test_long_regular_words_differ():
    """Two words that sums modulo 2^64 cannot tell apart."""
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: "b", 98: "a"})
    pair = [np.frombuffer(w.encode(), np.uint8) for w in (word, word.translate({97: "b", 98: "a"}), word.upper())]
    first, second, upper = (int(words_hashed(w)[0]) for w in pair)
    assert first != second and first == upper
