"""Phrase mining, whitening and the URL filter against brute force. All texts, vectors and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from houselift.llm import phrases, urls, whitening
from houselift.llm.words import Texts


def _best_phrases(rows, least, top):
    words, found = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            found.update((lang, *w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    ranked = []
    for (lang, *p), a in found.items():
        if len(p) > 1 and a >= least:
            cuts = [(10**6 * a * a // (found[(lang, *p[:k])] * found[(lang, *p[k:])]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            longer = [n for (g, *q), n in found.items() if len(p) == 2 and len(q) == 3 and g == lang and n >= least and p in (q[:2], q[1:])]
            if not any(100 * n >= 50 * a for n in longer):
                ranked.append((lang, -score, -a, " ".join(p).encode(), found[(lang, *p[:k])], found[(lang, *p[k:])]))
    out, rank = [], Counter()
    for lang, s, a, p, left, right in sorted(ranked):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], p.decode(), -a, left, right, words[lang], -s))
    return out


def test_hashing_words_takes_little_memory():
    texts = Texts(pa.array(["made up words " * 100_000, "Words"]))
    tracemalloc.start()
    try:
        hashes = texts.word_hashes(folded=True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(hashes) == 300_001 and len(set(hashes.tolist())) == 3 and hashes[-1] == hashes[2]
    assert peak < 6 * len(texts.bytes)


def test_sorted_hashes_are_packed_tightly():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64))
    assert (phrases.unpacked_hashes(phrases.packed_hashes(hashes)) == hashes).all()
    assert len(phrases.packed_hashes(hashes)) < 7 * len(hashes)
    assert not len(phrases.unpacked_hashes(phrases.packed_hashes(hashes[:0])))


@pytest.mark.parametrize("sample_words", [10**6, 800, 1])
def test_phrases(spark, sample_words):
    """The smaller the sample, the more frequent phrases it misses, which further passes have to find."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ba", "Ko", "ñu", "É") for b in ("ra", "mé", "x", "\x0bq")]
    rows = [(" ".join(rng.choice((" ", ", ", "\t", "")) + rng.choice(vocabulary[:rng.randint(2, 16)]) for _ in range(rng.randint(0, 60))), rng.choice(("en", "EN", None, "und", "")))
            for _ in range(200)]
    rows += [(None, "en"), ("", None), (" ,. ", "en"), ("new york city " * 30, "en"), *[("Rare pair of words", "fr")] * 10]
    df = spark.createDataFrame([(t, g, 1, 2) for t, g in rows], "text string, lang string, chunk int, hash int").repartition(3)
    got = phrases.collocations(df, top=40, sample_words=sample_words).collect()
    assert sorted(tuple(r) for r in got) == sorted(_best_phrases(rows, 10, 40))
    assert phrases.collocations(df.limit(0)).count() == 0


def test_words_that_are_names_of_languages(spark):
    """"de" in Spanish, "es" in German and each language's own name are different words."""
    rows = [(f"casa de {g} es bonita {g} de es" if i % 3 else "es ist de es", g) for g in ("de", "es", "fr") for i in range(20 + len(g) * ord(g[0]) % 7)]
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert sorted(tuple(r) for r in got) == sorted(_best_phrases(rows, 10, phrases.TOP))


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    want = np.sort(np.concatenate([[9, 5, 5 - 1e-7, 5 - 2e-7, 5 - 1e-11], 1 + np.arange(20) * 1e-6, np.zeros(5)]))[::-1]
    a = (q.astype(np.longdouble) * want) @ q.T.astype(np.longdouble)
    a = (a + a.T) / 2
    values, vectors = whitening.eigenvectors(a)
    assert np.abs(values - want).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-16 and np.abs(a @ vectors - vectors * values).max() < 1e-15
    assert abs(abs(float(vectors[:, 0] @ q[:, 0])) - 1) < 1e-15


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 20)) * np.linspace(0.1, 2, 20) + 3)]
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, [1.0]), (905, []), (None, vectors[5][1]), (5, vectors[5][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>").repartition(5)
    x = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    got = whitening.whitened(df).collect()
    assert len(got) == 402 * 16 and {r["n"] for r in got} == {400} and max(r["identity_error"] for r in got) < 1e-9
    table = np.zeros((400, 16))
    for r in got:
        if r["vec_id"] is not None:
            table[r["vec_id"], r["component"] - 1] = r["whitened"]
            assert r["deviation"] == sum((400 * int(v) - int(s)) ** 2 for v, s in zip(x[r["vec_id"]], x.sum(0)))
            assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12
    want = centred @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-8
    for rows in (df.limit(0), df.where("vec_id = 7"), df.where("vec_id >= 900")):
        assert whitening.whitened(rows).count() == 0


def test_urls(spark):
    rows = {"http://Example.ORG/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"), "https://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://org": ("org", "", None, "allow"),
            "http://x.com/de/porn": ("x.com", "/de/porn", "com/de/", "block"), "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
            "http://big-casino.net/a": ("big-casino.net", "/a", None, "block"), "http://bigcasino.net/a": ("bigcasino.net", "/a", None, "allow"),
            "http://free.net/free": ("free.net", "/free", None, "allow"), "http://free.net/%42ets#a": ("free.net", "/%42ets", None, "block"),
            "a.net/porn": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
            "http://a.net?u=http://porn.org/": ("a.net", "", None, "allow"), "x://a\nb/c\nd": ("a\nb", "/c\nd", None, "allow")}
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(rows)], "page_id bigint, url string, host string")
    assert [tuple(r)[1:5] for r in urls.judged(df).orderBy("page_id").collect()] == list(rows.values())
    assert urls.judged(df.unionAll(df)).count() == 2 * len(rows) and urls.judged(df.limit(0)).count() == 0
    assert urls.judged(df, {}, (), ()).where("verdict = 'allow' and rule is null").count() == len(rows)
