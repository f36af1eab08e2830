"""Top-k search, license scan, language identification and URL filter against plain computations."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from cardmill.llm import language, licenses, topk, urls

VECTORS = "vec_id long, embedding array<float>, label int"


def brute_top_k(rows, queries, k):
    usable = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = {}
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
            found[q] = [(i, -s) for s, i in scores[:k]]
    return {q: x for q, x in found.items() if x}


def test_top_k_equals_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)]  # ties
    rows += [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] + [0.0] * 7), (504, [1e9] * 8), (505, [0.5] * 3), (506, [])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], VECTORS)
    found = topk.top_k(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 500"), k=7, shard_rows=100, block_rows=16).collect()
    by_query = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert by_query == brute_top_k(rows, [i for i, _ in rows if i % 50 == 0 or i > 500], 7)


def test_top_k_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0], 0), (2, [2.0], 0)], VECTORS)
    assert sorted((r["query_id"], r["vec_id"]) for r in topk.top_k(two, two).collect()) == [(1, 2), (2, 1)]
    assert topk.top_k(two.limit(0), two.limit(0)).count() == 0


def test_exact_phrases_by_word_positions():
    words = lambda text: f" {' '.join(text.encode().translate(licenses.TO_WORDS).decode().split())} "
    text = words("The MIT-License; mit license\nMIT license, Apache\tLicense. submit license é")
    assert licenses.find_phrases(text, licenses.PHRASES) == [("apache", 7, 8, 0), ("mit", 1, 2, 0), ("mit", 3, 4, 0), ("mit", 5, 6, 0)]


def test_altered_notices_are_found(spark):
    texts = [None, "", "plain words only", "Released under the MIT Licence.", "Al rights reserved",
             "x " * 5000 + "Redistribution and use in source and binary form, with or without modifications, are permited " + "y " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_words")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert [[x["label"] for x in found[i]["notices"]] for i in range(6)] == [[], [], [], ["mit"], ["proprietary"], ["bsd"]]
    assert found[0]["n_words"] == 0 and found[5]["n_words"] == 10014 and found[5]["notices"][0]["first_word"] == 5000
    assert found[2]["score"] == 0 and 0.8 < found[3]["score"] < 1


def test_notice_search_equals_trying_every_place():
    """No altered notice is missed by looking for its pieces only."""
    import regex
    draw, notices = random.Random(5), tuple(licenses.NOTICES.items())
    for _ in range(300):
        notice, label = draw.choice(notices)
        chars = list(notice)
        for _ in range(draw.randint(0, 3)):
            chars[draw.randrange(len(chars))] = draw.choice(["", "x", "a"])
        text = f" some words before {' '.join(''.join(chars).split())} and after "
        allowed = max(1, len(notice) // licenses.EDIT_EVERY)
        plain = regex.search(f"(?:{regex.escape(f' {notice} ', literal_spaces=True)}){{e<={allowed}}}", text)
        assert (label in {x[0] for x in licenses.find_notices(text, notices)[0]}) >= bool(plain)


def test_language_of_held_out_texts(spark):
    """Made-up languages: words from different syllables."""
    draw = random.Random(1)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "sch ein ung ver zu".split(), "cc": "ña ción os que lle".split()}
    def text(lang, words):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(words))
    rows = [(i, text(lang, draw.randint(3, 80)), lang) for i in range(300) for lang in [draw.choice(list(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 3 != 0"), per_language=40)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", "aa"), (903, "ka " * 40000, None)], docs.schema)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs.unionAll(odd), model).collect()}
    held_out = [(found[i][0], lang) for i, _, lang in rows if i % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert [found[i][0] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.identify(docs, language.fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_url_rules_and_list(spark):
    pages = ["https://A.Example.NET/en/1", "http://example.net/x", "http://b.example.com/de/?q", "http://example.org/fr/#a", "http://myexample.com/de/", None, "no scheme",
             "http://bad.example.info/a?utm_source=x&id=2", "https://www.bad.example.info/a/?id=2#top", "http://bad.example.info/a?id=3", "http://net", "http://x.net?y/"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").selectExpr("*", "'x' as host", "true as listed")
    blocked = spark.createDataFrame([("http://m.bad.example.info/a?id=2",), (None,), ("http://m.bad.example.info/a?id=2",)], "url string")
    found = {r["page_id"]: r for r in urls.judge_urls(frame, blocked).collect()}
    assert len(found) == len(pages)
    assert [found[i]["rule"] for i in range(12)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", *[None] * 8]
    assert [found[i]["verdict"] for i in range(12)] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "block", "block", "allow", "allow", "allow"]
    assert (found[0]["host"], found[0]["path"], found[5]["host"], found[11]["path"]) == ("a.example.net", "/en/1", "", "")


def test_url_list_has_no_false_positives(spark):
    """Even with far more listed URLs than the filter has room for."""
    every = spark.range(4000).selectExpr("id as page_id", "concat('http://h', id % 7, '.test/', id) as url")
    from cardmill.llm import bloom
    words = 8
    listed = every.where("page_id % 4 = 0").select("url")
    passed = every.where(bloom.might_contain(bloom.bloom_filter(listed, words), every["url"], words))
    assert passed.join(listed, "url", "left_semi").count() == 1000
    found = urls.judge_urls(every, listed).where("verdict = 'block'")
    assert {r["page_id"] for r in found.collect()} == set(range(0, 4000, 4))
    assert re.fullmatch(r"\d+", str(found.count()))


def test_many_phrases_take_time_in_proportion_to_length():
    began = time.monotonic()
    text = f" {'mit license ' * 80_000}"
    found = licenses.find_phrases(text, licenses.PHRASES)
    assert len(found) == 80_000 and found[-1] == ("mit", 159_998, 159_999, 0)
    licenses.find_notices(text, tuple(licenses.NOTICES.items()))
    assert time.monotonic() - began < 40


def test_signs_for_numbers_are_no_letters():
    assert not any(map(language.LETTER.search, ("½ ²", "123", "_", ""))) and all(map(language.LETTER.search, ("é", "漢", "a1")))
