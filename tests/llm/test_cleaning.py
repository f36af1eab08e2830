"""Quality rules, HTML extraction, mixing, tokens and both deduplications on small rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmill.llm import components, html, html_pages, lines, mixing, pieces, quality, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(draw, words, syllables="ka lo mi tu re schon ein ung".split()):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def classes(items, linked):
    """Smallest member reachable from each item."""
    found = {}
    for start in sorted(items):
        if start not in found:
            found[start], reached = start, [start]
            while reached:
                one = reached.pop()
                for other in items:
                    if other not in found and linked(one, other):
                        found[other] = start
                        reached.append(other)
    return found


# Quality rules

def test_counts_equal_plain_python(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a b c d e", "a " * 40, "a b c d e f a b c d e g\nx\nx\n \n#$<", "one\x0btwo\x85three four", "\n".join(["same line of text"] * 4)]
    texts += [" ".join(draw.choices("abc", k=draw.randint(1, 30))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "xx", None, 7) for i, t in enumerate(texts)], DOCS)
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality.text_counts(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, places = word.findall(text), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        covered = {k for found in places.values() if len(found) > 1 for i in found for k in range(i, i + 5)}
        worded = [line for line in text.split("\n") if word.search(line)]
        assert [row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(worded) - len(set(worded)), len(covered)]


def test_outliers_go_and_usual_texts_stay(spark):
    draw = random.Random(4)
    rows = [(i, made_up_text(draw, draw.randint(12, 400)), "xx", f"s{i % 3}", 0) for i in range(600)]
    junk = [(1000 + i, made_up_text(draw, 100).replace(" ", "*** "), "xx", "s0", 0) for i in range(40)]
    junk += [(1100 + i, made_up_text(draw, 100).upper(), "xx", "s1", 0) for i in range(40)]
    small = [(2000, made_up_text(draw, 60), None, None, None), (2001, None, None, None, None), (2002, "too short", "xx", "s9", 9)]
    found = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows + junk + small, DOCS)).collect()}
    assert all(found[i] for i, *_ in rows) and found[2000]
    assert not any(found[i] for i, *_ in junk) and not found[2001] and not found[2002]
    assert quality.judge_quality(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("size", [1, 20, 49, 50, 120])
def test_groups_of_any_size_are_judged_by_their_own_language(spark, size):
    """Long words are usual in one of two languages; its small sources are no outliers, while junk in them is one."""
    draw, long_words = random.Random(size), ["schlangenlinien", "wanderfreundlich", "nebelhornklang", "zeitungsverkaeufer"]
    common = [(i, made_up_text(draw, draw.randint(20, 300)), "xx", "s0", 0) for i in range(400)]
    compound = [(1000 + i, made_up_text(draw, draw.randint(20, 300), long_words), "yy", "s0", 0) for i in range(200)]
    small = [(2000 + i, made_up_text(draw, draw.randint(20, 300), long_words), "yy", "s1", 0) for i in range(size)]
    junk = [(3000, made_up_text(draw, 100, long_words).replace(" ", " ***** $$$ "), "yy", "s1", 0)]
    found = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(common + compound + small + junk, DOCS)).collect()}
    assert [i for i, x in found.items() if not x] == [3000]


# HTML extraction

def test_main_text_of_typical_pages():
    page = """<!DOCTYPE html><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies. Please agree.</div>
      <article><h1>A &amp; B</h1><p>First   <b>bold</b>ness.<br>Next.<p>Second, unclosed &eacute;.<script>x="</p>"</script>
      <div class="comments"><p>Nice one! Thank you for it.</p></div></article><aside><p>Cheap things. Buy them now.</p></aside><footer>&copy; me</footer>"""
    assert html.main_text(page, html.default_model()) == "A & B\nFirst boldness. Next.\nSecond, unclosed é."


def test_formulas_and_drawings_stay_in_their_block():
    page = html.parse("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold, as in <svg><title>no</title><style>g{}</style><path d='M0'/>"
                      "<text>left</text><text>right</text></svg> here.</p><p>Next.</p>")
    assert [" ".join("".join(parts).split()) for _, parts in page.blocks] == ["Let x=2 hold, as in left right here.", "Next."]


def test_held_out_pages():
    """Pages of another seed: the states of text blocks are found again."""
    right = total = 0
    for page in map(html.parse, html_pages.labelled_pages(150, seed=77)):
        states = []
        for parent, attributes in zip(page.parents, page.attributes, strict=True):
            label = html.LABEL.search(attributes)
            states.append(label[1] if label else states[parent] if parent >= 0 else "frame")
        marginals = html.default_model().marginals(page)
        right += sum((marginals[e][1] > 0.5) == (states[e] == "main") for e, _ in page.blocks)
        total += len(page.blocks)
    assert right >= 0.95 * total


def test_marginals_equal_enumeration():
    """Sum-product gives what summing over all assignments gives."""
    from itertools import product
    model = html.default_model()
    page = html.parse("<body><div class=menu><a>x</a></div><div><p>Some text. More of it.</p></div></body>")
    seen, total = html.features(page), 0.0
    sums = [[0.0] * 3 for _ in seen]
    for states in product(range(3), repeat=len(seen)):
        p = html.ROOT[states[0]]
        for e, found in enumerate(seen):
            p *= model.edges[states[page.parents[e]]][states[e]] if e else 1
            for feature in found:
                p *= model.looks.get(feature, (1, 1, 1))[states[e]]
        total += p
        for e, s in enumerate(states):
            sums[e][s] += p
    for got, want in zip(model.marginals(page), sums, strict=True):
        assert got == pytest.approx([x / total for x in want], rel=1e-6, abs=1e-12)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "<p>" * 3000 + "Deep text. It is here."), (5, "u", "<!-- open"), (6, "u", "</div></p><p class='a>b'>Text after. More text.")]
    found = {r["page_id"]: r for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i]["text"] for i in (1, 2, 5)] == [""] * 3 and found[4]["text"].startswith("Deep") and found[6]["text"].startswith("Text after")
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


# Mixing

def test_mix_meets_target_weights(spark):
    docs = spark.range(30000).selectExpr("id as doc_id", "concat('t', id) as text", "'xx' as lang", "if(id % 10 < 7, 'big', if(id % 10 < 9, 'small', null)) as source", "1L as n_chars", "5 as copy")
    mixed = mixing.mix(docs, {"big": 1, "small": 3}, seed=5)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and None not in counts
    assert counts["big"] == pytest.approx(7500, rel=0.05) and counts["small"] == pytest.approx(22500, rel=0.05)
    again = mixing.mix(docs.repartition(5), {"big": 1, "small": 3}, seed=5)
    assert Counter(mixed.select("doc_id").collect()) == Counter(again.select("doc_id").collect())
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.mix(docs, {}).count() == 0


def test_texts_that_open_alike_are_drawn_apart(spark):
    docs = spark.range(300).selectExpr("cast(null as long) as doc_id", "concat(repeat('same opening ', 10), id) as text", "'s' as source")
    assert 0 < mixing.mix(docs).select("text").distinct().count() < 300


def test_poisson_draws(spark):
    for mean in (0.0, 0.3, 4.0, 60.0):
        drawn = spark.range(20000).select(mixing.poisson(F.lit(mean), F.col("id")).alias("n"))
        average, spread = drawn.agg(F.avg("n"), F.var_pop("n")).first()
        assert average == pytest.approx(mean, rel=0.05) and spread == pytest.approx(mean, rel=0.08)


# SimHash

def test_components_equal_search(spark):
    draw = random.Random(6)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, 5)]
    linked = set(edges) | {(b, a) for a, b in edges}
    want = classes({x for a, b in edges if a != b for x in (a, b)}, lambda a, b: (a, b) in linked)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == want


def test_near_duplicate_groups_equal_all_pairs(spark):
    draw = random.Random(7)
    base = [made_up_text(draw, 150) for _ in range(25)]
    texts = [None, "", " ", "one", "two words"] + base + base[:5]
    for text in base * 3:
        words = text.split()
        words[draw.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    prints = [simhash.fingerprint(t) for t in texts]
    want = classes(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == want and len(set(want.values())) < len(texts) - 10
    assert all(r["fp"] % 2 ** 64 == prints[i] for i, r in found.items())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_by_definition():
    import xxhash
    for text in ("A b\tc D e", "x", "É à b  c", "a a a a a a"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_all_fingerprints_within_two_bits_are_linked(spark):
    draw = random.Random(8)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for x in list(prints):
        for _ in range(3):
            prints.add(x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    signed = {x - 2 ** 64 if x >= 2 ** 63 else x for x in prints}
    linked = {(r["a"], r["b"]) for r in simhash.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()}
    linked |= {(b, a) for a, b in linked}
    assert classes(signed, lambda a, b: (a, b) in linked) == classes(signed, lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 2)


# Line dedup

def test_banded_distance():
    draw = random.Random(9)
    for _ in range(4000):
        a = "".join(draw.choices("ab c", k=draw.randint(0, 14)))
        b = list(a)
        for _ in range(draw.randint(0, 4)):
            b[draw.randint(0, len(b)):draw.randint(0, len(b))] = draw.choice(["", "a", "b"])
        b = "".join(b)
        for most in (1, 2, 3):
            assert lines.banded_distance(a, b, most) == min(edit_distance(a, b), most + 1)


@pytest.mark.parametrize("most_filter_keys", [lines.MOST_FILTER_KEYS, -1])
def test_repeated_lines_equal_all_pairs(spark, monkeypatch, most_filter_keys):
    monkeypatch.setattr(lines, "MOST_FILTER_KEYS", most_filter_keys)
    monkeypatch.setattr(lines, "BLOCK_LINES", 4)  # so that lines sharing a key span several blocks
    draw = random.Random(10)
    pool = [made_up_text(draw, draw.randint(1, 12)) for _ in range(40)] + ["", "  ", "short"]
    pool += [f"The same long beginning of many lines, number {i}" for i in range(12)]
    docs = []
    for i in range(60):
        chosen = []
        for line in draw.choices(pool, k=draw.randint(1, 6)):
            chars = list(line)
            for _ in range(draw.choice((0, 0, 1, 2, 3))):
                chars[draw.randint(0, len(chars)):draw.randint(0, len(chars))] = draw.choice("xyé")
            chosen.append("".join(chars))
        docs.append((i, "\n".join(chosen), "xx", None, 0))
    docs += [(100, None, None, None, None), (None, docs[0][1], None, None, 3), (101, "", "", "", 0)]
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            for at, line in enumerate((text or "").split("\n")):
                if line.strip(" "):
                    first.setdefault(line.strip(" "), (i, at))
    near = lambda a, b: min(len(a), len(b)) >= lines.MIN_NEAR_CHARS and lines.banded_distance(a, b, 2) <= 2
    groups, begins = classes(first, near), {}
    for line, group in groups.items():
        begins[group] = min(begins.get(group, first[line]), first[line])
    found = {r["doc_id"]: r for r in lines.without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    for i, text, *_ in docs:
        if i is None or text is None:
            assert found[i]["text"] == text and found[i]["n_removed"] == 0
            continue
        kept = [line for at, line in enumerate(text.split("\n")) if not line.strip(" ") or begins[groups[line.strip(" ")]] == (i, at)]
        assert found[i]["text"] == "\n".join(kept)
    assert lines.without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


# Tokens

@pytest.fixture(scope="module")
def vocabulary():
    return pieces.default_vocabulary()


TEXTS = ["Hello  world\n x", "  a ▁b ▁▁", "ﬁ ½ tab\tx\r\n", "é 漢字 😀\x00", "a" * 3000, " ", "\n", "The quick brown fox jumps over the lazy dog. " * 20]


def test_decoding_returns_the_text(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*TEXTS, "", None])], "doc_id long, text string, tokens int")
    for dropout in (0.0, 0.3, 1.0):
        found = pieces.token_documents(docs, vocabulary, dropout, seed=3).collect()
        assert len(found) == len(TEXTS) + 2 and all(r["lossless"] for r in found)
        decoded = pieces.decode(pieces.encode(docs, vocabulary, dropout, seed=3), vocabulary).collect()
        assert {r["doc_id"]: r["decoded"] for r in decoded} == dict(enumerate([*TEXTS, "", ""]))


def test_without_dropout_pieces_equal_the_librarys(vocabulary):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for text in TEXTS:
        if "▁" not in text:
            assert [i for word in pieces.CHUNKS.findall(f" {text}") for i in pieces.encode_word(word, vocabulary, 0, 0)] == model.encode(text)


def test_dropout_follows_the_seed(vocabulary):
    cut = lambda seed: [pieces.encode_word(word, vocabulary, 0.3, seed) for word in TEXTS[-1].split(" ")]
    assert cut(1) == cut(1) and cut(1) != cut(2)


def test_every_occurrence_of_a_word_is_drawn_anew(spark, vocabulary):
    word, times = " international", 3000
    docs = spark.createDataFrame([(i, (word * times)[1:]) for i in range(2)], "doc_id long, text string")
    whole, merges = pieces.merge_word(word, vocabulary)
    first, second = (r["tokens"] for r in pieces.encode(docs, vocabulary, 0.1).orderBy("doc_id").collect())
    assert first != second
    starts = [i for i, token in enumerate(first) if vocabulary.spelled[token].startswith(b" ")]
    found = Counter(tuple(first[a:b]) for a, b in zip(starts, [*starts[1:], len(first)], strict=True))
    assert sum(found.values()) == times and len(found) > 10
    # Skipping a merge can still lead to the usual pieces by another way.
    assert found[tuple(whole)] / times > 0.9 ** merges - 0.04


def test_words_merged_together_equal_words_merged_alone(vocabulary):
    draw = random.Random(7)
    made_up = ["".join(draw.choices("aehinorst ▁é漢\n\x00ing", k=draw.randint(1, 60))) for _ in range(1500)]
    words = made_up + draw.choices(made_up, k=1500) + [" international"] * 500 + ["\n", " ", "a"]
    keys = np.random.default_rng(7).integers(0, 1 << 62, len(words)).astype(np.uint64)
    for dropout in (0.0, 0.1, 0.6, 1.0):
        known = pieces.WordPieces(vocabulary, dropout)
        for _ in range(2):  # with an empty memory and a full one
            values, ends = known.encode(words, keys)
            found = [values[a:b].tolist() for a, b in zip([0, *ends], ends, strict=False)]
            assert found == [pieces.encode_word(word, vocabulary, dropout, int(key)) for word, key in zip(words, keys, strict=True)]


def test_encoding_takes_time_in_proportion_to_length(vocabulary):
    began = time.monotonic()
    for word in (" " * 200_000, "ab" * 100_000, "▁" * 200_000):
        assert pieces.encode_word(word, vocabulary, 0.1, 1)
    assert time.monotonic() - began < 30


def test_no_documents_no_tokens(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string, lossless int")
    assert pieces.token_documents(docs, vocabulary).count() == 0


# Odd and very long input

def test_broken_pages_take_time_in_proportion_to_length():
    began = time.monotonic()
    assert len(html.parse("<a" * 500_000).blocks) == 1
    assert len(html.parse("<div>" * 50_000 + "</span1>" * 50_000 + "<li></li>" * 50_000 + "end").blocks) == 1
    assert time.monotonic() - began < 20


def test_text_after_the_last_tag_is_kept():
    text = lambda page: "".join(part for _, parts in html.parse(page).blocks for part in parts)
    assert text("<p>a</p>b <c") == "ab <c" and text("<p>a</p>b <!-- no end") == "ab " and text("a < b") == "a < b"


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    """The texts are made up; the table already has a column that the result adds."""
    docs = spark.createDataFrame([(1, "shared line\nx", 7), (2, "shared line\nonly here", 7), (2, "only there\nalone", 7), (2, "shared line\nonly here", 7)],
                                 "doc_id long, text string, n_removed int")
    found = lines.without_repeated_lines(docs).select("text", "n_removed").collect()
    assert Counter(tuple(r) for r in found) == Counter([("shared line\nx", 0), ("only here", 1), ("only there\nalone", 0), ("only here", 1)])
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0
