"""Byte-pair tokens, centroid clusters and dataset manifests against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken

from cardmill.llm import byte_pairs, clusters, manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    """Made-up texts of runs of letters, digits, signs and white space from several scripts."""
    draw = random.Random(4)
    pieces = ["the", "ing", "Straße", "и", "слово", "漢字", "12", "7", "½", "'s", "'", "!?", "…", " ", "  ", "\n", "\t", " ", "\x1c", "\r\n", "😀", "<|endoftext|>", "\0"]
    return [None, "", " ", "a", *("".join(draw.choices(pieces, k=draw.randint(1, 60))) for _ in range(400)), "ab" * 3000 + " " * 3000 + "x"]


def test_tokens_equal_the_tokenizer_library(spark, ranks, library):
    texts = odd_texts()
    rows = [(i // 2, text, "x", [1]) for i, text in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, tokens array<int>")
    encoded = byte_pairs.encode(docs, ranks)
    decoded = byte_pairs.decode(encoded, ranks).collect()
    want = sorted((i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, *_ in rows)
    assert sorted((r["doc_id"], r["tokens"], bytes(r["decoded"])) for r in decoded) == want
    digests = sorted(tuple(r) for r in byte_pairs.token_digests(docs, ranks).collect())
    assert digests == sorted((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()) for i, ids, text in want)
    assert byte_pairs.token_digests(docs.limit(0), ranks).count() == 0


def test_long_texts_are_cut_only_between_words(ranks, library):
    for text in filter(None, odd_texts()[:200]):
        for chars in (1, 3, 10):
            parts = list(byte_pairs.parts(text, chars))
            assert "".join(parts) == text
            assert [word for part in parts for word in byte_pairs.WORDS.findall(part)] == byte_pairs.WORDS.findall(text)


def test_a_word_of_a_quarter_million_letters_takes_seconds(ranks):
    began = time.monotonic()
    assert byte_pairs.merge_word(b"ab" * 125_000, ranks)
    assert time.monotonic() - began < 20


def brute_clusters(rows, k, rounds):
    kept = [(i, [min(max(int(np.floor(256 * x)), -(1 << 27)), 1 << 27) for x in v]) for i, v in rows
            if v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: (sha(f"2:{row[0]}"), row[1]))[:k]]
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in kept]
        for i in set(chosen):
            own = [v for (_, v), c in zip(kept, chosen, strict=True) if c == i]
            centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(6)
    rows = [(i, [draw.gauss(i % 5, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(50)]  # copies
    rows += [(3, rows[9][1]), (400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [1.0] * 5), (404, []), (405, [1e30] * 6), (406, [-1e30] * 6)]
    vectors = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<double>, cluster int, distance int")
    for k, chunk_rows in ((7, 64), (1000, 1 << 16)):  # more centroids than vectors
        assigned, centroids = clusters.cluster(vectors, k, rounds=3, dimensions=6, chunk_rows=chunk_rows)
        want, want_centroids = brute_clusters(rows, k, 3)
        assert sorted(tuple(r) for r in assigned.collect()) == want
        assert centroids == want_centroids
    assigned, centroids = clusters.cluster(vectors.limit(0), dimensions=6)
    assert assigned.count() == 0 and centroids == []


def test_clusters_of_an_odd_number_of_dimensions(spark):
    rows = [(i, [float(i), float(i % 3), 1.0]) for i in range(20)]
    assigned, centroids = clusters.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2, 2, dimensions=3)
    assert len(centroids[0]) == 3 and assigned.count() == 20


def tree(digests):
    """The root, and the siblings to the left and right of every leaf and its ancestors."""
    paths, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, below = [], []
        for start in range(0, len(digests), 16):
            run = digests[start:start + 16]
            for j in range(len(run)):
                for leaf in under[start + j]:
                    paths[leaf].append((run[:j], run[j + 1:]))
            parents.append(sha(*run))
            below.append([leaf for own in under[start:start + 16] for leaf in own])
        digests, under = parents, below
    return digests[0], paths


def leaf(row) -> str:
    return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def brute_manifest(rows, altered):
    by_source = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = [tree([leaf(row) for row in by_source[source]]) for source in sources]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for source, (subroot, paths), outer in zip(sources, trees, above, strict=True):
        for row, path in zip(by_source[source], paths, strict=True):
            folded = leaf((*row[:4], row[4].translate(LOWER))) if altered(row) else leaf(row)
            for left, right in path + outer:
                folded = sha(*left, folded, *right)
            found.append((row[0], leaf(row), subroot, root, sha(*(x for pair in path + outer for side in pair for x in side)), folded, folded == root))
    return found


def test_manifest_equals_plain_trees(spark):
    rows = [(i, "large", "en", i, f"Text {i}") for i in range(4200)]  # four levels
    rows += [(i, f"s{i % 21:02}", None, None, None if i % 7 == 0 else f"É {i} a") for i in range(5000, 5300)]
    rows += [(9000, None, "de", 1, ""), (9001, "", "de", 1, "A"), (9001, "", "de", 1, "A"), (9001, "", "de", 1, "B"), (None, "", None, None, "C"), (9002, "1:a", "", 0, "-")]
    docs = spark.createDataFrame([(*row, 0, "x", 1) for row in rows], DOCS + ", place long, digest string, `index` long")
    found = manifest.tampering_check(docs).collect()
    altered = lambda row: row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(brute_manifest(rows, altered), key=key)
    assert {r["verified"] for r in found} == {True, False}


def test_manifest_of_one_and_no_document(spark):
    one = spark.createDataFrame([(1, "a", None, 1, "text")], DOCS)
    row = manifest.tampering_check(one).first()
    assert row["root"] == row["leaf"] == row["subroot"] and row["proof_sha256"] == sha() and row["verified"]
    assert manifest.tampering_check(one.limit(0)).count() == 0


def test_log_positions_follow_completion_order():
    for leaves in (1, 2, 15, 16, 17, 256, 257, 300, 4097):
        order, counts = [], [0] * (manifest.height(leaves) + 1)
        for _ in range(leaves):
            level = 0
            while True:
                order.append((level, counts[level]))
                counts[level] += 1
                if level == manifest.height(leaves) or counts[level] != manifest.run_of(level, counts[level] - 1, leaves).stop:
                    break
                level += 1
        assert [manifest.position(level, index, leaves) for level, index in order] == list(range(len(order)))
