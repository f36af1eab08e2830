"""Finding license notices in texts, exact phrases as well as slightly altered notices.

A text is reduced to its words (ASCII letters lower-cased), joined by single blanks.
Exact phrases are plain substring matches there. For altered notices, each notice
may have a few edits, one per EDIT_EVERY characters. Cut into one piece more than
that, at least one piece must occur unaltered (pigeonhole principle); one automaton
finds all such pieces in a single pass, and around each hit the regex library's
bounded-error matching verifies the whole notice and counts its edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import read_table

#: Exact phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that may be slightly altered, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}

EDIT_EVERY = 12
#: ASCII letters to lower case, other ASCII characters but digits to blanks; the rest stays.
TO_WORDS = bytes(c | 0x20 if chr(c).isalpha() and c < 128 else c if c >= 128 or chr(c).isdigit() else 0x20 for c in range(256))

SPAN = "struct<label:string,first_word:long,last_word:long,edits:int>"
SCANNED = f"doc_id long, n_words long, phrases array<{SPAN}>, notices array<{SPAN}>, score double"
_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])


@lru_cache(maxsize=4)
def _matcher(notices: tuple[tuple[str, str], ...]):
    """The automaton of all pieces, each with the notices that it begins at an offset, and a pattern for each notice."""
    places: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for number, (notice, _) in enumerate(notices):
        text, edits = f" {notice} ", max(1, len(notice) // EDIT_EVERY)
        cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            places.setdefault(text[start:end], []).append((number, start))
        patterns.append((regex.compile(f"(?b)(?:{regex.escape(text, literal_spaces=True)}){{e<={edits}}}"), len(text), edits))
    pieces = ahocorasick.Automaton()
    for piece, where in places.items():
        pieces.add_word(piece, (len(piece), where))
    pieces.make_automaton()
    return pieces, patterns


def word_counter(text: str) -> Callable[[int], int]:
    """How many blanks stand before a place in text; the text is gone through once, and only if asked."""
    @cache
    def blanks() -> np.ndarray:
        return np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))

    return lambda at: int(np.searchsorted(blanks(), at))


def find_phrases(text: str, phrases: dict[str, str]) -> list[tuple[str, int, int, int]]:
    """Every place where a phrase's words stand consecutively; text: words between single blanks."""
    found, words_before = [], word_counter(text)
    for phrase, label in phrases.items():
        at = text.find(f" {phrase} ")
        while at >= 0:
            first = words_before(at)
            found.append((label, first, first + phrase.count(" "), 0))
            at = text.find(f" {phrase} ", at + len(phrase) + 1)
    return found


def find_notices(text: str, notices: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, int, int, int]], float]:
    """Notices with at most their allowed edits, and the best share of unaltered characters."""
    pieces, patterns = _matcher(notices)
    found, tried, score, words_before = set(), set(), 0.0, word_counter(text)
    for end, (length, where) in pieces.iter(text):
        for number, offset in where:
            start = end + 1 - length - offset
            if (number, start) in tried:
                continue
            tried.add((number, start))
            pattern, size, edits = patterns[number]
            if match := pattern.search(text, max(0, start - edits), start + size + edits):
                altered = sum(match.fuzzy_counts)
                inner = match.group().strip(" ")
                first = words_before(match.start() + match.group().find(inner)) - 1
                found.add((notices[number][1], max(0, first), max(0, first) + inner.count(" "), altered))
                score = max(score, 1 - altered / size)
    return sorted(found, key=lambda x: (x[1], x[2], x[0])), score


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], notices: tuple[tuple[str, str], ...]) -> Iterator[pa.RecordBatch]:
    names = ("label", "first_word", "last_word", "edits")
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = (text.as_py() or "").encode().translate(TO_WORDS).split()
            joined = f" {b' '.join(words).decode()} "
            exact = find_phrases(joined, phrases)
            near, score = find_notices(joined, notices)
            rows.append((len(words), [dict(zip(names, x, strict=True)) for x in exact],
                         [dict(zip(names, x, strict=True)) for x in near], 1.0 if exact else score))
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        kinds = (pa.int64(), pa.list_(_SPAN), pa.list_(_SPAN), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))],
            names=["doc_id", "n_words", "phrases", "notices", "score"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License phrases and near-exact notices in every document's whole text.

    docs has doc_id and text; other columns are ignored, and each row is scanned by
    itself, so repeated rows give repeated results. A null or empty text has no words
    and no matches. Returns doc_id, n_words, phrases and notices (label, first and last
    word counted from 0, edits) and score: 1 with an exact phrase, else the share of
    unaltered characters in the best notice, 0 without one.
    """
    known = tuple(notices.items())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _scan(batches, phrases, known), SCANNED)


def license_labels(spark, tables_dir: str) -> DataFrame:
    """License labels of every document, with the count and range of exact phrases."""
    def labels(*spans: str):
        every = F.concat(*(F.transform(span, lambda x: x["label"]) for span in spans))
        return F.array_join(F.array_sort(F.array_distinct(every)), ",")

    starts = F.transform("phrases", lambda x: x["first_word"])
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"),
        labels("phrases", "notices").alias("labels"), "score", "notices")
