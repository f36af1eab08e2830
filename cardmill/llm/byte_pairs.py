"""Byte-level BPE: texts to token ids by a public rank file, and ids back to the exact bytes.

A text is cut into words by the vocabulary's pattern. Within a word, the neighbouring
tokens whose joined bytes have the lowest rank merge first, the leftmost of equals. A
segment tree over the word's byte positions keeps the lowest rank of every range, so the
next merge stands at its root, and each merge changes three leaves and the ranges above
them: a word of n bytes takes time in proportion to n log n, however long it is.

Only the calling process reads the rank file. Each worker remembers the words it has met
lately; long texts are encoded in parts, so memory does not grow with them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's authors cut texts into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Every word ends before white space that follows another character.
WORD_END = regex.compile(r"(?<=\S)(?=\s)")
PART_CHARS = 1 << 19
KEPT_CHARS = 1 << 22  # characters of remembered words, about 100 MB in all
NONE = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    n, rank_of = len(word), ranks.get
    # A leaf holds rank * n + position, so the least one is the leftmost of the lowest rank.
    leaves = [rank * n + i if (rank := rank_of(word[i:i + 2])) is not None else NONE for i in range(n - 1)]
    size = 1 << max(0, n - 2).bit_length()
    tree = [NONE] * size + leaves + [NONE] * (size - len(leaves))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != NONE:
        i = tree[1] % n
        gone = after[i]
        end = after[i] = after[gone]
        changes = [(gone, NONE), (i, NONE)]
        if end < n:
            before[end] = i
            if (rank := rank_of(word[i:after[end]])) is not None:
                changes[1] = i, rank * n + i
        if i:
            h = before[i]
            changes.append((h, rank * n + h if (rank := rank_of(word[h:end])) is not None else NONE))
        for place, value in changes:
            node = size + place
            if node >= 2 * size:  # the last token begins no pair
                continue
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                value = left if left < right else right
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


class KnownWords(dict):
    """Words met lately, each with its ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.chars = ranks, 0

    def __missing__(self, word: str) -> bytes:
        self[word] = packed = np.array(merge_word(word.encode(), self.ranks), "<u4").tobytes()
        self.chars += len(word)
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        packed = []
        for part in parts(text):
            if self.chars > KEPT_CHARS:
                self.clear()
                self.chars = 0
            packed.append(b"".join(map(self.__getitem__, WORDS.findall(part))))
        return b"".join(packed)


def parts(text: str, chars: int = PART_CHARS) -> Iterator[str]:
    """text in parts of about so many characters, cut only where a word ends."""
    start = 0
    while len(text) - start > chars and (cut := WORD_END.search(text, start + chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], rows: int = 256) -> Iterator[pa.RecordBatch]:
    known = KnownWords(ranks)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            packed = [known.encode(text.as_py() or "") for text in part["text"]]
            ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
            tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([part["doc_id"], tokens], names=["doc_id", "tokens"])


def _decode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    spelled = {rank: token for token, rank in ranks.items()}
    for batch in batches:
        tokens = batch["tokens"]
        values = np.asarray(tokens.values)
        decoded = [b"".join(map(spelled.__getitem__, values[a:b].tolist())) for a, b in pairwise(np.asarray(tokens.offsets))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])


def _digest(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in _decode(_encode(batches, ranks), ranks):
        tokens = batch["tokens"]
        values, ends = np.asarray(tokens.values).astype("<u4"), np.asarray(tokens.offsets)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(np.diff(ends), pa.int64()),
            pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in pairwise(ends)], pa.string()),
            pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in batch["decoded"]], pa.string()),
        ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and tokens (array of ids) of every row's whole text.

    A null or empty text has no tokens, and special tokens in a text are ordinary
    characters. Repeated rows and rows without doc_id are encoded like any other; an
    empty table gives an empty one. Other columns are dropped.
    """
    return _texts(docs).mapInArrow(lambda batches: _encode(batches, ranks), "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, tokens and decoded: the exact bytes of the encoded text, none where there are no tokens."""
    some = encoded.select("doc_id", F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))
    return some.mapInArrow(lambda batches: _decode(batches, ranks), "doc_id long, tokens array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode again in one go, and keep digests of both for comparison with other encoders.

    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (of the decoded bytes). Rows are treated as by encode.
    """
    return _texts(docs).mapInArrow(
        lambda batches: _digest(batches, ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(read_table(spark, tables_dir, "documents"), ranks)
