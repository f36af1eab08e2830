"""Encoding texts with a SentencePiece BPE vocabulary, with seeded merge-dropout.

Words are encoded by merging neighbouring pieces, best merge first, from an agenda.
Each candidate merge is skipped with a given probability, anew for every occurrence of a
word. What decides is a hash of the seed, the document and the word's place in its text,
so an epoch's segmentation can be repeated exactly, while another seed gives another one.
Whatever is skipped, the pieces spell the same text: decoding returns it unchanged.

Only the driver reads the vocabulary file. Merges never cross a blank or line end, as
no piece does. Each worker remembers the pieces of the words it has met. A word some of
whose merges are skipped is merged anew, many such words at a time: every step makes or
skips the best merge of each.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import read_table

BLANK = "▁"
CHUNKS = re.compile(r"\n| *[^ \n]+| +")
MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
NO_MERGE = 1 << 30
LONGEST_KEPT, MOST_KEPT = 48, 1 << 20  # characters of a word, and words in a worker's memory (about 200 MB)
WIDTHS = (4, 6, 8, 10, 12, 16, 24, LONGEST_KEPT)  # words of similar length are merged together


@dataclass(frozen=True)
class Vocabulary:
    """pieces by id; ranks: of pieces that merges can make, best first; spelled: the bytes of each id."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: tuple[int, ...]
    spelled: tuple[bytes, ...]


def load_vocabulary(path: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, byte_ids, spelled, scores = {}, [0] * 256, [], {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            spelled.append(piece.replace(BLANK, " ").encode())
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return Vocabulary(ids, {piece: order[score] for piece, score in scores.items()}, tuple(byte_ids), tuple(spelled))


def _merges_ahead(keys: np.ndarray, numbers: np.ndarray | int, dropout: float) -> np.ndarray:
    """How many merges are made before the next one is skipped, if each is with probability dropout.

    numbers: how many were skipped before.
    """
    drawn = keys + np.asarray(numbers, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    drawn = (drawn ^ drawn >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    drawn = (drawn ^ drawn >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    chance = ((drawn ^ drawn >> np.uint64(31)) >> np.uint64(11)) + 0.5
    made = np.log(chance / (1 << 53)) / (math.log1p(-dropout) if dropout < 1 else -math.inf)
    return np.minimum(made, 1 << 30).astype(np.int64)


def encode_word(word: str, vocabulary: Vocabulary, dropout: float, seed: int) -> list[int]:
    """Piece ids of one chunk; equal arguments give equal pieces."""
    if not dropout:
        return merge_word(word, vocabulary)[0]
    most = 3 * len(word)  # each merge brings up two more at most
    ahead = _merges_ahead(np.full(most, seed, np.uint64), np.arange(most), dropout)
    return merge_word(word, vocabulary, set((np.cumsum(ahead + 1) - 1).tolist()))[0]


def merge_word(word: str, vocabulary: Vocabulary, skipped: Collection[int] = ()) -> tuple[list[int], int]:
    """Piece ids of one chunk if the merges with the numbers in skipped are not made, and how many came up."""
    # A blank is spelled by its sign; the sign itself, if a text has it, by its bytes.
    spelled = {" ": BLANK, BLANK: ""}
    parts = [spelled.get(c, c) for c in word]
    size, ranks, number = len(parts), vocabulary.ranks, -1
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    agenda = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in ranks and parts[i] and parts[i + 1]]
    heapify(agenda)
    while agenda:
        rank, i, pair = heappop(agenda)
        j = after[i]
        if j >= size or not parts[i] or parts[i] + parts[j] != pair:
            continue  # one of the two has merged meanwhile
        number += 1
        if number in skipped:
            continue
        parts[i], parts[j] = pair, None
        after[i] = j = after[j]
        if j < size:
            before[j] = i
            if parts[j] and (new := pair + parts[j]) in ranks:
                heappush(agenda, (ranks[new], i, new))
        h = before[i]
        if h >= 0 and parts[h] and (new := parts[h] + pair) in ranks:
            heappush(agenda, (ranks[new], h, new))
    ids = vocabulary.ids
    try:
        return [ids[part] for part in parts if part is not None], number + 1
    except KeyError:
        spelled = ([ids[part]] if part in ids else [vocabulary.byte_ids[b] for b in char.encode()] for part, char in zip(parts, word, strict=True) if part is not None)
        return [i for known in spelled for i in known], number + 1


class Merges:
    """The vocabulary's merges as sorted arrays, to look up many pairs of neighbours at once.

    Symbols are the piece ids, followed by characters that occur in pieces only; UNKNOWN
    stands for all others.
    """

    UNKNOWN = (1 << 20) - 1

    def __init__(self, vocabulary: Vocabulary):
        symbols, self.pieces = dict(vocabulary.ids), len(vocabulary.spelled)
        for char in sorted(set("".join(vocabulary.ranks)) - symbols.keys()):
            symbols[char] = self.pieces + len(symbols)
        self.of_char = np.full(0x110000, self.UNKNOWN, np.int32)
        for piece, symbol in symbols.items():
            if len(piece) == 1 and piece != BLANK:
                self.of_char[ord(piece)] = symbol
        self.of_char[ord(" ")] = symbols.get(BLANK, self.UNKNOWN)
        found = sorted((symbols[piece[:i]] << 20 | symbols[piece[i:]], rank, symbols[piece]) for piece, rank in vocabulary.ranks.items()
                       for i in range(1, len(piece)) if piece[:i] in symbols and piece[i:] in symbols)
        self.pairs, self.ranks, self.made = (np.array(x, kind) for x, kind in zip(
            zip(*found, (1 << 60, NO_MERGE, 0), strict=True), (np.int64, np.int32, np.int32), strict=True))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair's merge, and what it makes."""
        pairs = left.astype(np.int64) << 20 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NO_MERGE), self.made[at]

    def apply(self, words: Sequence[str], keys: np.ndarray | None, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all words, one after the other, and how many each word has and how many merges came up.

        keys: what decides about skipped merges, or None to skip none. Words have two characters or more.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        n, width = len(words), int(lengths.max())
        # A column is a character. One more on both sides takes what has no neighbour.
        symbols = np.full((n, width + 2), self.UNKNOWN, np.int32)
        inside = np.arange(width) < lengths[:, None]
        symbols[:, 1:-1][inside] = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        ranks, made = self.look_up(symbols[:, :-1], symbols[:, 1:])
        alive = np.pad(inside, ((0, 0), (1, 1)))
        after, before = np.tile(np.arange(1, width + 3, dtype=np.int8), (n, 1)), np.tile(np.arange(-1, width + 1, dtype=np.int8), (n, 1))
        came_up, skips = np.zeros(n, np.int64), np.zeros(n, np.int64)
        next_skip = np.full(n, NO_MERGE, np.int64) if keys is None else _merges_ahead(keys, 0, dropout)
        rows = np.arange(n)
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            going = ranks[rows, at] != NO_MERGE
            rows, at = rows[going], at[going]
            skipped = came_up[rows] == next_skip[rows]
            came_up[rows] += 1
            if skipped.any():
                some = rows[skipped]
                ranks[some, at[skipped]] = NO_MERGE
                skips[some] += 1
                next_skip[some] = came_up[some] + _merges_ahead(keys[some], skips[some], dropout)
            own, i = rows[~skipped], at[~skipped]
            gone = after[own, i]
            end, start = after[own, gone], before[own, i]
            symbols[own, i] = made[own, i]
            alive[own, gone] = False
            after[own, i], before[own, end] = end, i
            ranks[own, gone] = NO_MERGE
            left, right = np.concatenate([start, i]), np.concatenate([i, end])
            both = np.concatenate([own, own])
            ranks[both, left], made[both, left] = self.look_up(symbols[both, left], symbols[both, right])
        return symbols[alive], alive.sum(axis=1), came_up


class WordPieces(dict):
    """Words met lately, each with its number. Number 0 stands for words that are merged one by one."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        super().__init__()
        self.vocabulary, self.dropout, self.merges = vocabulary, dropout, Merges(vocabulary)
        self.empty()

    def empty(self) -> None:
        self.clear()
        self.ids, self.ends, self.came_up = array("i"), array("q", [0, 0]), array("i", [0])

    def _merged(self, words: Sequence[str], keys: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Which words, their piece ids one after the other, how many each has, and how many merges came up."""
        group = np.searchsorted(WIDTHS, np.fromiter(map(len, words), np.int64, len(words)))
        for i in np.unique(group):
            for which in np.array_split(np.flatnonzero(group == i), 1 + (group == i).sum() // 20_000):
                yield which, *self.merges.apply([words[j] for j in which], None if keys is None else keys[which], self.dropout)

    def learn(self, words: Sequence[str]) -> None:
        """Keep the pieces of new words; those too long, or with characters that no piece has, are not kept."""
        short = [word for word in words if 1 < len(word) <= LONGEST_KEPT]
        for which, symbols, sizes, came_up in self._merged(short, None):
            ends = np.cumsum(sizes)
            known = np.maximum.reduceat(symbols, ends - sizes) < self.merges.pieces
            self.ids.frombytes(symbols[np.repeat(known, sizes)].astype(np.int32).tobytes())
            first = len(self.ends) - 1
            self.ends.frombytes((np.cumsum(sizes[known]) + self.ends[-1]).astype(np.int64).tobytes())
            self.came_up.frombytes(came_up[known].astype(np.int32).tobytes())
            self.update(zip((short[i] for i in which[known]), range(first, first + int(known.sum())), strict=True))
        for word in words:
            if len(word) == 1:  # nothing to merge
                self[word] = len(self.ends) - 1
                self.ids.extend(merge_word(word, self.vocabulary)[0])
                self.ends.append(len(self.ids))
                self.came_up.append(0)
            else:
                self.setdefault(word, 0)

    def encode(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words, one after the other, and where each word's end; keys decide what is skipped."""
        if len(self) > MOST_KEPT:
            self.empty()
        self.learn([word for word in dict.fromkeys(words) if word not in self])
        chosen = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        start, end = (np.frombuffer(self.ends, np.int64)[chosen + i] for i in (0, 1))
        pool = [np.array(self.ids, np.int32)]
        held = len(pool[0])

        def replace(which: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
            nonlocal held
            end[which] = held + np.cumsum(sizes)
            start[which] = end[which] - sizes
            pool.append(ids)
            held += len(ids)

        if self.dropout:
            altered = np.flatnonzero(_merges_ahead(keys, 0, self.dropout) < np.frombuffer(self.came_up, np.int32)[chosen])
            for which, ids, sizes, _ in self._merged([words[i] for i in altered], keys[altered]):
                replace(altered[which], ids, sizes)
        single = np.flatnonzero(chosen == 0)
        if len(single):
            found = [encode_word(words[i], self.vocabulary, self.dropout, int(keys[i])) for i in single.tolist()]
            replace(single, np.array([i for ids in found for i in ids], np.int32), np.fromiter(map(len, found), np.int64, len(found)))
        ends = np.cumsum(end - start)
        places = np.repeat(end - ends, end - start) + np.arange(ends[-1] if len(ends) else 0)
        return np.concatenate(pool)[places], ends


_met: dict[tuple, WordPieces] = {}


def _word_pieces(vocabulary: Vocabulary, dropout: float) -> WordPieces:
    """The worker's words from earlier tasks, if those had the same settings."""
    key = crc32("\n".join(vocabulary.ids).encode()), len(vocabulary.spelled), dropout
    if key not in _met:
        _met.clear()
        _met[key] = WordPieces(vocabulary, dropout)
    return _met[key]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, dropout: float, rows: int = 512) -> Iterator[pa.RecordBatch]:
    known = _word_pieces(vocabulary, dropout)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            # The vocabulary's words begin with a blank, so the first one gets its own, too.
            found = [CHUNKS.findall(f" {text}") if text else [] for text in part["text"].to_pylist()]
            last = np.cumsum([0, *map(len, found)])
            place = np.arange(last[-1]) - np.repeat(last[:-1], np.diff(last))
            keys = np.repeat(np.asarray(part["draw"]).view(np.uint64), np.diff(last)) ^ place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            values, ends = known.encode([word for words in found for word in words], keys)
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[last].astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], tokens], names=["doc_id", "text", "tokens"])


def _drawn(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, text, and draw: what decides about the merges in this text."""
    return docs.select(F.col("doc_id").cast("long"), "text").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))


def encode(docs: DataFrame, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """doc_id, text, tokens (array of ids) of every row's whole text; null and empty texts have no tokens.

    Repeated rows are encoded alike; other columns are dropped.
    """
    return _drawn(docs, seed).mapInArrow(
        lambda batches: _encode(batches, vocabulary, dropout), "doc_id long, text string, tokens array<int>")


def decode_tokens(tokens: np.ndarray, vocabulary: Vocabulary) -> str:
    return b"".join(map(vocabulary.spelled.__getitem__, tokens.tolist())).decode(errors="replace")[1:]


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        values, ends = np.asarray(tokens.values), np.asarray(tokens.offsets)
        texts = [decode_tokens(values[a:b], vocabulary) for a, b in pairwise(ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """encoded (with tokens) with the column decoded: the exact text; empty for a null or empty one."""
    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return encoded.drop("decoded").mapInArrow(lambda batches: _decode(batches, vocabulary), schema)


def _encode_and_compare(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, dropout: float) -> Iterator[pa.RecordBatch]:
    for batch in _decode(_encode(batches, vocabulary, dropout), vocabulary):
        lossless = pc.equal(batch["decoded"], pc.fill_null(batch["text"], ""))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["tokens"], lossless], names=["doc_id", "tokens", "lossless"])


def token_documents(docs: DataFrame, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Encode, decode again and compare: doc_id, tokens, n_tokens, lossless. Rows are treated as by encode."""
    return _drawn(docs, seed).mapInArrow(
        lambda batches: _encode_and_compare(batches, vocabulary, dropout), "doc_id long, tokens array<int>, lossless boolean"
    ).select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), "lossless")


def default_vocabulary() -> Vocabulary:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
