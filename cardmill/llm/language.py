"""Language identification with a string kernel.

Two texts are as similar as the share of byte sequences of one to three bytes that
both contain (a blended-spectrum presence kernel). A bounded sample of labelled texts
trains the classifier: some of them serve as landmarks, their kernel matrix gives the
Nyström features of a text, and one ridge regression per language separates it from
the rest. All of that folds into one matrix, so predicting is two products per batch:
presence x landmarks x languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.tables import read_table

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double"


def _codes(text: str) -> list[np.ndarray]:
    """Numbers of all sequences of one, two and three bytes; the length is part of the number."""
    raw = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int32)
    pairs = raw[:-1] << 8 | raw[1:]
    return [raw, pairs + 256, (pairs[:-1] << 8 | raw[2:]) + 65792]


N_CODES = 256 + 65536 + 2 ** 24


@dataclass
class KernelModel:
    """codes: the sequences that the kernel compares; landmarks: which of them each landmark holds; weights: by landmark and language."""

    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def place(self) -> np.ndarray:
        """The column of each sequence; those that are not compared share column 0."""
        places = np.zeros(N_CODES, np.uint16)
        places[self.codes] = np.arange(1, len(self.codes) + 1)
        return places


def presence(texts: list[str], places: np.ndarray, width: int) -> np.ndarray:
    """A row per text of 0 and 1, scaled to length one."""
    out = np.zeros((len(texts), width + 1), np.float32)
    for row, text in zip(out, texts, strict=True):
        for codes in _codes(text):
            row[places[codes]] = 1
    out = out[:, 1:]
    return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))


def train(texts: list[str], languages: list[str], n_landmarks: int = 192, max_codes: int = 16384, ridge: float = 0.1) -> KernelModel:
    """Fit on texts in memory; max_codes keeps the sequences found in the most texts."""
    found = np.zeros(N_CODES, np.int32)
    for text in texts:
        found[np.unique(np.concatenate(_codes(text)))] += 1
    codes = np.flatnonzero(found)
    codes = np.sort(codes[np.argsort(-found[codes], kind="stable")[:max_codes]])
    model = KernelModel(codes, np.zeros((0, len(codes)), np.float32), np.zeros((0, 0), np.float32), sorted(set(languages)))
    rows = presence(texts, model.place(), len(codes))
    landmarks = rows[np.linspace(0, len(rows) - 1, min(n_landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    use = values > 1e-6 * max(values[-1], 1e-12)
    root = vectors[:, use] / np.sqrt(values[use])
    features = (rows @ landmarks.T) @ root
    targets = np.where(np.array(languages)[:, None] == np.array(model.languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    model.landmarks, model.weights = landmarks, (root @ solved).astype(np.float32)
    return model


def fit(labelled: DataFrame, per_language: int = 300) -> KernelModel | None:
    """Train on at most per_language rows of each language (doc_id, text, lang), chosen by a hash of doc_id.

    Null or letterless texts and null languages teach nothing; without any usable row there is no model.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    # Bounded by the languages' number times per_language, so it can go to every task.
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def _predict(batches: Iterator[pa.RecordBatch], model: KernelModel | None, rows: int = 256) -> Iterator[pa.RecordBatch]:
    places = model.place() if model else None
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            texts = [text or "" for text in part["text"].to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model:
                values = presence(texts, places, len(model.codes)) @ model.landmarks.T @ model.weights
                best = values.argmax(1)
                lettered = np.array([bool(LETTER.search(text)) for text in texts])
                names = [model.languages[i] if known else UNKNOWN for i, known in zip(best, lettered, strict=True)]
                scores = np.where(lettered, np.clip((values.max(1) + 1) / 2, 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """The language of every row's whole text: doc_id, lang_pred, score from 0 to 1.

    A null text, a text without letters and any text without a model give `und` and score 0.
    Only doc_id and text are read; repeated rows give repeated results, ties go to the
    language first in the alphabet.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _predict(batches, model), PREDICTED)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predict each document's language, learning from the two thirds of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
