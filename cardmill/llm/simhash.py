"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where over half of a text's word shingles have it set in
their hash, so similar texts differ in few bits. Equal fingerprints are merged first.
To link the others, each fingerprint is split into segments and, within each, all
values at a small Hamming distance are enumerated; with the other segments unchanged
they are keys into a table. Two fingerprints at most twice that distance apart meet
at the key halfway between them. A key's fingerprints are distinct values of a small
ball, so their number is bounded whatever the data, and each is linked to the next
after checking the complete distance: a huge group of copies costs no more than as
many unrelated documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.components import connected_components
from cardmill.llm.tables import kept, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENT_BITS = 32
SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned number; 0 without words."""
    words = (text or "").encode().lower().split()  # ASCII only, for bytes
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start:start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fp"])


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """a, b: links that connect all fingerprints (fp: long, distinct) at most max_bits apart; max_bits is 0 or 2."""
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    segments = [range(start, start + SEGMENT_BITS) for start in range(0, BITS, SEGMENT_BITS)]
    flips = [0] + [1 << bit if bit < BITS - 1 else -(1 << bit) for segment in segments for bit in segment]
    table = fingerprints.select("fp", F.explode(F.array(*(F.lit(x).cast("long") for x in flips))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("key"))
    pairs = table.withColumn("next", F.lead("fp").over(Window.partitionBy("key").orderBy("fp"))).where("next is not null")
    return pairs.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("next"))) <= max_bits).select(F.col("fp").alias("a"), F.col("next").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp, component_id of every row of docs (doc_id, text): the smallest doc_id reachable over linked fingerprints.

    Texts without words, null ones included, have fingerprint 0 and are linked like any
    other. Rows without doc_id are left out; repeated rows keep one result each. Other
    columns are ignored.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = kept(rows.mapInArrow(lambda batches: _fingerprints(batches, shingle_words), "doc_id long, fp long"))
    first = kept(found.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected_components(link_fingerprints(first.select("fp"), max_bits))
    members = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(members.join(smallest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
