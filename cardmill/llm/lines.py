"""Removing lines that repeat, exactly or with a few edits, across all documents.

Every different line is split into one segment more than the edits allowed, so a line
within that distance holds at least one of them unaltered, and near its old place.
Each line thus yields a few keys: its own segments, and the substrings of it that could
be a segment of a line of equal or smaller length. A key is a hash of the substring,
the segment's number and the length of the segmented line. Lines that meet at a key are
compared by a banded bit-parallel edit distance and linked. Of each class of linked
lines, only the first in document order stays.

The work is bounded by the number of different lines: equal lines are merged by partial
aggregation first. Lines that share a key are compared with the members of a class that
is still growing, not all with each other, and a key with very many lines is dealt out in
pairs of blocks to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.bloom import bloom_filter, might_contain
from cardmill.llm.components import connected_components
from cardmill.llm.tables import kept, read_table
from cardmill.operators.registry import bounded_broadcast

MAX_EDITS = 2
#: Shorter lines are only compared exactly: a few edits would turn them into another line.
MIN_NEAR_CHARS = 24
BLOCK_LINES = 2048
KEYS_PER_WORD = 2  # of the filter: lets through one other key in 4000
#: A filter of this many keys takes up to 16 MB in every task.
MOST_FILTER_KEYS = 1 << 21


def banded_distance(a: str, b: str, most: int) -> int:
    """The edit distance of two texts, or most + 1 if it is larger.

    One machine word holds the vertical differences in a band of 2 * most + 1 cells around
    the diagonal, which moves down a row with each character of the shorter text.
    """
    if len(a) < len(b):
        a, b = b, a
    extra = len(a) - len(b)
    if extra > most:
        return most + 1
    # Equal beginnings and ends change nothing.
    start = _common(a, b)
    a, b = a[start:], b[start:]
    end = _common(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    width = 2 * most + 1
    full, middle = (1 << width) - 1, 1 << most
    plus, minus, distance = full & ~((1 << most) - 1), 0, 0
    for column, char in enumerate(b):
        match = 0
        for bit in range(max(0, most - column), min(width, len(a) - column + most)):
            if a[column - most + bit] == char:
                match |= 1 << bit
        diagonal = ((((match & plus) + plus) ^ plus) | match | minus) & full
        right_plus = (minus | ~(diagonal | plus)) & full
        right_minus = diagonal & plus
        if not diagonal & middle:
            distance += 1
            if distance > most + extra:
                return most + 1
        plus = (right_minus | ~(diagonal >> 1 | right_plus)) & full
        minus = diagonal >> 1 & right_plus
    # From the diagonal down to the end of the longer text.
    for bit in range(most, most + extra):
        distance += (plus >> bit & 1) - (minus >> bit & 1)
    return min(distance, most + 1)


def _common(a: str, b: str) -> int:
    """How many characters two texts begin with in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, step = 0, 16
    while a[low:low + step] == b[low:low + step]:
        low += step
        step *= 2
    while step > 1:
        step = (step + 1) // 2
        if a[low:low + step] == b[low:low + step]:
            low += step
    while low < size and a[low] == b[low]:
        low += 1
    return low


def _keys(line: Column, edits: int) -> Column:
    """Hashes of all substrings at which a line can meet others."""
    length = F.char_length(line)
    keys = []
    for shorter in range(edits + 1):  # the segmented line may be this much shorter
        size = length - shorter
        for i in range(edits + 1):
            start, end = F.floor(size * i / (edits + 1)), F.floor(size * (i + 1) / (edits + 1))
            # A match further off would need more edits before or after the segment than are left.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                part = F.substring(line, (start + shift + 1).cast("int"), (end - start).cast("int"))
                keys.append(F.xxhash64(part, F.lit(i), size))
    return F.array(*keys)


def _link_block(ids: np.ndarray, lines: list[str], edits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all lines within the distance, one less than each class has members."""
    if len(ids) == 2:
        if banded_distance(lines[0], lines[1], edits) <= edits:
            yield ids[0], ids[1]
        return
    # An edit changes at most two letter counts by one.
    counts = np.stack([np.bincount(np.frombuffer(line.encode("utf-32-le"), np.uint32) % 32, minlength=32) for line in lines]).astype(np.int32)
    left = np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.abs(counts[left] - counts[one]).sum(1) <= 2 * edits
            near[near] = [banded_distance(lines[one], lines[other], edits) <= edits for other in left[near]]
            for other in left[near]:
                yield ids[one], ids[other]
            reached.extend(left[near])
            left = left[~near]


def _link(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by key and block pair; a pair of blocks is held at a time."""
    place, ids, lines = None, [], []

    def links() -> list[tuple[int, int]]:
        return list(_link_block(np.array(ids, np.int64), lines, edits)) if len(ids) > 1 else []

    for batch in batches:
        found = []
        for key, i, j, line_id, line in zip(*(batch[name].to_pylist() for name in ("key", "i", "j", "line_id", "line")), strict=True):
            if (key, i, j) != place:
                found += links()
                place, ids, lines = (key, i, j), [], []
            ids.append(line_id)
            lines.append(line)
        yield pa.RecordBatch.from_arrays([pa.array([int(x[k]) for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
    found = links()
    yield pa.RecordBatch.from_arrays([pa.array([int(x[k]) for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _meeting_lines(lines: DataFrame, edits: int) -> DataFrame:
    """key, line_id, line: the different lines that meet at each key, for keys with at least two.

    Few keys are such. They are found by an aggregation over hashes. A Bloom filter with room
    for all of them then picks the lines whose text has to travel to a key. Where they are too
    many for a filter, keys are joined without text, which is fetched once per line.
    """
    lines = lines.where(F.char_length("line") >= MIN_NEAR_CHARS)
    keyed = lines.select("line_id", "line", F.array_distinct(_keys(F.col("line"), edits)).alias("keys"))
    places = keyed.select("line_id", F.explode("keys").alias("key"))
    met = kept(places.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high").select("key"))
    n_keys = met.count()
    if n_keys <= MOST_FILTER_KEYS:
        words = 1 << (n_keys // KEYS_PER_WORD).bit_length()
        possible = might_contain(bloom_filter(met, words), F.col("key"), words)
        hits = keyed.select("line_id", "line", F.explode("keys").alias("key")).where(possible)
        return hits.groupBy("key", "line_id").agg(F.first("line").alias("line")).join(met, "key")
    meeting = kept(places.distinct().join(met, "key"))
    texts = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    return meeting.join(texts, "line_id").select("key", "line_id", "line")


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """a, b: links that connect all different texts of lines (line_id, line) at most edits apart, if long enough."""
    shared = kept(_meeting_lines(lines, edits))
    # Few keys have more lines than a block; each of theirs also meets every other block.
    large = bounded_broadcast(kept(shared.groupBy("key").agg(F.floor((F.count("*") - 1) / BLOCK_LINES).alias("last")).where("last > 0")))
    last = F.coalesce("last", F.lit(0))
    dealt = (shared.join(large, "key", "left")
             .select("key", "line_id", "line", F.pmod("line_id", last + 1).alias("own"), last.alias("last"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
             .select("key", "line_id", "line", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return (dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(lambda batches: _link(batches, edits), "a long, b long"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """doc_id, whole, places: where (from 0) each text has lines of a class that began earlier; whole: the text's hash."""
    text = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("whole"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    found = text.select("doc_id", "whole", "at", F.trim("line").alias("line")).where("line != ''").withColumn("line_id", F.xxhash64("line"))
    place = F.struct("doc_id", "at")
    different = kept(found.groupBy("line_id").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    classes = connected_components(similar_lines(found.select("line_id", "line"), edits))
    placed = different.join(classes.withColumnRenamed("node", "line_id"), "line_id", "left")
    alone = placed.where("component is null and first != last").select("line_id", "first")
    linked = placed.where("component is not null")
    begins = linked.groupBy("component").agg(F.min("first").alias("begin"))
    repeated = alone.unionAll(linked.join(begins, "component").select("line_id", F.col("begin").alias("first")))
    return (found.select("line_id", "doc_id", "whole", "at").join(repeated, "line_id").where(place != F.col("first"))
            .groupBy("doc_id", "whole").agg(F.collect_set("at").alias("places")))


def without_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """docs with text and n_chars after the removal of repeated lines, and n_removed.

    The first line of each class, by doc_id and place, stays; blank lines always do, and
    so does the outer white space of the lines that stay. Null texts and rows without
    doc_id are unchanged. Rows that repeat a doc_id lose only lines of their own text. A
    document may end up empty. Other columns stay as they are, but for an earlier n_removed.
    """
    docs = docs.drop("n_removed")
    places = repeated_lines(docs, edits).select(
        F.col("doc_id").alias("_line_doc"), F.col("whole").alias("_line_text"), F.col("places").alias("_line_places")).hint("shuffle_hash")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_line_places", at)), "\n")
    joined = docs.join(places, (docs["doc_id"] == places["_line_doc"]) & (F.xxhash64(docs["text"]) == places["_line_text"]), "left")
    changed = joined.withColumn("text", F.when(F.col("_line_places").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_line_places").isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
    return changed.select(*docs.columns, F.coalesce(F.size("_line_places"), F.lit(0)).alias("n_removed"))


def line_deduplicated_documents(spark, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_chars", "n_removed")
