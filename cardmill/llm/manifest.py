"""A Merkle manifest of a dataset: one root digest, and a short proof for every document.

Each source is a tree over its documents in order of doc_id, and the sources' roots are
the leaves of one more tree. A node's digest covers up to 16 children. Builders each take
an aligned range of 256 leaves and append its nodes to a log as they complete, children
before parents; further builders do the same with the ranges' roots. How many nodes
complete before another follows from the sizes of the subtrees to its left and below it,
so every sibling that a proof needs is fetched from the log by a computed position.

No task ever holds more than one range, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.tables import kept, read_table

FANOUT = 16
RANGE_LEVELS = 2
RANGE = FANOUT ** RANGE_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SOURCES = -1  # the number of the tree over the sources' roots
LOG = "tree long, leaves long, range long, level int, position long, digest string"


def digest_of(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """How many nodes of a tree complete before the given one, which is its place in the log."""
    end = min((index + 1) * FANOUT ** level, leaves)
    within = sum(-(-end // FANOUT ** below) for below in range(level + 1))
    above = 0
    while index := index // FANOUT:
        above += index
    return within + above - 1


def run_of(level: int, index: int, leaves: int) -> range:
    """The indexes of a node and its siblings."""
    first = index - index % FANOUT
    return range(first, min(first + FANOUT, -(-leaves // FANOUT ** level)))


def outer_positions(index: int, leaves: int, level: int) -> list[int]:
    """Where the root stands, and the siblings of the node's ancestors, itself included, up to it."""
    top = height(leaves)
    found = [position(top, 0, leaves)]
    for at in range(level, top):
        found += [position(at, i, leaves) for i in run_of(at, index, leaves) if i != index]
        index //= FANOUT
    return found


def _complete(base: int, nodes: pa.Table) -> pa.Table:
    """The log of one range: its nodes (index, digest) on level base, and their parents on RANGE_LEVELS levels."""
    nodes = nodes.sort_by("index")
    tree, leaves, own = (nodes[name][0].as_py() for name in ("tree", "leaves", "range"))
    top, log = min(base + RANGE_LEVELS, height(leaves)), []
    runs: list[list[str]] = [[] for _ in range(RANGE_LEVELS)]
    for index, digest in zip(nodes["index"].to_pylist(), nodes["digest"].to_pylist(), strict=True):
        level = base
        if base == 0:  # else an earlier builder has written the node
            log.append((0, position(0, index, leaves), digest))
        while level < top:
            run = runs[level - base]
            run.append(digest)
            if index + 1 != run_of(level, index, leaves).stop:
                break
            digest = digest_of(run)
            run.clear()
            level, index = level + 1, index // FANOUT
            log.append((level, position(level, index, leaves), digest))
    levels, positions, digests = zip(*log, strict=True) if log else ((), (), ())
    return pa.table({
        "tree": pa.array([tree] * len(log), pa.int64()), "leaves": pa.array([leaves] * len(log), pa.int64()), "range": pa.array([own] * len(log), pa.int64()),
        "level": pa.array(levels, pa.int32()), "position": pa.array(positions, pa.int64()), "digest": pa.array(digests, pa.string())})


def _builder(base: int) -> Callable[[pa.Table], pa.Table]:
    return lambda nodes: _complete(base, nodes)


def append_log(nodes: DataFrame, largest: int) -> DataFrame:
    """The logs of all trees in nodes (tree, leaves, index, digest); largest: the most leaves of any."""
    log, base = None, 0
    while log is None or FANOUT ** base < largest:
        ranges = nodes.select("tree", "leaves", "index", "digest", F.floor(F.col("index") / RANGE).cast("long").alias("range"))
        written = kept(ranges.groupBy("tree", "range").applyInArrow(_builder(base), LOG))
        log = written if log is None else log.unionAll(written)
        base += RANGE_LEVELS
        nodes = written.where((F.col("level") == base) & (F.col("leaves") > FANOUT ** base)).withColumnRenamed("range", "index")
    return log


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """rows with their place (from 0) in the given order, without sorting them in one task."""
    rows = kept(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(offsets), part == F.col("part")).withColumn("place", within + F.col("offset")).drop("part", "offset")


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, each with its length in bytes, so that no two documents spell the same."""
    values = {name: changed.get(name, F.col(name)).cast("string") for name in FIELDS}
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values.values())), 256)


@dataclass(frozen=True)
class Manifest:
    """leaves: every document's digest and place (tree: its source's number); log: all nodes; sources: how many."""

    leaves: DataFrame
    log: DataFrame
    sources: int


def build_manifest(docs: DataFrame, *extra: Column) -> Manifest:
    """The manifest of docs (doc_id, source, lang, n_chars, text; others are ignored).

    Sources are ordered with null first, documents by doc_id, then digest; null is a value
    like any other. Repeated rows are leaves each. An empty table has an empty log.
    extra: further columns to keep with the leaves.
    """
    digests = kept(docs.select("doc_id", "source", leaf_digest().alias("digest"), *extra))
    placed = _numbered(digests, "source", "doc_id", "digest")
    sources = _numbered(placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("leaves")), "source")
    sources = kept(sources.select(F.col("source").alias("own"), "first", "leaves", F.col("place").alias("tree")))
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()
    leaves = kept(placed.join(sources, F.col("source").eqNullSafe(F.col("own"))).withColumn("index", F.col("place") - F.col("first")).drop("own", "first", "place"))
    log = append_log(leaves, largest)
    roots = log.where(_is_root()).select(
        F.lit(SOURCES).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"), F.col("tree").alias("index"), "digest")
    return Manifest(leaves, log.unionAll(append_log(roots, count)), count)


def _is_root() -> Column:
    return F.col("level") == F.udf(lambda leaves: height(leaves), "int")("leaves")


def _siblings(index: int, leaves: int, digests: dict[int, str], runs: dict) -> Iterator[tuple[list[str], list[str]]]:
    """The digests to the left and right of a leaf and of each of its ancestors; runs: those fetched before."""
    for level in range(height(leaves)):
        own = run_of(level, index, leaves)
        if runs.get(level, (None,))[0] != own:
            runs[level] = own, [digests.get(position(level, i, leaves), "") for i in own]
        run, at = runs[level][1], index - own.start
        yield run[:at], run[at + 1:]
        index //= FANOUT


def _prove(leaves: pa.Table, nodes: pa.Table, sources: int) -> pa.Table:
    """Proofs of one range's documents from the nodes fetched for it."""
    found: dict[bool, dict[int, str]] = {False: {}, True: {}}
    for above, at, digest in zip(*(nodes[name].to_pylist() for name in ("above", "position", "digest")), strict=True):
        found[above][at] = digest
    rows, runs, outer = [], {}, None
    for leaf in leaves.sort_by("index").to_pylist():
        if outer is None:
            subroot = found[False][position(height(leaf["leaves"]), 0, leaf["leaves"])]
            root = found[True][position(height(sources), 0, sources)]
            outer = list(_siblings(leaf["tree"], sources, found[True], {}))
        folded, path = leaf["candidate"], []
        for left, right in [*_siblings(leaf["index"], leaf["leaves"], found[False], runs), *outer]:
            path += left
            path += right
            folded = digest_of([*left, folded, *right])
        rows.append((leaf["doc_id"], leaf["digest"], subroot, root, digest_of(path), folded))
    kinds = pa.int64(), *[pa.string()] * 5
    names = "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(names))


def verify(manifest: Manifest, candidate: str = "digest") -> DataFrame:
    """Check every document's digest in the column candidate of the leaves against the root.

    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (a digest of its
    siblings from the leaf up to the root), folded_root (the root that candidate and the
    siblings give) and verified: whether this is the root.
    """
    in_range = F.floor(F.col("index") / RANGE).cast("long").alias("range")
    leaves = manifest.leaves.select("tree", in_range, "leaves", "index", F.col("doc_id").cast("long"), "digest", F.col(candidate).alias("candidate"))
    ranges = leaves.select("tree", "range", "leaves").distinct()
    outer = F.udf(lambda index, leaves, level: outer_positions(index, leaves, level), "array<long>")
    asked = ranges.select("tree", "range", F.lit(False).alias("above"), F.col("tree").alias("of"), F.explode(outer("range", "leaves", F.lit(RANGE_LEVELS))).alias("position")).unionAll(
        ranges.select("tree", "range", F.lit(True), F.lit(SOURCES).cast("long"), F.explode(outer("tree", F.lit(manifest.sources), F.lit(0)))))
    log = manifest.log.select(F.col("tree").alias("of"), "position", "digest")
    own = manifest.log.where((F.col("level") < RANGE_LEVELS) & (F.col("tree") != SOURCES))
    nodes = asked.join(log, ["of", "position"]).select(
        F.col("tree").alias("for_tree"), F.col("range").alias("for_range"), "above", "position", "digest",
    ).unionAll(own.select("tree", "range", F.lit(False), "position", "digest"))
    sources = manifest.sources
    return leaves.groupBy("tree", "range").cogroup(nodes.groupBy("for_tree", "for_range")).applyInArrow(
        lambda rows, found: _prove(rows, found, sources),
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tampering_check(docs: DataFrame) -> DataFrame:
    """Build the manifest of docs and check it against a copy in which some texts are lower-cased.

    Altered are the documents whose checksum of doc_id is divisible by 5; those with a
    capital from A to Z must fail, all others pass. Columns as by verify.
    """
    altered = F.translate("text", ascii_uppercase, ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    candidate = F.when(chosen, leaf_digest(text=altered)).otherwise(leaf_digest()).alias("candidate")
    return verify(build_manifest(docs, candidate), "candidate")


def document_manifest(spark, tables_dir: str) -> DataFrame:
    """Every document's leaf and proof, and whether tampering with it is noticed."""
    return tampering_check(read_table(spark, tables_dir, "documents"))
