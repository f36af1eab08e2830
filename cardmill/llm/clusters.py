"""Centroid clustering of integer vectors, exact in every round.

Vectors are kept in chunks. Within a chunk, every pair of neighbouring dimensions is
dictionary-encoded without loss: its distinct pairs of values, and a code per vector.
A round computes the squared distances of the distinct pairs to all centroids once and
sums them by code, which gives each vector's exact distance to each centroid. Chunks
send only counts and sums per centroid; the new centroids are all that reaches the
calling process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import kept, read_table

SCALE = 256
LARGEST = 1 << 27  # so that 64 squared differences fit into 64 bits
CHUNK_ROWS = 1 << 16
CHUNKS = "vec_ids array<long>, sizes array<int>, entries array<long>, codes array<int>"


def to_integers(values: np.ndarray) -> np.ndarray:
    """floor(SCALE * x); components beyond +-LARGEST count as that."""
    return np.clip(np.floor(SCALE * values.astype(np.float64)), -LARGEST, LARGEST).astype(np.int32)


def encode_chunk(rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct pairs of each two dimensions, each pair as one 64-bit integer, and every row's codes."""
    pairs = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, rows.shape[1] % 2)))).view(np.int64)
    found = [np.unique(column, return_inverse=True) for column in pairs.T]
    return [entries for entries, _ in found], np.array([codes for _, codes in found], np.int32)


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int, chunk_rows: int) -> Iterator[pa.RecordBatch]:
    def chunk() -> pa.RecordBatch:
        entries, codes = encode_chunk(np.concatenate(rows))
        columns = pa.concat_arrays(ids), [len(x) for x in entries], np.concatenate(entries), codes.ravel()
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind)) for x, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32()), strict=True)],
            names=["vec_ids", "sizes", "entries", "codes"])

    ids, rows, held = [], [], 0
    for batch in batches:
        if batch.num_rows:
            ids.append(batch["vec_id"])
            rows.append(to_integers(np.asarray(batch["embedding"].flatten())).reshape(-1, dimensions))
            held += batch.num_rows
        if held >= chunk_rows:
            yield chunk()
            ids, rows, held = [], [], 0
    if held:
        yield chunk()


class Chunk:
    def __init__(self, row: dict):
        sizes = np.asarray(row["sizes"].values)
        self.ids = row["vec_ids"].values
        self.entries = np.split(np.asarray(row["entries"].values), np.cumsum(sizes)[:-1])
        self.codes = np.asarray(row["codes"].values).reshape(len(sizes), -1)

    def pairs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The first dimension of each pair, its distinct values (two columns) and the codes."""
        for i, (entries, codes) in enumerate(zip(self.entries, self.codes, strict=True)):
            yield 2 * i, entries.view(np.int32).reshape(-1, 2).astype(np.int64), codes

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equals, and its squared distance."""
        distances = np.zeros((len(self.ids), len(centroids)), np.int64)
        for first, values, codes in self.pairs():
            partial = sum((values[:, i, None] - centroids[:, first + i]) ** 2 for i in range(min(2, centroids.shape[1] - first)))
            distances += partial[codes]
        chosen = distances.argmin(axis=1)
        return chosen, distances[np.arange(len(chosen)), chosen]

    def sums(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The centroids with vectors, how many each has, and their componentwise sums."""
        order = np.argsort(chosen, kind="stable")
        clusters, starts, members = np.unique(chosen[order], return_index=True, return_counts=True)
        return clusters, members, np.concatenate([np.add.reduceat(values[codes[order]], starts) for _, values, codes in self.pairs()], axis=1)


def _each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Chunk({name: batch[name][i] for name in batch.schema.names})


def _summed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for chunk in _each_chunk(batches):
        clusters, members, sums = chunk.sums(chunk.nearest(centroids)[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters, pa.int32()), pa.array(members, pa.int64()), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "members", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for chunk in _each_chunk(batches):
        chosen, distance = chunk.nearest(centroids)
        yield pa.RecordBatch.from_arrays([chunk.ids, pa.array(chosen, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2, chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster and squared distance of every usable vector, and the final centroids.

    vectors has vec_id and embedding; other columns are ignored. Vectors of another
    length than dimensions, null ones and those with null or non-finite components
    take no part. Components are turned into integers (see to_integers). The first
    centroids are the k vectors with the smallest hash of seed and vec_id (all, if
    fewer); each round assigns every vector to the nearest centroid, ties to the smaller
    number, and moves each centroid to the floor of its vectors' mean. A centroid without
    vectors stays. Repeated rows and ids count each; an empty table has no centroids.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("embedding").isNotNull() & (F.size("embedding") == dimensions) & finite)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(drawn, "embedding").limit(k).collect()
    centroids = [to_integers(np.array(row["embedding"])).tolist() for row in first]
    chunks = kept(usable.mapInArrow(lambda batches: _chunks(batches, dimensions, chunk_rows), CHUNKS))
    for _ in range(rounds if centroids else 0):
        at = np.array(centroids, np.int64)
        summed = chunks.mapInArrow(lambda batches, at=at: _summed(batches, at), "cluster int, members long, sums array<long>")
        total = summed.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(*(F.sum(F.col("sums")[i]) for i in range(dimensions))).alias("sums"))
        for row in total.collect():
            centroids[row["cluster"]] = [x // row["members"] for x in row["sums"]]
    at = np.array(centroids, np.int64).reshape(-1, dimensions)
    return chunks.mapInArrow(lambda batches: _assigned(batches, at), "vec_id long, cluster int, distance long"), centroids


def _total(distance: str) -> F.Column:
    """A sum that stays at the largest long instead of overflowing."""
    return F.least(F.sum(F.col(distance).cast("decimal(38,0)")), F.lit(2 ** 63 - 1).cast("decimal(38,0)")).cast("long")


def embedding_clusters(spark, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, with the summed distances per cluster and overall and a digest of its centroid."""
    assigned, centroids = cluster(read_table(spark, tables_dir, "embeddings"))
    assigned = kept(assigned)
    digests = [(i, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for i, x in enumerate(centroids)]
    per_cluster = assigned.groupBy("cluster").agg(_total("distance").alias("cluster_inertia")).join(
        F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    inertia = assigned.agg(_total("distance")).scalar()
    return assigned.join(F.broadcast(per_cluster), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
