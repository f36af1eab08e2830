"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are turned into integers and dealt into shards. Within a shard they are
ordered by their strongest components and cut into ranges (blocks) of a few
hundred vectors; each block keeps the maximum and minimum of every component. For
a query, the products with those extremes sum to an upper bound on any score in
the block. Blocks are scored from the highest bound down, and the search of a
shard stops once the next bound lies below the k-th best score so far, so skipped
blocks cannot hold a result. The shards' results are then merged per query.

A task holds one shard and one batch of queries at a time, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.tables import read_table

SCALE = 1024
EXACT_FLOAT = 2.0 ** 53  # integers below this are exact as doubles
INT64 = (-(2 ** 63), 2 ** 63 - 1)
FOUND = "query_id long, vec_id long, score long"


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector of floor(SCALE * x), short vectors padded with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    values = np.floor(SCALE * np.asarray(vectors.flatten()).astype(np.float64))
    if len(lengths) and (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Shard:
    """Vectors of one shard, cut into blocks with their component-wise extremes."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, block_rows: int):
        self.ids, self.rows = ids, rows
        self.starts = np.arange(0, len(ids), block_rows)
        self.ends = np.append(self.starts[1:], len(ids))
        self.high = np.maximum.reduceat(rows, self.starts)
        self.low = np.minimum.reduceat(rows, self.starts)
        self.largest = float(np.abs(rows).max(initial=0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        high, low, rows = self.high, self.low, self.rows
        if self.largest * float(np.abs(queries).max(initial=0)) * rows.shape[1] >= EXACT_FLOAT:
            # Doubles would round: count in Python integers instead.
            whole = np.frompyfunc(int, 1, 1)
            high, low, rows, queries = (whole(x).astype(object) for x in (high, low, rows, queries))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        for own, query, bound in zip(query_ids, queries, bounds, strict=True):
            best_ids, best = np.empty(0, np.int64), np.empty(0, rows.dtype)
            for block in np.argsort(-bound, kind="stable"):
                if len(best) == k and bound[block] < best[-1]:
                    break
                part = slice(self.starts[block], self.ends[block])
                ids, scores = self.ids[part], rows[part] @ query
                use = ids != own
                if len(best) == k:
                    use &= scores >= best[-1]
                ids, scores = np.append(best_ids, ids[use]), np.append(best, scores[use])
                order = np.lexsort((ids, -scores))[:k]
                best_ids, best = ids[order], scores[order]
            for vec_id, score in zip(best_ids, best, strict=True):
                yield int(own), int(vec_id), min(max(int(score), INT64[0]), INT64[1])


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, block_rows: int, width: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive by shard, its vectors before the queries."""
    current, held, shard = None, [], None
    for batch in batches:
        shards, asks = np.asarray(batch["shard"]), np.asarray(batch["is_query"])
        cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks) != 0)) + 1
        for start, end in zip(np.append(0, cuts), np.append(cuts, len(shards)), strict=True):
            if start == end:
                continue
            if shards[start] != current:
                current, held, shard = shards[start], [], None
            part = batch.slice(start, end - start)
            ids, rows = np.asarray(part["vec_id"]), _integers(part["embedding"], width)
            if not asks[start]:
                held.append((ids, rows))
                continue
            if shard is None and held:
                shard, held = Shard(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]), block_rows), []
            if shard is not None:
                found = list(shard.search(ids, rows, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else ([], [], []))],
                    names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192, block_rows: int = 128) -> DataFrame:
    """The k vectors with the highest integer inner product for each query, ties to the smaller id.

    Both inputs have vec_id and embedding. A query's own id is no candidate; a query
    with fewer than k candidates returns all of them. Vectors (and queries) that are
    null or hold null or non-finite components take no part; a shorter vector counts
    as padded with zeros. Rows that repeat a vec_id are separate candidates. Other
    columns are ignored. Returns query_id, rank (from 1), vec_id, score.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)

    vectors, queries = usable(vectors), usable(queries)
    size = vectors.unionAll(queries).agg(F.count("*"), F.max(F.size("embedding"))).first()
    shards, width = max(1, -(-size[0] // shard_rows)), max(1, size[1] or 1)
    strongest = F.struct(F.array_position("embedding", F.array_max("embedding")), F.array_position("embedding", F.array_min("embedding")))
    dealt = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"),
        strongest.alias("place"), "vec_id", "embedding")
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"),
        strongest.alias("place"), "vec_id", "embedding")
    found = (dealt.unionAll(asked).repartition(shards, "shard")
             .sortWithinPartitions("shard", "is_query", "place", "vec_id")
             .select("shard", "is_query", "vec_id", "embedding")
             .mapInArrow(lambda batches: _search_shards(batches, k, block_rows, width), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
