"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mix over its share
of the rows. A document is repeated as often as a Poisson variable with that mean
says, found by inverting the distribution at a uniform number hashed from the seed and
the document. The draw depends on nothing else, so a rerun or a retried task
repeats it, and no source needs its rows together. The copies are dealt out and
ordered by another hash, which shuffles the whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import kept, read_table
from cardmill.operators.registry import bounded_broadcast

#: Without target weights, a source counts by this power of its rows: large ones lose share to small ones.
SMOOTHING = 0.7
#: Means are drawn as sums of parts no larger than this, so that the smallest probability stays above rounding.
LARGEST_PART = 16.0


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from the keys."""
    return F.call_function("shiftrightunsigned", F.xxhash64(*keys), F.lit(11)) / F.lit(float(2 ** 53))


def poisson(mean: Column, *keys: Column) -> Column:
    """The Poisson variable with this mean at the keys' uniform numbers: the smallest count whose cumulative probability exceeds them.

    The state walks up the distribution: count, its probability, and what is left of the uniform number.
    """
    def one(part: Column, mean_of_part: Column) -> Column:
        longest = F.sequence(F.lit(1), F.ceil(mean_of_part + 12 * F.sqrt(mean_of_part) + 20).cast("int"))
        first = F.exp(-mean_of_part)
        start = F.struct(F.lit(0).alias("count"), first.alias("p"), (uniform(*keys, part) - first).alias("left"))

        def climb(state: Column, k: Column) -> Column:
            p = state["p"] * mean_of_part / k
            return F.when(state["left"] < 0, state).otherwise(F.struct(k.alias("count"), p.alias("p"), (state["left"] - p).alias("left")))

        return F.aggregate(longest, start, climb, lambda state: state["count"])

    parts = F.greatest(F.ceil(mean / LARGEST_PART), F.lit(1)).cast("int")
    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + one(part, mean / parts))).otherwise(0)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """source_key, rate: how often a document of each source stands in the mix on average.

    weights: target weight by source, others get none; None: rows to the power SMOOTHING.
    size: expected rows of the mix, as a multiple of the input's. A null source is a source like any other.
    """
    counts = docs.groupBy(F.to_json(F.struct("source")).alias("source_key"), F.col("source").cast("string").alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(SMOOTHING))
    elif weights:
        weight = F.coalesce(F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))[F.coalesce("source", F.lit(""))], F.lit(0.0))
    else:
        weight = F.lit(0.0)
    counts = counts.withColumn("weight", weight)
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"))
    share = F.col("weight") / F.nullif(total.select("weight").scalar(), F.lit(0.0))
    return counts.select("source_key", F.coalesce(F.lit(size) * share * total.select("n").scalar() / F.col("n"), F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0, size: float = 1.0) -> DataFrame:
    """docs (with doc_id, text and source) repeated to the target weights, all columns kept, in shuffled order.

    Documents drawn zero times are left out; rows with equal doc_id and text are drawn
    alike. An empty table, or one without any weighted source, gives an empty mix.
    """
    key, rate, copy, place = "_mix_source", "_mix_rate", "_mix_copy", "_mix_place"
    rates = repetition_rates(docs, weights, size).select(F.col("source_key").alias(key), F.col("rate").alias(rate))
    # Unless there are very many sources, documents need not be dealt out by source.
    rates = bounded_broadcast(kept(rates))
    drawn = poisson(F.col(rate), F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    copies = (docs.withColumn(key, F.to_json(F.struct("source"))).join(rates, key)
              .withColumn(copy, drawn).where(F.col(copy) > 0)
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy)))))
    placed = copies.withColumn(place, F.xxhash64(F.lit(seed), F.lit("place"), "doc_id", copy))
    return placed.repartition(place).sortWithinPartitions(place).select(*docs.columns)


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents, with large sources toned down."""
    return mix(read_table(spark, tables_dir, "documents"))
