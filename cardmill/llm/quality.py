"""Quality rules: fixed limits, and robust outliers per language and source.

Every text is reduced to a few counts. Fixed limits reject very short and very
repetitive texts. The counts, transformed to a vector, are then compared with what is
usual for the text's language and source: the minimum covariance determinant method
finds the mean and covariance of the most central three quarters of each group, which
junk in the rest cannot distort, and texts far from that centre by Mahalanobis
distance are rejected. The estimates start from medians and are refined by
concentration steps, each two aggregations over the small table of vectors. The fewer
texts a group has, the more its estimates are drawn towards those of its whole language.
All groups are estimated at once. Partial sums, and estimates that travel to the vectors
instead of the other way round, keep a hot source from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import kept, read_table
from cardmill.operators.registry import bounded_broadcast

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Smallest spread that counts as usual, for each part of the vector in order.
SPREADS = {"length": 0.5, "word_length": 0.12, "symbols": 0.08, "capitals": 0.06, "repeats": 0.12}
CENTRAL = 0.75
#: The central three quarters of a normal distribution in five dimensions vary this much less than the whole.
CENTRAL_VARIANCE = 1 / 1.412
STEPS = 3
#: With this many texts, a group's own estimates weigh as much as its language's.
EVEN_WEIGHT = 50
FAR = 40.0  # squared distance; a normal vector of five parts exceeds it about once in seven million


def _let(value: Column, body) -> Column:
    """body(value), with value computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur at least twice; hashes: one per window, in text order."""
    def covered(sorted_pairs: Column) -> Column:
        def repeated(pair: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(sorted_pairs, i - 1)["hash"])
            return F.coalesce(before == pair["hash"], F.lit(False)) | F.coalesce(F.get(sorted_pairs, i + 1)["hash"] == pair["hash"], F.lit(False))
        starts = F.array_sort(F.transform(F.filter(sorted_pairs, repeated), lambda x: x["at"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))), F.lit(0).cast("long"), lambda a, x: a + x))

    pairs = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(F.array_sort(pairs), covered)).otherwise(F.lit(0).cast("long"))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over every whole text of docs (doc_id, text, lang, source); a null text has none."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    hashed = words.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"))
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get("hashes", i + k) for k in range(1, WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    return (hashed.withColumn("windows", windows)
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", _repeated_words(F.col("windows")))
            .drop("lines", "hashes", "windows"))


def _vector() -> list[Column]:
    """The transformed counts; small constants keep very short texts near the middle."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return [F.log1p(n), F.log((chars + 100) / (n + 20)), F.sqrt(F.col("n_symbols") / (n + 20)),
            F.sqrt(F.col("n_capitals") / (chars + 40)), F.sqrt(F.col("n_repeat_words") / (n + 20))]


PARTS = range(len(SPREADS))
LOWER = [(i, j) for i in PARTS for j in range(i + 1)]


def _whitened(groups: DataFrame) -> DataFrame:
    """From covariances c00, c10, ... to the inverse w00, w10, ... of their Cholesky factor, row by row."""
    for i, j in LOWER:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        groups = groups.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i, j in LOWER:
        rest = F.lit(1.0 if i == j else 0.0)
        for k in range(j, i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"w{k}{j}")
        groups = groups.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    return groups.select("lang", "source", *(f"m{i}" for i in PARTS), *(f"w{i}{j}" for i, j in LOWER))


def _with_distance(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance of x0, x1, ... from its group's centre."""
    total = F.lit(0.0)
    for i in PARTS:
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}"))
        total = total + part * part
    return vectors.join(estimates, ["lang", "source"]).withColumn("distance", total).select(*vectors.columns, "distance")


def _by_group(vectors: DataFrame, groups: DataFrame, **values: Column) -> DataFrame:
    """Aggregates for each of groups (lang, source), drawn towards the language's the fewer rows they rest on."""
    levels = kept(vectors.groupingSets([["lang", "source"], ["lang"]], "lang", "source").agg(
        F.grouping_id().alias("level"), F.count("*").alias("n"), *(value.alias(name) for name, value in values.items())))
    whole = bounded_broadcast(levels.where("level = 1").select("lang", *(F.col(name).alias(f"{name}_lang") for name in values)))
    own_weight = F.col("n") / (F.col("n") + EVEN_WEIGHT)
    return groups.join(levels.where("level = 0"), ["lang", "source"], "left").join(whole, "lang").select("lang", "source", *(
        (F.col(f"{name}_lang") + F.coalesce(own_weight * (F.col(name) - F.col(f"{name}_lang")), F.lit(0.0))).alias(name) for name in values))


def _medians(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """First estimates: medians, and quartile spreads without covariance."""
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000) for i in PARTS]
    found = _by_group(vectors, groups, **{f"m{i}": q[1] for i, q in enumerate(quartiles)}, **{f"s{i}": (q[2] - q[0]) / 1.349 for i, q in enumerate(quartiles)})
    spread = [F.greatest(F.col(f"s{i}"), F.lit(least)) for i, least in enumerate(SPREADS.values())]
    return _whitened(found.select("*", *((spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in LOWER)))


def _concentrated(vectors: DataFrame, groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: mean and covariance of each group's most central rows."""
    placed = _with_distance(vectors, estimates)
    limits = bounded_broadcast(kept(_by_group(placed, groups, limit=F.percentile_approx("distance", CENTRAL, 1000))))
    central = placed.join(limits, ["lang", "source"]).where(F.col("distance") <= F.col("limit"))
    moments = _by_group(central, groups, **{f"m{i}": F.avg(f"x{i}") for i in PARTS},
                        **{f"v{i}{j}": F.covar_pop(f"x{i}", f"x{j}") / CENTRAL_VARIANCE for i, j in LOWER})
    least = [x * x for x in SPREADS.values()]
    return _whitened(moments.select("*", *((F.col(f"v{i}{j}") + (least[i] if i == j else 0.0)).alias(f"c{i}{j}") for i, j in LOWER)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of every document, base_failed, distance and kept.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT percent of
    them in repeated windows. Documents beyond FAR from their group's centre are not kept
    either. Only documents that pass the fixed limits count for the estimates. A document
    that is alone in its language has nothing to differ from. Null languages and sources
    are groups of their own. Null texts have no words and fail.
    Repeated rows are judged alike, each with a result of its own; other columns are ignored.
    """
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    counts = kept(text_counts(docs).withColumn("base_failed", failed))
    # Within a struct, nulls are equal.
    group = [F.struct(F.col(name).cast("string")).alias(name) for name in ("lang", "source")]
    passed = counts.where("not base_failed").select(*(name for name in counts.columns if name not in ("lang", "source")), *group,
                                                    *(x.alias(f"x{i}") for i, x in enumerate(_vector())))
    vectors = kept(passed.select("lang", "source", *(f"x{i}" for i in PARTS)))
    groups = kept(vectors.select("lang", "source").distinct())
    estimates = bounded_broadcast(kept(_medians(vectors, groups)))
    for _ in range(STEPS):
        estimates = bounded_broadcast(kept(_concentrated(vectors, groups, estimates)))
    judged = _with_distance(passed, estimates).withColumn("kept", F.col("distance") <= FAR).drop("lang", "source")
    every = judged.unionByName(counts.where("base_failed").drop("lang", "source").withColumn("kept", F.lit(False)), allowMissingColumns=True)
    return every.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Judge all documents."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
