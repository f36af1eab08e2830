"""How likely each card is to be used again soon.

A logistic regression learns from the recent past: which of the cards known one horizon
before as_of were used within that horizon, given how often and how lately they had been
used until then. It is then asked the same about the horizon that follows as_of.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.session import scratch_root

HORIZON_MONTHS = 3
#: Days after which a use counts half, from "lately" to "ever".
HALF_LIVES = (30, 120, 480)
DAY_SECONDS = 86400


def _habits(at: Column, until: Column) -> Column:
    """How often a card was used before until, by half-life, and the days since its last use."""
    days = F.when(at < until, F.timestamp_diff("SECOND", at, until) / DAY_SECONDS)
    weights = [F.sum(F.pow(F.lit(0.5), days / half_life)) for half_life in HALF_LIVES]
    return F.array(*(F.log1p(F.coalesce(x, F.lit(0.0))) for x in (*weights, F.min(days))))


def card_return_chances(events: DataFrame, as_of: datetime, months: int = HORIZON_MONTHS) -> DataFrame:
    """card_id and the chance, from 0 to 1, that the card is used within some months from as_of.

    One row per card used before as_of; later events have no influence. Null cards are left
    out. The model learns from all cards, each as a few sums, so a card used in every shop
    weighs no more than others. Without any past to learn from, all chances are even.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_ym_interval(F.lit(0), F.lit(months))
    at = F.col("at")
    scratch_root(events.sparkSession)
    cards = events.filter(F.col("card_id").isNotNull() & (at < end)).groupBy("card_id").agg(
        _habits(at, start).alias("before"), _habits(at, end).alias("now"),
        (F.min(at) < start).alias("known"), (F.max(at) >= start).cast("double").alias("returned")).checkpoint()
    past = cards.filter("known").select(array_to_vector("before").alias("habits"), "returned", F.lit(1.0).alias("weight"))
    # Two faint made-up cards keep the model defined where there is no past, or only one outcome.
    none = array_to_vector(F.array_repeat(F.lit(0.0), len(HALF_LIVES) + 1))
    faint = events.sparkSession.range(2).select(none.alias("habits"), F.col("id").cast("double").alias("returned"), F.lit(0.5).alias("weight"))
    model = LogisticRegression(featuresCol="habits", labelCol="returned", weightCol="weight", regParam=0.001).fit(past.unionAll(faint))
    asked = model.transform(cards.select("card_id", array_to_vector("now").alias("habits")))
    # The model's last digits depend on the order of summation.
    return asked.select("card_id", F.round(vector_to_array("probability")[1], 6).alias("chance"))
