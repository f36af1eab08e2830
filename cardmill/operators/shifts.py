"""Lasting shifts in a shop's level of spend.

A shop's daily spend is replaced by its rank among all days, so that a few very large
days do not count as a shift and the currency does not matter. The days are then cut into
stretches such that the ranks lie close to their stretch's mean, while every cut has a
price. The best cuts are found exactly, from running sums over the days.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.schemas import BALANCE

FIRST_DAY, LAST_DAY = date(2024, 1, 1), date(2026, 6, 30)
SHORTEST = 28  # days in a stretch
CUT_PRICE = 25  # in mean squared distances of a day's rank from the overall mean


def best_cuts(values: np.ndarray, shortest: int = SHORTEST, price: float = CUT_PRICE) -> list[int]:
    """Where the stretches of a series begin; of equally good ways to cut, that with the fewest cuts."""
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values ** 2))
    per_cut = price * squares[-1] / n
    # best[end]: the least total of the days before end, without the price of its first stretch.
    best, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -per_cut
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = best[starts] + spread + per_cut
        begins[end] = starts[totals <= totals.min() + 1e-9 * (1 + squares[-1])][0]
        best[end] = totals[begins[end]]
    found, end = [], n
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def _stretches(first_day: date, last_day: date, days: pd.DataFrame) -> pd.DataFrame:
    """The stretches of one shop from its days with spend (day, amount)."""
    amounts = [Decimal(0)] * ((last_day - first_day).days + 1)
    for day, amount in zip(days["day"], days["amount"], strict=True):
        amounts[(day - first_day).days] = amount
    order = {amount: i for i, amount in enumerate(sorted(set(amounts)))}
    ranks = pd.Series([order[amount] for amount in amounts]).rank().to_numpy()
    begins = best_cuts(ranks)
    with localcontext(prec=60):
        rows = [(days["shop_id"].iloc[0], first_day + timedelta(start), first_day + timedelta(end - 1), sum(amounts[start:end], Decimal(0)))
                for start, end in zip(begins, [*begins[1:], len(amounts)], strict=True)]
    return pd.DataFrame(rows, columns=["shop_id", "first_day", "last_day", "amount"])


def shop_spend_shifts(events: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """One row per stretch of steady spend of each shop: shop_id, first_day, last_day, amount.

    Days without spend count as 0; shops without any in these days have no row. A shop's
    spend is summed per day before it meets in one place, so that is a number per day.
    """
    daily = (events.filter(F.col("card_id").isNotNull()).groupBy("shop_id", F.to_date("at").alias("day"))
             .agg(F.sum("value").cast(BALANCE).alias("amount")).filter(F.col("day").between(first_day, last_day)))
    return daily.groupBy("shop_id").applyInPandas(
        lambda days: _stretches(first_day, last_day, days), "shop_id int, first_day date, last_day date, amount decimal(38,5)")
