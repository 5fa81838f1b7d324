"""When a category's daily profit moved to a lasting new level.

Daily totals are summed in Spark, which leaves one value a day; each category's
series is then cut by one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least number of days in a period.
LEAST_DAYS = 28


def cut_series(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the periods of a series start.

    Of all ways to cut it into periods of ``least`` values or more, the one that
    minimises the squared differences from the periods' means plus, for every
    cut, ``3 ln(n)`` times the variance of all ``n`` values.
    """
    n, values = len(values), values - values.mean()
    penalty = 3 * math.log(n) * values.var()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(min(least, n), n + 1):
        starts = np.arange(0, max(1, end - least + 1))
        around = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + around + penalty
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def profit_levels(enriched: DataFrame) -> DataFrame:
    """(category, from_date, to_date, day_count, mean_profit): the periods of
    each category's daily profit.  Lines without a date or profit don't count."""
    daily = enriched.where("order_date is not null and profit is not null").groupBy("category", "order_date").agg(
        F.sum("profit").cast("double").alias("profit")
    )

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("order_date")
        dates, values = days["order_date"].tolist(), days["profit"].to_numpy()
        starts = cut_series(values)
        ends = starts[1:] + [len(values)]
        return pd.DataFrame(
            [(days["category"].iloc[0], dates[a], dates[b - 1], b - a, float(values[a:b].mean())) for a, b in zip(starts, ends)],
            columns=["category", "from_date", "to_date", "day_count", "mean_profit"],
        )

    return daily.groupBy("category").applyInPandas(
        periods, "category string, from_date date, to_date date, day_count long, mean_profit double"
    )
