"""Lasting shifts in the water use of meters: change points of their daily totals.

Only the search itself runs in Python, on one meter's daily totals at a time: two years are
730 numbers, however many readings the meter sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DATES = 28
PENALTY = 20.0
SAME_COST = 1e-9


def period_starts(totals: np.ndarray, least: int = LEAST_DATES, penalty: float = PENALTY) -> list[int]:
    """Where the periods after the first begin, for the division of ``totals`` with the least cost.

    Cost is the squared deviation of the totals' ranks from the mean of their period, plus
    ``penalty`` times the ranks' overall mean squared deviation for each period after the first.
    Of equal costs fewer periods win, then earlier starts. A period has ``least`` totals or more.
    """
    rank = pd.Series(totals).rank().to_numpy()
    count, price = len(rank), penalty * rank.var() if len(rank) else 0.0
    if price == 0 or count < 2 * least:
        return []
    rank = rank - rank.mean()
    sums, squares = np.append(0, np.cumsum(rank)), np.append(0, np.cumsum(rank * rank))
    cost, starts = np.full(count + 1, np.inf), [()] * (count + 1)
    cost[0] = -price
    for end in range(least, count + 1):
        begin = np.append(0, np.arange(least, end - least + 1))
        within = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + price + within
        low = total.min()
        equal = begin[total <= low + SAME_COST * max(abs(low), price)]
        chosen = min((len(found), found) for found in ((*starts[b], int(b)) if b else () for b in equal))
        starts[end], cost[end] = chosen[1], low
    return list(starts[count])


def _lower_median(totals: np.ndarray) -> float:
    return float(np.sort(totals)[(len(totals) - 1) // 2])


def usage_shifts(days: DataFrame) -> DataFrame:
    """Dates on which a meter's daily total moved to a new level for four weeks or more.

    ``days`` is ``readings.day_totals``. Returns ``meter_id, start_date, dates`` (in the new
    period) and the median total ``before`` and ``after``.
    """

    def search(meter: pd.DataFrame) -> pd.DataFrame:
        meter = meter.sort_values("date", ignore_index=True)
        totals = meter["total"].to_numpy()
        cuts = [0, *period_starts(totals), len(totals)]
        rows = [
            (meter["meter_id"][0], meter["date"][b], c - b, _lower_median(totals[a:b]), _lower_median(totals[b:c]))
            for a, b, c in zip(cuts, cuts[1:], cuts[2:])
        ]
        return pd.DataFrame(rows, columns=["meter_id", "start_date", "dates", "before", "after"])

    totals = days.select("meter_id", "date", F.round("day_sum", 6).alias("total"))
    return totals.groupBy("meter_id").applyInPandas(search, "meter_id bigint, start_date date, dates bigint, before double, after double")
