"""How agencies report: bursts of deliveries, and lasting changes of their totals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less are equal.
_SAME = 1e-9


def delivery_bursts(reports: DataFrame, gap_days: int = 7) -> DataFrame:
    """Runs of an agency's deliveries with less than ``gap_days`` between neighbours, if they cover several report months."""
    deliveries = reports.groupBy("agency", "source_file", "loaded_at").agg(F.collect_set("report_month").alias("of"))
    # a session takes in what comes up to its gap after its last event, the end included
    session = F.session_window("loaded_at", f"{gap_days * 86_400_000_000 - 1} microseconds")
    bursts = deliveries.groupBy("agency", session).agg(
        F.min("loaded_at").alias("burst_start"), F.max("loaded_at").alias("burst_end"), F.count("*").alias("deliveries"),
        F.array_distinct(F.flatten(F.collect_set("of"))).alias("of"))
    return bursts.filter(F.size("of") > 1).select(
        "agency", "burst_start", "burst_end", "deliveries", F.size("of").cast("bigint").alias("months"),
        F.array_min("of").alias("first_month"), F.array_max("of").alias("last_month"))


def level_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the levels begin that a series is best cut into.

    The cost of a cut is the squared deviations from each level's mean plus
    ``penalty`` for each level.  Among the cheapest cuts, one with fewer levels
    wins, then one whose levels begin earlier.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.r_[0, np.cumsum(x)] for x in (centred, centred ** 2))
    cost, levels, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        cheapest = ends[total <= total.min() + _SAME]
        best = cheapest[levels[cheapest].argmin()]  # the first of those with the fewest levels
        cost[start], levels[start], following[start] = total.min(), levels[best] + 1, best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def agency_level_shifts(corrected: DataFrame, penalty: float = 3.0) -> DataFrame:
    """The periods over which each agency's monthly totals keep to one level, on a logarithmic scale.

    Spark sums the lines by agency and month; an agency's series has one value
    for each month and is cut by one small function.
    """
    totals = corrected.filter("thefts is not null").groupBy("agency", "report_month").agg(F.sum("thefts").alias("total"))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("report_month")
        starts = level_starts(np.log1p(series["total"].to_numpy(np.float64)), penalty)
        parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)], strict=True)]
        return pd.DataFrame([(p["agency"].iloc[0], i, p["report_month"].iloc[0], p["report_month"].iloc[-1], len(p), p["total"].mean())
                             for i, p in enumerate(parts, 1)], columns=["agency", "period_no", "first_month", "last_month", "months", "mean_thefts"])

    return totals.groupBy("agency").applyInPandas(
        periods, "agency string, period_no int, first_month date, last_month date, months int, mean_thefts double")
