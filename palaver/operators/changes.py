"""Periods of steady activity in the daily message counts of a chat."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_DAYS = 7
PENALTY = 3.0


def steady_periods(counts: np.ndarray, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> list[int]:
    """Where the periods of a daily series start, by the cheapest division.

    A period costs the squared differences of its days from their mean. Every period
    after the first costs ``penalty`` times the noise times the logarithm of the
    number of days; the noise is half the mean squared difference between successive
    days. From the last day back, the best division of each rest of the series is
    found from those of shorter rests. Ties go to fewer periods, then to the earlier boundary.
    """
    days = len(counts)
    if days < 2 * min_days:
        return [0]
    x = counts.astype(np.float64)
    fine = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(days)
    sums, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x * x)))
    slack = 1e-9 * (squares[-1] + 1)
    cost, periods, following = np.full(days + 1, np.inf), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    cost[days] = 0
    for start in range(days - min_days, -1, -1):
        ends = np.arange(start + min_days, days + 1)
        own = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = own + cost[ends] + np.where(ends < days, fine, 0)
        cheapest = np.flatnonzero(total <= total.min() + slack)
        best = cheapest[np.argmin(periods[ends[cheapest]])]
        cost[start], periods[start], following[start] = total[best], periods[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def activity_changes(daily: DataFrame, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> DataFrame:
    """Split the history of each chat where it became busier or quieter.

    ``daily`` has chat_id, msg_date and n_messages; days without a row count 0. A task
    holds the days of one chat at a time, never its messages. Columns: chat_id,
    from_date, to_date, n_messages, mean_daily.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        day = pd.to_datetime(rows["msg_date"]).to_numpy("datetime64[D]")
        first = day.min()
        counts = np.zeros(int((day.max() - first).astype(int)) + 1, np.int64)
        counts[(day - first).astype(int)] = rows["n_messages"]
        starts = np.array(steady_periods(counts, min_days, penalty))
        ends = np.append(starts[1:], len(counts))
        total = np.add.reduceat(counts, starts)
        return pd.DataFrame(
            {
                "chat_id": rows["chat_id"].iloc[0],
                "from_date": (first + starts).astype(object),
                "to_date": (first + ends - 1).astype(object),
                "n_messages": total,
                "mean_daily": total / (ends - starts),
            }
        )

    schema = "chat_id string, from_date date, to_date date, n_messages long, mean_daily double"
    return daily.select("chat_id", "msg_date", "n_messages").groupBy("chat_id").applyInPandas(split, schema)
