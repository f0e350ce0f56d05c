"""Each postal code's monthly volume as a series: lasting shifts and forecasts.

A series has one value per month of the reporting period, so it always fits one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import month_index

#: Costs that differ by less than this share count as equal.
ROUNDING = 1e-9


def best_cuts(y: np.ndarray, least: int, penalty: np.ndarray) -> list[list[int]]:
    """Where to cut each row of ``y`` into stretches of at least ``least`` values at the lowest cost.

    The cost is the sum of absolute differences to each stretch's median, plus the row's
    ``penalty`` per cut. Among equal costs the fewest cuts win, then the earliest.
    """
    rows, n = y.shape
    stretch = np.full((rows, n + 1, n + 1), np.inf)
    for start in range(n - least + 1):
        for end in range(start + least, n + 1):
            part = y[:, start:end]
            stretch[:, start, end] = np.abs(part - np.median(part, axis=1, keepdims=True)).sum(axis=1)
    # rest[c][:, i] is the lowest cost of the values from i on with exactly c cuts.
    rest = [stretch[:, :, n]]
    for _ in range(n // least - 1):
        rest.append((stretch + rest[-1][:, None, :]).min(axis=2))
    total = np.stack([cost[:, 0] + cuts * penalty for cuts, cost in enumerate(rest)], axis=1)
    slack = ROUNDING * (1 + np.abs(y).sum(axis=1))
    fewest = (total <= total.min(axis=1, keepdims=True) + slack[:, None]).argmax(axis=1)
    found = []
    for row, cuts in enumerate(fewest):
        at, places = 0, []
        for left in range(cuts - 1, -1, -1):
            cost = stretch[row, at] + rest[left][row]
            at = int((cost <= cost.min() + slack[row]).argmax())
            places.append(at)
        found.append(places)
    return found


def activity_breaks(scored: DataFrame, least: int = 3, strictness: float = 1.5) -> DataFrame:
    """Months from which a postal code's volume stayed at another level.

    The series is ``ln(1 + total_txn)`` over the postal code's master rows. It is cut by
    ``best_cuts`` with a penalty of ``strictness`` times the mean change from one row to the next
    times ``ln(rows)``, so restless postal codes need larger shifts. ``before`` and ``after`` are the
    mean volumes of the stretches that end and begin at the month. Postal codes with fewer than
    ``2 * least`` rows have no breaks.
    """
    series = scored.groupBy("pincode").agg(F.sort_array(F.collect_list(F.struct("month", "total_txn"))).alias("rows"))
    series = series.where(F.size("rows") >= 2 * least).select("pincode", F.col("rows.month").alias("months"), F.col("rows.total_txn").alias("volumes"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for n, alike in batch.groupby(batch["months"].map(len)):
                at_once = max(1, 4_000_000 // (n + 1) ** 2)
                for first in range(0, len(alike), at_once):
                    part = alike.iloc[first : first + at_once]
                    volumes = np.stack(part["volumes"].to_list()).astype(float)
                    y = np.log1p(volumes)
                    penalty = strictness * np.abs(np.diff(y, axis=1)).mean(axis=1) * np.log(n)
                    for pincode, months, volume, cuts in zip(part["pincode"], part["months"], volumes, best_cuts(y, least, penalty), strict=True):
                        means = [stretch.mean() for stretch in np.split(volume, cuts)]
                        out += [(pincode, months[cut], before, after) for cut, before, after in zip(cuts, means[:-1], means[1:], strict=True)]
            yield pd.DataFrame(out, columns=["pincode", "month", "before", "after"])

    return series.mapInPandas(run, "pincode bigint, month string, before double, after double")


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(values), F.lit(0))


def demand_forecast(scored: DataFrame, ahead: int = 3, recent: int = 12) -> DataFrame:
    """Expected volume of each postal code for the ``ahead`` latest months and as many to come.

    Forecasts for the latest months rest only on the months before all of them, which shows how
    good the method is; those for coming months rest on every month. The forecast is the median of
    the ``recent`` latest rows. Where volumes one year apart differ by less than half as
    much as volumes differ from that median, the year repeats itself, and the forecast is the
    latest value of the same calendar month. Two years of rows are needed for that.
    ``forecast`` is null without a row to rest on, ``actual`` without a master row.
    """
    latest = scored.agg(F.max(month_index("month")).alias("m")).first()["m"]
    if latest is None:
        return scored.select("pincode", "month", F.lit(None).cast("double").alias("forecast"), F.col("total_txn").alias("actual"))
    series = scored.groupBy("pincode").agg(F.sort_array(F.collect_list(F.struct(month_index("month").alias("m"), F.col("total_txn").alias("v")))).alias("rows"))
    test = latest - ahead + 1
    halves = series.select("pincode", "rows", F.explode(F.array(F.lit(test), F.lit(latest + 1))).alias("from"))
    known = halves.withColumn("known", F.filter("rows", lambda x: x["m"] < F.col("from")))
    known = known.withColumn("level", _median(F.slice("known", F.greatest(F.size("known") - recent + 1, F.lit(1)), recent)["v"]))
    known = known.withColumn("by_month", F.map_from_entries("known"))
    year_apart = F.filter(F.transform("known", lambda x: F.abs(x["v"] - F.col("by_month")[x["m"] - 12])), lambda x: x.isNotNull())
    from_level = F.transform("known", lambda x: F.abs(x["v"] - F.col("level")))
    known = known.withColumn("yearly", (F.size("known") >= 24) & (_mean(year_apart) < _mean(from_level) / 2))
    targets = known.withColumn("m", F.explode(F.sequence(F.col("from"), F.col("from") + ahead - 1)))
    same_month = F.filter("known", lambda x: x["m"] % 12 == F.col("m") % 12)
    return targets.select(
        "pincode",
        F.format_string("%04d-%02d", F.floor((F.col("m") - 1) / 12), (F.col("m") - 1) % 12 + 1).alias("month"),
        F.coalesce(F.when(F.col("yearly"), F.try_element_at(same_month, F.lit(-1))["v"]), F.col("level")).cast("double").alias("forecast"),
        F.get(F.filter("rows", lambda x: x["m"] == F.col("m")), F.lit(0))["v"].alias("actual"),
    )
