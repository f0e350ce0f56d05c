"""Volume quantiles over any range of months, from one stored summary per month.

A summary is a mergeable KLL sketch of the month's volumes. It belongs to the merge that wrote the
month, so after later merges only the months they rewrote are read and summarised again.

    <state>/summaries/<id>   (run, month, master_rows, sketch) of the months summarised at one time
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlens.plans.monthly_master import MonthlyMaster
from feedlens.session import glob_paths

#: Size of a sketch. Its rank error, about 0.1%, stays the same however many months are joined.
SKETCH_SIZE = 4096
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95)
SUMMARY_SCHEMA = "run string, month string, master_rows bigint, sketch binary"


class VolumeSummaries:
    """Summaries of the months of a stored master, kept beside it."""

    def __init__(self, store: MonthlyMaster):
        self.store, self.spark, self.folder = store, store.spark, f"{store.state_dir}/summaries"

    def stored(self) -> DataFrame:
        """All summaries written so far, also of months that were rewritten since."""
        marks = glob_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        if not marks:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(*(mark.removesuffix("/_SUCCESS") for mark in marks))

    def refresh(self) -> list[str]:
        """Summarise the months that have changed since the last call, and name them."""
        known = {(row.run, row.month) for row in self.stored().select("run", "month").collect()}
        changed = [row for row in self.store.current_months() if (row.run, row.month) not in known]
        if changed:
            runs = self.spark.createDataFrame([Row(month=row.month, run=row.run) for row in changed])
            volume = F.col("bio_total") + F.col("demo_total") + F.col("enrol_total")
            sketches = self.store.read_months(changed).groupBy("month").agg(F.count("*").alias("master_rows"), F.kll_sketch_agg_bigint(volume, SKETCH_SIZE).alias("sketch"))
            sketches.join(F.broadcast(runs), "month").select("run", "month", "master_rows", "sketch").write.parquet(f"{self.folder}/{uuid.uuid4().hex}")
        return sorted(row.month for row in changed)

    def quantiles(self, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
        """Volume quantiles of every range of months, from the summaries alone.

        Returns (from_month, to_month, q, master_rows, total_txn), where total_txn is one of the
        range's volumes. The number of ranges is bounded by the reporting period.
        """
        current = [(row.run, row.month) for row in self.store.current_months()]
        months = self.stored().join(F.broadcast(self.spark.createDataFrame(current, "run string, month string")), ["run", "month"]).dropDuplicates(["month"])
        start, end = months.select(F.col("month").alias("from_month")), months.select(F.col("month").alias("to_month"))
        ranges = start.join(end, F.col("from_month") <= F.col("to_month"))
        joined = ranges.join(months, F.col("month").between(F.col("from_month"), F.col("to_month"))).groupBy("from_month", "to_month")
        merged = joined.agg(F.sum("master_rows").alias("master_rows"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
        values = [F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("total_txn")) for q in quantiles]
        return merged.select("from_month", "to_month", "master_rows", F.explode(F.array(*values)).alias("x")).select("from_month", "to_month", "x.q", "master_rows", "x.total_txn")
