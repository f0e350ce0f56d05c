"""The postal-code by month master table and its per-row scores.

The master has one row per (pincode, month) in which at least one feed has a kept row.
It is built with a single aggregation: the three feeds are projected to a common wide
row (own counts, zeros for the other feeds), unioned, and summed by key. Spark runs a
partial aggregate on the map side, so a postal code that holds a third of all raw rows
reaches the shuffle as at most one row per (key, map task) - the skew never reaches a
reducer. Months with no feed row are never filled in: the panel is sparse, and filling
would change every per-entity count, mean and quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import month_text
from feedlens.functions.scores import (
    bio_distress,
    child_compliance,
    enrol_saturation,
    identity_churn,
    sync_gap,
)
from feedlens.sources.feeds import COUNT_COLUMNS, FEEDS, Feeds, kept_rows

MASTER_COLUMNS = [
    "pincode",
    "month",
    "bio_child",
    "bio_adult",
    "bio_total",
    "demo_child",
    "demo_adult",
    "demo_total",
    "enrol_infant",
    "enrol_child",
    "enrol_adult",
    "enrol_total",
]
SCORE_COLUMNS = ["total_txn", "SGI_Score", "Identity_Churn", "Bio_Distress", "Enrol_Saturation", "CBCR"]


def monthly_rollup(rows: DataFrame, keys: tuple[str, ...] = ("pincode", "month_start")) -> DataFrame:
    """Sum the seven count columns by key. Repeated raw rows are added, never removed."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def with_totals(df: DataFrame) -> DataFrame:
    """Add ``bio_total``, ``demo_total`` and ``enrol_total`` and order the master columns."""
    totals = {}
    for spec in FEEDS:
        parts = [F.col(c) for c in spec.master_counts]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        totals[spec.total_column] = total
    return df.withColumns(totals).select(*MASTER_COLUMNS)


def build_master(feeds: Feeds) -> DataFrame:
    """The validated master table: one row per (pincode, month) with seven counts and three totals.

    Rows with a bad date or a null pincode are left out; null counts count as 0; copies and
    resent rows all count. No cell of the result is null.
    """
    rolled = monthly_rollup(kept_rows(feeds))
    return with_totals(rolled.withColumn("month", month_text("month_start")))


def score_panel(master: DataFrame) -> DataFrame:
    """Master rows with ``total_txn`` and the five per-row scores appended."""
    with_volume = master.withColumn("total_txn", F.col("bio_total") + F.col("demo_total") + F.col("enrol_total"))
    return with_volume.withColumns(
        {
            "SGI_Score": sync_gap(),
            "Identity_Churn": identity_churn(),
            "Bio_Distress": bio_distress(),
            "Enrol_Saturation": enrol_saturation(),
            "CBCR": child_compliance(),
        }
    )


def panel_scores(master: DataFrame) -> DataFrame:
    """Per-row scores of every master row: pincode, month, total_txn and the five scores."""
    return score_panel(master).select("pincode", "month", *SCORE_COLUMNS)


def master_preview(master: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` master rows in (pincode, month) order, for a quick look at a fresh build."""
    return master.orderBy("pincode", "month").limit(n)


def panel_profile(master: DataFrame) -> DataFrame:
    """Shape of the master in one row: rows, postal codes, sorted months, first and last month.

    The month list is bounded by the reporting period, not by the data volume.
    """
    months = F.array_sort(F.collect_set("month"))
    return master.agg(
        F.count(F.lit(1)).alias("master_rows"),
        F.countDistinct("pincode").alias("entities"),
        months.alias("months"),
    ).select(
        "master_rows",
        "entities",
        "months",
        F.element_at("months", 1).alias("first_month"),
        F.element_at("months", -1).alias("last_month"),
        F.lit(len(MASTER_COLUMNS)).cast("int").alias("column_count"),
    )


# DuckDB SQL of the master build over views bio_updates, demo_updates and enrol_updates.
# Used by the tests as an independent statement of the same rules.
MASTER_CTE_SQL = r"""
WITH feed_rows AS (
  SELECT 'bio' AS feed, date AS date_text, pincode, loaded_at, state, district,
         coalesce(bio_age_5_17, 0) AS bio_child, coalesce(bio_age_17_, 0) AS bio_adult,
         0 AS demo_child, 0 AS demo_adult, 0 AS enrol_infant, 0 AS enrol_child, 0 AS enrol_adult
  FROM bio_updates
  UNION ALL
  SELECT 'demo', date, pincode, loaded_at, state, district, 0, 0,
         coalesce(demo_age_5_17, 0), coalesce(demo_age_17_, 0), 0, 0, 0
  FROM demo_updates
  UNION ALL
  SELECT 'enrol', date, pincode, loaded_at, state, district, 0, 0, 0, 0,
         coalesce(age_0_5, 0), coalesce(age_5_17, 0), coalesce(age_18_greater, 0)
  FROM enrol_updates
),
parsed AS (
  SELECT *, CAST(CASE
      WHEN regexp_full_match(date_text, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(date_text, '%d-%m-%Y')
      WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date_text, '%d/%m/%Y')
      WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_text, '%Y-%m-%d')
    END AS DATE) AS day
  FROM feed_rows
),
kept AS (
  SELECT * FROM parsed WHERE day IS NOT NULL AND pincode IS NOT NULL
),
master AS (
  SELECT pincode, strftime(day, '%Y-%m') AS month,
         CAST(sum(bio_child) AS BIGINT) AS bio_child, CAST(sum(bio_adult) AS BIGINT) AS bio_adult,
         CAST(sum(bio_child + bio_adult) AS BIGINT) AS bio_total,
         CAST(sum(demo_child) AS BIGINT) AS demo_child, CAST(sum(demo_adult) AS BIGINT) AS demo_adult,
         CAST(sum(demo_child + demo_adult) AS BIGINT) AS demo_total,
         CAST(sum(enrol_infant) AS BIGINT) AS enrol_infant, CAST(sum(enrol_child) AS BIGINT) AS enrol_child,
         CAST(sum(enrol_adult) AS BIGINT) AS enrol_adult,
         CAST(sum(enrol_infant + enrol_child + enrol_adult) AS BIGINT) AS enrol_total
  FROM kept GROUP BY 1, 2
),
scored AS (
  SELECT *, bio_total + demo_total + enrol_total AS total_txn,
         abs(bio_total - demo_total) / (bio_total + demo_total + 1) AS SGI_Score,
         (demo_adult + bio_adult) / (bio_total + demo_total + enrol_total + 1) AS Identity_Churn,
         bio_adult / (demo_adult + 1) AS Bio_Distress,
         enrol_total / (bio_total + demo_total + enrol_total + 1) AS Enrol_Saturation,
         bio_child / (bio_child + demo_child + 1) AS CBCR
  FROM master
)
"""
