"""Named reports: one function per report, each taking ``(spark, source_dir)``.

``source_dir`` holds the three raw feeds (``bio_updates``, ``demo_updates``,
``enrol_updates``) as Parquet. Each function builds what it needs through an
``AuditContext`` and returns a DataFrame. Jobs that write (the master build, the audit run,
the streams, the round trips) write under a fresh folder in the session's shared
checkpoint folder (``spark.checkpoint.dir``).

Where a report's result can be stated in SQL, a DuckDB statement over views named after
the three feeds sits next to the function (``*_SQL``). The tests run both and compare.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import detection as det
from feedlens.operators import distributions as dist
from feedlens.operators import evidence
from feedlens.operators import history
from feedlens.operators import profiles as prof
from feedlens.operators import quality as qual
from feedlens.operators import segments as seg
from feedlens.operators import series
from feedlens.operators.panel import MASTER_CTE_SQL, master_preview, panel_profile, panel_scores
from feedlens.operators.quantiles import approx_quantiles, exact_quantiles
from feedlens.operators.silences import silence_patterns as shared_silences
from feedlens.plans import jobs
from feedlens.plans.context import AuditContext
from feedlens.plans.monthly_master import MonthlyMaster, epoch_micros, merge_by_load_month
from feedlens.plans.volume_summaries import VolumeSummaries
from feedlens.session import scratch_path
from feedlens.sources.feeds import feed_parse as parse_feeds
from feedlens.sources.feeds import kept_rows, read_feeds, stored_feeds
from feedlens.sources.text_tables import read_master_csv, read_summary_csv, write_csv
from feedlens.streaming.master_stream import StreamPaths, current_alerts, current_master, run_until_caught_up, stream_feeds

# ---------------------------------------------------------------------------
# Master and panel
# ---------------------------------------------------------------------------


def master_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, validate and write the master (and the bad-date quarantine); return the written master."""
    out = scratch_path(spark, "master_build")
    jobs.run_master_build(AuditContext(spark, source_dir).feeds, out)
    return spark.read.parquet(f"{out}/master")


MASTER_BUILD_SQL = MASTER_CTE_SQL + """
SELECT pincode, month, bio_child, bio_adult, bio_total, demo_child, demo_adult, demo_total,
       enrol_infant, enrol_child, enrol_adult, enrol_total FROM master"""


def feed_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row with its date text parsed to a date and month (null when unreadable)."""
    return parse_feeds(AuditContext(spark, source_dir).feeds)


FEED_PARSE_SQL = MASTER_CTE_SQL + """
SELECT feed, date_text, pincode, loaded_at, day AS date, strftime(day, '%Y-%m') AS month FROM parsed"""


def panel_scores_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and the five scores of every postal-code month."""
    return panel_scores(AuditContext(spark, source_dir).master_lazy)


PANEL_SCORES_SQL = MASTER_CTE_SQL + """
SELECT pincode, month, total_txn, SGI_Score, Identity_Churn, Bio_Distress, Enrol_Saturation, CBCR FROM scored"""


def master_preview_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten master rows in key order."""
    return master_preview(AuditContext(spark, source_dir).master_lazy)


MASTER_PREVIEW_SQL = MASTER_CTE_SQL + """
SELECT pincode, month, bio_child, bio_adult, bio_total, demo_child, demo_adult, demo_total,
       enrol_infant, enrol_child, enrol_adult, enrol_total FROM master ORDER BY pincode, month LIMIT 10"""


def panel_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, postal codes and the sorted month list of the master."""
    return panel_profile(AuditContext(spark, source_dir).master_lazy)


PANEL_PROFILE_SQL = MASTER_CTE_SQL + """
SELECT CAST(count(*) AS BIGINT) AS master_rows, CAST(count(DISTINCT pincode) AS BIGINT) AS entities,
       list_sort(list_distinct(list(month))) AS months, min(month) AS first_month, max(month) AS last_month,
       CAST(12 AS INTEGER) AS column_count
FROM master"""


def master_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the master as headered text and read it back by header with typed columns."""
    out = scratch_path(spark, "master_csv")
    write_csv(AuditContext(spark, source_dir).master_lazy, out)
    return read_master_csv(spark, out)


MASTER_CSV_ROUNDTRIP_SQL = MASTER_BUILD_SQL


def summary_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the entity summary as headered text and read it back with flags and null ratios."""
    out = scratch_path(spark, "summary_csv")
    write_csv(AuditContext(spark, source_dir).profile.summary, out)
    return read_summary_csv(spark, out)


# ---------------------------------------------------------------------------
# Feed checks and reports
# ---------------------------------------------------------------------------


def feed_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: rows, bad dates and null postal codes - the gate of the master build."""
    return qual.feed_date_check(AuditContext(spark, source_dir).feeds)


FEED_DATE_CHECK_SQL = MASTER_CTE_SQL + """
SELECT feed, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(day IS NULL) AS BIGINT) AS bad_dates,
       CAST(count_if(pincode IS NULL) AS BIGINT) AS null_pincodes
FROM parsed GROUP BY feed"""


def feed_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null cells per feed and column."""
    return qual.feed_null_check(stored_feeds(spark, source_dir))


def _null_sql(feed: str, table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM {table}"
        for c in cols
    )


FEED_NULL_CHECK_SQL = " UNION ALL ".join(
    [
        _null_sql("bio", "bio_updates", ["date", "state", "district", "pincode", "bio_age_5_17", "bio_age_17_", "loaded_at"]),
        _null_sql("demo", "demo_updates", ["date", "state", "district", "pincode", "demo_age_5_17", "demo_age_17_", "loaded_at"]),
        _null_sql(
            "enrol", "enrol_updates",
            ["date", "state", "district", "pincode", "age_0_5", "age_5_17", "age_18_greater", "loaded_at"],
        ),
    ]
)


def feed_repeat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: exact copies and resent activity among raw rows."""
    return qual.feed_repeat_rows(stored_feeds(spark, source_dir))


FEED_REPEAT_ROWS_SQL = """
SELECT 'bio' AS feed, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bio_updates)) AS BIGINT) AS exact_copies,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bio_updates)) AS BIGINT)
         AS same_activity
FROM bio_updates
UNION ALL
SELECT 'demo', CAST(count(*) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demo_updates)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM demo_updates)) AS BIGINT)
FROM demo_updates
UNION ALL
SELECT 'enrol', CAST(count(*) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrol_updates)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM enrol_updates)) AS BIGINT)
FROM enrol_updates"""


def feed_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: kept rows, distinct (pincode, day) keys, extra rows and distinct months."""
    return qual.feed_key_repeats(AuditContext(spark, source_dir).feeds)


FEED_KEY_REPEATS_SQL = MASTER_CTE_SQL + """
SELECT feed, CAST(count(*) AS BIGINT) AS kept_rows, CAST(count(DISTINCT (pincode, day)) AS BIGINT) AS keys,
       CAST(count(*) - count(DISTINCT (pincode, day)) AS BIGINT) AS extra_rows,
       CAST(count(DISTINCT (pincode, date_trunc('month', day))) AS BIGINT) AS month_keys
FROM kept GROUP BY feed"""


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late each feed's rows load relative to their activity month."""
    return qual.late_row_report(AuditContext(spark, source_dir).feeds)


LATE_ROW_REPORT_SQL = MASTER_CTE_SQL + """
, lagged AS (
  SELECT feed, CAST((year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC'))
                    - (year(day) * 12 + month(day)) AS INTEGER) AS lag_months
  FROM parsed WHERE day IS NOT NULL)
SELECT feed, lag_months, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM lagged GROUP BY feed, lag_months"""


def feed_gap_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal-code months where some feed delivered no kept row while another did."""
    return qual.feed_gap_months(AuditContext(spark, source_dir).feeds)


FEED_GAP_MONTHS_SQL = MASTER_CTE_SQL + """
SELECT pincode, strftime(day, '%Y-%m') AS month,
       CAST(count_if(feed = 'bio') AS BIGINT) AS bio_rows, CAST(count_if(feed = 'demo') AS BIGINT) AS demo_rows,
       CAST(count_if(feed = 'enrol') AS BIGINT) AS enrol_rows
FROM kept GROUP BY 1, 2
HAVING count_if(feed = 'bio') = 0 OR count_if(feed = 'demo') = 0 OR count_if(feed = 'enrol') = 0"""


def feed_silence_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of months in which one feed was silent for a postal code while another reported."""
    return qual.feed_silence_spells(AuditContext(spark, source_dir).feeds)


FEED_SILENCE_SPELLS_SQL = MASTER_CTE_SQL + """
, per_key AS (
  SELECT pincode, strftime(day, '%Y-%m') AS month, count_if(feed = 'bio') AS b, count_if(feed = 'demo') AS d,
         count_if(feed = 'enrol') AS e
  FROM kept GROUP BY 1, 2),
silent AS (
  SELECT pincode, month, 'bio' AS feed FROM per_key WHERE b = 0
  UNION ALL SELECT pincode, month, 'demo' FROM per_key WHERE d = 0
  UNION ALL SELECT pincode, month, 'enrol' FROM per_key WHERE e = 0),
numbered AS (
  SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER)
            - row_number() OVER (PARTITION BY pincode, feed ORDER BY month) AS island
  FROM silent)
SELECT pincode, feed, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS BIGINT) AS months
FROM numbered GROUP BY pincode, feed, island"""


def pincode_load_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th-percentile and longest load lag in days per postal code and feed."""
    return qual.pincode_load_lag(AuditContext(spark, source_dir).feeds)


PINCODE_LOAD_LAG_SQL = MASTER_CTE_SQL + """
, lags AS (SELECT pincode, feed, datediff('day', day, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS lag_days FROM kept)
SELECT pincode, feed, CAST(count(*) AS BIGINT) AS rows, quantile_cont(lag_days, 0.5) AS median_lag_days,
       quantile_cont(lag_days, 0.9) AS p90_lag_days, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY pincode, feed"""


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed's monthly raw sums against the master's totals: nothing lost or invented."""
    ctx = AuditContext(spark, source_dir)
    return qual.feed_reconciliation(ctx.feeds, ctx.master_lazy)


FEED_RECONCILIATION_SQL = MASTER_CTE_SQL + """
, raw AS (
  SELECT feed, strftime(day, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(sum(CASE feed WHEN 'bio' THEN bio_child + bio_adult WHEN 'demo' THEN demo_child + demo_adult
                  ELSE enrol_infant + enrol_child + enrol_adult END) AS BIGINT) AS raw_sum
  FROM kept GROUP BY 1, 2),
mm AS (SELECT month, sum(bio_total) AS bio, sum(demo_total) AS demo, sum(enrol_total) AS enrol FROM master GROUP BY 1)
SELECT r.feed, r.month, r.raw_rows, r.raw_sum,
       CAST(CASE r.feed WHEN 'bio' THEN mm.bio WHEN 'demo' THEN mm.demo ELSE mm.enrol END AS BIGINT) AS master_sum
FROM raw r JOIN mm USING (month)"""


def pincode_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical state and district of each postal code and how many name variants occur."""
    return qual.pincode_directory(AuditContext(spark, source_dir).feeds)


_DIRECTORY_SQL = r"""
, counted AS (
  SELECT pincode, state, district, lower(state) AS sk, lower(district) AS dk, count(*) AS n
  FROM (SELECT pincode, regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS state,
               regexp_replace(district, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS district FROM kept)
  GROUP BY ALL),
names AS (SELECT * FROM counted WHERE length(state) > 0 AND length(district) > 0),
states AS (
  SELECT sk, state FROM (SELECT sk, state, sum(n) AS n FROM names GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY sk ORDER BY n DESC, state) = 1),
districts AS (
  SELECT sk, dk, district FROM (SELECT sk, dk, district, sum(n) AS n FROM names GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY sk, dk ORDER BY n DESC, district) = 1),
pairs AS (
  SELECT pincode, sk, dk, count(*) OVER (PARTITION BY pincode) AS name_pairs, sum(sp) OVER (PARTITION BY pincode) AS spellings
  FROM (SELECT pincode, sk, dk, sum(n) AS rows, count(*) AS sp FROM names GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY rows DESC, sk, dk) = 1),
directory AS (
  SELECT c.pincode, s.state, d.district, CAST(coalesce(name_pairs, 0) AS BIGINT) AS name_pairs,
         CAST(coalesce(spellings, 0) AS BIGINT) AS spellings
  FROM (SELECT DISTINCT pincode FROM counted) c
  LEFT JOIN pairs USING (pincode) LEFT JOIN states s USING (sk) LEFT JOIN districts d USING (sk, dk))"""
PINCODE_DIRECTORY_SQL = MASTER_CTE_SQL + _DIRECTORY_SQL + "\nSELECT * FROM directory"


def district_ghost_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ghost months and audit targets per district, for routing audits to district offices."""
    ctx = AuditContext(spark, source_dir)
    return det.district_ghost_summary(ctx.scored, qual.pincode_directory(ctx.feeds))


DISTRICT_GHOST_SUMMARY_SQL = MASTER_CTE_SQL + _DIRECTORY_SQL + """
, per_pin AS (SELECT pincode, count(*) AS rows, count_if(SGI_Score > 0.8 AND total_txn > 500) AS critical,
                     count_if(SGI_Score > 0.8 AND total_txn BETWEEN 200 AND 500) AS watchlist
              FROM scored GROUP BY pincode)
SELECT d.state, d.district, CAST(count(*) AS BIGINT) AS entities, CAST(sum(p.rows) AS BIGINT) AS rows,
       CAST(sum(p.critical) AS BIGINT) AS critical, CAST(sum(p.watchlist) AS BIGINT) AS watchlist,
       CAST(count_if(p.critical >= 2) AS BIGINT) AS targets
FROM per_pin p LEFT JOIN directory d USING (pincode)
GROUP BY d.state, d.district ORDER BY critical DESC, d.state NULLS LAST, d.district NULLS LAST"""


def monthly_active_entities_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active postal codes per month from a sketch; exact for small months."""
    return qual.monthly_active_entities_approx(spark, AuditContext(spark, source_dir).feeds)


# ---------------------------------------------------------------------------
# Ghost detection
# ---------------------------------------------------------------------------

_TIERS_SQL = """
, tiers AS (SELECT *,
    SGI_Score > 0.8 AND total_txn > 500 AS is_critical,
    SGI_Score > 0.8 AND total_txn BETWEEN 200 AND 500 AS is_watchlist,
    SGI_Score <= 0.8 AS is_healthy,
    SGI_Score > 0.8 AND total_txn < 200 AS is_low_gap
  FROM scored)"""
_GHOST_COLS = """pincode, month, bio_child, bio_adult, bio_total, demo_child, demo_adult, demo_total,
       enrol_infant, enrol_child, enrol_adult, enrol_total, total_txn, SGI_Score, Identity_Churn, Bio_Distress,
       Enrol_Saturation"""


def tier_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of postal-code months above 200 and above 500 transactions."""
    return det.tier_coverage(AuditContext(spark, source_dir).scored_lazy)


TIER_COVERAGE_SQL = MASTER_CTE_SQL + """
SELECT CAST(count(*) AS BIGINT) AS rows, 100.0 * count_if(total_txn > 200) / count(*) AS pct_above_200,
       100.0 * count_if(total_txn > 500) / count(*) AS pct_above_500 FROM scored"""


def ghost_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical, watchlist and combined ghost months in one pass."""
    return det.ghost_tier_counts(AuditContext(spark, source_dir).scored_lazy)


GHOST_TIER_COUNTS_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
SELECT CAST(count_if(is_critical) AS BIGINT) AS critical, CAST(count_if(is_watchlist) AS BIGINT) AS watchlist,
       CAST(count_if(is_critical) + count_if(is_watchlist) AS BIGINT) AS combined FROM tiers"""


def critical_ghosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every critical ghost month, largest volume first: the written ghost list."""
    return det.critical_ghosts(AuditContext(spark, source_dir).scored_lazy)


CRITICAL_GHOSTS_SQL = MASTER_CTE_SQL + _TIERS_SQL + f"""
SELECT {_GHOST_COLS} FROM tiers WHERE is_critical ORDER BY total_txn DESC, pincode, month"""


def watchlist_ghosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-step months of middling volume (200 to 500), largest first."""
    return det.watchlist_ghosts(AuditContext(spark, source_dir).scored_lazy)


WATCHLIST_GHOSTS_SQL = MASTER_CTE_SQL + _TIERS_SQL + f"""
SELECT {_GHOST_COLS} FROM tiers WHERE is_watchlist ORDER BY total_txn DESC, pincode, month"""


def healthy_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose biometric and demographic feeds move together."""
    return det.healthy_periods(AuditContext(spark, source_dir).scored_lazy)


HEALTHY_PERIODS_SQL = MASTER_CTE_SQL + """
SELECT pincode, month, bio_total, demo_total, total_txn, SGI_Score FROM scored WHERE SGI_Score <= 0.8"""


def top_critical(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest critical months."""
    return det.top_critical(AuditContext(spark, source_dir).scored_lazy)


TOP_CRITICAL_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
SELECT month, pincode, bio_total, demo_total, SGI_Score, total_txn FROM tiers WHERE is_critical
ORDER BY total_txn DESC, pincode, month LIMIT 10"""


def ghost_month_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical months per postal code."""
    return det.ghost_month_counts(AuditContext(spark, source_dir).scored_lazy)


GHOST_MONTH_COUNTS_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
SELECT pincode, CAST(count(*) AS BIGINT) AS ghost_months FROM tiers WHERE is_critical GROUP BY pincode"""


def repeat_offenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes critical in two or more months, most first."""
    return det.repeat_offenders(AuditContext(spark, source_dir).scored_lazy)


REPEAT_OFFENDERS_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
SELECT pincode, CAST(count(*) AS BIGINT) AS ghost_months FROM tiers WHERE is_critical GROUP BY pincode
HAVING count(*) >= 2 ORDER BY ghost_months DESC, pincode"""


def audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of audit targets, the most ghost months, and targets by months band."""
    return det.audit_summary(det.repeat_offenders(AuditContext(spark, source_dir).scored_lazy))


AUDIT_SUMMARY_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
, targets AS (SELECT pincode, count(*) AS g FROM tiers WHERE is_critical GROUP BY pincode HAVING count(*) >= 2)
SELECT CAST(count(*) AS BIGINT) AS targets, CAST(max(g) AS BIGINT) AS max_ghost_months,
       CAST(count_if(g >= 6) AS BIGINT) AS months_6_plus, CAST(count_if(g = 5) AS BIGINT) AS months_5,
       CAST(count_if(g = 4) AS BIGINT) AS months_4, CAST(count_if(g BETWEEN 2 AND 3) AS BIGINT) AS months_2_3
FROM targets"""


def sync_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Biometric against demographic volume per month, tagged by tier."""
    return det.sync_scatter(AuditContext(spark, source_dir).scored_lazy)


SYNC_SCATTER_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
SELECT pincode, month, bio_total, demo_total,
       CASE WHEN is_healthy THEN 'healthy' WHEN is_critical THEN 'critical' ELSE 'watchlist' END AS tier
FROM tiers WHERE NOT is_low_gap"""


def volume_rank_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct volume with its count and the ranks it occupies."""
    return dist.volume_rank_curve(AuditContext(spark, source_dir).scored_lazy)


VOLUME_RANK_CURVE_SQL = MASTER_CTE_SQL + """
, v AS (SELECT total_txn, count(*) AS rows FROM scored GROUP BY 1)
SELECT total_txn, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER (ORDER BY total_txn) - rows AS BIGINT) AS first_rank,
       CAST(sum(rows) OVER (ORDER BY total_txn) - 1 AS BIGINT) AS last_rank
FROM v ORDER BY total_txn"""


def monthly_ghost_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ghost tiers month by month."""
    return det.monthly_ghost_rates(AuditContext(spark, source_dir).scored_lazy)


MONTHLY_GHOST_RATES_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
SELECT month, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(is_critical) AS BIGINT) AS critical,
       CAST(count_if(is_watchlist) AS BIGINT) AS watchlist, CAST(count_if(is_healthy) AS BIGINT) AS healthy,
       CAST(count_if(is_low_gap) AS BIGINT) AS low_gap, count_if(is_critical) / count(*) AS critical_share
FROM tiers GROUP BY month ORDER BY month"""


def ghost_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last critical month and the longest consecutive run per postal code."""
    return det.ghost_streaks(AuditContext(spark, source_dir).scored_lazy)


GHOST_STREAKS_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
, c AS (SELECT pincode, month, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
        FROM tiers WHERE is_critical),
i AS (SELECT *, m - row_number() OVER (PARTITION BY pincode ORDER BY m) AS island FROM c),
r AS (SELECT pincode, island, count(*) AS run FROM i GROUP BY 1, 2)
SELECT c.pincode, min(c.month) AS first_critical, max(c.month) AS last_critical,
       CAST(count(*) AS BIGINT) AS ghost_months,
       CAST((SELECT max(run) FROM r WHERE r.pincode = c.pincode) AS BIGINT) AS longest_run
FROM c GROUP BY c.pincode"""


def offender_recurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical spells of each repeat offender and the gaps between them."""
    return det.offender_recurrence(AuditContext(spark, source_dir).scored_lazy)


OFFENDER_RECURRENCE_SQL = MASTER_CTE_SQL + _TIERS_SQL + """
, c AS (SELECT pincode, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
        FROM tiers WHERE is_critical),
s AS (SELECT pincode, min(m) AS start, max(m) AS stop, count(*) AS months
      FROM (SELECT *, m - row_number() OVER (PARTITION BY pincode ORDER BY m) AS island FROM c)
      GROUP BY pincode, island),
g AS (SELECT *, start - lag(stop) OVER (PARTITION BY pincode ORDER BY start) - 1 AS gap FROM s)
SELECT pincode, CAST(sum(months) AS BIGINT) AS ghost_months, CAST(count(*) AS BIGINT) AS spells,
       CAST(max(gap) AS BIGINT) AS longest_gap_months, CAST(min(gap) AS BIGINT) AS shortest_gap_months
FROM g GROUP BY pincode HAVING sum(months) >= 2"""


def sgi_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, maximum, mean sync gap and the rows above 0.8."""
    return det.sgi_stats(AuditContext(spark, source_dir).scored_lazy)


SGI_STATS_SQL = MASTER_CTE_SQL + """
SELECT CAST(count(*) AS BIGINT) AS rows, min(SGI_Score) AS min_sgi, max(SGI_Score) AS max_sgi,
       avg(SGI_Score) AS mean_sgi, CAST(count_if(SGI_Score > 0.8) AS BIGINT) AS rows_above FROM scored"""


VOLUME_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95)


def volume_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact volume quantiles of postal-code months, and each truncated to an integer."""
    ctx = AuditContext(spark, source_dir)
    values = exact_quantiles(ctx.scored, "total_txn", VOLUME_PROBS)
    rows = [(q, v, None if v is None else int(v)) for q, v in zip(VOLUME_PROBS, values)]
    return spark.createDataFrame(rows, "q double, total_txn double, total_txn_int bigint")


VOLUME_QUANTILES_SQL = MASTER_CTE_SQL + """
, qs AS (SELECT [0.25, 0.5, 0.75, 0.9, 0.95] AS q, quantile_cont(total_txn, [0.25, 0.5, 0.75, 0.9, 0.95]) AS v
         FROM scored),
u AS (SELECT unnest(q) AS q, CAST(unnest(v) AS DOUBLE) AS total_txn FROM qs)
SELECT CAST(q AS DOUBLE) AS q, total_txn, CAST(trunc(total_txn) AS BIGINT) AS total_txn_int FROM u ORDER BY q"""


def volume_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume quantiles from a mergeable sketch, within 0.001 n of rank."""
    out = approx_quantiles(AuditContext(spark, source_dir).scored_lazy, "total_txn", VOLUME_PROBS, 0.001)
    return out.select("q", F.col("total_txn").cast("long").alias("total_txn"))


# ---------------------------------------------------------------------------
# Behaviour profile
# ---------------------------------------------------------------------------

_PROFILE_SQL = """
, rcut AS (SELECT quantile_cont(Identity_Churn, 0.9) AS p90, quantile_cont(Identity_Churn, 0.75) AS p75,
                  quantile_cont(CASE WHEN demo_adult > 0 THEN bio_adult / demo_adult END, 0.95) AS cap FROM scored),
flagged AS (
  SELECT s.*, coalesce(s.Identity_Churn >= rcut.p90, false) AS ici_top10,
         coalesce(s.Identity_Churn >= rcut.p75, false) AS ici_top25,
         CASE WHEN s.demo_adult > 0 THEN s.bio_adult / s.demo_adult END AS BDR_valid, rcut.cap
  FROM scored s, rcut),
capped AS (SELECT *, CASE WHEN BDR_valid > cap THEN cap ELSE BDR_valid END AS BDR_capped FROM flagged),
ent AS (
  SELECT pincode, CAST(count(*) AS BIGINT) AS months_total,
         CAST(count_if(ici_top10) AS BIGINT) AS top10_count, CAST(count_if(ici_top25) AS BIGINT) AS top25_count,
         CAST(count_if(demo_adult = 0) AS BIGINT) AS biometric_only_count,
         median(BDR_capped) AS median_BDR, avg(BDR_capped) AS mean_BDR,
         avg(CBCR) AS mean_CBCR, median(CBCR) AS median_CBCR,
         avg(Enrol_Saturation) AS mean_enrol_sat, median(Enrol_Saturation) AS median_enrol_sat,
         avg(enrol_total) AS mean_new_enrol
  FROM capped GROUP BY pincode),
ecut AS (SELECT quantile_cont(median_BDR, 0.75) AS m75, quantile_cont(biometric_only_count / months_total, 0.75) AS f75,
                quantile_cont(mean_CBCR, 0.25) AS c25, quantile_cont(median_enrol_sat, 0.25) AS s25 FROM ent),
summary AS (
  SELECT e.pincode, e.months_total, e.top10_count, e.top25_count,
         e.top10_count / e.months_total AS top10_frac, e.top25_count / e.months_total AS top25_frac,
         e.biometric_only_count, e.biometric_only_count / e.months_total AS biometric_only_frac,
         e.median_BDR, e.mean_BDR, coalesce(e.median_BDR >= ecut.m75, false) AS high_BDR,
         coalesce(e.biometric_only_count / e.months_total >= ecut.f75, false) AS high_bio_only,
         e.mean_CBCR, e.median_CBCR, coalesce(e.mean_CBCR <= ecut.c25, false) AS low_CBCR,
         e.mean_enrol_sat, e.median_enrol_sat, coalesce(e.median_enrol_sat <= ecut.s25, false) AS is_saturated,
         e.mean_new_enrol
  FROM ent e, ecut)"""
_SUMMARY_COLS = """pincode, months_total, top10_count, top25_count, top10_frac, top25_frac, biometric_only_count,
       biometric_only_frac, median_BDR, mean_BDR, high_BDR, high_bio_only, mean_CBCR, median_CBCR, low_CBCR,
       mean_enrol_sat, median_enrol_sat, is_saturated"""


def _built(spark: SparkSession, source_dir: str, out: str) -> AuditContext:
    """Build, validate and write the master under ``out``, for the reports to read from there."""
    jobs.run_master_build(read_feeds(spark, source_dir), out)
    return AuditContext(spark, master=spark.read.parquet(f"{out}/master"))


def behaviour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the 18-column entity summary."""
    out = scratch_path(spark, "behaviour_profile")
    ctx = _built(spark, source_dir, out)
    jobs.run_behaviour_profile(ctx, out)
    return spark.read.parquet(f"{out}/entity_summary")


BEHAVIOUR_PROFILE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + f"\nSELECT {_SUMMARY_COLS} FROM summary"
SUMMARY_CSV_ROUNDTRIP_SQL = BEHAVIOUR_PROFILE_SQL


def churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-decile and top-quartile churn flags of every postal-code month."""
    return prof.churn_flags(AuditContext(spark, source_dir).profile.rows)


CHURN_FLAGS_SQL = MASTER_CTE_SQL + _PROFILE_SQL + "\nSELECT pincode, month, Identity_Churn, ici_top10, ici_top25 FROM flagged"


def bdr_capped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unsmoothed adult ratio capped at its 95th percentile, nulls kept."""
    p = AuditContext(spark, source_dir).profile
    return prof.bdr_capped(p.rows, p.row_cut)


BDR_CAPPED_SQL = MASTER_CTE_SQL + _PROFILE_SQL + "\nSELECT pincode, month, BDR_valid, BDR_capped, cap FROM capped"


def churn_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each postal code lands in the top churn decile and quartile."""
    return prof.churn_profile(AuditContext(spark, source_dir).profile.entities)


CHURN_PROFILE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, top10_count, top25_count, top10_frac, top25_frac FROM summary"""


def distress_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Biometric-only months, capped adult ratio and the quartile flags per postal code."""
    return prof.distress_profile(AuditContext(spark, source_dir).profile.entities)


DISTRESS_PROFILE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, biometric_only_count, biometric_only_frac, median_BDR, mean_BDR, high_BDR,
       high_bio_only FROM summary"""


def compliance_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child biometric compliance per postal code and the lowest-quartile flag."""
    return prof.compliance_profile(AuditContext(spark, source_dir).profile.entities)


COMPLIANCE_PROFILE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, mean_CBCR, median_CBCR, low_CBCR FROM summary"""


def saturation_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment saturation per postal code and the lowest-quartile flag."""
    return prof.saturation_profile(AuditContext(spark, source_dir).profile.entities)


SATURATION_PROFILE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, mean_enrol_sat, median_enrol_sat, mean_new_enrol, is_saturated FROM summary"""


def entity_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quantile cutoff of the behaviour profile in one row."""
    return prof.cutoffs_row(AuditContext(spark, source_dir).profile, spark)


ENTITY_CUTOFFS_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT rcut.p90 AS ici_p90, rcut.p75 AS ici_p75, rcut.cap AS bdr_cap, ecut.m75 AS median_bdr_p75,
       ecut.f75 AS bio_only_p75, ecut.c25 AS mean_cbcr_p25, ecut.s25 AS enrol_sat_p25 FROM rcut, ecut"""


def period_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level churn and distress flag totals over all postal-code months."""
    p = AuditContext(spark, source_dir).profile
    return prof.period_flag_counts(p.rows, p.row_cut)


PERIOD_FLAG_COUNTS_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT avg(Identity_Churn) AS ici_mean, any_value(rcut.p75) AS ici_p75, any_value(rcut.p90) AS ici_p90,
       CAST(count_if(ici_top10) AS BIGINT) AS top10_rows, CAST(count_if(ici_top25) AS BIGINT) AS top25_rows,
       any_value(rcut.cap) AS bdr_cap, CAST(count_if(BDR_valid > rcut.cap) AS BIGINT) AS capped_rows,
       CAST(count_if(demo_adult = 0) AS BIGINT) AS null_bdr_rows,
       CAST(count_if(demo_adult = 0) AS BIGINT) AS biometric_only_rows
FROM flagged, rcut"""


def churn_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes never, sometimes or chronically in the top churn decile."""
    return prof.churn_persistence(AuditContext(spark, source_dir).profile.entities)


CHURN_PERSISTENCE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT CAST(count_if(top10_frac = 0) AS BIGINT) AS never, CAST(count_if(top10_frac > 0) AS BIGINT) AS persistent,
       CAST(count_if(top10_frac >= 0.5) AS BIGINT) AS chronic, CAST(count_if(top10_frac >= 0.66) AS BIGINT) AS frequent,
       CAST(count(*) AS BIGINT) AS total FROM summary"""


def flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes carrying each behaviour flag."""
    return prof.flag_summary(AuditContext(spark, source_dir).profile.entities)


FLAG_SUMMARY_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT CAST(count(*) AS BIGINT) AS entities, CAST(count_if(top10_frac > 0) AS BIGINT) AS churn_flagged,
       CAST(count_if(high_BDR) AS BIGINT) AS high_BDR, CAST(count_if(high_bio_only) AS BIGINT) AS high_bio_only,
       CAST(count_if(low_CBCR) AS BIGINT) AS low_CBCR, CAST(count_if(is_saturated) AS BIGINT) AS is_saturated
FROM summary"""


def danger_zone_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes with a high capped ratio and a high biometric-only share (quartile rule)."""
    return prof.danger_zone_quantile(AuditContext(spark, source_dir).profile.entities)


DANGER_ZONE_QUANTILE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, median_BDR, biometric_only_frac FROM summary WHERE high_BDR AND high_bio_only"""


def danger_zone_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes with median ratio above 1 and a high biometric-only share (chart rule)."""
    p = AuditContext(spark, source_dir).profile
    return prof.danger_zone_fixed(p.entities, p.entity_cut)


DANGER_ZONE_FIXED_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, median_BDR, biometric_only_frac FROM summary, ecut WHERE median_BDR > 1 AND biometric_only_frac >= ecut.f75"""


def top_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten postal codes most often in the top churn decile (ties by smaller pincode)."""
    return prof.top_churn(AuditContext(spark, source_dir).profile.entities)


TOP_CHURN_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, top10_count, top10_frac FROM summary ORDER BY top10_frac DESC, pincode LIMIT 10"""


def top_distress(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten postal codes with the highest median capped adult ratio; missing ratios rank last."""
    return prof.top_distress(AuditContext(spark, source_dir).profile.entities)


TOP_DISTRESS_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, median_BDR, biometric_only_frac, high_BDR, high_bio_only FROM summary
ORDER BY median_BDR DESC NULLS LAST, pincode LIMIT 10"""


def bottom_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten postal codes with the lowest mean child biometric compliance."""
    return prof.bottom_compliance(AuditContext(spark, source_dir).profile.entities)


BOTTOM_COMPLIANCE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, mean_CBCR, median_CBCR, low_CBCR FROM summary ORDER BY mean_CBCR, pincode LIMIT 10"""


def top_enrolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten postal codes still enrolling most, by median enrolment share."""
    return prof.top_enrolling(AuditContext(spark, source_dir).profile.entities)


TOP_ENROLLING_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, months_total, median_enrol_sat, mean_new_enrol, is_saturated FROM summary
ORDER BY median_enrol_sat DESC, pincode LIMIT 10"""


def zero_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes with no child biometric update in any master month."""
    return prof.zero_compliance(AuditContext(spark, source_dir).profile.entities)


ZERO_COMPLIANCE_SQL = MASTER_CTE_SQL + _PROFILE_SQL + "\nSELECT pincode, months_total FROM summary WHERE mean_CBCR = 0"


def still_enrolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes whose median enrolment share stays above 4%."""
    return prof.still_enrolling(AuditContext(spark, source_dir).profile.entities)


STILL_ENROLLING_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, median_enrol_sat FROM summary WHERE median_enrol_sat > 0.04"""


def describe_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution summary of child biometric compliance over all postal-code months."""
    return prof.describe_metric(AuditContext(spark, source_dir).scored, "CBCR")


def describe_saturation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution summary of enrolment saturation over all postal-code months."""
    return prof.describe_metric(AuditContext(spark, source_dir).scored, "Enrol_Saturation")


def _describe_sql(col: str) -> str:
    def r(expr: str) -> str:
        return f"round_even({expr} * 10000, 0) / 10000"

    return MASTER_CTE_SQL + f"""
SELECT CAST(count({col}) AS BIGINT) AS count, {r(f'avg({col})')} AS mean, {r(f'stddev_samp({col})')} AS std,
       {r(f'min({col})')} AS min, {r(f'quantile_cont({col}, 0.1)')} AS p10, {r(f'quantile_cont({col}, 0.25)')} AS p25,
       {r(f'quantile_cont({col}, 0.5)')} AS p50, {r(f'quantile_cont({col}, 0.75)')} AS p75,
       {r(f'quantile_cont({col}, 0.9)')} AS p90, {r(f'max({col})')} AS max FROM scored"""


DESCRIBE_COMPLIANCE_SQL = _describe_sql("CBCR")
DESCRIBE_SATURATION_SQL = _describe_sql("Enrol_Saturation")


# ---------------------------------------------------------------------------
# Segmentation
# ---------------------------------------------------------------------------

_MEANS_SQL = """
, means AS (SELECT pincode, avg(SGI_Score) AS SGI_Score, avg(Identity_Churn) AS Identity_Churn,
                   avg(Bio_Distress) AS Bio_Distress, avg(Enrol_Saturation) AS Enrol_Saturation,
                   avg(total_txn) AS total_txn FROM scored GROUP BY pincode)"""


def entity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly scores and volume of each postal code."""
    return AuditContext(spark, source_dir).means


ENTITY_PROFILE_SQL = MASTER_CTE_SQL + _MEANS_SQL + "\nSELECT * FROM means"


def active_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes with mean monthly volume above 200."""
    return seg.active_entities(AuditContext(spark, source_dir).means)


ACTIVE_ENTITIES_SQL = MASTER_CTE_SQL + _MEANS_SQL + "\nSELECT pincode, total_txn AS mean_total_txn FROM means WHERE total_txn > 200"


def segment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised five-feature vector of each active postal code."""
    return seg.segment_features(AuditContext(spark, source_dir).means)


SEGMENT_FEATURES_SQL = MASTER_CTE_SQL + _MEANS_SQL + """
, raw AS (SELECT pincode, SGI_Score AS a, Identity_Churn AS b, ln(1 + Bio_Distress) AS c, Enrol_Saturation AS d,
                 ln(1 + total_txn) AS e FROM means WHERE total_txn > 200),
st AS (SELECT avg(a) ma, stddev_pop(a) sa, avg(b) mb, stddev_pop(b) sb, avg(c) mc, stddev_pop(c) sc,
              avg(d) md, stddev_pop(d) sd, avg(e) me, stddev_pop(e) se FROM raw)
SELECT pincode, CASE WHEN sa = 0 THEN 0 ELSE (a - ma) / sa END AS sgi_z,
       CASE WHEN sb = 0 THEN 0 ELSE (b - mb) / sb END AS churn_z,
       CASE WHEN sc = 0 THEN 0 ELSE (c - mc) / sc END AS distress_log_z,
       CASE WHEN sd = 0 THEN 0 ELSE (d - md) / sd END AS saturation_z,
       CASE WHEN se = 0 THEN 0 ELSE (e - me) / se END AS volume_log_z
FROM raw, st"""


def entity_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active postal codes with their K-Means cluster and archetype name."""
    return AuditContext(spark, source_dir).segments.assigned


def cluster_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members and mean unscaled profile of each named cluster."""
    ctx = AuditContext(spark, source_dir)
    return seg.cluster_summary(ctx.segments.assigned, ctx.means)


def labelled_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every master row with its postal code's segment (low activity outside the scope)."""
    return AuditContext(spark, source_dir).labelled.drop("SGI_Score")


def category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal-code months per segment label."""
    return seg.category_counts(AuditContext(spark, source_dir).labelled)


def segmented_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows of segmented postal codes with their label."""
    return seg.segmented_periods(AuditContext(spark, source_dir).labelled)


def category_ghost_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes, months, ghost months and audit targets per segment label."""
    ctx = AuditContext(spark, source_dir)
    return seg.category_ghost_counts(ctx.labelled, det.repeat_offenders(ctx.scored))


def ghost_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ghost list and the labelled audit targets; return the targets."""
    out = scratch_path(spark, "ghost_audit")
    ctx = _built(spark, source_dir, out)
    jobs.run_ghost_audit(ctx, out)
    return spark.read.parquet(f"{out}/audit_targets").orderBy(F.desc("ghost_months"), F.asc("pincode"))


def entity_audit_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per postal code: behaviour summary, ghost months, longest run and segment."""
    ctx = AuditContext(spark, source_dir)
    summary = ctx.profile.entities.select(
        "pincode", "months_total", "top10_frac", "biometric_only_frac", "median_BDR", "high_BDR", "low_CBCR",
        "is_saturated",
    )
    streaks = det.ghost_streaks(ctx.scored).select("pincode", "ghost_months", "longest_run")
    labels = ctx.segments.assigned.select("pincode", "Category")
    card = summary.join(streaks, "pincode", "left").join(labels, "pincode", "left")
    return card.select(
        "pincode", "months_total", "top10_frac", "biometric_only_frac", "median_BDR", "high_BDR", "low_CBCR",
        "is_saturated",
        F.coalesce(F.col("ghost_months"), F.lit(0)).cast("long").alias("ghost_months"),
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("long").alias("longest_run"),
        (F.coalesce(F.col("ghost_months"), F.lit(0)) >= 2).alias("is_target"),
        F.coalesce(F.col("Category"), F.lit(seg.LOW_ACTIVITY)).alias("Category"),
    )


# ---------------------------------------------------------------------------
# Chart tables
# ---------------------------------------------------------------------------


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child biometric updates and all transactions per month, in month order."""
    return dist.monthly_trend(AuditContext(spark, source_dir).scored_lazy)


MONTHLY_TREND_SQL = MASTER_CTE_SQL + """
SELECT month, CAST(sum(bio_child) AS BIGINT) AS child_bio_updates, CAST(sum(total_txn) AS BIGINT) AS total_txn
FROM scored GROUP BY month ORDER BY month"""


def district_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly child biometric updates and transactions per district, for district reports."""
    ctx = AuditContext(spark, source_dir)
    return dist.district_month_trend(ctx.scored_lazy, qual.pincode_directory(ctx.feeds))


DISTRICT_MONTH_TREND_SQL = MASTER_CTE_SQL + _DIRECTORY_SQL + """
SELECT d.state, d.district, s.month, CAST(count(*) AS BIGINT) AS entities,
       CAST(sum(s.bio_child) AS BIGINT) AS child_bio_updates, CAST(sum(s.total_txn) AS BIGINT) AS total_txn
FROM scored s LEFT JOIN directory d USING (pincode)
GROUP BY d.state, d.district, s.month ORDER BY d.state NULLS LAST, d.district NULLS LAST, s.month"""


def peak_trough(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months with the most and the fewest child biometric updates (earliest on a tie)."""
    return dist.peak_trough(dist.monthly_trend(AuditContext(spark, source_dir).scored_lazy))


PEAK_TROUGH_SQL = MASTER_CTE_SQL + """
, t AS (SELECT month, sum(bio_child) AS v FROM scored GROUP BY month)
SELECT (SELECT month FROM t ORDER BY v DESC, month LIMIT 1) AS peak_month, CAST(max(v) AS BIGINT) AS peak_value,
       (SELECT month FROM t ORDER BY v, month LIMIT 1) AS trough_month, CAST(min(v) AS BIGINT) AS trough_value FROM t"""


def seasonal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly trend with the school-admission season (September to November 2025) marked."""
    return dist.seasonal_trend(dist.monthly_trend(AuditContext(spark, source_dir).scored_lazy))


SEASONAL_TREND_SQL = MASTER_CTE_SQL + """
SELECT month, CAST(sum(bio_child) AS BIGINT) AS child_bio_updates, CAST(sum(total_txn) AS BIGINT) AS total_txn,
       month BETWEEN '2025-09' AND '2025-11' AS in_season
FROM scored GROUP BY month ORDER BY month"""


def churn_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes per top-decile share rounded half to even to two places."""
    return dist.churn_frequency(AuditContext(spark, source_dir).profile.entities)


CHURN_FREQUENCY_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT round_even(top10_frac * 100, 0) / 100 AS frac_round, CAST(count(*) AS BIGINT) AS num_pins
FROM summary GROUP BY 1 ORDER BY 1"""


def distress_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each postal code's biometric-only share against its median capped ratio, with both chart boundaries."""
    p = AuditContext(spark, source_dir).profile
    return dist.distress_scatter(p.entities, p.entity_cut.bio_only_p75)


DISTRESS_SCATTER_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, biometric_only_frac, median_BDR, high_BDR, high_bio_only,
       coalesce(median_BDR > 1 AND biometric_only_frac >= ecut.f75, false) AS in_fixed_zone,
       1.0::DOUBLE AS ratio_boundary, ecut.f75 AS share_boundary
FROM summary, ecut"""


def compliance_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen equal-width bars of postal codes' mean child biometric compliance."""
    return dist.histogram(spark, AuditContext(spark, source_dir).profile.entities, "mean_CBCR")


def saturation_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen equal-width bars of postal codes' median enrolment saturation."""
    return dist.histogram(spark, AuditContext(spark, source_dir).profile.entities, "median_enrol_sat")


def compliance_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of mean child biometric compliance on the histogram's count scale."""
    return dist.density_curve(spark, AuditContext(spark, source_dir).profile.entities, "mean_CBCR")


def saturation_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of median enrolment saturation on the histogram's count scale."""
    return dist.density_curve(spark, AuditContext(spark, source_dir).profile.entities, "median_enrol_sat")


def chart_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every chart table of one run and return (chart, rows) for each."""
    ctx = AuditContext(spark, source_dir)
    out = scratch_path(spark, "chart_tables")
    ents = ctx.profile.entities
    stats = dist.value_stats(ents, ["mean_CBCR", "median_enrol_sat"])
    tables = {
        "volume_rank_curve": dist.volume_rank_curve(ctx.scored),
        "sync_scatter": det.sync_scatter(ctx.scored),
        "segmented_periods": seg.segmented_periods(ctx.labelled),
        "churn_frequency": dist.churn_frequency(ents),
        "distress_scatter": dist.distress_scatter(ents, ctx.profile.entity_cut.bio_only_p75),
        "compliance_histogram": dist.histogram(spark, ents, "mean_CBCR", stats=stats["mean_CBCR"]),
        "compliance_density": dist.density_curve(spark, ents, "mean_CBCR", stats=stats["mean_CBCR"]),
        "saturation_histogram": dist.histogram(spark, ents, "median_enrol_sat", stats=stats["median_enrol_sat"]),
        "saturation_density": dist.density_curve(spark, ents, "median_enrol_sat", stats=stats["median_enrol_sat"]),
        "monthly_trend": dist.seasonal_trend(dist.monthly_trend(ctx.scored)),
        "chart_thresholds": prof.chart_thresholds(ctx.scored, ctx.profile),
    }
    # The tables are independent; writing them from a few threads lets their jobs overlap.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = pool.map(lambda item: (item[0], jobs.write_table(item[1], f"{out}/{item[0]}")), tables.items())
        written = list(counts)
    return spark.createDataFrame(written, "chart string, rows bigint")


# ---------------------------------------------------------------------------
# Runs, merges and streams
# ---------------------------------------------------------------------------


def audit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three stages into a fresh folder and report rows per written output."""
    return jobs.audit_run(spark, source_dir, scratch_path(spark, "audit_run"))


AUDIT_RUN_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT 'master' AS output, CAST(count(*) AS BIGINT) AS rows FROM master
UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM parsed WHERE day IS NULL
UNION ALL SELECT 'ghost_list', CAST(count(*) AS BIGINT) FROM scored WHERE SGI_Score > 0.8 AND total_txn > 500
UNION ALL SELECT 'audit_targets', CAST(count(*) AS BIGINT) FROM (
  SELECT pincode FROM scored WHERE SGI_Score > 0.8 AND total_txn > 500 GROUP BY pincode HAVING count(*) >= 2)
UNION ALL SELECT 'entity_summary', CAST(count(*) AS BIGINT) FROM summary"""


def master_late_merge(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge the feeds in three load-time runs and return the resulting master.

    The run bounds split the range of load times up to ``cutoff`` in thirds, so the result
    equals the master built in one go from the rows loaded by then. Without a cutoff, the last
    run takes everything.
    """
    ctx = AuditContext(spark, source_dir)
    store = MonthlyMaster(spark, scratch_path(spark, "late_merge"))
    loaded = F.unix_micros("loaded_at")
    times = ctx.feeds.bio.select("loaded_at").unionByName(ctx.feeds.demo.select("loaded_at")).unionByName(
        ctx.feeds.enrol.select("loaded_at")
    )
    low, high = times.agg(F.min(loaded), F.max(loaded)).first()
    last = None if cutoff is None else epoch_micros(cutoff)
    bounds: list[int | None] = [last]
    if low is not None:
        end = high if last is None else min(high, last)
        bounds = [low + (end - low) // 3, low + 2 * (end - low) // 3, last] if end > low else [last]
    for bound in bounds:
        store.merge(ctx.feeds, bound)
    return store.read()


MASTER_LATE_MERGE_SQL = MASTER_BUILD_SQL


def ghost_persistence_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each critical month's volume had arrived by each load lag, and when it first
    turned critical - to decide how soon a month's ghost flag can be trusted."""
    return history.ghost_persistence_by_load(_loaded_rows(spark, source_dir))


def _loaded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return kept_rows(AuditContext(spark, source_dir).feeds, with_loaded_at=True)


def _persistence_sql(share_lags: int = 6) -> str:
    shares = ", ".join(f"coalesce(sum(b + d + e) FILTER (lag <= {k}), 0) / sum(b + d + e) AS lag{k}_share" for k in range(share_lags + 1))
    return MASTER_CTE_SQL + f"""
, by_lag AS (
  SELECT pincode, strftime(day, '%Y-%m') AS month,
         greatest(0, (year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC'))
                     - (year(day) * 12 + month(day))) AS lag,
         sum(bio_child + bio_adult) AS b, sum(demo_child + demo_adult) AS d,
         sum(enrol_infant + enrol_child + enrol_adult) AS e
  FROM kept GROUP BY 1, 2, 3),
so_far AS (
  SELECT x.pincode, x.month, x.lag, sum(y.b) AS b, sum(y.d) AS d, sum(y.e) AS e
  FROM by_lag x JOIN by_lag y ON x.pincode = y.pincode AND x.month = y.month AND y.lag <= x.lag GROUP BY 1, 2, 3),
firsts AS (
  SELECT pincode, month, min(lag) AS first_lag FROM so_far
  WHERE abs(b - d) / (b + d + 1) > 0.8 AND b + d + e > 500 GROUP BY 1, 2),
per_key AS (SELECT pincode, month, sum(b) AS bio, sum(d) AS demo, sum(b + d + e) AS total, {shares} FROM by_lag GROUP BY 1, 2)
SELECT pincode, month, CAST(total AS BIGINT) AS total_txn, abs(bio - demo) / (bio + demo + 1) AS SGI_Score,
       {", ".join(f"lag{k}_share" for k in range(share_lags + 1))}, CAST(first_lag AS INTEGER) AS critical_from_lag
FROM per_key LEFT JOIN firsts USING (pincode, month) WHERE abs(bio - demo) / (bio + demo + 1) > 0.8 AND total > 500"""


GHOST_PERSISTENCE_BY_LOAD_SQL = _persistence_sql()


def ghost_flag_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical flags that change once late feed rows arrive."""
    return jobs.ghost_flag_revisions(AuditContext(spark, source_dir).feeds)


def master_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the feeds as streams until caught up; return the streamed master."""
    paths = StreamPaths(scratch_path(spark, "master_stream"))
    run_until_caught_up(spark, stream_feeds(spark, source_dir), paths)
    return current_master(spark, paths)


MASTER_STREAM_SQL = MASTER_BUILD_SQL


def ghost_stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the feeds as streams with alerting; return the keys alerted at the end."""
    paths = StreamPaths(scratch_path(spark, "ghost_alerts"))
    run_until_caught_up(spark, stream_feeds(spark, source_dir), paths, alerts=True)
    return current_alerts(spark, paths)


GHOST_STREAM_ALERTS_SQL = MASTER_CTE_SQL + """
SELECT pincode, month, total_txn, SGI_Score FROM scored WHERE SGI_Score > 0.8 AND total_txn > 500"""


def alert_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each ghost alert was raised and withdrawn as rows arrived - to see how long false alerts stay open."""
    return history.alert_latency(_loaded_rows(spark, source_dir))


ALERT_LATENCY_SQL = MASTER_CTE_SQL + """
, arrived AS (
  SELECT pincode, strftime(day, '%Y-%m') AS month, loaded_at, sum(bio_child + bio_adult) AS b,
         sum(demo_child + demo_adult) AS d, sum(enrol_infant + enrol_child + enrol_adult) AS e
  FROM kept GROUP BY 1, 2, 3),
so_far AS (
  SELECT x.pincode, x.month, x.loaded_at, sum(y.b) AS b, sum(y.d) AS d, sum(y.e) AS e
  FROM arrived x JOIN arrived y ON x.pincode = y.pincode AND x.month = y.month AND y.loaded_at <= x.loaded_at
  GROUP BY 1, 2, 3),
flags AS (SELECT *, abs(b - d) / (b + d + 1) > 0.8 AND b + d + e > 500 AS critical FROM so_far),
starts AS (
  SELECT * FROM flags QUALIFY critical AND NOT coalesce(lag(critical) OVER (PARTITION BY pincode, month ORDER BY loaded_at), false)),
alerts AS (
  SELECT s.pincode, s.month, s.loaded_at AS raised_at,
         (SELECT min(f.loaded_at) FROM flags f WHERE f.pincode = s.pincode AND f.month = s.month
          AND f.loaded_at > s.loaded_at AND NOT f.critical) AS withdrawn_at
  FROM starts s)
SELECT pincode, month, raised_at, withdrawn_at, (epoch_us(withdrawn_at) - epoch_us(raised_at)) / 86400000000 AS open_days
FROM alerts"""


def target_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Since when each postal code was an audit target, by monthly release - to trace a decision to the data known then."""
    return history.target_history(_loaded_rows(spark, source_dir))


TARGET_HISTORY_SQL = MASTER_CTE_SQL + """
, loads AS (
  SELECT pincode, strftime(day, '%Y-%m') AS month, loaded_at AT TIME ZONE 'UTC' AS moment, bio_child + bio_adult AS b,
         demo_child + demo_adult AS d, enrol_infant + enrol_child + enrol_adult AS e FROM kept),
releases AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(moment)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(moment)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS TIMESTAMP) AS release
  FROM loads),
months AS (
  SELECT release, pincode, month FROM releases JOIN loads ON moment < release GROUP BY 1, 2, 3
  HAVING abs(sum(b) - sum(d)) / (sum(b) + sum(d) + 1) > 0.8 AND sum(b + d + e) > 500),
listed AS (SELECT release, pincode, count(*) AS ghost_months FROM months GROUP BY 1, 2 HAVING count(*) >= 2),
runs AS (
  SELECT *, year(release) * 12 + month(release)
            - row_number() OVER (PARTITION BY pincode, ghost_months ORDER BY release) AS run FROM listed),
periods AS (
  SELECT pincode, ghost_months, min(release) AS valid_from, max(release) AS last FROM runs GROUP BY pincode, ghost_months, run)
SELECT pincode, CAST(ghost_months AS BIGINT) AS ghost_months, CAST(valid_from AS DATE) AS valid_from,
       CASE WHEN last < (SELECT max(release) FROM releases) THEN CAST(last + INTERVAL 1 MONTH AS DATE) END AS valid_to
FROM periods"""


def threshold_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ghost months and audit targets under each choice of cutoffs - to choose them before teams are committed."""
    return det.threshold_review(AuditContext(spark, source_dir).scored)


THRESHOLD_REVIEW_SQL = MASTER_CTE_SQL + """
, rules AS (
  SELECT 'fixed_200' AS volume_rule, 200.0 AS cut UNION ALL SELECT 'fixed_500', 500.0
  UNION ALL SELECT 'p25', quantile_cont(total_txn, 0.25) FROM scored UNION ALL SELECT 'p50', quantile_cont(total_txn, 0.5) FROM scored
  UNION ALL SELECT 'p75', quantile_cont(total_txn, 0.75) FROM scored UNION ALL SELECT 'p90', quantile_cont(total_txn, 0.9) FROM scored
  UNION ALL SELECT 'p95', quantile_cont(total_txn, 0.95) FROM scored),
pairs AS (SELECT CAST(g AS DOUBLE) AS gap, volume_rule, CAST(cut AS DOUBLE) AS cut FROM rules, unnest([0.5, 0.6, 0.7, 0.8, 0.9]) AS t(g)),
per_pin AS (
  SELECT gap, volume_rule, cut, pincode, count_if(SGI_Score > gap AND total_txn > cut) AS n FROM pairs, scored GROUP BY 1, 2, 3, 4)
SELECT gap AS sgi_cutoff, volume_rule, cut AS volume_cutoff, CAST(sum(n) AS BIGINT) AS ghost_months,
       CAST(count_if(n > 0) AS BIGINT) AS entities, CAST(count_if(n >= 2) AS BIGINT) AS targets
FROM per_pin GROUP BY 1, 2, 3"""


def distress_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity churn against biometric distress - to tell migration pressure from biometric trouble."""
    return prof.distress_zones(AuditContext(spark, source_dir).profile.entities)


DISTRESS_ZONES_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT pincode, top10_frac > 0 AS high_churn, high_BDR,
       CASE WHEN top10_frac > 0 AND high_BDR THEN 'Biometric Distress Zone' WHEN top10_frac > 0 THEN 'Migration / Address Churn'
            WHEN high_BDR THEN 'Isolated Biometric Problem' END AS zone
FROM summary"""


def capacity_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the school season exceeds the usual load - to plan update capacity and enrolment camps."""
    ctx = AuditContext(spark, source_dir)
    return prof.capacity_plan(ctx.scored, ctx.profile.entities, dist.SEASON_START, dist.SEASON_END)


CAPACITY_PLAN_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
, loads AS (
  SELECT pincode, avg(total_txn) FILTER (month BETWEEN '2025-09' AND '2025-11') AS season_load,
         avg(total_txn) FILTER (month NOT BETWEEN '2025-09' AND '2025-11') AS usual_load,
         avg(bio_child) FILTER (month BETWEEN '2025-09' AND '2025-11') AS season_child,
         avg(bio_child) FILTER (month NOT BETWEEN '2025-09' AND '2025-11') AS usual_child
  FROM scored GROUP BY pincode)
SELECT pincode, season_load, usual_load, season_load / nullif(usual_load, 0) AS load_factor,
       season_child / nullif(usual_child, 0) AS child_factor, is_saturated, median_enrol_sat > 0.04 AS still_enrolling
FROM loads JOIN summary USING (pincode)"""


def chart_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The threshold lines drawn over the report charts, with the points that each flags."""
    ctx = AuditContext(spark, source_dir)
    return prof.chart_thresholds(ctx.scored, ctx.profile)


CHART_THRESHOLDS_SQL = MASTER_CTE_SQL + _PROFILE_SQL + """
SELECT 'volume_distribution' AS chart, 'watchlist' AS line, 'y' AS axis, CAST(200 AS DOUBLE) AS value, count_if(total_txn > 200) AS flagged FROM scored
UNION ALL SELECT 'volume_distribution', 'critical', 'y', 500, count_if(total_txn > 500) FROM scored
UNION ALL SELECT 'biometric_distress', 'ratio', 'y', 1, count_if(median_BDR > 1) FROM summary
UNION ALL SELECT 'biometric_distress', 'biometric_only', 'x', (SELECT f75 FROM ecut), count_if(high_bio_only) FROM summary
UNION ALL SELECT 'child_compliance', 'low_compliance', 'x', (SELECT c25 FROM ecut), count_if(low_CBCR) FROM summary
UNION ALL SELECT 'enrol_saturation', 'saturated', 'x', (SELECT s25 FROM ecut), count_if(is_saturated) FROM summary"""


def text_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole audit on text feeds, with its reports delivered and read back as text."""
    return jobs.text_audit(read_feeds(spark, source_dir), scratch_path(spark, "text_audit"))


def segment_shift(spark: SparkSession, source_dir: str, since: str = "2025-04") -> DataFrame:
    """Postal codes whose later months belong to another segment than their earlier ones."""
    return jobs.segment_shift(AuditContext(spark, source_dir).scored, scratch_path(spark, "segment_shift"), since)


def ghost_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """What lies behind each critical month: a missing extract, a bulk day, repeats or a lasting gap."""
    return evidence.ghost_evidence(stored_feeds(spark, source_dir))


GHOST_EVIDENCE_SQL = MASTER_CTE_SQL + """
, fed AS (SELECT pincode, strftime(day, '%Y-%m') AS month, feed, day,
                 bio_child + bio_adult + demo_child + demo_adult + enrol_infant + enrol_child + enrol_adult AS v FROM kept),
cells AS (SELECT pincode, month, CAST(count_if(feed = 'bio') AS BIGINT) AS bio_rows,
                 CAST(count_if(feed = 'demo') AS BIGINT) AS demo_rows FROM fed GROUP BY 1, 2),
peers AS (SELECT month, count(*) - 1 AS others, count_if(bio_rows = 0) AS bio_silent,
                 count_if(demo_rows = 0) AS demo_silent FROM cells GROUP BY 1),
ghosts AS (SELECT pincode, month, total_txn, greatest(bio_total, demo_total) AS strong_total,
                  CASE WHEN bio_total < demo_total THEN 'bio' ELSE 'demo' END AS weak_feed,
                  CASE WHEN bio_total < demo_total THEN 'demo' ELSE 'bio' END AS strong_feed
           FROM scored WHERE SGI_Score > 0.8 AND total_txn > 500),
daily AS (SELECT g.pincode, g.month, f.day, sum(f.v) AS v FROM ghosts g
          JOIN fed f ON f.pincode = g.pincode AND f.month = g.month AND f.feed = g.strong_feed GROUP BY 1, 2, 3),
peaks AS (SELECT pincode, month, count(*) AS active_days, first(day ORDER BY v DESC, day) AS peak_day, max(v) AS peak
          FROM daily GROUP BY 1, 2),
days AS (SELECT DISTINCT date_text, day FROM parsed WHERE day IS NOT NULL),
once AS (
  SELECT pincode, date, coalesce(bio_age_5_17, 0) + coalesce(bio_age_17_, 0) AS bio, 0 AS demo, 0 AS enrol
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bio_updates)
  UNION ALL
  SELECT pincode, date, 0, coalesce(demo_age_5_17, 0) + coalesce(demo_age_17_, 0), 0
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM demo_updates)
  UNION ALL
  SELECT pincode, date, 0, 0, coalesce(age_0_5, 0) + coalesce(age_5_17, 0) + coalesce(age_18_greater, 0)
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM enrol_updates)),
held AS (SELECT pincode, strftime(day, '%Y-%m') AS month FROM once JOIN days ON date = date_text GROUP BY 1, 2
         HAVING abs(sum(bio) - sum(demo)) / (sum(bio) + sum(demo) + 1) > 0.8 AND sum(bio + demo + enrol) > 500)
SELECT g.pincode, g.month, g.total_txn, g.weak_feed,
       CASE WHEN weak_feed = 'bio' THEN bio_rows ELSE demo_rows END AS weak_rows,
       CASE WHEN others > 0 THEN (CASE WHEN weak_feed = 'bio' THEN bio_silent - CAST(bio_rows = 0 AS INT)
                                       ELSE demo_silent - CAST(demo_rows = 0 AS INT) END) / others END AS peers_silent,
       active_days, peak_day, peak / strong_total AS peak_share, h.pincode IS NOT NULL AS holds_once
FROM ghosts g JOIN cells USING (pincode, month) JOIN peers USING (month) JOIN peaks USING (pincode, month)
LEFT JOIN held h ON h.pincode = g.pincode AND h.month = g.month"""


def master_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feeds in one run per month of load time; return what each run rewrote, month by month."""
    return merge_by_load_month(AuditContext(spark, source_dir).feeds, scratch_path(spark, "master_by_month"))


MASTER_BY_MONTH_SQL = MASTER_CTE_SQL + """
, loads AS (
  SELECT pincode, strftime(day, '%Y-%m') AS month, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS run,
         sum(bio_child + bio_adult + demo_child + demo_adult + enrol_infant + enrol_child + enrol_adult) AS txn
  FROM kept GROUP BY 1, 2, 3),
firsts AS (SELECT month, run, count(*) AS n FROM (SELECT pincode, month, min(run) AS run FROM loads GROUP BY 1, 2) GROUP BY 1, 2),
runs AS (SELECT month, run, sum(txn) AS txn FROM loads GROUP BY 1, 2)
SELECT run, month, CAST(sum(coalesce(n, 0)) OVER so_far AS BIGINT) AS master_rows, CAST(sum(txn) OVER so_far AS BIGINT) AS total_txn
FROM runs LEFT JOIN firsts USING (month, run) WINDOW so_far AS (PARTITION BY month ORDER BY run)"""


def load_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each extract, the earlier one it repeats most of - extracts sent twice count twice in the master."""
    return qual.load_resends(stored_feeds(spark, source_dir))


LOAD_RESENDS_SQL = """
WITH contents AS (
  SELECT DISTINCT 'bio' AS feed, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
         to_json([date, state, district, pincode::VARCHAR, bio_age_5_17::VARCHAR, bio_age_17_::VARCHAR]) AS content FROM bio_updates
  UNION ALL
  SELECT DISTINCT 'demo', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE),
         to_json([date, state, district, pincode::VARCHAR, demo_age_5_17::VARCHAR, demo_age_17_::VARCHAR]) FROM demo_updates
  UNION ALL
  SELECT DISTINCT 'enrol', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE),
         to_json([date, state, district, pincode::VARCHAR, age_0_5::VARCHAR, age_5_17::VARCHAR, age_18_greater::VARCHAR]) FROM enrol_updates),
sizes AS (SELECT feed, load_day, count(*) AS content_rows FROM contents GROUP BY 1, 2),
shared AS (
  SELECT x.feed, x.load_day, y.load_day AS source_day, count(*) AS shared_rows
  FROM contents x JOIN contents y ON x.feed = y.feed AND x.content = y.content AND y.load_day < x.load_day GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY x.feed, x.load_day ORDER BY count(*) DESC, y.load_day) = 1)
SELECT feed, load_day, content_rows, source_day, coalesce(shared_rows, 0) AS shared_rows,
       coalesce(shared_rows, 0) / content_rows AS resent_share
FROM sizes LEFT JOIN shared USING (feed, load_day)"""


def region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly trend of the country, each state, each district and each postal code, in figures that add up."""
    ctx = AuditContext(spark, source_dir)
    return dist.region_rollup(ctx.scored_lazy, qual.pincode_directory(ctx.feeds))


REGION_ROLLUP_SQL = MASTER_CTE_SQL + _DIRECTORY_SQL + """
, placed AS (SELECT lower(state) AS state, lower(district) AS district, s.* FROM scored s LEFT JOIN directory USING (pincode))
SELECT CASE grouping(state, district, pincode) WHEN 7 THEN 'all' WHEN 3 THEN 'state' WHEN 1 THEN 'district' ELSE 'pincode' END AS level,
       state, district, pincode, month, count(*) AS pincodes, CAST(sum(bio_child) AS BIGINT) AS child_bio_updates,
       CAST(sum(total_txn) AS BIGINT) AS total_txn
FROM placed GROUP BY GROUPING SETS ((month), (month, state), (month, state, district), (month, state, district, pincode))"""


def ghost_spell_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a ghost spell lasts more than n months - to decide how long to wait before sending auditors."""
    return det.ghost_spell_survival(AuditContext(spark, source_dir).scored)


GHOST_SPELL_SURVIVAL_SQL = MASTER_CTE_SQL + """
, critical AS (
  SELECT pincode, CAST(month[1:4] AS INTEGER) * 12 + CAST(month[6:7] AS INTEGER) AS m FROM scored WHERE SGI_Score > 0.8 AND total_txn > 500),
islands AS (SELECT *, m - row_number() OVER (PARTITION BY pincode ORDER BY m) AS island FROM critical),
spells AS (SELECT count(*) AS n, max(m) AS last FROM islands GROUP BY pincode, island),
latest AS (SELECT CAST(max(month)[1:4] AS INTEGER) * 12 + CAST(max(month)[6:7] AS INTEGER) AS m FROM scored),
lengths AS (SELECT unnest(range(1, (SELECT max(n) FROM spells) + 1)) AS n),
counts AS (
  SELECT l.n, count(*) AS at_risk, count_if(s.n = l.n AND s.last < latest.m) AS ended
  FROM lengths l JOIN spells s ON s.n >= l.n, latest GROUP BY l.n)
SELECT CAST(n AS INTEGER) AS n, at_risk, CAST(ended AS BIGINT) AS ended, product(1 - ended / at_risk) OVER (ORDER BY n) AS survival FROM counts"""


def volume_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume quantiles of every range of months, within 0.01 n of rank, from stored monthly summaries."""
    store = MonthlyMaster(spark, scratch_path(spark, "volume_sketches"))
    store.merge(AuditContext(spark, source_dir).feeds)
    summaries = VolumeSummaries(store)
    summaries.refresh()
    return summaries.quantiles()


def segment_count_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well two to eight segments suit the data - to check the choice of four."""
    return seg.segment_count_review(AuditContext(spark, source_dir).means, scratch_path(spark, "segment_count_review"))


def activity_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months from which a postal code's volume stayed at another level, as when an office opens or closes."""
    return series.activity_breaks(AuditContext(spark, source_dir).scored_lazy)


def silence_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeds and months silent together at many postal codes - a failed extract rather than ghost centres."""
    return shared_silences(AuditContext(spark, source_dir).feeds)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each postal code's expected volume three months ahead, and for the latest three months as a test."""
    return series.demand_forecast(AuditContext(spark, source_dir).scored)
