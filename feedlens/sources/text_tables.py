"""Headered comma-separated text sinks and typed readers for the master and the entity summary.

Other tools and later stages consume these tables as text. Writing overwrites the target
folder (one part file per task; ``single_file=True`` coalesces to one file for small
tables only). Reading binds columns by header name, never by position, and casts each
column to its declared type by value: counts written ``2012.0`` read as 2012, flags read
from ``true``/``false`` in any letter case, and empty cells read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.panel import MASTER_COLUMNS
from feedlens.operators.profiles import SUMMARY_COLUMNS
from feedlens.sources.feeds import TEXT_FORMAT, whole_count

MASTER_TYPES = {c: ("string" if c == "month" else "bigint") for c in MASTER_COLUMNS}
SUMMARY_TYPES = {
    "pincode": "bigint",
    "months_total": "bigint",
    "top10_count": "bigint",
    "top25_count": "bigint",
    "top10_frac": "double",
    "top25_frac": "double",
    "biometric_only_count": "bigint",
    "biometric_only_frac": "double",
    "median_BDR": "double",
    "mean_BDR": "double",
    "high_BDR": "boolean",
    "high_bio_only": "boolean",
    "mean_CBCR": "double",
    "median_CBCR": "double",
    "low_CBCR": "boolean",
    "mean_enrol_sat": "double",
    "median_enrol_sat": "double",
    "is_saturated": "boolean",
}
assert list(SUMMARY_TYPES) == SUMMARY_COLUMNS
GHOST_TYPES = {
    **MASTER_TYPES, "total_txn": "bigint", "SGI_Score": "double", "Identity_Churn": "double", "Bio_Distress": "double", "Enrol_Saturation": "double"
}
TARGET_TYPES = {"pincode": "bigint", "ghost_months": "bigint", "Category": "string"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headered comma-separated text, replacing anything at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**TEXT_FORMAT).csv(path)


def _typed(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "bigint":
        return whole_count(c).alias(name)
    if kind == "double":
        return F.trim(c).try_cast("double").alias(name)
    if kind == "boolean":
        t = F.lower(F.trim(c))
        return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False)).alias(name)
    return c.cast("string").alias(name)


def read_typed_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read headered text, bind the named columns by header and cast each to its type."""
    raw = spark.read.options(**TEXT_FORMAT).csv(path)
    missing = [c for c in types if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(*[_typed(name, kind) for name, kind in types.items()])


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload a master written as text: counts as whole numbers, month as ``yyyy-MM`` text."""
    return read_typed_csv(spark, path, MASTER_TYPES)


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload an entity summary written as text, with boolean flags and nullable ratios."""
    return read_typed_csv(spark, path, SUMMARY_TYPES)
