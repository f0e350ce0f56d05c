"""Rewrites that fail, and reports over feeds that changed in the same session."""

import pytest
from pyspark.sql import functions as F

from feedlens.plans import catalog, jobs


def test_failed_rewrite_keeps_the_old_table(spark, workdir):
    path = f"{workdir}/table"
    assert jobs.write_table(spark.range(5), path) == 5
    with pytest.raises(Exception, match="broken row"):
        jobs.write_table(spark.range(3).select(F.raise_error(F.lit("broken row")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    assert jobs.write_table(spark.range(7), path) == 7
    assert spark.read.parquet(path).count() == 7


def test_reports_see_feeds_that_landed_since(spark, workdir, data_root):
    for name in ("bio_updates", "demo_updates", "enrol_updates"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        rows.where("pincode = 900001").write.parquet(f"{workdir}/{name}.parquet")
    before = catalog.panel_profile_report(spark, workdir).first()
    for name in ("bio_updates", "demo_updates", "enrol_updates"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        rows.where("pincode = 900002").write.mode("append").parquet(f"{workdir}/{name}.parquet")
    after = catalog.panel_profile_report(spark, workdir).first()
    assert after[0] > before[0]
