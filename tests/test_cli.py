"""The command line lists reports, writes one report and runs a merge."""

import os

from feedlens.__main__ import main
from feedlens.plans.monthly_master import MonthlyMaster
from feedlens.sources.feeds import FEEDS


def test_list_names_every_report(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "repeat_offenders" in names and "panel_scores" in names and "audit_run" in names


def test_report_and_merge(spark, data_root, workdir, capsys):
    source = os.path.join(data_root, "sf0.001")
    out = os.path.join(workdir, "tiers")
    main(["report", "ghost_tier_counts", "--source", source, "--out", out])
    assert "1 rows written" in capsys.readouterr().out
    row = spark.read.parquet(out).first()
    assert row.combined == row.critical + row.watchlist
    state = os.path.join(workdir, "state")
    main(["merge", "--source", source, "--state", state])
    assert "version 1 committed" in capsys.readouterr().out


def test_text_feeds_become_parquet_feeds(spark, workdir, capsys):
    for spec in FEEDS:
        os.makedirs(f"{workdir}/text/{spec.table}.csv")
        with open(f"{workdir}/text/{spec.table}.csv/a.csv", "w") as out:
            columns = ["date", "pincode", *spec.raw_counts]
            out.write(",".join(columns) + "\n01-02-2025,7," + ",".join("1" for _ in spec.raw_counts) + "\ndamaged\n")
    main(["take-text", "--source", f"{workdir}/text", "--state", f"{workdir}/state", "--out", f"{workdir}/feeds"])
    assert "3 damaged lines" in capsys.readouterr().out
    main(["merge", "--source", f"{workdir}/feeds", "--state", f"{workdir}/master-feeds"])
    assert [r.bio_total for r in MonthlyMaster(spark, f"{workdir}/master-feeds").read().collect()] == [2]
