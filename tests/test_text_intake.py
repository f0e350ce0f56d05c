"""Headered text feeds with damaged lines, made up for the tests."""

import csv
import io
import os

import pytest

from feedlens.sources.feeds import FEEDS
from feedlens.streaming import StreamPaths, current_master, run_until_caught_up, stream_feeds
from feedlens.streaming.text_intake import TextIntake, cell_count, rescue_text_feeds

GOOD = [
    ["01-01-2025", "S", "D", "1", "5", "0", "2025-02-01T00:00:00Z"],
    ["02-01-2025", 'a, "b"\nc', " edge ", "1", "7.0", "", "2025-02-01T00:00:00Z"],
    ["02-01-2025", "", "", "2", "1", "1", ""],
]
DAMAGED = ["03-01-2025,S,9,100,100,2025-02-01T00:00:00Z", '03-01-2025,"x, ""y""\nz",D,E,9,100,100,2025-02-01T00:00:00Z', "short"]


def _land(folder, name, lines, header=None, table="bio_updates"):
    os.makedirs(f"{folder}/{table}.csv", exist_ok=True)
    spec = next(spec for spec in FEEDS if spec.table == table)
    with open(f"{folder}/{table}.csv/{name}.csv", "w", newline="") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(header or ["date", "state", "district", "pincode", *spec.raw_counts, "loaded_at"])
        for line in lines:
            writer.writerow(line) if isinstance(line, list) else out.write(line + "\n")


@pytest.fixture()
def landing(workdir):
    folder = f"{workdir}/landing"
    for spec in FEEDS:
        _land(folder, "empty", [], table=spec.table)
    return folder


def _master(spark, out):
    return sorted((r.pincode, r.month, r.bio_child, r.bio_adult) for r in spark.read.parquet(f"{out}/master").collect())


def test_damaged_lines_are_set_aside_with_their_text(spark, landing, workdir):
    _land(landing, "a", [GOOD[0], DAMAGED[0], GOOD[1], DAMAGED[1]])
    _land(landing, "b", [DAMAGED[2], GOOD[2], DAMAGED[2]])
    found = rescue_text_feeds(spark, landing, f"{workdir}/out").collect()
    assert sorted((r.feed, r.cells, r.line) for r in found) == sorted([("bio", 6, DAMAGED[0]), ("bio", 8, DAMAGED[1]), ("bio", 1, "short"), ("bio", 1, "short")])
    assert all(len(next(csv.reader(io.StringIO(r.line)))) == r.cells for r in found)
    assert _master(spark, f"{workdir}/out") == [(1, "2025-01", 12, 0), (2, "2025-01", 1, 1)]
    bio = TextIntake(spark, landing, f"{workdir}/out").feeds().bio
    assert {r.state for r in bio.collect()} == {"S", 'a, "b"\nc', None}


def test_columns_follow_each_files_header(spark, landing, workdir):
    _land(landing, "a", [GOOD[0]])
    order = ["note", "bio_age_17_", "pincode", "loaded_at", "bio_age_5_17", "date"]
    _land(landing, "b", [["x", "3", "1", "", "4", "05-01-2025"], "x,3,1,,4"], order)
    found = rescue_text_feeds(spark, landing, f"{workdir}/out").collect()
    assert [(r.cells, r.line) for r in found] == [(5, "x,3,1,,4")]
    assert _master(spark, f"{workdir}/out") == [(1, "2025-01", 9, 3)]


def test_each_file_is_taken_once_also_after_a_stop(spark, landing, workdir, monkeypatch):
    intake = TextIntake(spark, landing, f"{workdir}/out")
    _land(landing, "a", [GOOD[0], DAMAGED[0]])
    with monkeypatch.context() as patch:
        patch.setattr(TextIntake, "_lines", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division"):
            intake.take()
    assert intake.feeds().bio.count() == 0
    intake.take()
    intake.take()
    _land(landing, "b", [GOOD[2], DAMAGED[2]])
    intake.take(files_per_batch=1)
    assert (intake.feeds().bio.count(), intake.damaged_lines().count()) == (2, 2)


def test_missing_columns_are_named(spark, landing, workdir):
    _land(landing, "bad", [["01-01-2025", "1"]], ["date", "pincode"])
    with pytest.raises(Exception, match="bio_age_17_"):
        TextIntake(spark, landing, f"{workdir}/out").take()


def test_cells_of_long_quoted_text(spark):
    lines = ["", ",", 'a,"b,c",d', '"' + 'x"",' * 50_000 + '",y', 'in"side,"q"']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in rows.select(cell_count(rows.line)).collect()] == [1, 2, 3, 2, 2]


def test_text_feeds_as_streams(spark, landing, workdir):
    _land(landing, "a", [GOOD[0], GOOD[1]])
    paths = StreamPaths(f"{workdir}/stream")
    run_until_caught_up(spark, stream_feeds(spark, landing, "csv"), paths)
    assert [(r.pincode, r.month, r.bio_child) for r in current_master(spark, paths).collect()] == [(1, "2025-01", 12)]
