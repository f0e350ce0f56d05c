"""Intake of feeds that arrive as headered text files, with damaged lines set aside.

A line is damaged if it has more or fewer cells than its file's header. Spark's reader would put
its cells under the wrong columns or drop some, so such lines go to a quarantine with their text
and never reach the master.

New files are found by a stream that lists them without reading them. Each batch of files is then
read as text by the columns that each file's own header names. A batch is written to a folder of
its own and counts once Spark has committed it, so a batch repeated after a stop neither loses
nor doubles a line.

    <out>/lines/<feed>/batch=<n>/attempt=<id>/damaged=false   typed feed rows
    <out>/lines/<feed>/batch=<n>/attempt=<id>/damaged=true    damaged lines
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.jobs import run_master_build
from feedlens.session import glob_paths
from feedlens.sources.feeds import FEEDS, TEXT_FORMAT, Feeds, FeedSpec, typed_feed

_FILES = "path string, modificationTime timestamp, length bigint, content binary"
#: A quoted cell with the comma or line start before it; a quote inside the cell is doubled.
QUOTED_CELL = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def cell_count(line: Column) -> Column:
    """Number of cells of a line of comma-separated text; commas in quoted cells don't count."""
    return (F.length(F.regexp_replace(F.regexp_replace(line, QUOTED_CELL, "$1"), "[^,]", "")) + 1).cast("int")


class TextIntake:
    """The text feeds under ``source_dir/<table>.csv`` and what has been taken from them into ``out_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str):
        self.spark, self.source_dir, self.out_dir = spark, source_dir.rstrip("/"), out_dir.rstrip("/")

    def take(self, files_per_batch: int = 1000) -> None:
        """Read all files that have arrived since the last call."""
        queries = []
        for spec in FEEDS:
            files = self.spark.readStream.format("binaryFile").schema(_FILES).option("maxFilesPerTrigger", files_per_batch)
            listed = files.load(f"{self.source_dir}/{spec.table}.csv").select("path")
            writer = listed.writeStream.foreachBatch(self._batch(spec)).trigger(availableNow=True)
            queries.append(writer.option("checkpointLocation", f"{self.out_dir}/_checkpoints/{spec.name}").start())
        for query in queries:
            query.awaitTermination()

    def _batch(self, spec: FeedSpec) -> Callable[[DataFrame, int], None]:
        def write(files: DataFrame, batch: int) -> None:
            folder = f"{self.out_dir}/lines/{spec.name}/batch={batch}"
            paths = [row.path for row in files.collect()]
            if not paths or glob_paths(self.spark, f"{folder}/attempt=*/_SUCCESS"):
                return
            # One table for each order of columns that occurs, not for each file.
            with ThreadPoolExecutor(max_workers=8) as pool:
                headers = list(pool.map(lambda path: tuple(self.spark.read.options(**TEXT_FORMAT).csv(path).columns), paths))
            parts = [self._lines(spec, header, [p for p, h in zip(paths, headers, strict=True) if h == header]) for header in sorted(set(headers)) if header]
            if parts:
                lines = parts[0]
                for part in parts[1:]:
                    lines = lines.unionByName(part)
                lines.write.partitionBy("damaged").parquet(f"{folder}/attempt={uuid.uuid4().hex}")

        return write

    def _lines(self, spec: FeedSpec, header: tuple[str, ...], paths: list[str]) -> DataFrame:
        missing = {"date", "pincode", *spec.raw_counts} - set(header)
        if missing:
            raise ValueError(f"{spec.name} feed file {paths[0]} lacks columns {sorted(missing)}")
        schema = ", ".join(f"`{name}` string" for name in (*header, "damaged_line"))
        reader = self.spark.read.schema(schema).options(**TEXT_FORMAT, mode="PERMISSIVE", columnNameOfCorruptRecord="damaged_line")
        typed = typed_feed(spec, reader.csv(paths), ("damaged_line",))
        return typed.withColumn("damaged", F.col("damaged_line").isNotNull())

    def _taken(self, spec: FeedSpec, damaged: bool) -> DataFrame:
        marks = glob_paths(self.spark, f"{self.out_dir}/lines/{spec.name}/batch=*/attempt=*/_SUCCESS")
        counts = ", ".join(f"{name} bigint" for name in spec.raw_counts)
        schema = f"date string, state string, district string, pincode bigint, {counts}, loaded_at timestamp, damaged_line string, damaged boolean"
        if not marks:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.out_dir}/lines/{spec.name}")
        return reader.parquet(*(mark.removesuffix("/_SUCCESS") for mark in marks)).where(F.col("damaged") == damaged)

    def feeds(self) -> Feeds:
        """The rows of all undamaged lines taken so far."""
        return Feeds(*(self._taken(spec, False).drop("damaged_line", "damaged", "batch", "attempt") for spec in FEEDS))

    def damaged_lines(self) -> DataFrame:
        """(feed, cells, line) of every damaged line taken so far, with its text as it was written."""
        line = F.col("damaged_line")
        first, *rest = (self._taken(spec, True).select(F.lit(spec.name).alias("feed"), cell_count(line).alias("cells"), line.alias("line")) for spec in FEEDS)
        for part in rest:
            first = first.unionByName(part)
        return first


def rescue_text_feeds(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Take in the text feeds that have arrived, rebuild the master from their good lines, return the damaged ones.

    The master, its quarantine of bad dates and its checks are written under ``out_dir`` as by
    ``run_master_build``. A folder without one of the feeds is an error; an empty one is not.
    """
    intake = TextIntake(spark, source_dir, out_dir)
    intake.take()
    run_master_build(intake.feeds(), out_dir)
    return intake.damaged_lines()
