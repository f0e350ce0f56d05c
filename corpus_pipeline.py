"""Pipeline that turns raw documents into a training mix.

``STAGES`` names the stages in order. Each takes ``(spark, docs, folder)``, where ``folder``
holds the labels and the benchmark, and works on what its predecessor kept. ``run`` writes each
stage's result to the session's shared folder and hands the written table to the next.

Rows that share a doc_id are one document: a stage keeps or drops them together, and of near
duplicates one row stays. Rows without a doc_id can't be judged and leave in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.jaccard_join import jaccard_components
from feedlens.llm.line_spread import drop_widespread_lines
from feedlens.llm.mixing import mix_sources
from feedlens.llm.phrase_index import contamination
from feedlens.llm.quality_model import quality_scores
from feedlens.llm.queries import LEAST_QUALITY
from feedlens.llm.tables import stored


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    # The ids grow with the documents, so the join never relies on sending them to every task.
    return docs.join(stored(ids.select("doc_id").distinct(), "kept").hint("merge"), "doc_id", "left_semi").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learnt from the folder's labels, doesn't reject."""
    scores = quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _only(docs, scores.where(F.col("score") >= LEAST_QUALITY))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sources share; `n_chars` follows the text."""
    # The other columns travel as one, since the operator adds columns whose names they may have.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    cleaned = drop_widespread_lines(docs.select("doc_id", "source", "text", others))
    columns = {c: F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(kind)
    return cleaned.select(*(value.alias(name) for name, value in columns.items()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-equal documents."""
    groups = jaccard_components(docs)
    return _only(docs, groups.where("doc_id = component_id")).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word passage of the folder's benchmark."""
    return _only(docs, contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where(~F.col("contaminated")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how often it repeats each (`repeats`) and the words taken."""
    chosen = mix_sources(docs).where("repeats > 0").select("doc_id", "size", "target", "repeats", "taken")
    return docs.drop("size", "target", "repeats", "taken").join(stored(chosen, "mix").hint("merge"), "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
