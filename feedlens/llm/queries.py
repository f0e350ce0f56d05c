"""The corpus operators applied to a folder of tables, one function of (spark, tables folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.hamming_join import near_duplicate_components
from feedlens.llm.html_text import extract_text
from feedlens.llm.jaccard_join import jaccard_components
from feedlens.llm.knn_join import top_products
from feedlens.llm.lexical_search import ranked_documents
from feedlens.llm.line_spread import drop_widespread_lines
from feedlens.llm.mixing import mix_sources
from feedlens.llm.negative_mining import hard_negatives
from feedlens.llm.paragraph_repeats import repeated_text
from feedlens.llm.phrase_index import contamination
from feedlens.llm.quality_model import quality_scores
from feedlens.llm.repeated_spans import repeated_spans
from feedlens.llm.warc import read_archives, write_archives
from feedlens.session import scratch_path

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_paragraph_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and passages that repeat, with their cluster and whether they would be removed."""
    return repeated_text(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that many sources share."""
    return drop_widespread_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def held_out_fifth(doc_id: str) -> Column:
    """Rows kept out of training: a fifth of the ids by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out_fifth)
    return scores.select("doc_id", held_out_fifth("doc_id").alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def _whole_numbers(vector: str, scale: int) -> Column:
    """The vector's components times `scale`, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding, by inner product of scaled integers."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", _whole_numbers("embedding", 1024).alias("v"))
    return top_products(vectors, F.col("vec_id") % 100 == 0, 10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document contributes to a mix of the sources by weight."""
    return mix_sources(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-equal documents that each document belongs to."""
    return jaccard_components(_table(spark, folder, "documents"))


def _page_number(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"(-?\d+)$", 1).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the session's shared folder and list what they hold."""
    archives = scratch_path(spark, "warc")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), _page_number("refers_to")).alias("refers_to")
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its bytes in repeated 400-byte strings, and the ranges removed."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return repeated_spans(_table(spark, folder, "documents")).select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256", "removed")


def near_duplicates_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-equal documents by signature search, and the one document of each that stays."""
    found = near_duplicate_components(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, for each of its five best positives.

    Every seventh row gets the next of the ten labels, so that some labels are wrong.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", label.alias("label"), _whole_numbers("embedding", 256).alias("v"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share the weightiest terms with each benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
