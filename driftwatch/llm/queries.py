"""Jobs over the tables in a data folder, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import (embeddings, filter_audit, language_id, lexical_search, licenses, lines, main_text, mixing,
                            passages, personal_data, pieces, simhash)
from driftwatch.sources import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones.

    Documents whose id has the checksum remainder 2 (of 4) are held out from learning.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    profiles = language_id.language_profiles(docs.where(~held_out))
    found = language_id.identify_language(docs.withColumn("held_out", held_out).drop("lang"), profiles)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, ... takes of every document."""
    plan = mixing.mixing_plan(_read(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("repeats")).alias("taken"), "repeats", "source")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = pieces.read_model()
    found = pieces.encode_texts(_read(spark, data_dir, "documents").select("doc_id", "text"), model)
    return found.select("row.doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                        pieces.decode_ids(F.col("token_ids"), model, spark).alias("decoded"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated runs of lines."""
    found = lines.dedup_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors that have the same label and a cosine of 0.98 or more."""
    return embeddings.near_vectors(_read(spark, data_dir, "embeddings"), threshold=0.98)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _read(spark, data_dir, "pages")
    weights = main_text.learn_weights(pages)
    text = main_text.extract_main_text(F.col("html"), weights)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed rules' spans, and all spans."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    found = passages.remove_repeated_passages(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove at every step of every order, for each language."""
    return filter_audit.audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), k=10)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and rights notices in every document."""
    found = licenses.scan_licenses(_read(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.transform("places", lambda place: place["first_word"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base = F.transform("places", lambda place: place["label"])
    return found.select("row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(base).alias("base_labels"), listed(F.col("labels")).alias("labels"), "score")
