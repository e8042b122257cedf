"""A text corpus made ready for training: five stages from raw documents to token ids.

``run(spark, data_dir)`` applies the stages to the table ``documents``. Each is written as
Parquet and read again, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import language_id, lines, mixing, pieces, simhash
from driftwatch.session import fresh_path
from driftwatch.sources import table_path, write_and_read


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: those without any letter. The others get ``lang`` if they lack it."""
    found = language_id.identify_language(docs, language_id.language_profiles(docs))
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return kept.select(*[F.coalesce(F.col("row")[c], "lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c)
                         for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents that consist of nothing else."""
    shortened = lines.drop_repeated_lines(docs)
    return shortened.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns every text into token ids."""
    found = pieces.encode_texts(docs, pieces.read_model())
    return found.select("row.doc_id", "row.lang", "row.source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", identify_languages),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` after all stages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, data_dir), fresh_path(spark, "corpus", f"stage-{number}"))
    return docs
