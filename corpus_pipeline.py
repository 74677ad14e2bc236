"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last return
documents with their columns; :func:`run` writes every result before the next
stage reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwise.llm import exact, jobs, language, packing, passages, shingles, tokens
from cartwise.llm.tables import last_table_stays, written
from cartwise.sources.tables import table_path


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without text or without any letter go."""
    return language.drop_undetermined(docs, language.fit_languages(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, one stays."""
    return exact.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents connected by a shingle similarity of 0.8 or more, one stays."""
    return shingles.keep_one_per_component(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that stand in several places are cut out; ``n_chars`` follows the text."""
    cut = passages.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens, with their token ids."""
    return packing.pack_documents(docs, tokens.read_vocabulary(jobs.vocabulary_file("byte_bpe_50k.json")))


STAGES = [
    ("language", keep_texts_in_a_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, stages: list = STAGES) -> DataFrame:
    """Apply ``stages`` to the ``documents`` of ``data_dir``; a stage's result goes as soon as that of the next is written."""
    if not stages:
        return spark.read.parquet(table_path(data_dir, "documents"))
    name, stage = stages[-1]
    with last_table_stays(spark):
        docs = run(spark, data_dir, stages[:-1])
        return written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
