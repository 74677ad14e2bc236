"""Every operator applied to the tables of a data folder, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``embeddings.parquet`` and
``pages.parquet``. Vocabulary files are read from ``TOKENIZER_DIR``. Files that
a job writes on its way go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwise.llm import divergence, exact, language, licenses, packing, passages, pieces, shingles, substrings, tokens, topk, vectors, warc
from cartwise.session import fresh_work_dir
from cartwise.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, equal payloads once, and return what reading them back gives."""
    path = fresh_work_dir(spark, "web-archive")
    warc.write_warc(warc.page_records(_table(spark, data_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never sees the held-out fifth of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_languages(docs.filter(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of at most 1024 tokens."""
    vocabulary = tokens.read_vocabulary(vocabulary_file("byte_bpe_50k.json"))
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary, with_ids=False).drop("ids")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return substrings.drop_repeated_bytes(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their five-word shingles."""
    return shingles.near_duplicate_texts(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur more than once."""
    kept = passages.drop_repeated_passages(_table(spark, data_dir, "documents"), with_counts=True)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), exact.WHITE_SPACE, " "))
    return kept.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_removed").cast("long").alias("n_removed"),
                       F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document and the digest of the text decoded from them."""
    vocabulary = pieces.read_pieces(vocabulary_file("piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(_table(spark, data_dir, "documents"), vocabulary)
    return pieces.decode_pieces(encoded, vocabulary).select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stay."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth embedding."""
    return topk.greatest_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
