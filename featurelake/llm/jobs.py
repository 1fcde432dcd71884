"""Jobs over a folder of tables: one function per operator, taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.llm import binary_packing, embeddings, languages, licenses, lines, neighbours, packing, sharding, simhash, tokens, toxicity
from featurelake.session import read_table


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"))


def binary_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of up to 2048 tokens whose lengths are powers of two."""
    return binary_packing.binary_sequences(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tokens.token_digests(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with SimHash fingerprints of four-word shingles within four bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the three-line passages that stand earlier in the corpus."""
    cut = lines.remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "text", "line_dedup.*")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), 24)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return languages.predicted_languages(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.toxicity_scores(documents, labels)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that are linked by a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose vec_id is divisible by 20."""
    rows = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(rows, rows["vec_id"] % 20 == 0)
