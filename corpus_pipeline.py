"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm import languages, lines, packing, simhash, toxicity
from featurelake.llm.common import saved
from featurelake.session import read_table

#: Documents with this toxicity or more go.
TOXIC = 0.3


def whole_row(docs: DataFrame) -> Column:
    """All columns as one, so that names that a stage adds can't clash with them."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("row")


def identified_language(
    spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: frozenset[str] | None = None, least: float = 0.0
) -> DataFrame:
    """Documents predicted to be in one of the ``wanted`` languages (None: in any that labelled
    documents have) with a probability of ``least`` or more.

    Null texts and those without a letter always go. Without a document of known language, or
    without a column ``lang``, none can be predicted, and the letters alone decide.
    """
    lang = docs["lang"].cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    names, model = languages.learn(docs.select(docs["text"].cast("string").alias("text"), lang.alias("lang")))
    if model is None:
        return docs.filter(docs["text"].cast("string").rlike(r"\p{L}"))
    found = languages.identify(docs, names, model, [whole_row(docs)])
    accepted = F.col("lang_pred").isin(*(names if wanted is None else wanted)) & (F.col("score") >= least)
    return found.filter(accepted).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is below the limit."""
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_texts(docs, model, [whole_row(docs)]).filter(F.col("score") < TOXIC).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of three lines or sentences that stand earlier in the corpus."""
    cut = lines.remove_repeated_lines(docs, counts=None)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by four-word shingles and four bits."""
    kept = simhash.near_duplicates(docs, shingle=4, distance=4).filter("kept").select("doc_id", "text_hash").distinct()
    keyed = docs.select(whole_row(docs)).select(
        "row", F.col("row.doc_id").alias("id"), F.xxhash64(F.coalesce(F.col("row.text").cast("string"), F.lit(""))).alias("hash")
    )
    found = keyed.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    return found.dropDuplicates(["id", "hash"]).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("language identification", identified_language),
    ("toxicity", not_toxic),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
