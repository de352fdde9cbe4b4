"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept and returns those to
go on with, in the same columns; the last returns the place of every piece in a
sequence. Between stages, documents are written as Parquet and read again, so a
failed run can be looked into and no plan grows over several stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import new_run_dir
from shelfspark.llm import decontamination, jaccard_join, language_id, packing, secret_scan


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, so null and empty texts and those without a letter.

    Texts in several languages stay. Repeated rows are judged alike; an empty table stays
    empty. If no document names its language there is nothing to learn from, and all go.
    """
    return language_id.with_language(docs, language_id.train(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its runs of five words.

    Null and empty texts are copies of nothing and stay, as do all rows of one id.
    """
    copies = jaccard_join.near_copies(docs, size=5, percent=80).where("component_id != doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; null and empty texts hold none."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is dropped, and null texts stay null."""
    weights = secret_scan.fit_markov_weights(secret_scan.labelled_strings(docs))
    clean = secret_scan.clean_text("text", weights)
    return docs.withColumn("text", clean).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; a null text counts as empty."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a table folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
