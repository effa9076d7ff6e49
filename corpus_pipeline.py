"""A corpus made ready for training: toxic documents and near copies go, then repeated passages and
secrets, and what is left is packed into sequences.

Each stage takes (spark, docs, source_dir), works on all rows that the stage before it kept, and returns
a DataFrame. All but the last return the columns of `documents`, with `n_chars` brought up to date. Rows
without an id pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.byte_pair import vocabulary_path
from rollbook.llm.near_duplicates import near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.queries import is_held_out
from rollbook.llm.repeats import remove_repeated_passages
from rollbook.llm.secret_scan import redact_secrets, scan_secrets
from rollbook.llm.stored import stored
from rollbook.llm.toxicity import learn_toxicity, score_toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among `ids` (id)."""
    return docs.join(ids, docs["doc_id"] == ids["id"], "left_anti")


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents with new texts (id, text)."""
    changed = texts.select(F.col("id").alias("_id"), F.col("text").alias("_text"), F.lit(True).alias("_new"))
    text = F.when(F.col("_new"), F.col("_text")).otherwise(F.col("text"))
    return docs.join(changed, docs["doc_id"] == changed["_id"], "left").withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects. It learns from the labels beside the documents."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~is_held_out("doc_id")))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5").select("id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("id != component_id").select("id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that was nothing else goes."""
    cut = stored(remove_repeated_passages(docs).where("n_removed > 0").select("id", "text", "n_words", "n_removed"), "cut_texts")
    kept = _without(docs, cut.where("n_removed = n_words").select("id"))
    return _with_text(kept, cut.where("n_removed < n_words"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    findings = stored(scan_secrets(docs).where("is_secret").select("id", "value", "is_secret"), "secrets")
    return redact_secrets(docs, findings).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all tokens in sequences of equal length."""
    return pack_documents(docs, vocabulary_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again by the next stage."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline/{name}")
    return docs
