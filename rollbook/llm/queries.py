"""Corpus jobs over a folder of tables: each reads its whole table and returns one row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.byte_pair import decode_ids, encode_texts, vocabulary_path
from rollbook.llm.language_model import score_texts
from rollbook.llm.near_duplicates import near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.page_text import extract_main_text
from rollbook.llm.periodic_runs import find_periodic_runs
from rollbook.llm.repeats import remove_repeated_passages
from rollbook.llm.secret_scan import scan_secrets
from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.token_alignment import align_tokens, piece_vocabulary_path, weigh_links
from rollbook.llm.toxicity import learn_toxicity, score_toxicity
from rollbook.llm.vector_duplicates import vector_duplicates
from rollbook.llm.vector_search import nearest_neighbours
from rollbook.llm.web_archives import read_archives, write_archives
from rollbook.sources.warehouse import run_dir


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that each document loses to earlier documents, and a digest of those it keeps."""
    bound_batches(spark)
    cut = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one kept."""
    groups = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then list the records as the archives have them."""
    path = run_dir(spark, "corpus/archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_archives(spark, path, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training, to measure accuracy on."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = learn_toxicity(documents, labels.where(~is_held_out("doc_id")))
    return score_toxicity(documents, model).select(
        F.col("id").alias("doc_id"), is_held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )


def is_held_out(id_column: str) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates for credentials in all documents, as digests: a report must not repeat the credential."""
    found = scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "path", "name", F.length("value").alias("n_chars"),
        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret",
    )


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text decoded from them."""
    vocabulary = vocabulary_path()
    encoded = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decode_ids(encoded, vocabulary).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequence and the place in it that each piece of a document takes."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(documents, vocabulary_path(), with_ids=False).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    found = nearest_neighbours(vectors, is_query="vec_id % 100 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of each vector, and whether it is the one its group keeps."""
    groups = vector_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all its runs and of the collapsed text."""
    found = find_periodic_runs(documents)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    # Of runs of equal length, the first one; of these, the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("s"), (-r.period).alias("p"))))
    top = found.withColumn("top", longest).withColumn("listed", F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))))
    return top.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("top.s")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.p")).alias("period"),
        F.expr("1000 * top.length div -top.p").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two vocabularies' tokens line up in each document, and how common its links are in all documents."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    aligned = align_tokens(documents, vocabulary_path(), piece_vocabulary_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups").withColumn(
        "row", F.monotonically_increasing_id()), "aligned_tokens")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return kept.drop("links", "times").join(weigh_links(kept), "row", "left").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out of training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = score_texts(documents, ~held_out).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
