"""The corpus operations applied to whole tables: each function takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewstream.llm.centroid_clusters import cluster_vectors
from brewstream.llm.decontamination import contaminated, index_benchmark
from brewstream.llm.language_id import fit_languages, language_of
from brewstream.llm.line_dedup import drop_repeated_lines
from brewstream.llm.ngram_join import ngram_components
from brewstream.llm.quality_classifier import fit_quality, quality_of
from brewstream.llm.quality_rules import apply_quality_rules
from brewstream.llm.repeated_passages import repeated_passages
from brewstream.llm.sampling import at_most
from brewstream.llm.sentencepiece_codec import default_model_file, encode_documents
from brewstream.llm.simhash_groups import simhash_groups
from brewstream.llm.toxicity import fit_toxicity, toxicity_of

TRAINING_ROWS = 20_000  # of each kind, at most: what a classifier learns from


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct four-word runs."""
    return ngram_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, threshold="0.85")


def _held_out(parts: int, remainder: int) -> Column:
    """Whether a document is kept from training: its id's checksum leaves this remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", _held_out(3, 1))
    found = language_of(documents, F.col("text"), fit_languages(documents.where("not held_out")))
    return documents.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, an earlier line."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules.

    ``base_failed`` marks documents that are too short or mostly repeat themselves.
    """
    judged = apply_quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "quality.*")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("kept")).alias("kept"), "n_lines", "n_stop_words", "failed")


def _scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return documents.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def _training_ids(documents: DataFrame) -> DataFrame:
    """Ids of documents to learn from.  A sample is chosen among them first, so that only its texts are fetched."""
    return documents.where("not held_out and text is not null").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from trusted documents among three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", _held_out(4, 2))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("labelled_good"))
    kinds = _training_ids(documents).join(labels, "doc_id", "left").select("doc_id", F.coalesce("labelled_good", F.lit(False)).alias("trusted"))
    training = documents.select("doc_id", "text").join(F.broadcast(at_most(kinds, TRAINING_ROWS, "doc_id", "trusted")), "doc_id")
    return _scored(documents, quality_of(documents, F.col("text"), fit_quality(training, F.col("trusted"))), 0.7)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", _held_out(5, 0))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    kinds = _training_ids(documents).join(labels, "doc_id")
    training = documents.select("doc_id", "text").join(F.broadcast(at_most(kinds, TRAINING_ROWS, "doc_id")), "doc_id")
    return _scored(documents, toxicity_of(documents, F.col("text"), fit_toxicity(training)), 0.5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return contaminated(documents, index_benchmark(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def passages_in_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and whether they decode to its text."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model_file())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word runs differ in at most two bits."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embedding vectors, with each one's share of the summed squared distances."""
    members, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # one row a cluster
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",").cast("binary"), 256)
    clusters = inertia.join(centroids.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
