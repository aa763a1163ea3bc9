"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept and the folder of
the tables, and its result is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstream.llm.decontamination import contaminated, index_benchmark
from brewstream.llm.language_id import UNDETERMINED, fit_languages, language_of
from brewstream.llm.line_dedup import WHITE_SPACE, drop_repeated_lines
from brewstream.llm.ngram_join import ngram_components
from brewstream.llm.sentencepiece_codec import default_model_file, encode_documents
from brewstream.llm.storage import stored


def in_small_batches(stage: Callable) -> Callable:
    """A stage whose tasks take 1,000 documents at once, ten times fewer than Spark's default, as texts may be long."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the language found in place of the given one; texts without a clear language go."""
    found = docs.withColumn("lang", language_of(docs, F.col("text"), fit_languages(docs)))
    return found.where((F.col("lang.lang") != UNDETERMINED) & (F.col("lang.score") >= 0.5)).withColumn("lang", F.col("lang.lang"))


@in_small_batches
def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; documents with nothing else go."""
    cleaned = drop_repeated_lines(docs, removed_column="removed lines")
    left = (F.col("removed lines") == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).drop("removed lines")


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, the one with the least id stays."""
    copies = ngram_components(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = contaminated(docs, index_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, default_model_file())


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
