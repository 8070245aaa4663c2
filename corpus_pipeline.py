"""From raw documents to a deduplicated, clean corpus with mixing rates.

The result has the columns of the documents, with their cleaned texts, and the
rate at which a training mix uses each.  Null texts count as empty and come
back as such from line deduplication on; of repeated rows one stays; an empty
table gives an empty result; columns that the stages don't know pass through,
but for one named ``rate``.  Each stage reads what the one before kept.  :func:`run` writes every stage's
result as Parquet under ``spark.checkpoint.dir`` and reads it again, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import decontamination, line_dedup, mixing, near_dup, toxicity
from reelspark.llm.common import read_parquet
from reelspark.llm.queries import LANGUAGE_SHARES
from reelspark.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't call toxic."""
    labels = read_parquet(spark, sf_dir, "labels").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    cleaned = line_dedup.drop_common_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dup.keep_representatives(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_parquet(spark, sf_dir, "benchmark"))


def rate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``rate`` in a mix that has the target shares of languages."""
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_id"), "text", "lang")
    rates = mixing.mix(keyed, keyed, "lang", LANGUAGE_SHARES).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_key"), F.col("rate").alias("_rate"))
    rated = docs.drop("rate").withColumn("_key", key).join(rates, "_key")
    return rated.withColumnRenamed("_rate", "rate").drop("_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", rate_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_parquet(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
