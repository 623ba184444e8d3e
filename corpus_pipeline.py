"""Prepare a folder's documents for training: filter, deduplicate, decontaminate, mask and encode them.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
before the next stage reads it. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.llm import bpe, contamination, copies, privacy, quality
from starmend.sources.locations import new_run_folder
from starmend.sources.tables import read_parquet_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-copies."""
    return copies.drop_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_parquet_table(spark, folder, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    return privacy.mask_private(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts, with a digest of what they decode to."""
    encoded = bpe.encode_documents(docs)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("near-copies", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_parquet_table(spark, folder, "documents")
    for _, stage in STAGES:
        target = new_run_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
