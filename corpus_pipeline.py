"""Prepare a corpus for training: clean it, then pack it into sequences.

Every stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.decontamination import without_leaks
from granary.llm.jaccard_join import alike_documents
from granary.llm.packing import pack_documents
from granary.llm.secret_scan import mask_secrets
from granary.llm.toxicity import fit_on_folder, without_toxic
from granary.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return without_toxic(docs, fit_on_folder(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates.

    A row that repeats an id goes too; rows without an id stay.
    """
    dropped = alike_documents(docs).where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
