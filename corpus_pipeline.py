"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept.  All but the last return documents with the
columns they came with; the last one returns where each piece of a document lies in the
packed sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import exact_dedup, language_id, near_dedup, packing
from clinicflow.llm.common import shared_folder, table


def tell_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, which have no language, and set that of all others."""
    return language_id.with_languages(docs, language_id.fit_on_documents(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the remaining documents into training sequences of one language each."""
    pieces = packing.pack_documents(docs, packing.read_tokenizer(), label=F.col("lang"))
    return pieces.withColumnRenamed("label", "lang")


STAGES = [
    ("language_id", tell_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
