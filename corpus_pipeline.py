"""Prepares a folder's documents for training: toxic ones, near copies and benchmark leaks go; the rest is packed.

Each stage takes the documents that the one before kept. ``run`` stores every
stage's result as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.decontamination import find_contained_items
from epiframe.llm.jobs import read_corpus_table, toxicity_model
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.packing import pack_documents
from epiframe.llm.toxicity import toxicity_score
from epiframe.sources.scratch import ScratchTables

ROW = "_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.5."""
    score = toxicity_score(spark, toxicity_model(docs, read_corpus_table(spark, data_dir, "labels")))
    return docs.where(score("text") < 0.5)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Store the documents with a unique key for each row, as ids may be missing or repeated."""
    return ScratchTables(spark, "keyed-documents").save(docs.withColumn(ROW, F.monotonically_increasing_id()), "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with a similarity of 0.8 or more on runs of five words.

    That is the one with the smallest id; one without an id stays only if none in its group has one.
    """
    docs = with_row_keys(spark, docs)
    groups = near_duplicates(docs, id_col=ROW, shingle_words=5, percent=80).select(ROW, "component_id")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))[ROW]
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias(ROW))
    return docs.join(kept.select(ROW), ROW, "left_semi").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    docs = with_row_keys(spark, docs)
    leaks = find_contained_items(docs, read_corpus_table(spark, data_dir, "benchmark"), id_col=ROW)
    return docs.join(leaks.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 1,024."""
    return pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    scratch = ScratchTables(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
