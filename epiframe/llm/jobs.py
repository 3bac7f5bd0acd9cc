"""The corpus jobs with their production settings, each over a folder's whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.decontamination import find_contained_items
from epiframe.llm.language_model import score_texts
from epiframe.llm.licenses import find_license_notices
from epiframe.llm.near_duplicates import near_duplicates
from epiframe.llm.packing import pack_documents
from epiframe.llm.repeated_passages import remove_repeated_passages
from epiframe.llm.sharding import shard_documents, text_order
from epiframe.llm.similar_vectors import similar_vectors
from epiframe.llm.text_search import search_documents
from epiframe.llm.toxicity import Model, fit_toxicity, toxicity_score
from epiframe.llm.url_rules import judge_urls, path_of

SHARDS = 24
#: Which addresses are allowed or blocked whatever the labels say, by host and path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts an id belongs to, by the CRC-32 of its text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labels outside fold 0 of 5, which stays for measuring."""
    return fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it is predicted toxic (0.5 or more)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = toxicity_score(spark, toxicity_model(docs, read_corpus_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: four fifths or more of its runs of five words."""
    return find_contained_items(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: a Jaccard similarity of 0.8 or more on runs of two words."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1,024 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), capacity=1024, end_id=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dimensions = {
        "length": F.log2(F.octet_length(F.coalesce("text", F.lit(""))) + 8),
        "language": text_order("lang"),
        "source": text_order("source"),
    }
    placed = shard_documents(docs, dimensions, shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to others with a cosine of 0.95 or more, and its group."""
    return similar_vectors(read_corpus_table(spark, data_dir, "embeddings"), cosine=0.95)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked. Labels of low quality or toxicity count as bad.

    A page shows the document whose id ends its path, as in ``/en/12.html``, and has that document's label.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels")
    shown = pages.select("page_id", F.regexp_extract(path_of("url"), r"/([0-9]+)(\.html)?/?$", 1).try_cast("long").alias("doc_id"))
    bad = shown.join(labels, "doc_id").select("page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages, bad, URL_RULES)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its differences from the standard wording."""
    return find_license_notices(read_corpus_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, by a model of the documents outside fold 0 of 10."""
    held_out = fold("doc_id", 10) == 0
    scored = score_texts(read_corpus_table(spark, data_dir, "documents"), ~held_out, context=F.col("lang"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, and what is left of it without passages of 50 words that an earlier document holds."""
    kept = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"), size=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"), k=10)
