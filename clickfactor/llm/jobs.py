"""The text and vector operators applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.llm import (decontamination, importance, language_model, lsh_forest, mixing, neighbours, ngram_join, page_text, toxicity,
                             vector_codes, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A row's fold, by the checksum of its id written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.ToxicityModel:
    """A model of ``labels.toxic`` from all folds but fold 0 of 5, over the given or all documents."""
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    labels = labels.where((_fold("id", 5) != 0) & F.col("label").isNotNull()).dropDuplicates(["id"])
    texts = (_table(spark, folder, "documents") if docs is None else docs).select("doc_id", "text")
    return toxicity.fit(texts, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document; fold 0 of 5 is held out of training."""
    scored = toxicity.score(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 1, 2, 3 in turn."""
    plan = mixing.systematic_copies(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = page_text.extract_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives that hold it."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and the place."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(rows, rows.where(F.col("id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; fold 2 of 7 is held out of the counts."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 7) == 2
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four parts for every embedding, and how much it loses."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all longer documents that most resembles the benchmark, drawn at random by importance."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents by an LSH forest, similar in 0.85 or more of their 3-word shingles; one of each is kept."""
    groups = lsh_forest.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
