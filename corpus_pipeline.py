"""Prepares a training corpus from raw documents, in stages.

Toxic documents go first, then all but one of each group of near copies, then
documents that contain benchmark items. What is left is sampled so that each
source has its share of the words. Every stage is written before the next one starts,
which first removes the tables that the one before worked with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from clickfactor.llm import decontamination, jobs, mixing, ngram_join, toxicity
from clickfactor.llm.storage import discard, store, stored_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_work_tables: list[DataFrame] = []  # of the last stage; its result needs them until it is written


def after_written_stage(stage: Stage) -> Stage:
    """The stage, which first removes the work tables of the stage that ran before."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        discard(*_work_tables)
        _work_tables.clear()
        with stored_tables() as made:
            result = stage(spark, docs, folder)
        _work_tables.extend(made)
        return result

    return run_stage


@after_written_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that a model of the labelled ones scores below 0.5."""
    return toxicity.keep_clean(docs, jobs.toxicity_model(spark, folder, docs))


@after_written_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the smallest id of each group; documents link at 0.8 or more of their 5-word shingles."""
    return ngram_join.keep_one(docs, words=5, percent=80)


@after_written_stage
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that contain no benchmark item, edited copies included."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


@after_written_stage
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources weigh 1, 2, 3 in turn; ``copy`` numbers the repeats."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_copies", drop_benchmark_copies),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
