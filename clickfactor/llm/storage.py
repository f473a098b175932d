"""Intermediate tables and binary files in the shared folder, and how tasks read them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.session import releasing_shuffles, ship_package, work_dir


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Makes this package importable in tasks, and batches small enough for long texts.

    A number of rows to a batch that the session was given stays as it is.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_ROWS) == "10000":  # Spark's default
        spark.conf.set(ARROW_ROWS, "1000")


_stored: list[tuple[DataFrame, str]] = []  # tables written in this run, and the new folder of each


def store(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there.

    Unlike a checkpoint, the table's size is then known when later joins are planned.
    """
    folder = work_dir(df.sparkSession, name)
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(f"{folder}/table")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
    _stored.append((table, folder))
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables that ``store`` returned in this run and that nothing reads any more."""
    for entry in [e for e in _stored if any(e[0] is t for t in tables)]:
        table, folder = entry
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        _stored.remove(entry)


@contextmanager
def stored_tables() -> Iterator[list[DataFrame]]:
    """Lists the tables that ``store`` writes inside the block, once the block ends."""
    before, made = len(_stored), []
    yield made
    made += [table for table, _ in _stored[before:]]


def open_folder(uri: str):
    """The pyarrow file system of a folder (local, HDFS or object store) and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def slices(frames: Iterable[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The frames in smaller ones, so that a task's working memory stays small."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def broadcast_if_small(df: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """Marks rows for broadcast if they measure no more than ``limit`` bytes; otherwise Spark plans the join by itself."""
    texts = [F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    size = df.agg(sum(texts, F.count("*") * 8 * len(df.columns))).first()[0]
    return F.broadcast(df) if size <= limit else df
