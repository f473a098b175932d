"""Tables that belong together and are replaced together, in named versions.

A version has two folders of tables. A new run writes into the one that readers don't
use, and then makes an empty file that names the run. That file is the switch: creating one is a single step
on every file system, so a reader finds the old tables or the new ones, complete, at any
moment. A run that stops midway makes no such file; the next run writes over what it left.

Replaced tables go right after the switch if the same object wrote them, and otherwise
when the next run writes over them. One run of a version may write at a time, and it has to write all of its tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Run:
    """Writes the tables of one run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores a table and returns it as stored, for the tables that build on it."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: set[str] = set()

    def _path(self, path: str) -> tuple:
        """The path and its file system, local or shared."""
        out = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return out, out.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def latest_run(self, version: str) -> int:
        """The number of the last finished run, 0 if there is none."""
        path, files = self._path(f"{self.root}/{version}/finished")
        return max((int(f.getPath().getName()) for f in files.listStatus(path)), default=0) if files.exists(path) else 0

    def _folder(self, version: str, run: int) -> str:
        return f"{self.root}/{version}/tables-{run % 2}"

    def read(self, version: str, name: str) -> DataFrame:
        run = self.latest_run(version)
        if not run:
            raise LookupError(f"version {version} has no finished run")
        return self.spark.read.parquet(f"{self._folder(version, run)}/{name}")

    @contextmanager
    def new_run(self, version: str) -> Iterator[Run]:
        """Switches the version to the tables written inside the block, unless it raises."""
        last = self.latest_run(version)
        folder, replaced = self._folder(version, last + 1), self._folder(version, last)
        yield Run(self.spark, folder)
        path, files = self._path(f"{self.root}/{version}/finished/{last + 1:08d}")
        files.create(path, False).close()
        self._written.add(folder)
        if last and replaced in self._written:
            path, files = self._path(replaced)
            files.delete(path, True)
            self._written.remove(replaced)
