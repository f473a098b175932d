"""The impression log stored by day and in buckets of views.

Labelling needs the log collapsed and grouped by view. This table keeps it so: a
day's rows are collapsed and dealt to buckets once, when the day is added. Every
later job joins them with clicks bucket by bucket, and doesn't shuffle the log again.

Rows without a view can't earn an ad click and would all fall into one bucket, so
they lie in a table of their own without buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.operators.attribution import COLLAPSE_KEYS, attribute_clicks, collapse_impressions, count_clicks

DAY = "stats_date"
VIEWS_AT_ONCE = 2_000_000  # rows of a bucket on one day, about


class ViewLog:
    """Catalog tables ``name`` and ``name_unviewed`` over files in ``folder``.

    The number of buckets is set when the first days are added, by their rows, unless it is given.
    Later applications find the tables if the session's catalog is a lasting one.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int | None = None):
        self.spark, self.name, self.unviewed, self.folder, self.buckets = spark, name, f"{name}_unviewed", folder.rstrip("/"), buckets

    def add_days(self, impressions: DataFrame) -> None:
        """Stores all days of the given rows; days that the table has already are replaced."""
        rows = collapse_impressions(impressions)
        viewed = rows.where("view_id is not null")
        if not self.spark.catalog.tableExists(self.name):
            if self.buckets is None:
                days = impressions.groupBy(F.floor(F.col("ts") / 100)).count().agg(F.max("count")).first()[0] or 0
                self.buckets = max(self.spark.sparkContext.defaultParallelism, -(-days // VIEWS_AT_ONCE))
            self._create(rows)
        columns = self.spark.table(self.name).columns
        # As many tasks as buckets, dealt in the same way, so that each bucket of a day is one file.
        self._replace(viewed.select(*columns).repartition(self._bucket_count(), "view_id"), self.name)
        self._replace(rows.where("view_id is null").select(*columns), self.unviewed)

    def _bucket_count(self) -> int:
        described = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").where("col_name = 'Num Buckets'").first()
        return int(described["data_type"])

    def _create(self, rows: DataFrame) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        for name, clustered in ((self.name, f"CLUSTERED BY (view_id) SORTED BY (view_id) INTO {self.buckets} BUCKETS"), (self.unviewed, "")):
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({DAY}) {clustered} LOCATION '{self.folder}/{name}'")

    def _replace(self, rows: DataFrame, table: str) -> None:
        rows.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)

    def read(self, table: str, d1: int | None = None, d2: int | None = None) -> DataFrame:
        rows = self.spark.table(table).select(*COLLAPSE_KEYS, "keyword_impression", "kwd_click")
        return rows if d1 is None or d2 is None else rows.where(F.col(DAY).between(str(d1), str(d2)))

    def labelled(self, clicks: DataFrame, click_status: DataFrame, d1: int | None = None, d2: int | None = None) -> DataFrame:
        """Impressions of clicked views on the given days, with their valid ad clicks."""
        counts = count_clicks(clicks, click_status, d1, d2)
        return attribute_clicks(self.read(self.name, d1, d2), counts, self.read(self.unviewed, d1, d2))
