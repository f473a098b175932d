"""How many different visitors domains reach over any days, from one small summary per domain and day.

Summaries are sketches that can be merged: the union of some days' sketches estimates the visitors of all
these days, each counted once. So no window reads the log again, and a late or repeated day is renewed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfactor.functions.columns import day_key

PRECISION = 14  # two to this power slots in a sketch: estimates err by 0.8% (standard deviation)
WINDOWS = (1, 7, 28)


def daily_summaries(impressions: DataFrame) -> DataFrame:
    """``day``, ``domain_name`` and the sketch of its ``visitors``."""
    return impressions.groupBy(day_key("ts").cast("long").alias("day"), "domain_name").agg(
        F.hll_sketch_agg("visitor_id", F.lit(PRECISION)).alias("visitors"))


def window_reach(summaries: DataFrame, lengths: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Estimated visitors of each domain, and of all (NULL), in windows of so many calendar days up to each logged day."""
    everything = summaries.groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors")).withColumn("overall", F.lit(True))
    logged = F.broadcast(summaries.select(F.col("day").alias("last_day")).distinct())  # one row a day
    summaries = summaries.withColumn("overall", F.lit(False)).unionByName(everything, allowMissingColumns=True)
    date = F.to_date(F.col("day").cast("string"), "yyyyMMdd")

    def windows_of(n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda ahead: F.struct(
            F.lit(n).alias("days"), F.date_format(F.date_add(date, ahead), "yyyyMMdd").cast("long").alias("last_day")))

    windows = F.explode(F.flatten(F.array(*map(windows_of, lengths))))
    # A day's summary goes to every window that it lies in.
    parts = summaries.select("domain_name", "overall", "visitors", windows.alias("window")).select("*", "window.*").join(logged, "last_day", "left_semi")
    merged = parts.groupBy("domain_name", "overall", "days", "last_day").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("domain_name", "days", "last_day", F.coalesce(F.hll_sketch_estimate("visitors"), F.lit(0)).cast("long").alias("visitors"))
