"""Which factors, alone and in pairs, get keywords clicked more or less than their position explains.

The report is a cube over pairs of factors, pruned by support: a pair of values can only
occur often if both values do. So single values are counted first, and then only
pairs of frequent values are grouped. Frequent values are numbered; what is
shuffled for a pair is two numbers, not two texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfactor.functions.columns import ratio
from clickfactor.operators.layout import broadcast_within, distinct_rows
from clickfactor.session import cut_lineage

FACTORS = ["browser_id", "canonical_url_hash", "country_code", "device_id", "hour_id", "kid", "kwd_category_id", "metro_code", "os_id",
           "url_category_id"]


def with_expected_clicks(rows: DataFrame, position: str = "kwp", clicked: str = "is_keyword_clicked") -> DataFrame:
    """Adds ``expected``, the click rate of all rows at the same position."""
    rates = rows.groupBy(F.col(position).alias("at")).agg((F.sum(clicked) / F.count("*")).alias("expected"))
    return rows.join(broadcast_within(rates), F.col(position).eqNullSafe(F.col("at"))).drop("at")


def _measures() -> list[Column]:
    return [F.count("*").alias("impressions"), F.sum("clicked").cast("long").alias("clicks"), F.sum("expected").alias("expected_clicks")]


def click_factors(impressions: DataFrame, factors: list[str] = FACTORS, more_than: int = 1000) -> DataFrame:
    """One row per value, and per pair of values of two factors, that more than ``more_than`` distinct rows have.

    ``expected_clicks`` is what the rows' positions alone would get, and ``lift``
    how many times as many clicks there were. NULL is a value like any other.
    """
    factors = sorted(factors)
    narrow = distinct_rows(impressions, [*factors, "kwp", "is_keyword_clicked"])
    rows = cut_lineage(with_expected_clicks(cut_lineage(narrow)).select(
        *[F.col(f).cast("string").alias(f) for f in factors], F.col("is_keyword_clicked").alias("clicked"), "expected"))

    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])).alias("cell")
    values = rows.select(cells, "clicked", "expected").groupBy("cell").agg(*_measures()).where(F.col("impressions") > more_than)
    # Stored, so that the numbers stay the same for every reader.
    values = cut_lineage(values.select("cell.*", "impressions", "clicks", "expected_clicks", F.monotonically_increasing_id().alias("code")))

    def coded(rows: DataFrame, factor: str) -> DataFrame:
        """Replaces a factor's values by their numbers, NULL for rare ones."""
        frequent = values.where(F.col("factor") == factor).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        return rows.join(broadcast_within(frequent), F.col(factor).eqNullSafe(F.col("_value")), "left").withColumn(factor, F.col("_code")).drop("_value", "_code")

    pairs = F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.col(a).alias("a"), F.col(b).alias("b")))
                      for a, b in combinations(factors, 2)])
    frequent = reduce(coded, factors, rows).select(F.explode(F.array_compact(pairs)).alias("pair"), "clicked", "expected")
    grouped = frequent.groupBy("pair").agg(*_measures()).where(F.col("impressions") > more_than)
    names = broadcast_within(values.select("code", "factor", "value"))
    first, second = (names.toDF("code", f"factor_{x}", f"value_{x}") for x in "ab")
    named = grouped.join(first, F.col("pair.a") == first["code"]).drop("code").join(second, F.col("pair.b") == second["code"])

    missing = F.lit(None).cast("string")
    single = values.select(F.col("factor").alias("factor_a"), F.col("value").alias("value_a"), missing.alias("factor_b"), missing.alias("value_b"),
                           "impressions", "clicks", "expected_clicks")
    return single.unionByName(named.select(*single.columns)).withColumn("lift", ratio("clicks", "expected_clicks"))
