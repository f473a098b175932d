"""Enrichment of labelled impressions into the 33-column keyword feature table.

Adds the template's keyword count, the page category name and the
position-bias weight, regroups to one row per feature key, then adds page and
keyword performance totals and assigns each domain a size-balanced chunk.

Plan notes: templates, position bias and the taxonomy are fixed-size
dimensions and are broadcast. The totals depend on the page and the keyword
alone, so they are joined after the regroup: fewer rows meet them, and no later
grouping keeps adaptive execution from splitting a frequent page or keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfactor.functions.columns import lookup_key, position_weight
from clickfactor.operators.attribution import scan_days

# The 22 keys of one feature row, in output order (without the measures).
FEATURE_KEYS = [
    "creative_id", "country_code", "metro_code", "keyword_count", "kid", "kwt", "kbc",
    "domain_name", "browser_id", "device_id", "os_id", "url_category", "kwd_category_id",
    "view_id", "hour_id", "canonical_url_hash", "trim_url", "http_referer", "kwp",
    "external_call_bit", "global_bucket_id", "stats_date",
]

# The 33 stored columns of the feature table, in order.
FEATURE_COLUMNS = [
    "creative_id", "country_code", "metro_code", "keyword_count", "kid", "kwt", "kbc",
    "domain_name", "browser_id", "device_id", "os_id", "url_category", "kwd_category_id",
    "view_id", "hour_id", "canonical_url_hash", "trim_url", "http_referer", "kwp", "weight",
    "keyword_impression", "kwd_click", "ad_click", "url_tot_imp", "url_tot_conv",
    "url_total_revenue", "kwd_tot_imp", "kwd_tot_conv", "kwd_total_revenue", "global_bucket_id",
    "external_call_bit", "stats_date", "chunk_no",
]

TEMPLATE_KEYS = ["page_type_id", "template_size_id", "keyword_count", "template_position"]

DEFAULT_CHUNKS = 50


def stats_totals(stats: DataFrame, key: str, d1: int | None = None,
                 d2: int | None = None) -> DataFrame:
    """Sums of impressions, conversions and revenue per ``key`` over days ``d1..d2``.

    Revenue ignores NULLs and is NULL when all are NULL. Repeated rows are all summed.
    """
    return (scan_days(stats, d1, d2)
            .groupBy(key)
            .agg(F.sum("scaled_impression").alias("impressions"),
                 F.sum("conversion").cast("long").alias("conversions"),
                 F.sum("revenue").alias("revenue")))


def page_totals(stats: DataFrame, d1: int | None = None, d2: int | None = None) -> DataFrame:
    return stats_totals(stats, "canonical_hash", d1, d2)


def keyword_totals(stats: DataFrame, d1: int | None = None, d2: int | None = None) -> DataFrame:
    return stats_totals(stats, "keyword_id", d1, d2)


def category_names(categories: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs of the taxonomy (a fixed-size dimension)."""
    return categories.select("category_id", "category_name").distinct()


def attach_template(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join on the template page id read as an integer; unknown ids give NULLs."""
    t = F.broadcast(templates.select(F.col("page_id").alias("_tpl_id"), *TEMPLATE_KEYS))
    return (df.withColumn("_tpl_id", lookup_key("template_page_id"))
            .join(t, "_tpl_id", "left").drop("_tpl_id"))


def attach_position_bias(df: DataFrame, bias: DataFrame, position: str = "kwp") -> DataFrame:
    """Adds ``weight = 1 / (1 + score)`` of the matching bias row (1 when there is none)."""
    b = F.broadcast(bias.select(*TEMPLATE_KEYS, F.col("keyword_position_id").alias(position),
                                "score").dropDuplicates(TEMPLATE_KEYS + [position]))
    return (df.join(b, TEMPLATE_KEYS + [position], "left")
            .withColumn("weight", position_weight("score")).drop("score"))


def page_category_names(url_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Per page, the distinct names of its non-null mapped categories (NULL for unknown ids)."""
    names = F.broadcast(category_names(categories))
    mapped = (url_categories.where(F.col("url_category_id").isNotNull())
              .select("canonical_url_hash", "url_category_id").distinct())
    return (mapped.join(names, mapped["url_category_id"] == names["category_id"], "left")
            .select("canonical_url_hash", F.col("category_name").alias("_mapped_name"),
                    F.col("url_category_id").alias("_mapped_id"), F.lit(True).alias("_mapped")))


def resolve_url_category(df: DataFrame, url_categories: DataFrame, categories: DataFrame,
                         keep_id: bool = False) -> DataFrame:
    """Adds ``url_category``: the name of each mapped category of the page, else of the logged id.

    A page with several mapped categories yields one row per distinct name, as
    the warehouse lookup does. The logged id's names count only for unmapped pages.
    """
    per_page = page_category_names(url_categories, categories)
    if not keep_id:
        per_page = per_page.drop("_mapped_id").distinct()
    names = F.broadcast(category_names(categories).select(
        F.col("category_id").alias("_logged_id"), F.col("category_name").alias("_logged_name")))
    out = (df.join(per_page, "canonical_url_hash", "left")
           .join(names, F.col("_mapped").isNull() & (F.col("url_category_id") == F.col("_logged_id")), "left")
           .withColumn("url_category",
                       F.when(F.col("_mapped"), F.col("_mapped_name"))
                       .otherwise(F.col("_logged_name"))))
    if keep_id:
        out = out.withColumn("resolved_category_id",
                             F.when(F.col("_mapped"), F.col("_mapped_id"))
                             .otherwise(F.col("url_category_id")))
        out = out.drop("_mapped_id")
    return out.drop("_mapped", "_mapped_name", "_logged_id", "_logged_name")


def enrich_impressions(labelled: DataFrame, templates: DataFrame, bias: DataFrame,
                       url_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Template, page category and position weight, before the regroup."""
    with_tpl = attach_template(labelled, templates)
    weighted = attach_position_bias(with_tpl, bias)
    return (resolve_url_category(weighted, url_categories, categories)
            .withColumnRenamed("referer", "http_referer"))


def attach_performance(df: DataFrame, url_perf: DataFrame, kwd_perf: DataFrame) -> DataFrame:
    """Adds three page totals and three keyword totals; misses stay NULL."""
    u = url_perf.select(F.col("canonical_hash").alias("canonical_url_hash"),
                        F.col("impressions").alias("url_tot_imp"),
                        F.col("conversions").alias("url_tot_conv"),
                        F.col("revenue").alias("url_total_revenue"))
    k = kwd_perf.select(F.col("keyword_id").alias("kid"),
                        F.col("impressions").alias("kwd_tot_imp"),
                        F.col("conversions").alias("kwd_tot_conv"),
                        F.col("revenue").alias("kwd_total_revenue"))
    return df.join(u, "canonical_url_hash", "left").join(k, "kid", "left")


def regroup_features(enriched: DataFrame) -> DataFrame:
    """One row per feature key: distinct impressions, summed clicks and the mean weight."""
    return (enriched.groupBy(*FEATURE_KEYS)
            .agg(F.avg("weight").alias("weight"),
                 F.sum("keyword_impression").cast("long").alias("keyword_impression"),
                 F.sum("kwd_click").cast("long").alias("kwd_click"),
                 F.sum("ad_click").cast("long").alias("ad_click")))


def totals_before(stats: DataFrame, rows: DataFrame, stats_key: str, key: str, prefix: str) -> DataFrame:
    """Per ``key`` and ``stats_date`` of the rows: the three totals of all earlier days, NULL without any.

    Statistics and wanted dates are reduced to a row per key and day first, so
    the window of the most frequent key holds no more than a few rows per day.
    """
    names = {"scaled_impression": f"{prefix}_tot_imp", "conversion": f"{prefix}_tot_conv",
             "revenue": f"{prefix}_total_revenue"}
    daily = (stats.where(F.col(stats_key).isNotNull())
             .groupBy(F.col(stats_key).alias(key), F.col("stats_day").cast("long").alias("_day"))
             .agg(*[F.sum(c).alias(name) for c, name in names.items()]))
    wanted = (rows.where(F.col(key).isNotNull()).select(key, "stats_date").distinct()
              .withColumn("_day", F.col("stats_date").cast("long")))
    earlier = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(name).over(earlier).alias(name) for name in names.values()]
    return (daily.unionByName(wanted, allowMissingColumns=True).select(key, "stats_date", *sums)
            .where(F.col("stats_date").isNotNull())
            .withColumn(f"{prefix}_tot_conv", F.col(f"{prefix}_tot_conv").cast("long")))


def domain_chunks(rows: DataFrame, chunks: int = DEFAULT_CHUNKS, key: str = "domain_name") -> DataFrame:
    """``chunk_no = ceil(chunks * cumulative rows / total rows)`` in ascending domain order.

    The running sum runs over the per-domain counts, one row per domain, so the
    single ordered window never sees fact rows. NULL sorts first.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col(key).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    return (counts
            .withColumn("_cum", F.sum("rows").over(order))
            .withColumn("_total", F.sum("rows").over(whole.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("chunk_no", F.ceil(F.col("_cum") * F.lit(chunks) / F.col("_total"))
                        .cast("long"))
            .select(key, "rows", "chunk_no"))


def assign_chunks(rows: DataFrame, chunks: int = DEFAULT_CHUNKS, key: str = "domain_name") -> DataFrame:
    """Adds ``chunk_no`` to every row, matching NULL domains to the NULL domain's chunk."""
    per_domain = domain_chunks(rows, chunks, key).select(F.col(key).alias("_dk"), "chunk_no")
    return (rows.join(per_domain, rows[key].eqNullSafe(per_domain["_dk"]), "left")
            .drop("_dk"))
