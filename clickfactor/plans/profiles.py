"""Named profiling, audit and extract jobs over a folder of source tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfactor.functions.columns import confidence_class, ratio, valid_category
from clickfactor.operators import audits, factors, profiling, reach
from clickfactor.operators.enrichment import domain_chunks, stats_totals
from clickfactor.operators.layout import dense_index
from clickfactor.session import cut_lineage, work_dir
from clickfactor.sources.store import CORRUPT, overwrite_partitions, read_delimited, write_delimited
from clickfactor.sources.tables import IMPRESSION_COLUMNS, Tables

LOG = logging.getLogger(__name__)

# Impression-support threshold of the extract and the minimum-support filter.
MIN_SUPPORT = 1000
EXTRACT_LIMIT = 100000
BAND_START, BAND_STOP = 151, 160


def click_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.click_validity(t.ad_clicks, t.click_status)


def orphan_click_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.orphan_clicks(t.ad_clicks, t.click_status, t.impressions)


def duplicate_impression_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_rows(Tables(spark, folder).impressions)


def click_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.click_delays(t.ad_clicks, t.click_status, t.impressions)


def daily_keyword_ctr(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.daily_keyword_ctr(t.impressions, t.ad_clicks, t.click_status)


def click_factor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of every frequent factor value and pair of values beside what their positions explain."""
    return factors.click_factors(Tables(spark, folder).impressions)


def position_ctr_by_template(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.position_ctr_by_template(t.impressions, t.page_templates, t.position_bias)


def approx_distinct_visitors_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    imp = Tables(spark, folder).impressions
    return profiling.approx_distinct(imp, "domain_name", "visitor_id", name="visitors")


def renew_summaries(impressions: DataFrame, path: str) -> None:
    """Stores the visitor summaries of the days that the rows hold, and leaves all other days as they are."""
    overwrite_partitions(reach.daily_summaries(impressions), path, ["day"])


def visitor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors of each domain, and of all, in windows of 1, 7 and 28 days, from stored daily summaries."""
    path = os.path.join(work_dir(spark, "visitor-summaries"), "days")
    renew_summaries(Tables(spark, folder).impressions, path)
    return reach.window_reach(spark.read.schema("domain_name string, visitors binary, day long").parquet(path))


def approx_daily_impression_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    stats = Tables(spark, folder).daily_stats
    q = profiling.approx_quantiles(stats, "stats_day", "scaled_impression", [0.5, 0.9])
    return q.select("stats_day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "rows")


def heavy_hitter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords with at least 0.5% of all impression rows."""
    return profiling.heavy_hitters(Tables(spark, folder).impressions, "kid", 0.005)


def keyword_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    imp = Tables(spark, folder).impressions
    return profiling.value_counts(imp, "kwt").select("kwt", "count", "share", "rank")


def view_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.size_distribution(Tables(spark, folder).impressions, "view_id")


def column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_counts(Tables(spark, folder).impressions, IMPRESSION_COLUMNS)


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(Tables(spark, folder).impressions, IMPRESSION_COLUMNS)


def _totals(t: Tables, key: str, prefix: str) -> DataFrame:
    return stats_totals(t.daily_stats, key).select(
        F.col(key).alias("_key"), F.col("impressions").alias(f"{prefix}_tot_imp"),
        F.col("conversions").alias(f"{prefix}_tot_conv"), F.col("revenue").alias(f"{prefix}_tot_rev"))


def conversion_click_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the page conversion rate with a row's keyword click."""
    t = Tables(spark, folder)
    per_page = (t.impressions.groupBy("canonical_url_hash", "is_keyword_clicked")
                .agg(F.count(F.lit(1)).alias("w")))
    pages = _totals(t, "canonical_hash", "url")
    table = (per_page.join(pages, per_page["canonical_url_hash"] == pages["_key"], "left")
             .select(ratio("url_tot_conv", "url_tot_imp").alias("x"),
                     F.col("is_keyword_clicked").alias("y"), "w"))
    return profiling.weighted_correlations(table, [("x", "y")], "w").select("r", "n")


NUMERIC_MEASURES = ["kwp", "is_keyword_clicked", "url_tot_imp", "url_tot_conv", "kwd_tot_imp",
                    "kwd_tot_conv"]


def numeric_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlation of the per-row numeric measures (36 ordered pairs)."""
    t = Tables(spark, folder)
    grouped = (t.impressions.groupBy("canonical_url_hash", "kid", "kwp", "is_keyword_clicked")
               .agg(F.count(F.lit(1)).alias("w")))
    pages = _totals(t, "canonical_hash", "url")
    kwds = _totals(t, "keyword_id", "kwd")
    table = (grouped.join(pages, grouped["canonical_url_hash"] == pages["_key"], "left").drop("_key")
             .join(kwds, grouped["kid"] == kwds["_key"], "left").drop("_key"))
    pairs = [(a, b) for a in NUMERIC_MEASURES for b in NUMERIC_MEASURES]
    return profiling.weighted_correlations(table, pairs, "w")


def quality_features(spark: SparkSession, folder: str) -> DataFrame:
    """Page and keyword quality, conversion rate and confidence class per (page, keyword)."""
    t = Tables(spark, folder)
    pairs = t.impressions.select("canonical_url_hash", "kid").distinct()
    pages = _totals(t, "canonical_hash", "url")
    kwds = _totals(t, "keyword_id", "kwd")
    joined = (pairs.join(pages, pairs["canonical_url_hash"] == pages["_key"], "left").drop("_key")
              .join(kwds, pairs["kid"] == kwds["_key"], "left").drop("_key"))
    return joined.select(
        "canonical_url_hash", "kid",
        ratio("url_tot_rev", "url_tot_imp").alias("url_qual"),
        ratio("url_tot_conv", "url_tot_imp").alias("url_cr"),
        confidence_class("url_tot_imp").alias("url_conf_class"),
        ratio("kwd_tot_rev", "kwd_tot_imp").alias("kwd_qual"),
        ratio("kwd_tot_conv", "kwd_tot_imp").alias("kwd_cr"),
        confidence_class("kwd_tot_imp").alias("kwd_conf_class"))


def supported_rows(t: Tables, url_min: float, kwd_min: float, impressions: DataFrame | None = None) -> DataFrame:
    """Impression rows whose page and keyword totals both exceed the thresholds."""
    imp = t.impressions if impressions is None else impressions
    pages = _totals(t, "canonical_hash", "url").where(F.col("url_tot_imp") > url_min)
    kwds = _totals(t, "keyword_id", "kwd").where(F.col("kwd_tot_imp") > kwd_min)
    return (imp.join(pages.select("_key", "url_tot_imp"),
                     imp["canonical_url_hash"] == pages["_key"], "inner").drop("_key")
            .join(kwds.select("_key", "kwd_tot_imp"), imp["kid"] == kwds["_key"], "inner").drop("_key"))


def min_support_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supported_rows(t, MIN_SUPPORT, MIN_SUPPORT).select(
        "view_id", "kid", "kwp", "canonical_url_hash", "url_tot_imp", "kwd_tot_imp")


def extract_slice(t: Tables, chunk: int, domain: str, min_imp: float = MIN_SUPPORT,
                  limit: int = EXTRACT_LIMIT, path: str | None = None) -> DataFrame:
    """At most ``limit`` supported rows of one domain of one chunk, in view and position order.

    The domain filter reaches the Parquet scan; the chunk is checked on the
    per-domain counts, so no other domain's rows are read beyond the
    one-column count. Every task would hand ``limit`` rows to the one that merges
    them, so rows of views beyond the last one needed are dropped before.
    """
    chunk_of = (domain_chunks(t.impressions)
                .where((F.col("domain_name") == F.lit(domain)) & (F.col("chunk_no") == F.lit(chunk)))
                .select(F.col("domain_name").alias("_d"), "chunk_no"))
    rows = t.impressions.where(F.col("domain_name") == F.lit(domain))
    kept = supported_rows(t, min_imp, min_imp, rows).join(
        F.broadcast(chunk_of), F.col("domain_name") == F.col("_d"), "inner").drop("_d")
    last = dense_index(kept.select("view_id"), ["view_id"]).where(F.col("row_id") == limit - 1).first()
    if last is not None:
        kept = kept.where(F.col("view_id").isNull() | (F.col("view_id") <= F.lit(last["view_id"])))
    order = ["view_id", "kwp"] + [c for c in IMPRESSION_COLUMNS if c not in ("view_id", "kwp")]
    out = (kept.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(limit)
           .select("view_id", "kid", "kwp", "ts", "canonical_url_hash", "domain_name",
                   "url_tot_imp", "kwd_tot_imp", "chunk_no"))
    if path is not None:
        write_delimited(out, path, sep="~")
    return out


def largest_domain(t: Tables) -> tuple[str, int]:
    """The domain with the most impression rows (ties: smallest name) and its chunk."""
    row = (domain_chunks(t.impressions).where(F.col("domain_name").isNotNull())
           .orderBy(F.desc("rows"), F.asc("domain_name")).select("domain_name", "chunk_no").first())
    return row["domain_name"], int(row["chunk_no"])


def domain_chunk_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The extract of the busiest domain in its chunk, also written as a '~'-separated file."""
    t = Tables(spark, folder)
    domain, chunk = largest_domain(t)
    path = os.path.join(work_dir(spark, "extract"), "slice")
    return extract_slice(t, chunk, domain, path=path)


def text_roundtrip(df: DataFrame, path: str, sep: str = "~") -> tuple[DataFrame, DataFrame]:
    """Writes ``df`` as delimited text and reads it back under its schema.

    Returns the rows read back (malformed lines dropped) and a one-row count of
    the malformed lines.
    """
    write_delimited(df, path, sep=sep)
    # Stored with all columns, so that a line is judged whole whatever is selected later.
    read = cut_lineage(read_delimited(df.sparkSession, path, df.schema, sep=sep))
    rows = read.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    malformed = read.agg(F.count(CORRUPT).alias("malformed"))
    return rows, malformed


def feature_table_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    imp = Tables(spark, folder).impressions
    path = os.path.join(work_dir(spark, "roundtrip"), "impressions")
    rows, malformed = text_roundtrip(imp, path)
    malformed.write.parquet(path + "-malformed")
    LOG.info("%d malformed lines dropped", spark.read.parquet(path + "-malformed").first()[0])
    return rows.select("ts", "view_id", "kid", "kwp", "domain_name", "trim_url", "referer",
                       "is_keyword_clicked")


def valid_category_rows(spark: SparkSession, folder: str) -> DataFrame:
    imp = Tables(spark, folder).impressions
    return (imp.where(valid_category("url_category_id") & valid_category("kwd_category_id"))
            .select("view_id", "kid", "kwp", "url_category_id", "kwd_category_id"))


def band_pages(impressions: DataFrame, start: int = BAND_START, stop: int = BAND_STOP,
               kwt: list[int | None] | None = None) -> DataFrame:
    """Pages at impression-frequency ranks ``start..stop`` over keyword types ``kwt``."""
    rows = impressions
    if kwt is not None:
        values = [v for v in kwt if v is not None]
        cond = F.col("kwt").isin(values) if values else F.lit(False)
        if any(v is None for v in kwt):
            cond = cond | F.col("kwt").isNull()
        rows = rows.where(cond)
    counts = (rows.where(F.col("canonical_url_hash").isNotNull())
              .groupBy("canonical_url_hash").agg(F.count(F.lit(1)).alias("count")))
    return profiling.top_band(counts, "canonical_url_hash", "count", start, stop)


def frequency_band_pages(spark: SparkSession, folder: str) -> DataFrame:
    return band_pages(Tables(spark, folder).impressions).select("canonical_url_hash", "count", "rank")


CANDIDATE_ATTRIBUTES = ["kwd_category_id", "url_category_id", "kwt", "referer"]


def candidate_rows(impressions: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per (page, keyword) of the chosen pages, each attribute's first non-NULL value."""
    order_cols = ["ts", "view_id", "kwp"] + [c for c in IMPRESSION_COLUMNS
                                             if c not in ("ts", "view_id", "kwp")]
    order = profiling.nulls_last_order(order_cols)
    chosen = F.broadcast(pages.select("canonical_url_hash"))
    return (impressions.join(chosen, "canonical_url_hash", "left_semi")
            .where(F.col("kid").isNotNull())
            .groupBy("canonical_url_hash", "kid")
            .agg(*[profiling.first_non_null(c, order).alias(c) for c in CANDIDATE_ATTRIBUTES]))


def candidate_keywords(spark: SparkSession, folder: str) -> DataFrame:
    imp = Tables(spark, folder).impressions
    return candidate_rows(imp, band_pages(imp))
