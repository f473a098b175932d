"""The warehouse job: impression and click logs to the partitioned feature table.

``build_feature_table`` returns one lazy plan; ``load_feature_table`` writes it
with dynamic partition overwrite, so a run replaces only the chunks it holds
and a rerun of the same days leaves the table as a single clean run would.

The functions of the form ``name(spark, folder)`` are the named jobs over a
folder of source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.operators import attribution as att
from clickfactor.operators import enrichment as enr
from clickfactor.session import store_rows, work_dir
from clickfactor.sources.store import overwrite_partitions, read_partitioned, write_delimited
from clickfactor.sources.tables import Tables
from clickfactor.sources.view_log import ViewLog

# Default day range of the range-bounded jobs.
FIRST_DAY = 20260302
LAST_DAY = 20260327
# Bounds that no day key lies outside of.
ALL_DAYS = (0, 99_999_999)


def feature_rows(t: Tables, d1: int, d2: int) -> DataFrame:
    """One row per feature key of days ``d1..d2``, without totals and chunk."""
    labelled = att.label_impressions(t.impressions, t.ad_clicks, t.click_status, d1, d2)
    return enr.regroup_features(enr.enrich_impressions(
        labelled, t.page_templates, t.position_bias, t.url_categories, t.categories))


def build_feature_table(t: Tables, d1: int, d2: int, chunks: int = enr.DEFAULT_CHUNKS,
                        stats_d1: int | None = None, stats_d2: int | None = None,
                        staged: bool = False) -> DataFrame:
    """The 33-column feature table for days ``d1..d2`` as one lazy plan.

    Statistics default to the same days; a separate range avoids leaking the
    label period into the totals. The chunk numbers need per-domain counts of
    the feature rows themselves; with ``staged`` the rows are written once to
    the shared checkpoint folder (the staging table) so both uses read them
    instead of computing the pipeline twice.
    """
    s1 = d1 if stats_d1 is None else stats_d1
    s2 = d2 if stats_d2 is None else stats_d2
    features = enr.attach_performance(feature_rows(t, d1, d2), enr.page_totals(t.daily_stats, s1, s2),
                                      enr.keyword_totals(t.daily_stats, s1, s2))
    if staged:
        features = store_rows(features)
    return enr.assign_chunks(features, chunks).select(*enr.FEATURE_COLUMNS)


def load_feature_table(t: Tables, path: str, d1: int, d2: int,
                       chunks: int = enr.DEFAULT_CHUNKS) -> DataFrame:
    """Writes the days' feature rows into ``path`` by chunk and returns the stored table."""
    rows = build_feature_table(t, d1, d2, chunks, staged=True)
    overwrite_partitions(rows, path, ["chunk_no"], spread=["view_id", "kid", "kwp"])
    spark = t.spark
    stored = read_partitioned(spark, path)
    # Partition values come back as the narrowest type that fits.
    return stored.withColumn("chunk_no", F.col("chunk_no").cast("long")).select(*enr.FEATURE_COLUMNS)


# Named jobs over a folder of source tables.

def collapse_impressions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return att.collapse_impressions(t.impressions, FIRST_DAY, LAST_DAY)


def valid_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return att.count_clicks(t.ad_clicks, t.click_status, FIRST_DAY, LAST_DAY)


def clicked_views(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return att.clicked_views(t.ad_clicks, t.click_status, FIRST_DAY, LAST_DAY)


def labelled_impressions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return att.label_impressions(t.impressions, t.ad_clicks, t.click_status, FIRST_DAY, LAST_DAY)


def view_log_labelling(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled impressions, from a log that is stored in buckets of views and joined without a shuffle."""
    t = Tables(spark, folder)
    path = work_dir(spark, "view-log")
    log = ViewLog(spark, f"view_log_{path.rpartition('-')[2]}", path)
    log.add_days(t.impressions)
    return log.labelled(t.ad_clicks, t.click_status, FIRST_DAY, LAST_DAY)


def click_rate_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Among views with a valid ad click, per keyword position: impressions, clicked, ad clicks."""
    t = Tables(spark, folder)
    labelled = att.label_impressions(t.impressions, t.ad_clicks, t.click_status)
    return att.click_rate_by_position(labelled)


def page_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enr.page_totals(t.daily_stats, FIRST_DAY, LAST_DAY)


def keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enr.keyword_totals(t.daily_stats, FIRST_DAY, LAST_DAY)


def domain_chunks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enr.domain_chunks(t.impressions)


def daily_feature_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the default days into a fresh store and returns the stored rows."""
    t = Tables(spark, folder)
    path = work_dir(spark, "feature-table")
    return load_feature_table(t, path, FIRST_DAY, LAST_DAY)


def stats_leakage_free_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of all days, with page and keyword totals of the days before each row's own."""
    t = Tables(spark, folder)
    rows = store_rows(feature_rows(t, *ALL_DAYS))
    pages = enr.totals_before(t.daily_stats, rows, "canonical_hash", "canonical_url_hash", "url")
    keywords = enr.totals_before(t.daily_stats, rows, "keyword_id", "kid", "kwd")
    return (enr.assign_chunks(rows)
            .join(pages, ["canonical_url_hash", "stats_date"], "left")
            .join(keywords, ["kid", "stats_date"], "left")
            .select(*enr.FEATURE_COLUMNS))


def feature_table_chunk_extract(spark: SparkSession, folder: str, domain: str | None = None,
                                chunk: int | None = None, least: float = 1000) -> DataFrame:
    """One domain's rows of one chunk whose page and keyword both have more than ``least`` impressions.

    Only the chunk's partition of the stored feature table is read. The rows are also
    written as a '~'-separated file. The default is the domain with most rows, in its own chunk.
    """
    stored = load_feature_table(Tables(spark, folder), work_dir(spark, "feature-table"), *ALL_DAYS)
    if domain is None or chunk is None:
        named = stored.where(F.col("domain_name").isNotNull() if domain is None else F.col("domain_name") == domain)
        top = (named.groupBy("domain_name").agg(F.count(F.lit(1)).alias("n"), F.max("chunk_no").alias("chunk_no"))
               .orderBy(F.desc("n"), "domain_name").first())
        if top is None:
            return stored.where(F.lit(False))
        domain, chunk = top["domain_name"], top["chunk_no"] if chunk is None else chunk
    rows = stored.where((F.col("chunk_no") == chunk) & (F.col("domain_name") == domain)
                        & (F.col("url_tot_imp") > least) & (F.col("kwd_tot_imp") > least))
    write_delimited(rows, f"{work_dir(spark, 'extract')}/rows")
    return rows


def rerun_load(spark: SparkSession, folder: str, store: str, d1: int, d2: int) -> DataFrame:
    """Reruns the load for ``d1..d2`` into an existing store and returns the whole store."""
    return load_feature_table(Tables(spark, folder), store, d1, d2)


# Day range of an earlier daily run that the rerun job finds in the store.
EARLIER_FIRST_DAY = 20260301
EARLIER_LAST_DAY = 20260310


def daily_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """An earlier run's chunks are in the store; rerunning the default days twice replaces
    exactly the chunks they produce, and the store ends as after one clean run."""
    t = Tables(spark, folder)
    store = work_dir(spark, "feature-store")
    load_feature_table(t, store, EARLIER_FIRST_DAY, EARLIER_LAST_DAY)
    load_feature_table(t, store, FIRST_DAY, LAST_DAY)
    return load_feature_table(t, store, FIRST_DAY, LAST_DAY)
