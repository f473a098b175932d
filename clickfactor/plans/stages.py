"""The daily load with every stage stored as a table of a named version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.operators import attribution as att
from clickfactor.operators import enrichment as enr
from clickfactor.plans.warehouse import ALL_DAYS
from clickfactor.session import work_dir
from clickfactor.sources.tables import Tables
from clickfactor.sources.versions import VersionedTables

STAGES = ["collapse_impressions", "valid_click_counts", "clicked_views", "labelled_impressions", "page_totals", "keyword_totals",
          "daily_feature_table_load", "chunk_mapping"]


def load_stages(t: Tables, store: VersionedTables, version: str, d1: int, d2: int) -> None:
    """Runs the load for days ``d1..d2`` and replaces all stages of the version at once.

    Each stage reads the stored stages before it, so the logs are read once.
    """
    with store.new_run(version) as run:
        collapsed = run.write("collapse_impressions", att.collapse_impressions(t.impressions, d1, d2))
        counts = run.write("valid_click_counts", att.count_clicks(t.ad_clicks, t.click_status, d1, d2))
        run.write("clicked_views", counts.select("view_id").distinct())
        labelled = run.write("labelled_impressions", att.attribute_clicks(collapsed, counts))
        pages = run.write("page_totals", enr.page_totals(t.daily_stats, d1, d2))
        keywords = run.write("keyword_totals", enr.keyword_totals(t.daily_stats, d1, d2))
        rows = enr.regroup_features(enr.enrich_impressions(labelled, t.page_templates, t.position_bias, t.url_categories, t.categories))
        # Domains' rows are counted in stored rows, so the regroup runs once.
        rows = run.write("feature_rows", enr.attach_performance(rows, pages, keywords))
        run.write("chunk_mapping", enr.domain_chunks(rows).select("domain_name", "chunk_no"))
        run.write("daily_feature_table_load", enr.assign_chunks(rows).select(*enr.FEATURE_COLUMNS))


def stage_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every stored stage after loads of the latest day as 'v1' and 'v2', and of all days as 'v1' again."""
    t = Tables(spark, folder)
    store = VersionedTables(spark, work_dir(spark, "stage-tables"))
    last = (t.impressions.agg(F.max("ts")).first()[0] or 0) // 100
    for version, days in (("v1", (last, last)), ("v2", (last, last)), ("v1", ALL_DAYS)):
        load_stages(t, store, version, *days)
    counts = [store.read(version, stage).agg(F.count("*").alias("rows")).select(F.lit(version).alias("version"), F.lit(stage).alias("stage"), "rows")
              for version in ("v1", "v2") for stage in STAGES]
    return reduce(DataFrame.unionByName, counts)
