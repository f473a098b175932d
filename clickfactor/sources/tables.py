"""Schemas of the source tables and a loader for a folder of Parquet files.

Each table is read with its declared schema, so later stages see stable types
and the Parquet scan prunes columns and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, I, D, B = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


IMPRESSIONS = _schema(
    ("ts", L), ("view_id", S), ("kid", L), ("kwp", L), ("creative_id", L), ("country_code", S),
    ("metro_code", L), ("template_page_id", S), ("kwt", L), ("kbc", L), ("domain_name", S),
    ("browser_id", L), ("device_id", L), ("os_id", L), ("url_category_id", L),
    ("kwd_category_id", L), ("hour_id", L), ("canonical_url_hash", S), ("trim_url", S),
    ("referer", S), ("visitor_id", L), ("is_keyword_clicked", I), ("external_call_bit", L),
    ("global_bucket_id", L))

AD_CLICKS = _schema(("ts", L), ("view_id", S), ("keyword_id", L), ("click_status", I),
                    ("audit_spam_flag", B))

DAILY_STATS = _schema(("stats_day", L), ("canonical_hash", S), ("keyword_id", L),
                      ("scaled_impression", D), ("conversion", L), ("revenue", D))

URL_CATEGORIES = _schema(("canonical_url_hash", S), ("url_category_id", L))

CLICK_STATUS = _schema(("status", I), ("is_spam", I), ("type", S))

PAGE_TEMPLATES = _schema(("page_id", L), ("page_type_id", L), ("template_size_id", L),
                         ("keyword_count", L), ("template_position", I))

POSITION_BIAS = _schema(("page_type_id", L), ("template_size_id", L), ("keyword_count", L),
                        ("template_position", I), ("keyword_position_id", L), ("score", D))

CATEGORIES = _schema(("category_id", L), ("category_name", S))

CATEGORY_RELATIONS = _schema(("id", L), ("red", S), ("hisim", S), ("dmozrel", S))

TERM_VECTORS = _schema(("line", S))

TERM_IDF = _schema(("word", S), ("idf", D))

SCHEMAS: dict[str, T.StructType] = {
    "impressions": IMPRESSIONS,
    "ad_clicks": AD_CLICKS,
    "daily_stats": DAILY_STATS,
    "url_categories": URL_CATEGORIES,
    "click_status": CLICK_STATUS,
    "page_templates": PAGE_TEMPLATES,
    "position_bias": POSITION_BIAS,
    "categories": CATEGORIES,
    "category_relations": CATEGORY_RELATIONS,
    "term_vectors": TERM_VECTORS,
    "term_idf": TERM_IDF,
}

IMPRESSION_COLUMNS = [f.name for f in IMPRESSIONS.fields]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the source tables of one folder: ``Tables(spark, path).impressions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
