"""Impression collapsing, valid-click counting and click attribution.

The warehouse job's first steps: collapse the hourly impression log to one
row per distinct impression, count valid ad clicks per view and keyword, keep
the views that earned a valid click and label each impression with its ad
clicks.

Plan notes for large logs:

* ``click_status`` is a fixed ten-row dimension, so it is broadcast.
* Valid clicks are aggregated per view *before* they meet the impressions
  (map-side partial aggregation), so the click side of every join is already
  reduced to one row per view.
* The collapse combines exact copies map-side (partial aggregation on all
  keys) before its shuffle, so a group of copies never reaches one task
  whole. A whole log is first parted by a hash of its keys, so that rows
  without a copy aren't shuffled at all. The reduced rows then meet the per-view click counts in a join on
  ``view_id``, where adaptive execution splits an oversized view.
* NULL views never carry ad clicks. Their rows are collapsed apart and never
  collected, because NULL can be one of the largest groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.functions.columns import day_key, in_hour_range
from clickfactor.operators.layout import broadcast_within, split_repeated

# Impression columns that identify a distinct impression, in output order.
COLLAPSE_KEYS = [
    "creative_id", "country_code", "metro_code", "template_page_id", "kid", "kwt", "kbc",
    "domain_name", "browser_id", "device_id", "os_id", "url_category_id", "kwd_category_id",
    "view_id", "hour_id", "canonical_url_hash", "trim_url", "referer", "kwp", "visitor_id",
    "external_call_bit", "global_bucket_id", "stats_date",
]

# Click-status rules of a valid click: these spam codes and exactly these type spellings.
VALID_SPAM_CODES = [0, 2]
VALID_CLICK_TYPES = ["Click", "click"]


def scan_hours(log: DataFrame, d1: int | None, d2: int | None, ts: str = "ts") -> DataFrame:
    """Rows of an hourly log whose key lies in days ``d1..d2`` (all rows when unbounded)."""
    if d1 is None or d2 is None:
        return log
    return log.where(in_hour_range(ts, d1, d2))


def scan_days(stats: DataFrame, d1: int | None, d2: int | None, key: str = "stats_day") -> DataFrame:
    if d1 is None or d2 is None:
        return stats
    return stats.where(F.col(key).between(F.lit(d1), F.lit(d2)))


def valid_status_codes(click_status: DataFrame) -> DataFrame:
    """Status codes that count as a valid click (a fixed, broadcast-sized dimension)."""
    return F.broadcast(
        click_status.where(F.col("is_spam").isin(VALID_SPAM_CODES)
                           & F.col("type").isin(VALID_CLICK_TYPES))
        .select(F.col("status").alias("_valid_status")).distinct())


def valid_clicks(clicks: DataFrame, click_status: DataFrame,
                 d1: int | None = None, d2: int | None = None) -> DataFrame:
    """Ad clicks with a known valid status and no spam flag (NULL flag counts as clean)."""
    codes = valid_status_codes(click_status)
    rows = scan_hours(clicks, d1, d2).where(~F.coalesce(F.col("audit_spam_flag"), F.lit(False)))
    return rows.join(codes, rows["click_status"] == codes["_valid_status"], "left_semi")


def count_clicks(clicks: DataFrame, click_status: DataFrame,
                 d1: int | None = None, d2: int | None = None) -> DataFrame:
    """Valid clicks per (view_id, keyword_id); NULL ids form their own groups."""
    return (valid_clicks(clicks, click_status, d1, d2)
            .groupBy("view_id", "keyword_id").agg(F.count(F.lit(1)).alias("ad_click")))


def clicked_views(clicks: DataFrame, click_status: DataFrame,
                  d1: int | None = None, d2: int | None = None) -> DataFrame:
    """Distinct views with at least one valid click; NULL appears once if present."""
    return valid_clicks(clicks, click_status, d1, d2).select("view_id").distinct()


def combine_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct impression of rows with a ``stats_date``; copies are combined map-side before the shuffle."""
    return (rows.groupBy(*COLLAPSE_KEYS)
            .agg(F.lit(1).cast("long").alias("keyword_impression"),
                 F.sum("is_keyword_clicked").cast("long").alias("kwd_click")))


def collapse_impressions(impressions: DataFrame, d1: int | None = None,
                         d2: int | None = None) -> DataFrame:
    """One row per distinct impression: ``keyword_impression`` is 1, ``kwd_click`` sums clicks.

    Duplicate log rows count as one impression, while their keyword clicks add
    up. Few rows of a log have copies, so only those are shuffled whole.
    """
    rows = scan_hours(impressions, d1, d2).withColumn("stats_date", day_key("ts"))
    alone, others = split_repeated(rows, COLLAPSE_KEYS)
    return alone.select(*COLLAPSE_KEYS, F.lit(1).cast("long").alias("keyword_impression"),
                        F.col("is_keyword_clicked").cast("long").alias("kwd_click")).union(combine_copies(others))


def clicks_per_view(counts: DataFrame) -> DataFrame:
    """Per non-null view: a map keyword_id -> valid clicks (bounded by the keyword catalogue)."""
    entry = F.when(F.col("keyword_id").isNotNull(), F.struct("keyword_id", "ad_click"))
    return (counts.where(F.col("view_id").isNotNull())
            .groupBy("view_id")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("_clicks")))


def attribute_clicks(collapsed: DataFrame, counts: DataFrame,
                     collapsed_null: DataFrame | None = None) -> DataFrame:
    """Keep impressions of views with a valid click and add their ``ad_click`` count.

    A keyword shown at two positions of a view gets the full count at each.
    Rows with a NULL view are kept, with 0 ad clicks, when any valid click has
    a NULL view; they come from ``collapsed_null`` when given (collapsed apart
    from the view-clustered rows), otherwise from ``collapsed``.
    """
    per_view = clicks_per_view(counts)
    cols = collapsed.columns
    matched = (collapsed.where(F.col("view_id").isNotNull()).join(per_view, "view_id", "inner")
               .withColumn("ad_click",
                           F.coalesce(F.try_element_at(F.col("_clicks"), F.col("kid")),
                                      F.lit(0)).cast("long"))
               .select(*cols, "ad_click"))
    null_clicked = counts.where(F.col("view_id").isNull()).select(F.col("view_id").alias("_v")).limit(1)
    null_views = (collapsed if collapsed_null is None else collapsed_null).where(F.col("view_id").isNull())
    null_rows = (null_views.join(F.broadcast(null_clicked), null_views["view_id"].eqNullSafe(F.col("_v")),
                                 "left_semi")
                 .withColumn("ad_click", F.lit(0).cast("long"))
                 .select(*cols, "ad_click"))
    return matched.unionByName(null_rows)


def label_impressions(impressions: DataFrame, clicks: DataFrame, click_status: DataFrame,
                      d1: int | None = None, d2: int | None = None) -> DataFrame:
    """Collapsed impressions of clicked views with their valid ad-click counts.

    Rows with and without a view are collapsed apart, each combining copies
    map-side, so neither a large view nor the NULL group reaches one task
    before it is reduced.
    """
    counts = count_clicks(clicks, click_status, d1, d2)
    clicked = counts.where(F.col("view_id").isNotNull()).select("view_id").distinct()
    # Views without a click are dropped before the shuffle on all columns.
    viewed = impressions.join(broadcast_within(clicked), "view_id", "left_semi").select(*impressions.columns)
    unviewed = impressions.where(F.col("view_id").isNull())
    collapsed, collapsed_null = (combine_copies(scan_hours(rows, d1, d2).withColumn("stats_date", day_key("ts")))
                                 for rows in (viewed, unviewed))
    return attribute_clicks(collapsed, counts, collapsed_null)


def click_rate_by_position(labelled: DataFrame) -> DataFrame:
    """Impressions, clicked impressions and ad clicks per keyword position."""
    return (labelled.groupBy("kwp")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count_if(F.col("kwd_click") > 0).alias("clicked"),
                 F.sum("ad_click").cast("long").alias("ad_clicks")))
