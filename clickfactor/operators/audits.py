"""Data-quality audits and click-rate reports over the raw logs.

Each report aggregates before it joins: clicks and impressions are reduced to
one row per key on their own side (map-side partial aggregation), and only
those reduced tables meet. Fixed dimensions are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.functions.columns import day_key, hour_number, lookup_key, position_weight
from clickfactor.operators.attribution import VALID_CLICK_TYPES, VALID_SPAM_CODES, valid_clicks
from clickfactor.operators.enrichment import TEMPLATE_KEYS
from clickfactor.operators.layout import split_repeated


def click_validity(clicks: DataFrame, click_status: DataFrame) -> DataFrame:
    """Daily click counts by the first failing validity rule ('valid' when none fails)."""
    status = F.broadcast(click_status.select(F.col("status").alias("_status"), "is_spam", "type")
                         .dropDuplicates(["_status"]))
    reason = (F.when(F.col("_status").isNull(), F.lit("unknown_status"))
              .when(F.coalesce(F.col("audit_spam_flag"), F.lit(False)), F.lit("spam_flag"))
              .when(~F.col("is_spam").isin(VALID_SPAM_CODES), F.lit("spam_status"))
              .when(~F.col("type").isin(VALID_CLICK_TYPES), F.lit("not_click"))
              .otherwise(F.lit("valid")))
    return (clicks.join(status, clicks["click_status"] == status["_status"], "left")
            .select(day_key("ts").alias("day"), reason.alias("reason"))
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("clicks")))


def impression_keys(impressions: DataFrame) -> DataFrame:
    """Distinct (view_id, keyword) pairs of logged impressions with a view."""
    return (impressions.where(F.col("view_id").isNotNull())
            .select("view_id", F.col("kid").alias("keyword_id")).distinct())


def orphan_clicks(clicks: DataFrame, click_status: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per click day: valid clicks, those matching no impression of their view and keyword."""
    valid = valid_clicks(clicks, click_status)
    keys = impression_keys(impressions).withColumn("_seen", F.lit(True))
    return (valid.join(keys, ["view_id", "keyword_id"], "left")
            .groupBy(day_key("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("valid"),
                 F.count_if(F.col("_seen").isNull()).alias("orphans"))
            .withColumn("share", F.col("orphans") / F.col("valid")))


def duplicate_rows(impressions: DataFrame) -> DataFrame:
    """Per day: log rows, distinct rows and the exact repeats among them. Only possible repeats are shuffled whole."""
    alone, others = split_repeated(impressions, impressions.columns)
    repeated = others.groupBy(*impressions.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_row = alone.select("ts", F.lit(1).cast("long").alias("_n")).union(repeated.select("ts", "_n"))
    return (per_row.groupBy(day_key("ts").alias("day"))
            .agg(F.sum("_n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeats", F.col("rows") - F.col("distinct_rows")))


def click_delays(clicks: DataFrame, click_status: DataFrame, impressions: DataFrame) -> DataFrame:
    """Valid clicks per whole-hour delay after the first impression of their view.

    Only clicks whose view shows their keyword count. Both hour keys are read
    as calendar hours, so a delay crosses day and month ends correctly.
    """
    valid = valid_clicks(clicks, click_status).where(F.col("view_id").isNotNull())
    first_seen = (impressions.where(F.col("view_id").isNotNull())
                  .groupBy("view_id").agg(F.min("ts").alias("_first_ts")))
    matched = valid.join(impression_keys(impressions), ["view_id", "keyword_id"], "left_semi")
    return (matched.join(first_seen, "view_id")
            .select((hour_number("ts") - hour_number("_first_ts")).alias("delay_hours"))
            .groupBy("delay_hours").agg(F.count(F.lit(1)).alias("clicks")))


def daily_keyword_ctr(impressions: DataFrame, clicks: DataFrame, click_status: DataFrame) -> DataFrame:
    """Per day and keyword: impression rows, keyword clicks and valid ad clicks (0 when absent)."""
    imp = (impressions.where(F.col("kid").isNotNull())
           .groupBy(day_key("ts").alias("day"), "kid")
           .agg(F.count(F.lit(1)).alias("impressions"),
                F.sum("is_keyword_clicked").cast("long").alias("kwd_clicks")))
    ads = (valid_clicks(clicks, click_status).where(F.col("keyword_id").isNotNull())
           .groupBy(day_key("ts").alias("day"), F.col("keyword_id").alias("kid"))
           .agg(F.count(F.lit(1)).alias("ad_clicks")))
    return (imp.join(ads, ["day", "kid"], "full")
            .select("day", "kid",
                    F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
                    F.coalesce("kwd_clicks", F.lit(0)).cast("long").alias("kwd_clicks"),
                    F.coalesce("ad_clicks", F.lit(0)).cast("long").alias("ad_clicks")))


def position_ctr_by_template(impressions: DataFrame, templates: DataFrame, bias: DataFrame) -> DataFrame:
    """Keyword click rate per template layout and position, beside the position weight.

    Impressions are first reduced to counts per (template id, position); only
    that small table meets the two fixed dimensions.
    """
    per_tpl = (impressions.groupBy("template_page_id", "kwp")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.sum("is_keyword_clicked").alias("_clicks")))
    t = F.broadcast(templates.select(F.col("page_id").alias("_tpl_id"), *TEMPLATE_KEYS))
    b = F.broadcast(bias.select(*TEMPLATE_KEYS, F.col("keyword_position_id").alias("kwp"), "score")
                    .dropDuplicates(TEMPLATE_KEYS + ["kwp"]))
    keyed = (per_tpl.withColumn("_tpl_id", lookup_key("template_page_id"))
             .join(t, "_tpl_id", "left"))
    grouped = (keyed.groupBy(*TEMPLATE_KEYS, "kwp")
               .agg(F.sum("_rows").cast("long").alias("impressions"),
                    F.sum("_clicks").cast("long").alias("clicks")))
    return (grouped.join(b, TEMPLATE_KEYS + ["kwp"], "left")
            .select(*TEMPLATE_KEYS, "kwp", "impressions", "clicks",
                    (F.col("clicks") / F.col("impressions")).alias("ctr"),
                    position_weight("score").alias("weight")))
