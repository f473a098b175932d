"""Properties: partition-independent ids and splits, symmetric relations, complete splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickfactor.operators import layout, taxonomy
from clickfactor.plans import modelling
from clickfactor.sources.tables import Tables


def test_dense_index_is_stable_under_repartitioning(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v"))
    a = {r.v: r.row_id for r in layout.dense_index(rows.repartition(3), ["k", "v"]).collect()}
    b = {r.v: r.row_id for r in layout.dense_index(rows.repartition(11), ["k", "v"]).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))


def test_hashed_split_is_seeded_partition_free_and_balanced(spark):
    views = spark.range(20000).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("view_id"))
    a = {r.view_id: r.split for r in layout.hashed_split(views.repartition(2), seed=42).collect()}
    b = {r.view_id: r.split for r in layout.hashed_split(views.repartition(9), seed=42).collect()}
    c = {r.view_id: r.split for r in layout.hashed_split(views, seed=43).collect()}
    assert a == b and a != c
    n = len(a)
    for name, target in (("train", 0.64), ("validation", 0.2), ("test", 0.16)):
        share = sum(1 for s in a.values() if s == name) / n
        assert abs(share - target) < 0.015


def test_ordered_split_keeps_views_whole_and_covers_all_rows(spark, small):
    indexed = modelling.indexed_features(Tables(spark, small))
    splits = modelling.view_splits(indexed)
    total = indexed.count()
    assert splits.agg(F.sum("rows")).first()[0] == total
    assert splits.select("view_id").distinct().count() == splits.count()


def test_isrel_is_symmetric(spark, small):
    t = Tables(spark, small)
    pairs = taxonomy.category_pairs(t.impressions)
    flipped = pairs.select(F.col("kwd_category_id").alias("url_category_id"),
                           F.col("url_category_id").alias("kwd_category_id"))
    edges = taxonomy.relation_edges(t.category_relations)
    a = {(r.url_category_id, r.kwd_category_id): r.isrel for r in taxonomy.flag_related(pairs, edges).collect()}
    b = {(r.kwd_category_id, r.url_category_id): r.isrel for r in taxonomy.flag_related(flipped, edges).collect()}
    assert a == b


def test_lookups_keep_row_counts(spark, small):
    from clickfactor.operators import enrichment
    t = Tables(spark, small)
    imp = t.impressions
    assert enrichment.attach_template(imp, t.page_templates).count() == imp.count()
    assert enrichment.attach_position_bias(enrichment.attach_template(imp, t.page_templates),
                                           t.position_bias).count() == imp.count()
