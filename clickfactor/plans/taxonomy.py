"""Named taxonomy, relation and similarity jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.operators import similarity as sim
from clickfactor.operators import taxonomy as tax
from clickfactor.operators.enrichment import resolve_url_category
from clickfactor.operators.layout import distinct_rows
from clickfactor.operators.nearest_categories import nearest_categories
from clickfactor.session import cut_lineage
from clickfactor.sources.tables import Tables, table_path


def term_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sim.lines_in_file_order(spark, table_path(folder, "term_vectors"))


def weighted_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """IDF-weighted term vector of every category that has one."""
    t = Tables(spark, folder)
    return sim.weight_terms(sim.parse_term_vectors(term_lines(spark, folder), t.categories), t.term_idf)


def relation_lists(spark: SparkSession, folder: str) -> DataFrame:
    return tax.relation_lists(Tables(spark, folder).category_relations)


def used_categories(spark: SparkSession, folder: str) -> DataFrame:
    return tax.used_categories(Tables(spark, folder).impressions)


def relation_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    edges = tax.restrict_to_used(tax.relation_edges(t.category_relations),
                                 tax.used_categories(t.impressions))
    return tax.merged_edges(edges)


def categories_without_relations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tax.categories_without_relations(tax.used_categories(t.impressions),
                                            tax.relation_lists(t.category_relations))


def related_pair_flag(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tax.flag_related(tax.category_pairs(t.impressions), tax.relation_edges(t.category_relations))


def related_lists_attach(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tax.attach_related_lists(tax.category_pairs(t.impressions),
                                    tax.relation_lists(t.category_relations))


def relation_table_long(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tax.relation_table(tax.used_categories(t.impressions), tax.relation_lists(t.category_relations))


def category_agreement_ctr(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tax.category_agreement_ctr(t.impressions, tax.relation_edges(t.category_relations))


def page_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's category name (mapped, else logged) and the taxonomy id of that name."""
    t = Tables(spark, folder)
    pages = t.impressions.select("canonical_url_hash", "url_category_id").distinct()
    named = (resolve_url_category(pages, t.url_categories, t.categories)
             .select("canonical_url_hash", F.col("url_category_id").alias("logged_category_id"),
                     "url_category").distinct())
    ids = F.broadcast(tax.name_to_id(t.categories).select(
        F.col("category_name").alias("url_category"),
        F.col("category_id").alias("url_category_id_resolved")))
    return named.join(ids, "url_category", "left").select(
        "canonical_url_hash", "logged_category_id", "url_category", "url_category_id_resolved")


def unmapped_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sim.unmapped_paths(term_lines(spark, folder), t.categories)


def term_vectors_parse(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sim.parse_term_vectors(term_lines(spark, folder), t.categories)


def idf_weighted_terms(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_vectors(spark, folder)


def similar_category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sim.similar_pairs(weighted_vectors(spark, folder))


def category_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sim.category_pair_similarity(tax.category_pairs(t.impressions),
                                        weighted_vectors(spark, folder))


def clicks_between_categories(impressions: DataFrame) -> DataFrame:
    """Per pair ``a`` <= ``b`` of page and keyword category: distinct impressions, clicks, and clicks that positions alone explain."""
    u, c = "url_category_id", "kwd_category_id"
    rows = distinct_rows(impressions, [u, c, "kwp", "is_keyword_clicked"])
    # Few rows for each pair from here on, however large the log is.
    counts = cut_lineage(rows.groupBy(F.least(u, c).alias("a"), F.greatest(u, c).alias("b"), (F.col(u).isNull() | F.col(c).isNull()).alias("open"), "kwp").agg(
        F.count("*").alias("n"), F.sum("is_keyword_clicked").alias("clicked")))
    rates = counts.groupBy(F.col("kwp").alias("at")).agg((F.sum("clicked") / F.sum("n")).alias("rate"))
    return counts.where("not open").join(F.broadcast(rates), F.col("kwp").eqNullSafe(F.col("at"))).groupBy("a", "b").agg(
        F.sum("n").alias("impressions"), F.sum("clicked").alias("clicks"), F.sum(F.col("n") * F.col("rate")).alias("expected_clicks"))


def category_relation_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's ten most similar ones, whether they are related already, and the clicks between them."""
    t = Tables(spark, folder)
    near = cut_lineage(nearest_categories(weighted_vectors(spark, folder)))
    edges = tax.symmetric_edges(tax.relation_edges(t.category_relations)).select(
        F.col("a").alias("category_id"), F.col("b").alias("similar_id"), F.lit(True).alias("edge"))
    clicks = clicks_between_categories(t.impressions)
    same = (F.least("category_id", "similar_id") == F.col("a")) & (F.greatest("category_id", "similar_id") == F.col("b"))
    return near.join(edges, ["category_id", "similar_id"], "left").join(clicks, same, "left").select(
        "category_id", "similar_id", "rank", "cosine", F.coalesce("edge", F.lit(False)).alias("related"),
        *[F.coalesce(n, F.lit(0)).cast(kind).alias(n) for n, kind in (("impressions", "long"), ("clicks", "long"), ("expected_clicks", "double"))])
