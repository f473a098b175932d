"""Category taxonomy: relation lists, edges, used categories and relatedness flags.

Work that touches the log first reduces it to its distinct category ids or
distinct (page category, keyword category) pairs. Spark chooses by measured
size whether the relations are broadcast to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.functions.columns import integer_tokens

RELATION_KINDS = ["red", "hisim", "dmozrel"]


def _kinds(kinds: list[str]) -> F.Column:
    return F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind")


def relation_lists(relations: DataFrame, kinds: list[str] = RELATION_KINDS) -> DataFrame:
    """One row per relation row and kind: its integer ids in file order, duplicates kept."""
    return relations.select("id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), integer_tokens(k).alias("related")) for k in kinds
    ])).alias("r")).select("id", "r.kind", "r.related")


def relation_edges(relations: DataFrame, kinds: list[str] = RELATION_KINDS) -> DataFrame:
    """Directed edges (src, dst, kind), one per list entry (repeats kept)."""
    return (relation_lists(relations, kinds)
            .select(F.col("id").alias("src"), "kind", F.explode("related").alias("dst")))


def used_categories(impressions: DataFrame) -> DataFrame:
    """Distinct non-NULL category ids of pages and keywords, with the column(s) they occur in."""
    both = impressions.select(F.explode(F.array(
        F.struct(F.col("url_category_id").alias("category_id"), F.lit(True).alias("as_page"),
                 F.lit(False).alias("as_keyword")),
        F.struct(F.col("kwd_category_id").alias("category_id"), F.lit(False).alias("as_page"),
                 F.lit(True).alias("as_keyword")))).alias("u")).select("u.*")
    return (both.where(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.max("as_page").alias("as_page"),
                                        F.max("as_keyword").alias("as_keyword")))


def restrict_to_used(edges: DataFrame, used: DataFrame) -> DataFrame:
    """Edges whose source category occurs in the log."""
    return edges.join(used.select(F.col("category_id").alias("src")), "src", "left_semi")


def merged_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) over all kinds, with the sorted kinds that give each edge."""
    return edges.groupBy("src", "dst").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))


def categories_without_relations(used: DataFrame, lists: DataFrame,
                                 kinds: list[str] = RELATION_KINDS) -> DataFrame:
    """Per kind, used categories with no related id of that kind (also those without a row)."""
    wanted = used.select("category_id", _kinds(kinds))
    has = lists.where(F.size("related") > 0).select(F.col("id").alias("category_id"), "kind")
    return wanted.join(has, ["category_id", "kind"], "left_anti").select("kind", "category_id")


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs (a, b) such that an edge runs a -> b or b -> a."""
    forward = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.unionByName(backward).distinct()


def category_pairs(impressions: DataFrame) -> DataFrame:
    """Distinct (url_category_id, kwd_category_id) pairs of the log, NULLs included."""
    return impressions.select("url_category_id", "kwd_category_id").distinct()


def flag_related(pairs: DataFrame, edges: DataFrame, u: str = "url_category_id",
                 c: str = "kwd_category_id") -> DataFrame:
    """Adds ``isrel``: both ids present and equal, or an edge either way between them."""
    sym = symmetric_edges(edges).withColumn("_edge", F.lit(True))
    joined = pairs.join(sym, (pairs[u] == sym["a"]) & (pairs[c] == sym["b"]), "left")
    isrel = F.coalesce(F.col(u) == F.col(c), F.lit(False)) | F.coalesce(F.col("_edge"), F.lit(False))
    return joined.select(*pairs.columns, isrel.alias("isrel"))


def attach_related_lists(pairs: DataFrame, lists: DataFrame, kinds: list[str] = RELATION_KINDS,
                         u: str = "url_category_id", c: str = "kwd_category_id") -> DataFrame:
    """Adds the related-id lists of both categories per kind; a miss gives an empty list."""
    wide = lists.groupBy("id").pivot("kind", kinds).agg(F.first("related"))
    empty = F.array().cast("array<bigint>")
    url_side = wide.select(F.col("id").alias("_uid"), *[F.col(k).alias(f"url_{k}") for k in kinds])
    kwd_side = wide.select(F.col("id").alias("_kid"), *[F.col(k).alias(f"kwd_{k}") for k in kinds])
    out = (pairs.join(url_side, pairs[u] == url_side["_uid"], "left")
           .join(kwd_side, pairs[c] == kwd_side["_kid"], "left"))
    lists_cols = [F.coalesce(F.col(f"{side}_{k}"), empty).alias(f"{side}_{k}")
                  for side in ("url", "kwd") for k in kinds]
    return out.select(*pairs.columns, *lists_cols)


def relation_table(used: DataFrame, lists: DataFrame, kinds: list[str] = RELATION_KINDS) -> DataFrame:
    """Each used category's neighbours by kind and 1-based list position, padded with NULLs."""
    wanted = used.select("category_id", _kinds(kinds))
    per_kind = lists.select(F.col("id").alias("category_id"), "kind", "related")
    return (wanted.join(per_kind, ["category_id", "kind"], "left")
            .select("category_id", "kind", F.posexplode_outer("related").alias("pos0", "neighbour"))
            .select("category_id", "kind",
                    F.when(F.col("neighbour").isNotNull(), F.col("pos0") + 1).cast("int").alias("pos"),
                    "neighbour"))


def agreement_class(url_cat: str = "url_category_id", kwd_cat: str = "kwd_category_id") -> F.Column:
    """'unknown', 'same', 'related' or 'unrelated', given an ``_edge`` match flag column."""
    u, c = F.col(url_cat), F.col(kwd_cat)
    return (F.when(u.isNull() | c.isNull() | (u == -1) | (c == -1), F.lit("unknown"))
            .when(u == c, F.lit("same"))
            .when(F.coalesce(F.col("_edge"), F.lit(False)), F.lit("related"))
            .otherwise(F.lit("unrelated")))


def category_agreement_ctr(impressions: DataFrame, edges: DataFrame) -> DataFrame:
    """Keyword click rate by how the page and keyword categories relate.

    The log is first reduced to counts per distinct category pair; only that
    table meets the (fixed-size) edge set.
    """
    per_pair = (impressions.groupBy("url_category_id", "kwd_category_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum("is_keyword_clicked").alias("_clicks")))
    sym = symmetric_edges(edges).withColumn("_edge", F.lit(True))
    joined = per_pair.join(sym, (per_pair["url_category_id"] == sym["a"])
                           & (per_pair["kwd_category_id"] == sym["b"]), "left")
    return (joined.groupBy(agreement_class().alias("relation"))
            .agg(F.sum("_rows").cast("long").alias("impressions"),
                 F.sum("_clicks").cast("long").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def same_category(df: DataFrame, u: str = "url_category_id", c: str = "kwd_category_id") -> DataFrame:
    """Rows whose page and keyword categories are equal; NULL never matches."""
    return df.where(F.col(u) == F.col(c))


def name_to_id(categories: DataFrame) -> DataFrame:
    """Category path -> id; a path shared by several ids maps to the largest."""
    return categories.groupBy("category_name").agg(F.max("category_id").alias("category_id"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenates frames, keeping duplicates and padding absent columns with NULLs."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
