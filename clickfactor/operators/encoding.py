"""Labelled rows, field and feature dictionaries, and sparse FFM encoding.

Dictionaries are tables, not driver-side maps: a field's values can grow with
the data (pages, referrers), so ids come from ``dense_index`` over the
distinct (field, value) pairs. When rows are encoded, each categorical field
is joined with its own slice of the dictionary. A slice whose measured size
is under ``broadcast_bytes`` is broadcast; larger slices (pages, referrers at
scale) are joined by shuffle, and adaptive execution splits the hottest keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfactor.operators.attribution import valid_clicks
from clickfactor.operators.enrichment import stats_totals
from clickfactor.operators.layout import broadcast_within, dense_index, distinct_by_key
from clickfactor.functions.columns import ratio
from clickfactor.session import cut_lineage, store_rows

# The ten model fields, numbered alphabetically, and which of them are numeric.
MODEL_FIELDS = ["canonical_url_hash", "country_code", "kid", "kwd_category_id", "kwd_qual", "kwp",
                "os_id", "referer", "url_category_id", "url_qual"]
NUMERIC_FIELDS = ["kwd_qual", "url_qual"]

# Fields the keyword ranking scores over (country, referrer, position and OS left out).
RANKING_FIELDS = ["canonical_url_hash", "kid", "kwd_category_id", "kwd_qual", "url_category_id",
                  "url_qual"]

NODE = T.StructType([T.StructField("field", T.IntegerType()),
                     T.StructField("feature", T.LongType()),
                     T.StructField("value", T.DoubleType())])
NODES = T.ArrayType(NODE)

DICTIONARY_SCHEMA = "field string, field_id int, value string, feature_id long, is_numeric boolean"

# Largest dictionary slice (in bytes of value text and ids) that is broadcast.
BROADCAST_BYTES = 64 << 20


# Columns that tell nearly all labelled rows apart.
ROW_KEY = ["view_id", "kwp", "kid", "ts"]


def labelled_rows(impressions: DataFrame, clicks: DataFrame, click_status: DataFrame, shared: str | None = None) -> DataFrame:
    """Distinct impression rows with a view, and ``label`` = 1 when a valid ad click exists.

    Clicked keywords of views are told apart by 128 bits of hash, so that the rows
    needn't be shuffled to meet them. ``shared`` names a column that is false
    where no other row has the same view, position, keyword and hour.
    """
    rows = distinct_by_key(impressions.where(F.col("view_id").isNotNull()), ROW_KEY, shared or "_shared")
    marks = [(f"_click{seed}", F.xxhash64(F.lit(seed), "view_id", "kid")) for seed in (1, 2)]
    clicked = (valid_clicks(clicks, click_status).withColumnRenamed("keyword_id", "kid")
               .where(F.col("view_id").isNotNull() & F.col("kid").isNotNull())
               .select(*[mark.alias(name) for name, mark in marks]).distinct())
    clicked = broadcast_within(store_rows(clicked))
    match = [mark == clicked[name] for name, mark in marks]
    return rows.join(clicked, match, "left").select(
        *impressions.columns, (F.col("kid").isNotNull() & F.col("_click1").isNotNull()).cast("int").alias("label"), *([shared] if shared else []))


def quality_columns(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds ``kwd_qual`` and ``url_qual``: revenue per impression over all days (NULL if none or 0)."""
    kwd = stats_totals(stats, "keyword_id").select(
        F.col("keyword_id").alias("_k"), ratio("revenue", "impressions").alias("kwd_qual"))
    url = stats_totals(stats, "canonical_hash").select(
        F.col("canonical_hash").alias("_u"), ratio("revenue", "impressions").alias("url_qual"))
    kwd, url = broadcast_within(store_rows(kwd)), broadcast_within(store_rows(url))
    return (rows.join(kwd, rows["kid"] == kwd["_k"], "left").drop("_k")
            .join(url, rows["canonical_url_hash"] == url["_u"], "left").drop("_u"))


@dataclass
class Encoder:
    """Field ids and the feature dictionary (a table of (field, field_id, value, feature_id))."""

    fields: list[str]
    numeric: list[str]
    dictionary: DataFrame

    @property
    def field_ids(self) -> dict[str, int]:
        return {f: i for i, f in enumerate(self.fields)}


def _values(rows: DataFrame, fields: list[str], numeric: list[str]) -> DataFrame:
    """Distinct (field, field_id, value) pairs; numeric fields contribute one NULL-valued entry."""
    spark = rows.sparkSession
    parts = []
    for i, f in enumerate(fields):
        if f in numeric:
            parts.append(spark.range(1).select(F.lit(f).alias("field"), F.lit(i).alias("field_id"),
                                               F.lit(None).cast("string").alias("value")))
        else:
            parts.append(rows.select(F.lit(f).alias("field"), F.lit(i).alias("field_id"),
                                     F.col(f).cast("string").alias("value"))
                         .where(F.col("value").isNotNull()).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_dictionaries(rows: DataFrame, fields: list[str] = MODEL_FIELDS,
                     numeric: list[str] = NUMERIC_FIELDS) -> Encoder:
    """Dense feature ids from 0, ordered by field id and then value text in byte order."""
    values = _values(rows, fields, numeric)
    indexed = dense_index(values, ["field_id", "value"], name="feature_id")
    dictionary = indexed.select("field", F.col("field_id").cast("int").alias("field_id"), "value",
                                "feature_id", F.col("field").isin(numeric).alias("is_numeric"))
    return Encoder(list(fields), list(numeric), dictionary)


def extend_dictionaries(encoder: Encoder, rows: DataFrame) -> Encoder:
    """Keeps every existing id; new (field, value) pairs get ids from the current size upward."""
    old = encoder.dictionary
    size = int(old.agg(F.count(F.lit(1))).first()[0])
    values = _values(rows, encoder.fields, encoder.numeric)
    new = values.join(old.select("field_id", "value"),
                      (values["field_id"] == old["field_id"]) & values["value"].eqNullSafe(old["value"]),
                      "left_anti")
    added = dense_index(new, ["field_id", "value"], name="feature_id", offset=size).select(
        "field", F.col("field_id").cast("int").alias("field_id"), "value", "feature_id",
        F.col("field").isin(encoder.numeric).alias("is_numeric"))
    return Encoder(encoder.fields, encoder.numeric, old.unionByName(added))


def save_dictionaries(encoder: Encoder, path: str) -> None:
    """Stores the field table and the feature table under ``path``."""
    spark = encoder.dictionary.sparkSession
    fields = spark.createDataFrame(
        [(f, i, f in encoder.numeric) for i, f in enumerate(encoder.fields)],
        "field string, field_id int, is_numeric boolean")
    fields.write.mode("overwrite").parquet(f"{path}/fields")
    encoder.dictionary.write.mode("overwrite").parquet(f"{path}/features")


def load_dictionaries(spark, path: str) -> Encoder:
    fields = spark.read.parquet(f"{path}/fields").orderBy("field_id").collect()
    names = [r["field"] for r in fields]
    numeric = [r["field"] for r in fields if r["is_numeric"]]
    return Encoder(names, numeric, spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{path}/features"))


def encode(rows: DataFrame, encoder: Encoder, keep: list[str],
           broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``keep`` columns plus ``nodes``: one (field_id, feature_id, value) per non-NULL cell.

    Categorical cells give value 1.0; numeric cells give their value (zeros
    kept); a field the rows do not carry gives no node. A value missing from
    the dictionary keeps its node with a NULL feature: it counts in the norm
    but forms no pair. Rows without nodes keep an empty array.
    """
    d = encoder.dictionary
    # One row per field: entry count, first id and bytes of the slice.
    sizes = {r["field_id"]: (r["bytes"], r["first"])
             for r in d.groupBy("field_id").agg(
                 (F.count(F.lit(1)) * 16 + F.coalesce(F.sum(F.length("value")), F.lit(0))).alias("bytes"),
                 F.min("feature_id").alias("first")).collect()}
    out = rows
    node_cols: list[Column] = []
    for i, f in enumerate(encoder.fields):
        if f not in rows.columns:
            continue
        if f in encoder.numeric:
            fid = sizes.get(i, (0, None))[1]
            feature = F.lit(fid).cast("long")
            node_cols.append(F.when(F.col(f).isNotNull(), F.struct(
                F.lit(i).alias("field"), feature.alias("feature"),
                F.col(f).cast("double").alias("value"))))
            continue
        slice_ = d.where(F.col("field_id") == F.lit(i)).select(
            F.col("value").alias(f"_v{i}"), F.col("feature_id").alias(f"_f{i}"))
        if sizes.get(i, (0, None))[0] <= broadcast_bytes:
            slice_ = F.broadcast(slice_)
        out = out.join(slice_, F.col(f).cast("string") == F.col(f"_v{i}"), "left").drop(f"_v{i}")
        node_cols.append(F.when(F.col(f).isNotNull(), F.struct(
            F.lit(i).alias("field"), F.col(f"_f{i}").alias("feature"), F.lit(1.0).alias("value"))))
    nodes = F.filter(F.array(*node_cols), lambda x: x.isNotNull()).cast(NODES)
    return out.select(*keep, nodes.alias("nodes"))


def decode(instances: DataFrame, encoder: Encoder, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one column per field with the encoded value: text, or a double for numeric fields.

    A field without a node is NULL, and so is a categorical value that the dictionary lacks.
    """
    # Ids are stored with the rows: a repeated scan could number them differently.
    rows = cut_lineage(instances.withColumn("_id", F.monotonically_increasing_id()))
    values = encoder.dictionary.where(~F.col("is_numeric")).select(F.col("feature_id").alias("_feature"), F.col("value").alias("_text"))
    nodes = rows.select("_id", F.explode("nodes").alias("_node")).select("_id", "_node.*")
    cells = nodes.join(values, nodes["feature"] == values["_feature"], "left").groupBy("_id").agg(*[
        F.max(F.when(F.col("field") == i, F.col("value") if f in encoder.numeric else F.col("_text"))).alias(f)
        for i, f in enumerate(encoder.fields)])
    return rows.join(cells, "_id", "left").select(*keep, *encoder.fields)


def problem_shape(instances: DataFrame) -> DataFrame:
    """Rows, n = largest feature id + 1, m = largest field id + 1, and the node count."""
    return instances.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.max(F.array_max(F.transform("nodes", lambda x: x["feature"]))) + 1).cast("long").alias("n"),
        (F.max(F.array_max(F.transform("nodes", lambda x: x["field"]))) + 1).cast("int").alias("m"),
        F.sum(F.size("nodes")).cast("long").alias("nodes"))


def instance_scale(nodes: str = "nodes", normalize: bool = True) -> Column:
    """``r = 1 / sum of squared values`` (NULL for no nodes or a zero sum); 1 without normalization."""
    if not normalize:
        return F.lit(1.0)
    sq = F.aggregate(F.col(nodes), F.lit(0.0), lambda acc, x: acc + x["value"] * x["value"])
    return F.when(sq > 0, F.lit(1.0) / sq)


# Feature id that stands in text for a value missing from the dictionaries.
UNSEEN = -1


def sparse_lines(instances: DataFrame) -> DataFrame:
    """``label field:feature:value ...`` text lines (value printed as a double; feature -1: an unseen value)."""
    tokens = F.transform("nodes", lambda x: F.concat_ws(
        ":", x["field"].cast("string"), F.coalesce(x["feature"], F.lit(UNSEEN)).cast("string"), x["value"].cast("string")))
    return instances.select(F.concat_ws(" ", F.col("label").cast("string"),
                                        F.array_join(tokens, " ")).alias("value"))


def write_sparse_text(instances: DataFrame, path: str) -> None:
    sparse_lines(instances).write.mode("overwrite").option("compression", "gzip").text(path)


def parse_sparse_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Parses sparse text lines (split on spaces or tabs); a label >= 1 is positive."""
    tokens = F.filter(F.split(F.col(col), r"[ \t]+"), lambda t: t != "")
    parts = F.transform(F.filter(tokens, lambda t, i: i > 0), lambda t: F.split(t, ":"))
    nodes = F.transform(parts, lambda p: F.struct(
        F.get(p, 0).try_cast("int").alias("field"), F.nullif(F.get(p, 1).try_cast("long"), F.lit(UNSEEN)).alias("feature"),
        F.get(p, 2).try_cast("double").alias("value")))
    return lines.select(
        F.when(F.get(tokens, 0).try_cast("double") >= 1, 1).otherwise(0).cast("int").alias("label"),
        nodes.cast(NODES).alias("nodes"))


def read_sparse_text(spark, path: str) -> DataFrame:
    return parse_sparse_lines(spark.read.text(path))
