"""Named jobs that prepare model input: labelled rows, dictionaries, encodings and splits.

The labelled rows F are the distinct impression rows with a view, labelled 1
when a valid ad click exists for their view and keyword. They carry the two
numeric fields (page and keyword revenue per impression over all days).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfactor.operators import encoding as enc
from clickfactor.operators import ffm, metrics
from clickfactor.operators.layout import dense_index, hashed_split, split_by_first_row
from clickfactor.session import store_rows, work_dir
from clickfactor.sources.tables import IMPRESSION_COLUMNS, Tables

# Total order of labelled rows: view, position, keyword, hour, then the other columns.
ROW_ORDER = enc.ROW_KEY + [c for c in IMPRESSION_COLUMNS if c not in enc.ROW_KEY]
INSTANCE_KEY = ["row_id", "view_id", "kwp", "kid", "label", "ts", "canonical_url_hash", "template_page_id"]
# Day key before which the first dictionary is fitted when extending it.
EXTENSION_DAY = 20260315
SEED = 42
FACTORS = 4


# What models and rankings use of a labelled row.
FEATURE_COLUMNS = list(dict.fromkeys([*(c for c in INSTANCE_KEY if c != "row_id"), *enc.MODEL_FIELDS]))


def feature_rows(t: Tables) -> DataFrame:
    """F with ``label``, ``kwd_qual``, ``url_qual`` and the columns that models use."""
    rows = enc.labelled_rows(t.impressions, t.ad_clicks, t.click_status)
    return enc.quality_columns(rows, t.daily_stats).select(*FEATURE_COLUMNS)


def labelled_features(t: Tables, *others: str) -> DataFrame:
    """The model fields of F and the other named columns, stored once for jobs that read them repeatedly."""
    return store_rows(feature_rows(t).select(*dict.fromkeys([*enc.MODEL_FIELDS, *others])))


def indexed_features(t: Tables) -> DataFrame:
    """F with ``row_id`` along the total row order."""
    rows = enc.labelled_rows(t.impressions, t.ad_clicks, t.click_status, shared="shared")
    # Later columns decide only between rows that agree in the first ones; the others needn't carry them.
    last = F.when(F.col("shared"), F.struct(*ROW_ORDER[len(enc.ROW_KEY):])).alias("last")
    rows = enc.quality_columns(rows, t.daily_stats).select(*FEATURE_COLUMNS, last)
    return dense_index(rows, [*enc.ROW_KEY, "last"]).drop("last")


def encoded_instances(t: Tables) -> tuple[DataFrame, enc.Encoder]:
    """Every F row encoded with a dictionary fitted on all of F, keyed by ``row_id``."""
    rows = indexed_features(t)
    encoder = enc.fit_dictionaries(rows)
    return enc.encode(rows, encoder, INSTANCE_KEY), encoder


def feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the field and feature dictionaries, saves them as tables and returns the stored features."""
    encoder = enc.fit_dictionaries(labelled_features(Tables(spark, folder)))
    path = work_dir(spark, "dictionary")
    enc.save_dictionaries(encoder, path)
    return enc.load_dictionaries(spark, path).dictionary.select(
        "field", "field_id", "value", "feature_id", "is_numeric")


def dictionary_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Fits on rows before the extension day, then extends with every row; old ids are kept."""
    rows = labelled_features(Tables(spark, folder), "ts")
    early = enc.fit_dictionaries(rows.where(F.col("ts") < F.lit(EXTENSION_DAY * 100)))
    return enc.extend_dictionaries(early, rows).dictionary.select("field", "field_id", "value", "feature_id")


def sparse_encoding(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_features(Tables(spark, folder), "view_id", "label")
    encoder = enc.fit_dictionaries(rows)
    return enc.encode(rows, encoder, ["view_id", "kwp", "kid", "label"])


def sparse_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the encoded rows as sparse text lines and parses them back."""
    rows = labelled_features(Tables(spark, folder), "label")
    instances = enc.encode(rows, enc.fit_dictionaries(rows), ["label"])
    path = os.path.join(work_dir(spark, "sparse-text"), "instances")
    enc.write_sparse_text(instances, path)
    return enc.read_sparse_text(spark, path)


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    return indexed_features(Tables(spark, folder)).select("row_id", "view_id", "kwp", "kid", "ts")


def view_splits(indexed: DataFrame) -> DataFrame:
    return split_by_first_row(indexed, "view_id", "row_id", (0.6, 0.8))


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    return view_splits(indexed_features(Tables(spark, folder)))


def hashed_random_split(spark: SparkSession, folder: str) -> DataFrame:
    return hashed_split(feature_rows(Tables(spark, folder)), "view_id", SEED)


def problem_shape(spark: SparkSession, folder: str) -> DataFrame:
    instances, _ = encoded_instances(Tables(spark, folder))
    return enc.problem_shape(instances)


def instance_norms(spark: SparkSession, folder: str) -> DataFrame:
    instances, _ = encoded_instances(Tables(spark, folder))
    return instances.select("view_id", "kwp", "kid", enc.instance_scale("nodes").alias("r"))


def model_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initial model for the encoded problem: n features, 10 fields, 4 factors, seed 42."""
    instances, encoder = encoded_instances(Tables(spark, folder))
    n = int(enc.problem_shape(instances).first()["n"])
    return ffm.init_model(spark, n, len(encoder.fields), FACTORS, SEED)


def logged_reciprocal_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Reciprocal rank of the logged keyword order over all labelled views, in both modes."""
    return metrics.logged_reciprocal_rank(feature_rows(Tables(spark, folder)))
