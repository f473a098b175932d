"""Field-aware factorization machine: models, scoring, gradients and model files.

A model is a table ``(feature long, w array<array<double>>, g
array<array<double>>)`` indexed ``[field][factor]``, plus metadata ``(n, m,
k, normalize)``.

Scoring looks weights up in arrays, a batch of rows at a time, where the rows
are. The most used features are broadcast within a measured size; only rows that
have others are shuffled, to meet the weights of those.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfactor.functions import ffm as X
from clickfactor.session import ship_package, store_rows

# Most bytes of weights that are broadcast for scoring.
BROADCAST_BYTES = 128 << 20
# Uses of rare features whose rows one task scores, about.
USES_AT_ONCE = 500_000

MODEL_SCHEMA = T.StructType([
    T.StructField("feature", T.LongType()),
    T.StructField("w", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("g", T.ArrayType(T.ArrayType(T.DoubleType())))])


def init_model(spark: SparkSession, n: int, m: int, k: int, seed: int) -> DataFrame:
    """Weights uniform in [0, 1/sqrt(k)) from a seeded hash of (feature, field, factor); g = 1.

    The draw depends only on the seed and the coordinate, so the model is the
    same under any partitioning.
    """
    coef = 1.0 / math.sqrt(k)

    def draw(f: Column, d: Column) -> Column:
        h = F.xxhash64(F.lit(seed), F.col("feature"), f, d)
        return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)) * F.lit(coef)

    fields = F.sequence(F.lit(0), F.lit(m - 1))
    factors = F.sequence(F.lit(0), F.lit(k - 1))
    return spark.range(n).select(
        F.col("id").alias("feature"),
        F.transform(fields, lambda f: F.transform(factors, lambda d: draw(f, d))).alias("w"),
        F.array_repeat(F.array_repeat(F.lit(1.0), k), m).alias("g"))


class Weights:
    """Weights of features as arrays, looked up for whole batches."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, width: int):
        order = np.argsort(features)
        self.features, self.weights = features[order], weights.reshape(len(features), width)[order]

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> Weights:
        weights = table["weights"]
        weights = weights.combine_chunks() if isinstance(weights, pa.ChunkedArray) else weights
        return cls(table["feature"].to_numpy(), weights.flatten().to_numpy(zero_copy_only=False), width)

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the features are known, and the places of those."""
        place = np.searchsorted(self.features, features)
        known = np.append(self.features, -1)[place] == features
        known &= features >= 0
        return known, place[known]


class Nodes(NamedTuple):
    """The nodes of a batch of rows, one row after another, with their features' weights."""

    lengths: np.ndarray
    fields: np.ndarray
    values: np.ndarray
    known: np.ndarray
    weights: np.ndarray


def _batch_nodes(nodes: pa.ListArray, tables: list[Weights], width: int) -> Nodes:
    fields, features, values = nodes.flatten().flatten()
    features = features.fill_null(-1).to_numpy(zero_copy_only=False)
    known, weights = np.zeros(len(features), bool), np.zeros((len(features), width))
    for table in tables:
        found, place = table.find(features)
        weights[found] = table.weights[place]
        known |= found
    return Nodes(nodes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), fields.to_numpy(zero_copy_only=False).astype(np.int64),
                 values.to_numpy(zero_copy_only=False).astype(np.float64), known, weights)


def map_with_weights(instances: DataFrame, model: DataFrame, compute: Callable[[Nodes], dict], added: str, keep: list[str],
                     dims: tuple[int, int], model_rows: int, broadcast_rows: int) -> DataFrame:
    """The ``keep`` columns and what ``compute`` makes of each batch's nodes and weights.

    Weights are looked up where the rows are. Up to ``broadcast_rows`` features are broadcast,
    the most used ones if the model has more. Only rows with another feature are
    shuffled: each goes where its first such feature belongs, and the task
    there gets the weights of all such features that its rows have. So no
    weight is sent once for every row that uses it.
    """
    spark = instances.sparkSession
    ship_package(spark)
    width = dims[0] * dims[1]
    flat = model.select("feature", F.flatten("w").alias("weights"))
    common, rare_uses = flat, 0
    if model_rows > broadcast_rows:
        uses = store_rows(instances.select(F.explode("nodes.feature").alias("feature")).where("feature is not null")
                          .groupBy("feature").agg(F.count("*").alias("uses")))
        # One row for each number of uses, not for each feature.
        least, room = None, broadcast_rows
        for row in uses.groupBy("uses").agg(F.count("*").alias("features")).orderBy(F.desc("uses")).collect():
            room -= row["features"]
            if room >= 0:
                least = row["uses"]
            else:
                rare_uses += row["uses"] * row["features"]
        common = flat.join(uses.where(F.col("uses") >= least), "feature", "left_semi") if least else flat.where(F.lit(False))
    shared = spark.sparkContext.broadcast(Weights.of(common.toArrow(), width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: list[pa.RecordBatch] = []
        tables = [shared.value]
        for batch in batches:
            if "_sent" in batch.schema.names:
                split = int(batch["_sent"].to_numpy(zero_copy_only=False).sum())
                if split:
                    given.append(batch.slice(0, split).select(["feature", "weights"]))
                batch = batch.slice(split)
            if len(batch):
                if given:
                    tables.append(Weights.of(pa.Table.from_batches(given), width))
                    given = []
                yield pa.RecordBatch.from_pydict({c: batch[c] for c in keep} | compute(_batch_nodes(batch["nodes"], tables, width)))

    schema = T.StructType([*instances.select(*keep).schema.fields, *T.StructType.fromDDL(added).fields])
    if not rare_uses:
        return instances.mapInArrow(run, schema)

    @F.pandas_udf("array<long>")
    def rare(features: pd.Series) -> pd.Series:
        lengths = features.map(len).to_numpy()
        every = np.concatenate([*features, np.zeros(0)]).astype(np.int64)
        found, _ = shared.value.find(every)
        return pd.Series([row[~known] for row, known in zip(np.split(every, np.cumsum(lengths)[:-1]), np.split(found, np.cumsum(lengths)[:-1]), strict=True)])

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rare_uses // USES_AT_ONCE + 1)
    marked = instances.withColumn("_rare", rare(F.filter("nodes.feature", lambda x: x.isNotNull())))
    near = marked.where(F.size("_rare") == 0).select(*instances.columns)
    far = marked.where(F.size("_rare") > 0).withColumn("_shard", F.pmod(F.xxhash64(F.get("_rare", F.lit(0))), F.lit(shards)).cast("int"))
    wanted = far.select("_shard", F.explode("_rare").alias("feature")).distinct().join(flat, "feature")
    sent = (wanted.withColumn("_sent", F.lit(True))
            .unionByName(far.drop("_rare").withColumn("_sent", F.lit(False)), allowMissingColumns=True)
            .repartitionById(shards, "_shard").sortWithinPartitions(F.desc("_sent")))
    return near.mapInArrow(run, schema).union(sent.mapInArrow(run, schema))


def attach_weights(instances: DataFrame, model: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Adds ``terms``: per node (field, value, w), in node order; w is NULL for unknown features."""
    n, m, k = model_dims(model)

    def weights(nodes: Nodes) -> dict:
        each = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes.known) + 1) * m * k, pa.int32()), pa.array(nodes.weights.ravel()),
                                        mask=pa.array(~nodes.known))
        return {"_w": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(nodes.lengths)), pa.int32()), each)}

    rows = map_with_weights(instances, model, weights, "_w array<array<double>>", instances.columns, (m, k), n,
                            broadcast_limit(m, k) if broadcast_rows is None else broadcast_rows)
    fields = F.sequence(F.lit(0), F.lit(m - 1))
    return rows.withColumn("terms", F.zip_with("nodes", "_w", lambda x, w: F.struct(
        x["field"].alias("field"), x["value"].alias("value"),
        F.when(w.isNotNull(), F.transform(fields, lambda f: F.slice(w, f * k + 1, k))).alias("w")))).drop("_w")


def batch_pairs(nodes: Nodes, m: int, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per row length: the rows, their sums of squared values, and the fields and contribution of every node pair.

    Pairs whose feature is unknown or whose field is out of range contribute 0; their values still count in the sum.
    """
    offsets = np.cumsum(nodes.lengths) - nodes.lengths
    w = nodes.weights.reshape(-1, m, k)
    for n in np.unique(nodes.lengths[nodes.lengths > 0]):
        rows = np.nonzero(nodes.lengths == n)[0]
        idx = offsets[rows][:, None] + np.arange(n)[None, :]
        f, v = nodes.fields[idx], nodes.values[idx]
        ok = nodes.known[idx] & (f < m) & (f >= 0)
        ia, ib = np.triu_indices(n, 1)
        wa = w[idx[:, ia], np.clip(f[:, ib], 0, m - 1)]
        wb = w[idx[:, ib], np.clip(f[:, ia], 0, m - 1)]
        yield rows, (v * v).sum(axis=1), f[:, ia], f[:, ib], (wa * wb).sum(axis=2) * v[:, ia] * v[:, ib] * (ok[:, ia] & ok[:, ib])


def batch_margins(nodes: Nodes, m: int, k: int, normalize: bool) -> np.ndarray:
    """Margins of a batch of rows, vectorized per row length."""
    out = np.zeros(len(nodes.lengths))
    for rows, squares, _, _, pairs in batch_pairs(nodes, m, k):
        total = pairs.sum(axis=1)
        out[rows] = np.where(squares > 0, total / np.where(squares > 0, squares, 1.0), 0.0) if normalize else total
    return out


def batch_interactions(nodes: Nodes, m: int, k: int) -> dict:
    """Per pair of fields: how many rows of the batch have it, and the sums of its contributions and of their sizes."""
    parts = [pd.DataFrame({"row": np.repeat(rows, pairs.shape[1]), "field_a": np.minimum(a, b).ravel(), "field_b": np.maximum(a, b).ravel(),
                           "c": (pairs / np.where(squares > 0, squares, np.nan)[:, None]).ravel()})
             for rows, squares, a, b, pairs in batch_pairs(nodes, m, k)]
    pairs = pd.concat([pd.DataFrame({"row": [], "field_a": [], "field_b": [], "c": []}, dtype="float64"), *parts]).dropna()
    each = pairs.groupby(["row", "field_a", "field_b"], as_index=False)["c"].sum()
    found = each.assign(size=each["c"].abs()).groupby(["field_a", "field_b"], as_index=False).agg(n=("c", "size"), c=("c", "sum"), size=("size", "sum"))
    return {"field_a": pa.array(found["field_a"].astype("int32")), "field_b": pa.array(found["field_b"].astype("int32")),
            "n": pa.array(found["n"].astype("int64")), "c": pa.array(found["c"].astype("float64")), "size": pa.array(found["size"].astype("float64"))}


def model_dims(model: DataFrame) -> tuple[int, int, int]:
    """Row count, fields and factors of a model table, in one small job."""
    row = model.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("w")).alias("m"),
                    F.max(F.size(F.get(F.col("w"), 0))).alias("k")).first()
    return int(row["n"]), int(row["m"] or 0), int(row["k"] or 0)


def broadcast_limit(m: int, k: int, limit_bytes: int = BROADCAST_BYTES) -> int:
    """Most model rows whose weight arrays fit in ``limit_bytes``."""
    return max(1, limit_bytes // (max(m * k, 1) * 8 + 64))


def score(instances: DataFrame, model: DataFrame, key: list[str], normalize: bool = True,
          broadcast_rows: int | None = None, model_rows: int | None = None,
          width: int | None = None, dims: tuple[int, int] | None = None) -> DataFrame:
    """Adds ``margin`` and ``pred`` = sigmoid(margin).

    ``dims`` = (m, k) and ``model_rows`` are read from the model unless they are known. ``key``
    and ``width`` are accepted for callers that know them.
    """
    if dims is None or model_rows is None:
        n, m, k = model_dims(model)
        model_rows = n if model_rows is None else model_rows
        dims = (m, k) if dims is None else dims
    m, k = dims
    rows = map_with_weights(instances, model, lambda nodes: {"margin": batch_margins(nodes, m, k, normalize)}, "margin double", instances.columns,
                            dims, model_rows, broadcast_limit(m, k) if broadcast_rows is None else broadcast_rows)
    return rows.withColumn("pred", X.sigmoid(F.col("margin")))


def keep_fields(instances: DataFrame, field_ids: list[int]) -> DataFrame:
    """Keeps only the nodes whose field is in ``field_ids``."""
    allowed = F.array(*[F.lit(i) for i in field_ids])
    return instances.withColumn("nodes", F.filter("nodes", lambda x: F.array_contains(allowed, x["field"])))


def field_subset_score(instances: DataFrame, model: DataFrame, key: list[str], field_ids: list[int],
                       broadcast_rows: int | None = None) -> DataFrame:
    """Margin over the given fields only, normalized over those nodes, without the sigmoid."""
    scored = score(keep_fields(instances, field_ids), model, key, broadcast_rows=broadcast_rows)
    return scored.withColumnRenamed("margin", "score").drop("pred", "nodes")


def field_interactions(instances: DataFrame, model: DataFrame, key: list[str],
                       broadcast_rows: int | None = None) -> DataFrame:
    """Mean and mean absolute contribution to the margin of each field pair.

    A pair's contribution in one instance is the sum of r * pair term over its
    node pairs. Instances with no nodes or a zero norm are skipped. Each batch
    of rows is summed where it is, so only sums per field pair are shuffled.
    """
    n, m, k = model_dims(model)
    sums = map_with_weights(instances.select("nodes"), model, lambda nodes: batch_interactions(nodes, m, k),
                            "field_a int, field_b int, n long, c double, size double", [], (m, k), n,
                            broadcast_limit(m, k) if broadcast_rows is None else broadcast_rows)
    return sums.groupBy("field_a", "field_b").agg(F.sum("n").alias("instances"), (F.sum("c") / F.sum("n")).alias("mean_c"),
                                                  (F.sum("size") / F.sum("n")).alias("mean_abs_c"))


def batch_step(instances: DataFrame, model: DataFrame, key: list[str], k: int, eta: float, lam: float,
               normalize: bool = True, broadcast_rows: int | None = None) -> DataFrame:
    """One batch gradient step at fixed weights with AdaGrad step sizes (accumulators start at 1).

    For each node pair a < b, coordinate (j_a, f_b) receives
    ``lam * w[j_a][f_b] + kappa * r * v_a * v_b * w[j_b][f_a]`` and mirrored
    for (j_b, f_a), with ``kappa = -y / (1 + exp(y t))``. Returns one row per
    touched coordinate: the summed gradient, ``g = 1 + grad^2`` and the new
    weight. Contributions are summed map-side per (feature, field) before the
    shuffle.
    """
    with_terms = attach_weights(instances, model, broadcast_rows)
    t = X.margin(F.col("terms"), normalize)
    y = F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    sq = X.sum_squares(F.col("terms"))
    r = F.when(sq > 0, F.lit(1.0) / sq).otherwise(F.lit(0.0)) if normalize else F.lit(1.0)
    base = with_terms.select(
        "terms", (-y / (F.lit(1.0) + F.exp(y * t))).alias("_kappa"), r.alias("_r"),
        (F.col("nodes")).alias("_nodes"))
    n = F.size("terms")
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i < n)

    def side(a: Column, b: Column, na: Column) -> Column:
        own = F.get(a["w"], b["field"])
        other = F.get(b["w"], a["field"])
        scale = F.col("_kappa") * F.col("_r") * a["value"] * b["value"]
        grad = F.zip_with(own, other, lambda wo, wt: F.lit(lam) * wo + scale * wt)
        return F.struct(na["feature"].alias("feature"), b["field"].alias("field"),
                        own.alias("own"), grad.alias("grad"))

    contributions = F.flatten(F.transform(idx, lambda i: F.flatten(F.transform(
        F.filter(idx, lambda j: j > i),
        lambda j: F.array(side(F.get(F.col("terms"), i), F.get(F.col("terms"), j), F.get(F.col("_nodes"), i)),
                          side(F.get(F.col("terms"), j), F.get(F.col("terms"), i), F.get(F.col("_nodes"), j)))))))
    parts = (base.select(F.explode(contributions).alias("c"))
             .where(F.col("c.grad").isNotNull() & F.col("c.feature").isNotNull())
             .select("c.feature", "c.field", "c.own", "c.grad"))
    summed = parts.groupBy("feature", "field").agg(
        F.first("own").alias("own"), *[F.sum(F.get(F.col("grad"), d)).alias(f"_g{d}") for d in range(k)])
    rows = summed.select("feature", "field", F.posexplode("own").alias("factor", "w"),
                         F.array(*[F.col(f"_g{d}") for d in range(k)]).alias("_grads"))
    grad = F.get(F.col("_grads"), F.col("factor"))
    g = F.lit(1.0) + grad * grad
    return rows.select(F.col("feature").cast("long"), F.col("field").cast("int"),
                       F.col("factor").cast("int"), grad.alias("grad"), g.alias("g"),
                       (F.col("w") - F.lit(eta) * grad / F.sqrt(g)).alias("new_w"))


def log_loss(scored: DataFrame, label: str = "label", margin: str = "margin") -> DataFrame:
    """Mean logistic loss without the regularization term, and the row count."""
    return scored.agg(F.avg(X.logistic_loss(F.col(label), F.col(margin))).alias("loss"),
                      F.count(F.lit(1)).alias("rows"))


def constant_loss(p: float | None) -> float | None:
    """Mean logistic loss of always predicting ``p`` on data whose positive share is ``p``."""
    if p is None or p <= 0 or p >= 1:
        return None
    return -(p * math.log(p) + (1 - p) * math.log(1 - p))


def constant_loss_on(rows: DataFrame, p: float, label: str = "label") -> float | None:
    """Mean logistic loss of always predicting ``p`` on ``rows``."""
    if p <= 0 or p >= 1:
        return None
    share = rows.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if share is None:
        return None
    return -(share * math.log(p) + (1 - share) * math.log(1 - p))


def save_model(model: DataFrame, path: str, n: int, m: int, k: int, normalize: bool) -> None:
    """Writes the weights table and one metadata row."""
    spark = model.sparkSession
    model.select("feature", "w", "g").write.mode("overwrite").parquet(os.path.join(path, "weights"))
    spark.createDataFrame([(n, m, k, normalize)], "n long, m int, k int, normalize boolean") \
        .write.mode("overwrite").parquet(os.path.join(path, "meta"))


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    meta = spark.read.parquet(os.path.join(path, "meta")).first().asDict()
    return spark.read.schema(MODEL_SCHEMA).parquet(os.path.join(path, "weights")), meta


def read_model_header(path: str) -> dict:
    """The 13-byte header of a binary model: little-endian int32 n, m, k and a flag byte."""
    with open(path, "rb") as fh:
        head = fh.read(13)
    n, m, k = np.frombuffer(head[:12], dtype="<i4")
    return {"n": int(n), "m": int(m), "k": int(k), "normalize": bool(head[12])}


def import_binary_model(spark: SparkSession, path: str, align: int = 1,
                        features_per_task: int = 50_000) -> tuple[DataFrame, dict]:
    """Decodes a single-file binary model into one row per feature.

    ``align`` is the block width of the build: 1 for the scalar layout
    (weight, accumulator alternating per factor), 4 for the SIMD layout (four
    weights, then four accumulators, with k padded to a multiple of four).
    The driver reads only the header; each task seeks to its own feature
    range and decodes it with NumPy, so the file is read in parallel.
    """
    ship_package(spark)
    meta = read_model_header(path)
    n, m, k = meta["n"], meta["m"], meta["k"]
    k_al = int(math.ceil(k / align) * align)
    record = 2 * k_al
    ranges = spark.range(0, n, features_per_task, numPartitions=max(1, math.ceil(n / features_per_task)))

    def decode(batches):
        for batch in batches:
            starts = batch.column("id").to_numpy()
            for start in starts:
                count = int(min(features_per_task, n - start))
                with open(path, "rb") as fh:
                    fh.seek(13 + int(start) * m * record * 4)
                    raw = np.frombuffer(fh.read(count * m * record * 4), dtype="<f4")
                blocks = raw.reshape(count, m, k_al // align, 2, align).astype(np.float64)
                w = blocks[:, :, :, 0, :].reshape(count, m, k_al)[:, :, :k]
                g = blocks[:, :, :, 1, :].reshape(count, m, k_al)[:, :, :k]
                yield pa.RecordBatch.from_pydict({
                    "feature": pa.array(np.arange(start, start + count, dtype=np.int64)),
                    "w": pa.array(w.tolist(), type=pa.list_(pa.list_(pa.float64()))),
                    "g": pa.array(g.tolist(), type=pa.list_(pa.list_(pa.float64())))})

    return ranges.mapInArrow(decode, MODEL_SCHEMA), meta
