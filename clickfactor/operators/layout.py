"""Row numbering and splits that do not depend on partitioning.

``dense_index`` gives consecutive ids in a total order without an
unpartitioned window: a range-partitioned sort numbers rows inside each
partition (``monotonically_increasing_id`` keeps the partition index in its
upper bits), the sorted table is stored once so both passes see the
same numbers, and per-partition offsets (one row per partition) are added
back with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfactor.session import store_rows

_LOCAL_BITS = 33


# Largest table (in bytes) that is broadcast after it was measured.
BROADCAST_BYTES = 64 << 20


def broadcast_within(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Marks a table for broadcast if it measures no more than ``limit`` bytes; beyond, Spark plans a shuffle join."""
    texts = [F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    size = df.agg(sum(texts, F.count(F.lit(1)) * 8 * len(df.columns))).first()[0]
    return F.broadcast(df) if size <= limit else df


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every distinct row.

    Rows are told apart by 128 bits of hash over all columns, so long texts outside ``keep`` aren't shuffled.
    """
    # Hashes skip NULLs, so their places count as a value of their own.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    marks = [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"_hash{seed}") for seed in (1, 2)]
    return df.select(*keep, *marks).dropDuplicates(["_hash1", "_hash2"]).drop("_hash1", "_hash2")


def split_repeated(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` no other row has, and all rows whose key may be another row's too.

    Only a hash of each key is shuffled to tell them apart. If very many keys
    repeat, every row counts as one whose key may.
    """
    marked = df.withColumn("_hash", F.xxhash64(*key))
    repeated = store_rows(marked.groupBy("_hash").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_hash"))
    if repeated.count() * 8 > BROADCAST_BYTES:
        return df.where(F.lit(False)), df
    repeated = F.broadcast(repeated)
    return tuple(marked.join(repeated, "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def distinct_by_key(df: DataFrame, key: list[str], shared: str = "shared") -> DataFrame:
    """Every distinct row once, and whether other rows may have its ``key`` (``shared``).

    Copies share their key, so only rows whose key may repeat are compared and shuffled whole.
    """
    alone, others = split_repeated(df, key)
    return alone.withColumn(shared, F.lit(False)).union(others.dropDuplicates().withColumn(shared, F.lit(True)))


def order_columns(cols: list[str], nulls_first: bool = True) -> list[Column]:
    return [F.asc_nulls_first(c) if nulls_first else F.asc_nulls_last(c) for c in cols]


def dense_index(df: DataFrame, order: list[str], name: str = "row_id", offset: int = 0,
                nulls_first: bool = True) -> DataFrame:
    """Adds ``name`` = offset, offset + 1, ... along ``order`` (which should be a total order)."""
    ranked = (df.orderBy(*order_columns(order, nulls_first))
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = store_rows(ranked)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: the window below orders a table of partition counts only.
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranked.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + local + F.lit(offset)).cast("long"))
            .drop("_mid", "_part", "_off"))


def split_by_first_row(indexed: DataFrame, key: str = "view_id", row_id: str = "row_id",
                  cuts: tuple[float, float] = (0.6, 0.8)) -> DataFrame:
    """Per ``key``: its row count and split by the position of its first row.

    'train' below floor(cuts[0] * N), 'validation' below floor(cuts[1] * N),
    else 'test'; every row of a key shares its split.
    """
    per_key = indexed.groupBy(key).agg(F.min(row_id).alias("_first"), F.count(F.lit(1)).alias("rows"))
    total = int(indexed.agg(F.count(F.lit(1))).first()[0])
    c1, c2 = int(total * cuts[0]), int(total * cuts[1])
    split = (F.when(F.col("_first") < F.lit(c1), F.lit("train"))
             .when(F.col("_first") < F.lit(c2), F.lit("validation"))
             .otherwise(F.lit("test")))
    return per_key.select(key, F.col("rows").cast("long").alias("rows"), split.alias("split"))


def uniform_draw(seed: int, salt: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from a seeded hash of ``cols`` (partition independent)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def hashed_split(keys: DataFrame, key: str = "view_id", seed: int = 42,
                 valid: float = 0.2, train_of_rest: float = 0.8) -> DataFrame:
    """Seeded split of keys: ``valid`` to validation, then ``train_of_rest`` of the rest to train."""
    first = uniform_draw(seed, 1, key)
    second = uniform_draw(seed, 2, key)
    split = (F.when(first < F.lit(valid), F.lit("validation"))
             .when(second < F.lit(train_of_rest), F.lit("train"))
             .otherwise(F.lit("test")))
    return keys.select(key).distinct().select(key, split.alias("split"))
