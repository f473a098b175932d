"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words by its weight, at most ``most`` times
what it holds; what a full source can't take goes to the others by weight. All
documents of a source expect the same number of copies, target / source size.
Those expectations are summed up along the source's documents from small to
large, plus one random offset per source, and a document is emitted once for
each whole number that its sum crosses. So long and short documents are taken
evenly and a source's words miss its target by about one long document at most.

Null texts have size 0, as empty ones; a null source is a source of its own.
Repeated keys are separate rows. Equal inputs and seeds give equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfactor.llm.storage import broadcast_if_small, store
from clickfactor.session import cut_lineage


def word_count(text: str) -> Column:
    """Number of words parted by ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources take the weights in turn, in code-point order with null last.
    Their targets are weight x level, or ``most`` x size if that is less; the
    level is the one at which the targets sum to all sizes.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ranked = totals.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    ranked = ranked.withColumn("place", F.row_number().over(before))
    rest = before.rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.sum(most * F.col("source_size")).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(Window.partitionBy()) - filled) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level)
    # The first source that its level doesn't fill sets the level of all; without one, all are full.
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("common", common).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.col("weight") * F.col("common")).cast("double").alias("target"))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def systematic_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                      weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often to emit each document: ``key``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``source_size`` and ``target`` are those of the document's source, in words.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("key")]
    # A range sort splits large sources over many tasks; each task numbers its own rows.
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "key", "source", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    runs = placed.groupBy("source", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(runs.select("source", "size"), weights, most)
    starts = runs.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("r").join(
        targets.alias("t"), _same(F.col("r.source"), F.col("t.source"))).select(
        F.col("r.source").alias("run_source"), F.col("part").alias("run_part"), "offset", "source_size", "target")
    # One row for each task and source: small beside the documents.
    numbered = placed.join(starts, (F.col("part") == F.col("run_part")) & _same(F.col("source"), F.col("run_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("row") + F.col("offset")
    start = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor((place + 1) * rate + start) - F.floor(place * rate + start)
    return numbered.select(F.col("key").alias(key), "size", "source_size", "target",
                           F.least(copies, F.ceil(F.lit(most))).cast("long").alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix: each row as often as its copies, numbered by ``copy`` from 1.

    All columns stay, but for one already named ``copy``. Rows with the same key are
    repeated alike, as often as the one with the most copies.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"))
    copies = systematic_copies(docs, key, **options).where("copies > 0").groupBy(F.col(key).alias("key")).agg(F.max("copies").cast("int").alias("copies"))
    taken = rows.join(broadcast_if_small(store(copies, "copies")), F.col(f"row.`{key}`").eqNullSafe(F.col("key")))
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
