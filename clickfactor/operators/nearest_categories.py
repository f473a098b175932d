"""The k most similar categories of every category, without scoring all pairs.

First, each category is compared with the categories that weigh most in its own strongest
terms. Its k-th best cosine there is a floor: whatever it misses must exceed it.
No term can add more to a cosine than the category's weight times the largest weight
that any category gives the term. The category's weakest terms, which even together stay
below the floor, can't lift a pair above it, so only categories that share a
stronger term are looked up, and only those whose bound reaches the floor are scored.

A frequent term has a low weight nearly everywhere and so is seldom looked up, which
keeps its long list of categories out of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfactor.operators.similarity import vector_norms
from clickfactor.session import cut_lineage

STRONGEST = 5  # terms of a category that find its first candidates
MARGIN = 1e-8  # more than rounding can move a cosine


def _unordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _cosines(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Cosine of each pair ``a`` < ``b``, over all terms that the two share."""
    x = units.select(F.col("category_id").alias("a"), "term", F.col("unit").alias("x"))
    y = units.select(F.col("category_id").alias("b"), "term", F.col("unit").alias("y"))
    return pairs.join(x, "a").join(y, ["b", "term"]).groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y")).alias("cosine"))


def _ranked(cosines: DataFrame) -> DataFrame:
    """Both directions of each pair, with the ``rank`` of ``similar_id`` for ``category_id``."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("category_id"), F.col("b").alias("similar_id")),
                             F.struct(F.col("b").alias("category_id"), F.col("a").alias("similar_id"))))
    best = Window.partitionBy("category_id").orderBy(F.round("cosine", 9).desc(), "similar_id")
    return cosines.select(ends.alias("pair"), "cosine").select("pair.*", "cosine").withColumn("rank", F.row_number().over(best))


def scored_pairs(vectors: DataFrame, k: int) -> DataFrame:
    """``a``, ``b`` and ``cosine`` of every pair that may be among the ``k`` best of either category."""
    norms = vector_norms(vectors).where("norm > 0")
    units = cut_lineage(vectors.join(norms, "category_id").select("category_id", "term", (F.col("weight") / F.col("norm")).alias("unit")))
    heaviest = Window.partitionBy("term").orderBy(F.abs("unit").desc(), "category_id")
    leaders = units.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= k + 1)
    peaks = leaders.where("place = 1").select("term", F.abs("unit").alias("peak"))
    bounded = cut_lineage(units.join(peaks, "term").withColumn("most", F.abs("unit") * F.col("peak")))

    strongest = Window.partitionBy("category_id").orderBy(F.desc("most"), "term")
    known = bounded.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= STRONGEST)
    first = known.select("term", "category_id").join(leaders.select("term", F.col("category_id").alias("other")), "term")
    first = cut_lineage(_cosines(first.where("category_id != other").select(*_unordered("category_id", "other")).distinct(), units))
    floors = _ranked(first).where(F.col("rank") == k).select("category_id", (F.col("cosine") - MARGIN).alias("floor"))

    # What a category's terms add up to at most, from the weakest on; other vectors have length 1, too.
    upwards = Window.partitionBy("category_id").orderBy("most", "term").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.least(F.sum("most").over(upwards), F.sqrt(F.sum(F.col("unit") ** 2).over(upwards)))
    terms = bounded.withColumn("reach", reach).join(floors, "category_id", "left")
    weak = F.coalesce(F.col("reach") < F.col("floor"), F.lit(False))
    rest = F.coalesce(F.max(F.when(weak, F.col("reach"))).over(Window.partitionBy("category_id")), F.lit(0.0))
    strong = terms.withColumn("rest", rest).where(~weak)
    met = strong.join(units.select("term", F.col("category_id").alias("other"), F.col("unit").alias("theirs")), "term").where("category_id != other")
    near = met.groupBy("category_id", "other").agg((F.sum(F.col("unit") * F.col("theirs")) + F.first("rest")).alias("bound"), F.first("floor").alias("floor"))
    near = near.where(F.col("floor").isNull() | (F.col("bound") >= F.col("floor"))).select(*_unordered("category_id", "other")).distinct()
    return first.unionByName(_cosines(near.join(first, ["a", "b"], "left_anti"), units))


def nearest_categories(vectors: DataFrame, k: int = 10) -> DataFrame:
    """``category_id``, ``similar_id``, ``rank`` and ``cosine`` of the ``k`` most similar categories that share a term.

    Order is by cosine to nine decimals, then by id. Categories without a weighted term have no rows.
    """
    return _ranked(scored_pairs(vectors, k)).where(F.col("rank") <= k).select("category_id", "similar_id", "rank", "cosine")
