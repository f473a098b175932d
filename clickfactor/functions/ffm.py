"""Column expressions of the field-aware factorization machine.

A scored row carries ``terms``: an array of (field, value, w) structs, one per
node, where ``w`` is that feature's latent matrix (m rows of k factors, NULL
for a feature the model lacks). For nodes a < b the pair term is
``dot(w_a[f_b], w_b[f_a]) * v_a * v_b``; two nodes of one field interact too,
and there is no bias or linear term. Everything is a built-in higher-order
function, so scoring stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(u: Column, v: Column) -> Column:
    return F.aggregate(F.zip_with(u, v, lambda x, y: x * y), F.lit(0.0), lambda s, z: s + z)


def sum_squares(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x["value"] * x["value"])


def pair_term(a: Column, b: Column) -> Column:
    """Contribution of one node pair; 0 when either feature is unknown or a field is out of range."""
    wa = F.get(a["w"], b["field"])
    wb = F.get(b["w"], a["field"])
    return F.coalesce(dot(wa, wb) * a["value"] * b["value"], F.lit(0.0))


def pair_sum(terms: Column) -> Column:
    """Sum of pair terms over node pairs a < b."""
    n = F.size(terms)
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i < n)
    return F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.aggregate(
        F.filter(idx, lambda j: j > i), F.lit(0.0),
        lambda acc2, j: acc2 + pair_term(F.get(terms, i), F.get(terms, j))))


def margin(terms: Column, normalize: bool = True) -> Column:
    """``t = r * pair_sum`` with ``r = 1 / sum v^2`` (t = 0 when that sum is 0)."""
    total = pair_sum(terms)
    if not normalize:
        return total
    sq = sum_squares(terms)
    return F.when(sq > 0, total / sq).otherwise(F.lit(0.0))


def sigmoid(t: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-t))


def logistic_loss(label: Column, t: Column) -> Column:
    """``log(1 + exp(-y t))`` with y = +1 for label 1 else -1, computed without overflow."""
    y = F.when(label == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    z = -y * t
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def pair_terms(terms: Column) -> Column:
    """Every node pair a < b as (field_a, field_b, contribution without r), fields ordered."""
    n = F.size(terms)
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i < n)
    nested = F.transform(idx, lambda i: F.transform(F.filter(idx, lambda j: j > i), lambda j: F.struct(
        F.least(F.get(terms, i)["field"], F.get(terms, j)["field"]).alias("field_a"),
        F.greatest(F.get(terms, i)["field"], F.get(terms, j)["field"]).alias("field_b"),
        pair_term(F.get(terms, i), F.get(terms, j)).alias("c"))))
    return F.flatten(nested)
