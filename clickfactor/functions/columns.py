"""Scalar Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions use ``try_divide`` so that a zero denominator gives
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(ts: Column | str) -> Column:
    """First eight characters of a ``yyyyMMddHH`` hour key, as text."""
    return F.substring(F.col(ts).cast("string") if isinstance(ts, str) else ts.cast("string"), 1, 8)


def hour_range(d1: int, d2: int) -> tuple[int, int]:
    """Inclusive hour-key bounds of the day keys ``d1..d2``."""
    return d1 * 100, d2 * 100 + 23


def in_hour_range(ts: str, d1: int, d2: int) -> Column:
    lo, hi = hour_range(d1, d2)
    return F.col(ts).between(F.lit(lo), F.lit(hi))


def hour_number(ts: Column | str) -> Column:
    """Calendar hours since the epoch of a ``yyyyMMddHH`` key (NULL if it is not a valid hour)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    text = c.cast("string")
    day, hour = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd"), F.substring(text, 9, 2).try_cast("int")
    # Days and hours are counted apart, so that no time zone plays a part.
    return F.when((F.length(text) == 10) & hour.between(0, 23), F.unix_date(day).cast("long") * 24 + hour)


def lookup_key(*cols: Column | str) -> Column:
    """First non-null value, read as a base-10 integer (NULL if it is not one)."""
    return F.coalesce(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]) \
        .try_cast("long")


def position_weight(score: Column | str) -> Column:
    """``1 / (1 + score)``, a missing score counting as 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.try_divide(F.lit(1.0), F.lit(1.0) + F.coalesce(s, F.lit(0.0)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))


def confidence_class(imp: Column | str) -> Column:
    """``ceil(log10(imp))``; NULL for a missing or non-positive count."""
    c = F.col(imp) if isinstance(imp, str) else imp
    return F.when(c > 0, F.ceil(F.log10(c.cast("double")))).cast("long")


def binary_label(clicks: Column | str) -> Column:
    """1 when the count is above zero, otherwise 0 (also when missing)."""
    c = F.col(clicks) if isinstance(clicks, str) else clicks
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def feature_token(field: str, value: Column | str) -> Column:
    """Display name ``field_value`` of a categorical feature."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(field), F.lit("_"), v.cast("string"))


def in_related_list(related: Column | str, cid: Column | str) -> Column:
    """One-way membership of ``cid`` in a related-id list; false when either is missing."""
    lst = F.col(related) if isinstance(related, str) else related
    c = F.col(cid) if isinstance(cid, str) else cid
    return F.coalesce(F.array_contains(lst, c), F.lit(False))


def valid_category(cid: Column | str) -> Column:
    """Category id inside the open taxonomy ranges (0, 160545) or (250000, 250014)."""
    c = F.col(cid) if isinstance(cid, str) else cid
    return F.coalesce(((c > 0) & (c < 160545)) | ((c > 250000) & (c < 250014)), F.lit(False))


def integer_tokens(text: Column | str) -> Column:
    """Space-separated integer ids of a list, in order; empty and non-integer tokens skipped."""
    t = F.col(text) if isinstance(text, str) else text
    tokens = F.split(F.coalesce(t, F.lit("")), " ")
    ints = F.filter(tokens, lambda x: x.rlike(r"^[+-]?[0-9]+$"))
    parsed = F.transform(ints, lambda x: x.try_cast("long"))
    return F.filter(parsed, lambda x: x.isNotNull())
