"""The click-factor report against SQL over all pairs, at thresholds that prune nothing and something."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from clickfactor.operators.factors import FACTORS, click_factors
from clickfactor.operators.layout import distinct_rows
from clickfactor.plans import profiles
from clickfactor.sources.tables import Tables

SQL = os.path.join(os.path.dirname(profiles.__file__), "sql", "click_factor_report.sql")


@pytest.mark.parametrize("more_than", [0, 10])
def test_report_matches_all_pairs(spark, small, more_than):
    with open(SQL) as fh:
        sql = fh.read().replace("> 1000", f"> {more_than}")
    assert_same(click_factors(Tables(spark, small).impressions, more_than=more_than), small, sql)


def test_groups_of_a_factor_share_all_clicks(spark, small):
    rows = click_factors(Tables(spark, small).impressions, ["kid", "os_id"], more_than=0).where("factor_b is null").collect()
    total = {(f, m): sum(r[m] for r in rows if r.factor_a == f) for f in ("kid", "os_id") for m in ("clicks", "expected_clicks")}
    assert len({round(x, 6) for x in total.values()}) == 1 and len(FACTORS) == 10


def test_rows_that_differ_in_the_place_of_a_null_are_distinct(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, "a")], "x string, y string")
    assert distinct_rows(rows, ["x"]).count() == 2
