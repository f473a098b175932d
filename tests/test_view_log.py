"""The log stored in buckets of views: same labels, no shuffle of the log, days that are replaced."""

from __future__ import annotations

import os
import uuid

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from clickfactor.plans import warehouse
from clickfactor.sources.tables import Tables
from clickfactor.sources.view_log import ViewLog

SQL = os.path.join(os.path.dirname(warehouse.__file__), "sql", "labelled_impressions.sql")


@pytest.fixture
def log(spark, tmp_path):
    return ViewLog(spark, f"views_{uuid.uuid4().hex}", str(tmp_path))


def test_labels_match_sql(spark, odd):
    with open(SQL) as fh:
        assert_same(warehouse.view_log_labelling(spark, odd), odd, fh.read())


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_no_exchange_above_the_stored_log(spark, small, log, broadcast):
    t = Tables(spark, small)
    log.add_days(t.impressions)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        plan = log.labelled(t.ad_clicks, t.click_status)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above: list[tuple[int, str]] = []  # the operators that each line of the plan lies under
    scans = 0
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [x for x in above if x[0] < depth] + [(depth, line)]
        if "FileScan parquet" in line and "creative_id" in line:
            scans += 1
            assert not any("Exchange" in x for _, x in above)
    assert scans == 2


def test_a_day_that_comes_again_replaces_its_rows_only(spark, small, log):
    rows = Tables(spark, small).impressions
    log.add_days(rows)
    days = {r.stats_date: r["count"] for r in log.read(log.name).groupBy("stats_date").count().collect()}
    day = max(days, key=days.get)
    log.add_days(rows.where((F.floor(F.col("ts") / 100) == int(day)) & (F.col("kwp") == 1)))
    again = {r.stats_date: r["count"] for r in log.read(log.name).groupBy("stats_date").count().collect()}
    assert 0 < again[day] < days[day] and {d: n for d, n in again.items() if d != day} == {d: n for d, n in days.items() if d != day}
