"""Estimated visitors of any days against exact counts, and the renewal of single days."""

from __future__ import annotations

import os

from oracle import duckdb_rows
from pyspark.sql import functions as F

from clickfactor.operators import reach
from clickfactor.plans import profiles
from clickfactor.sources.tables import Tables

EXACT_REACH = """
WITH log AS (SELECT DISTINCT domain_name, visitor_id, strptime(left(ts::VARCHAR, 8), '%Y%m%d')::DATE AS day FROM impressions),
windows AS (SELECT last_day, n FROM (SELECT DISTINCT day AS last_day FROM log), (VALUES (1), (7), (28)) AS lengths(n))
SELECT CASE WHEN grouping(domain_name) = 0 THEN domain_name END, n, strftime(last_day, '%Y%m%d')::BIGINT, count(DISTINCT visitor_id)
FROM log JOIN windows ON day BETWEEN last_day - (n - 1)::INTEGER AND last_day
GROUP BY GROUPING SETS ((domain_name, n, last_day), (n, last_day))"""


def test_estimates_lie_close_to_exact_counts(spark, odd):
    exact = {row[:3]: row[3] for row in duckdb_rows(odd, EXACT_REACH)[1]}
    found = {(r.domain_name, r.days, r.last_day): r.visitors for r in profiles.visitor_reach(spark, odd).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_renewing_a_day_leaves_the_others(spark, small, tmp_path):
    path, log = str(tmp_path / "days"), Tables(spark, small).impressions
    profiles.renew_summaries(log, path)
    files = {day: set(os.listdir(os.path.join(path, day))) for day in os.listdir(path) if day.startswith("day=")}
    renewed = int(sorted(files)[3].split("=")[1])
    profiles.renew_summaries(log.where(F.col("ts").between(renewed * 100, renewed * 100 + 23)), path)
    changed = [day for day in files if set(os.listdir(os.path.join(path, day))) != files[day]]
    assert changed == [f"day={renewed}"]


def test_rows_without_visitors_count_none(spark):
    log = spark.createDataFrame([(2026030101, "a", None), (2026030102, "a", None)], "ts long, domain_name string, visitor_id long")
    assert {tuple(r) for r in reach.window_reach(reach.daily_summaries(log), (1,)).collect()} == {("a", 1, 20260301, 0), (None, 1, 20260301, 0)}
