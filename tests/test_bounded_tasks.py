"""Extracts, text files and reports of repeated rows, whose tasks stay small however long the log is."""

from __future__ import annotations

import os

from clickfactor.operators import attribution, audits
from clickfactor.plans.profiles import extract_slice
from clickfactor.sources.tables import SCHEMAS, Tables


def log(spark, *changes: dict):
    """Made-up impressions that differ in the given columns only."""
    row = dict.fromkeys(SCHEMAS["impressions"].names) | {
        "ts": 2026030100, "kid": 1, "kwp": 1, "canonical_url_hash": "p", "domain_name": "d", "is_keyword_clicked": 1}
    return spark.createDataFrame([tuple((row | c).values()) for c in changes], SCHEMAS["impressions"])


def shuffles_of_whole_rows(df) -> list[str]:
    """What each shuffle on all columns reads first, from the plan's text."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    starts = [k for k, line in enumerate(lines) if "Exchange hashpartitioning(" in line and line.count("#") > 15]
    return [next(line for line in lines[k:] if "Join" in line or "Scan" in line) for k in starts]


def test_only_possible_copies_are_shuffled_to_collapse_the_log(spark):
    rows = log(spark, {"view_id": "a"}, {"view_id": "a"}, {"view_id": "b"}, {}, {}, {"ts": 2026030200}, {"metro_code": 1}, {"os_id": 1})
    collapsed = attribution.collapse_impressions(rows)
    assert sorted((r.view_id or "", r.stats_date, r.metro_code or 0, r.os_id or 0, r.keyword_impression, r.kwd_click) for r in collapsed.collect()) == [
        ("", "20260301", 0, 0, 1, 2), ("", "20260301", 0, 1, 1, 1), ("", "20260301", 1, 0, 1, 1), ("", "20260302", 0, 0, 1, 1),
        ("a", "20260301", 0, 0, 1, 2), ("b", "20260301", 0, 0, 1, 1)]
    found = shuffles_of_whole_rows(collapsed)
    assert found and all("LeftSemi" in first for first in found)


def test_only_possible_repeats_are_shuffled_to_count_them(spark):
    rows = log(spark, {"view_id": "a"}, {"view_id": "a"}, {"view_id": "b"}, {}, {}, {"ts": 2026030200}, {"metro_code": 1}, {"os_id": 1})
    repeats = audits.duplicate_rows(rows)
    assert sorted(map(tuple, repeats.collect())) == [("20260301", 7, 5, 2), ("20260302", 1, 1, 0)]
    found = shuffles_of_whole_rows(repeats)
    assert found and all("LeftSemi" in first for first in found)


def test_an_extract_merges_only_the_views_that_it_needs(spark, tmp_path):
    views = [None, None, *[f"v{k:03}" for k in range(60)]]
    log(spark, *[{"view_id": v, "kwp": k} for v in views for k in (2, 1)]).write.parquet(f"{tmp_path}/impressions.parquet")
    spark.createDataFrame([(20260301, "p", 1, 5000.0, 0, 1.0)], SCHEMAS["daily_stats"]).write.parquet(f"{tmp_path}/daily_stats.parquet")
    for limit, last in ((3, None), (7, "v001"), (500, "v059")):
        found = extract_slice(Tables(spark, str(tmp_path)), 50, "d", limit=limit)
        assert [(r.view_id, r.kwp) for r in found.collect()] == sorted(((v, k) for v in views for k in (1, 2)), key=lambda r: (r[0] or "", r[1]))[:limit]
        assert (f"view_id#" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and f"<= {last})" in plan) == (limit == 7)
