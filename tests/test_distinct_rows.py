"""Distinct labelled rows and their order, without shuffling the log whole."""

from __future__ import annotations

from clickfactor.operators.layout import distinct_by_key
from clickfactor.plans import modelling
from clickfactor.sources.tables import SCHEMAS, Tables


def test_only_rows_that_share_a_key_are_compared(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("b", None, None), ("b", None, None), ("c", 2, "z")],
                                 "view string, place int, text string")
    found = distinct_by_key(rows, ["view", "place"])
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 1, "x", True), ("a", 1, "y", True), ("b", None, None, True), ("c", 2, "z", False)]


def test_rows_that_differ_late_keep_the_order_of_all_columns(spark, tmp_path):
    row = dict.fromkeys(SCHEMAS["impressions"].names) | {
        "ts": 2026030100, "view_id": "v", "kid": 1, "kwp": 1, "canonical_url_hash": "p", "domain_name": "d", "is_keyword_clicked": 0}
    changes = [{"os_id": 2}, {"os_id": None}, {"creative_id": 1}, {"os_id": 2}, {"kwp": 0}, {"view_id": None}, {"country_code": "DE", "os_id": 1}]
    made = {"impressions": [row | c for c in changes], "ad_clicks": [{"ts": 2026030100, "view_id": "v", "keyword_id": 1, "click_status": 1}],
            "click_status": [{"status": 1, "is_spam": 0, "type": "click"}], "daily_stats": []}
    for name, values in made.items():
        spark.createDataFrame([tuple(v.get(c) for c in SCHEMAS[name].names) for v in values], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = modelling.indexed_features(Tables(spark, str(tmp_path))).orderBy("row_id").collect()
    assert [(r.row_id, r.kwp, r.country_code, r.os_id, r.label) for r in found] == [
        (0, 0, None, None, 1), (1, 1, None, None, 1), (2, 1, None, 2, 1), (3, 1, "DE", 1, 1), (4, 1, None, None, 1)]


def test_labelled_rows_are_not_shuffled_whole(spark, small):
    rows = modelling.enc.labelled_rows(*(getattr(Tables(spark, small), n) for n in ("impressions", "ad_clicks", "click_status")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
