"""Worked examples of the unusual semantics, on small rows built here."""

from __future__ import annotations

import math

import pytest

from clickfactor.functions.columns import confidence_class, position_weight, valid_category
from clickfactor.operators import attribution as att
from clickfactor.operators import encoding as enc
from clickfactor.operators import enrichment as enr
from clickfactor.operators import ffm, taxonomy
from clickfactor.sources.tables import AD_CLICKS, CLICK_STATUS, IMPRESSIONS


def impression(**values):
    row = {f.name: None for f in IMPRESSIONS.fields}
    row.update(ts=2026030110, kid=1, kwp=1, domain_name="d.example", canonical_url_hash="p1",
               is_keyword_clicked=0)
    row.update(values)
    return tuple(row[f.name] for f in IMPRESSIONS.fields)


STATUS = [(0, 0, "Click"), (1, 2, "click"), (2, 0, "CLICK"), (3, 1, "Click"), (4, 0, "Click ")]


def test_duplicate_log_rows_are_one_impression_with_summed_clicks(spark):
    rows = spark.createDataFrame([impression(view_id="A", is_keyword_clicked=1)] * 2, IMPRESSIONS)
    out = att.collapse_impressions(rows).collect()
    assert [(r.keyword_impression, r.kwd_click) for r in out] == [(1, 2)]


def test_valid_clicks_follow_flag_spam_code_and_exact_type(spark):
    status = spark.createDataFrame(STATUS, CLICK_STATUS)
    clicks = spark.createDataFrame([
        (2026030110, "v", 1, 0, None), (2026030110, "v", 2, 1, False), (2026030110, "v", 3, 0, True),
        (2026030110, "v", 4, 3, False), (2026030110, "v", 5, 2, False), (2026030110, "v", 6, 4, False),
        (2026030110, "v", 7, 9, False)], AD_CLICKS)
    kept = sorted(r.keyword_id for r in att.valid_clicks(clicks, status).collect())
    assert kept == [1, 2]


def test_labels_keep_clicked_views_and_the_null_view(spark):
    status = spark.createDataFrame(STATUS, CLICK_STATUS)
    imps = spark.createDataFrame([impression(view_id="A", kid=1, kwp=1), impression(view_id="A", kid=2, kwp=2),
                                  impression(view_id="B", kid=1, kwp=1), impression(view_id=None, kid=3)],
                                 IMPRESSIONS)
    clicks = spark.createDataFrame([(2026030111, "A", 1, 0, False), (2026030111, "A", 1, 0, None),
                                    (2026030111, None, 3, 0, False)], AD_CLICKS)
    out = sorted((r.view_id or "", r.kid, r.ad_click)
                 for r in att.label_impressions(imps, clicks, status).collect())
    assert out == [("", 3, 0), ("A", 1, 2), ("A", 2, 0)]


def test_position_weight_and_confidence_class(spark):
    df = spark.createDataFrame([(None, 0.0), (0.25, 1.0), (1.0, 1000.0), (None, 1001.0)], "s double, imp double")
    got = df.select(position_weight("s").alias("w"), confidence_class("imp").alias("c")).collect()
    assert [r.w for r in got] == [1.0, 0.8, 0.5, 1.0]
    assert [r.c for r in got] == [None, 0, 3, 4]


def test_valid_category_ranges(spark):
    ids = [0, 1, 160544, 160545, 250000, 250001, 250013, 250014, None, -1]
    df = spark.createDataFrame([(i,) for i in ids], "c long")
    assert sorted(r.c for r in df.where(valid_category("c")).collect()) == [1, 160544, 250001, 250013]


def test_domain_chunks_balance_rows(spark):
    rows = [("a",)] * 30 + [("b",)] * 1 + [("c",)] * 69
    df = spark.createDataFrame(rows, "domain_name string")
    got = {r.domain_name: r.chunk_no for r in enr.domain_chunks(df).collect()}
    assert got == {"a": 15, "b": 16, "c": 50}


def test_related_flag_runs_both_ways(spark):
    edges = spark.createDataFrame([(1, 2, "red"), (2, 3, "red")], "src long, dst long, kind string")
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (4, 4), (None, None)], "url_category_id long, kwd_category_id long")
    got = {(r.url_category_id, r.kwd_category_id): r.isrel for r in taxonomy.flag_related(pairs, edges).collect()}
    assert got == {(1, 2): True, (2, 1): True, (1, 3): False, (4, 4): True, (None, None): False}


def test_relation_tokens_skip_empty_and_non_integers(spark):
    rel = spark.createDataFrame([(7, " 12  17 12 x ", None, "")], "id long, red string, hisim string, dmozrel string")
    got = {r.kind: r.related for r in taxonomy.relation_lists(rel).collect()}
    assert got == {"red": [12, 17, 12], "hisim": [], "dmozrel": []}


def test_encoding_numbers_fields_and_values_in_byte_order(spark):
    rows = spark.createDataFrame([("b", "y"), ("a", "x")], "advertiser string, publisher string")
    encoder = enc.fit_dictionaries(rows, ["advertiser", "publisher"], [])
    ids = {r.value: r.feature_id for r in encoder.dictionary.collect()}
    assert ids == {"a": 0, "b": 1, "x": 2, "y": 3}
    nodes = {r.advertiser: [(n.field, n.feature, n.value) for n in r.nodes]
             for r in enc.encode(rows, encoder, ["advertiser"]).collect()}
    assert nodes == {"b": [(0, 1, 1.0), (1, 3, 1.0)], "a": [(0, 0, 1.0), (1, 2, 1.0)]}


def test_dictionary_extension_keeps_ids(spark):
    early = spark.createDataFrame([("b",), ("a",)], "f string")
    later = spark.createDataFrame([("c",), ("a",), ("0",)], "f string")
    first = enc.fit_dictionaries(early, ["f"], [])
    ext = enc.extend_dictionaries(first, later)
    assert {r.value: r.feature_id for r in ext.dictionary.collect()} == {"a": 0, "b": 1, "0": 2, "c": 3}


def test_sparse_labels_parse_as_numbers(spark):
    lines = spark.createDataFrame([("1.0 0:1:1",), ("2 0:1:1",), ("0.5 0:1:1",), ("0.0 0:1:1",), ("-1\t0:1:1",)],
                                  "value string")
    assert [r.label for r in enc.parse_sparse_lines(lines).collect()] == [1, 1, 0, 0, 0]


def example_model(spark):
    weights = {0: [[0, 0], [1, 2], [0.5, 0]], 1: [[0.5, 0.25], [0, 0], [1, 1]], 2: [[1, 3], [0.25, 0.25], [0, 0]]}
    return spark.createDataFrame([(j, [[float(x) for x in v] for v in w], [[1.0, 1.0]] * 3)
                                  for j, w in weights.items()], ffm.MODEL_SCHEMA)


def example_row(spark, extra=()):
    nodes = [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 2.0)] + list(extra)
    return spark.createDataFrame([(0, 1, nodes)], "row_id long, label int, nodes array<struct<field:int,feature:bigint,value:double>>")


@pytest.mark.parametrize("broadcast_rows", [10, 0])
def test_scoring_example(spark, broadcast_rows):
    model = example_model(spark)
    out = ffm.score(example_row(spark), model, ["row_id"], broadcast_rows=broadcast_rows).first()
    assert out.margin == pytest.approx(0.5)
    assert out.pred == pytest.approx(0.622459, abs=1e-6)
    loss = ffm.log_loss(ffm.score(example_row(spark), model, ["row_id"])).first().loss
    assert loss == pytest.approx(0.474077, abs=1e-6)
    raw = ffm.score(example_row(spark), model, ["row_id"], normalize=False).first()
    assert raw.margin == pytest.approx(3.0)
    subset = ffm.field_subset_score(example_row(spark), model, ["row_id"], [0, 2]).first()
    assert subset.score == pytest.approx(0.2)
    unseen = ffm.score(example_row(spark, [(1, None, 1.0)]), model, ["row_id"]).first()
    assert unseen.margin == pytest.approx(3 / 7)


def test_single_step_example(spark):
    step = ffm.batch_step(example_row(spark), example_model(spark), ["row_id"], 2, 0.2, 0.0)
    row = step.where("feature = 0 AND field = 1 AND factor = 0").first()
    assert row.grad == pytest.approx(-0.031462, abs=1e-6)
    assert row.g == pytest.approx(1.000990, abs=1e-6)
    assert row.new_w == pytest.approx(1.006289, abs=1e-6)


def test_constant_loss():
    assert ffm.constant_loss(0.5) == pytest.approx(math.log(2))
    assert ffm.constant_loss(0.0) is None
