"""Jobs over labelled rows store only the columns that they read more than once."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from clickfactor.operators.encoding import MODEL_FIELDS
from clickfactor.plans import modelling


@pytest.fixture
def stored(spark, monkeypatch) -> list[set[str]]:
    """The columns of every table that a job stores; the job finds two made-up labelled rows."""
    numbers = {"kwp": "long", "kid": "long", "label": "int", "ts": "long", "kwd_category_id": "long", "kwd_qual": "double",
               "os_id": "long", "url_category_id": "long", "url_qual": "double"}
    schema = ", ".join(f"{c} {numbers.get(c, 'string')}" for c in modelling.FEATURE_COLUMNS)
    rows = [tuple({"double": 0.5, "int": 1, "long": k}.get(numbers.get(c), f"{c}{k}") for c in modelling.FEATURE_COLUMNS) for k in (1, 2)]
    found, tables = spark.createDataFrame(rows, schema), []
    monkeypatch.setattr(modelling, "Tables", lambda *_: SimpleNamespace(impressions=None, ad_clicks=None, click_status=None, daily_stats=None))
    monkeypatch.setattr(modelling.enc, "labelled_rows", lambda *_, **__: found)
    monkeypatch.setattr(modelling.enc, "quality_columns", lambda rows, _: rows)
    monkeypatch.setattr(modelling, "store_rows", lambda df: tables.append(set(df.columns)) or df)
    return tables


def test_a_split_by_hash_stores_no_rows(spark, stored):
    assert {r.view_id for r in modelling.hashed_random_split(spark, "").collect()} == {"view_id1", "view_id2"}
    assert stored == []


def test_the_rank_of_the_logged_order_stores_no_rows(spark, stored):
    assert {r.views for r in modelling.logged_reciprocal_rank(spark, "").collect()} == {2}
    assert stored == []


def test_dictionaries_are_fitted_on_the_model_fields_alone(spark, stored):
    assert {r.field for r in modelling.feature_dictionary(spark, "").collect()} == set(MODEL_FIELDS)
    assert stored == [set(MODEL_FIELDS)]
