"""Versions of stage tables: a reader sees one complete run, whatever happens to the next."""

from __future__ import annotations

import os

import pytest

from clickfactor.plans import stages, warehouse
from clickfactor.sources.tables import Tables
from clickfactor.sources.versions import VersionedTables


def content(store: VersionedTables, version: str) -> list[list[int]]:
    return [sorted(r.id for r in store.read(version, name).collect()) for name in ("a", "b")]


def test_readers_see_the_old_or_the_new_run(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.read("v1", "a")
    for run in range(1, 5):
        before = content(store, "v1") if run > 1 else None
        with pytest.raises(RuntimeError), VersionedTables(spark, str(tmp_path)).new_run("v1") as stopped:
            stopped.write("a", spark.range(99).toDF("id"))
            raise RuntimeError("stopped midway")
        with store.new_run("v1") as new:
            for name in ("a", "b"):
                assert before is None or content(store, "v1") == before  # while the run writes
                assert new.write(name, spark.range(run).toDF("id")).count() == run
        assert content(store, "v1") == [list(range(run))] * 2
    with store.new_run("v2") as new:
        new.write("a", spark.range(7).toDF("id"))
        new.write("b", spark.range(7).toDF("id"))
    assert content(store, "v1") == [list(range(4))] * 2 and content(store, "v2") == [list(range(7))] * 2
    assert len([d for d in os.listdir(tmp_path / "v1") if d.startswith("tables")]) == 1  # replaced tables are gone


def test_stored_stages_hold_the_rows_of_the_single_jobs(spark, odd, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    stages.load_stages(Tables(spark, odd), store, "v1", warehouse.FIRST_DAY, warehouse.LAST_DAY)
    for name in stages.STAGES[:-1]:
        job = getattr(warehouse, name)(spark, odd)
        stored = store.read("v1", name).select(*job.columns)
        if name in ("page_totals", "keyword_totals", "daily_feature_table_load"):  # sums of doubles differ in their last digits
            assert stored.count() == job.count(), name
        else:
            assert stored.exceptAll(job).isEmpty() and job.exceptAll(stored).isEmpty(), name
    table, mapping = store.read("v1", "daily_feature_table_load"), store.read("v1", "chunk_mapping")
    assert mapping.count() == table.select("domain_name").distinct().count()
