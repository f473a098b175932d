"""Scoring with models too large to broadcast, against margins computed pair by pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickfactor.functions import ffm as X
from clickfactor.operators import ffm
from clickfactor.session import store_rows


@pytest.fixture(scope="module")
def problem(spark):
    draw = random.Random(7)
    weights = {j: [[draw.random() for _ in range(2)] for _ in range(3)] for j in range(40)}
    # Low features are used often, high ones seldom; 99 isn't in the model.
    rows = [(i, i % 2, [(f, draw.choice([0, 1, 2, draw.randrange(40), 99, None]), draw.random()) for f in (0, 1, 1, 2)][:i % 5]) for i in range(300)]
    model = spark.createDataFrame([(j, w, w) for j, w in weights.items()], ffm.MODEL_SCHEMA)
    instances = spark.createDataFrame(rows, "row_id long, label int, nodes array<struct<field:int,feature:bigint,value:double>>")

    def margin(nodes):
        total = sum(sum(x * y for x, y in zip(weights[a[1]][b[0]], weights[b[1]][a[0]], strict=True)) * a[2] * b[2]
                    for i, a in enumerate(nodes) for b in nodes[i + 1:] if a[1] in weights and b[1] in weights)
        return total / (sum(v * v for _, _, v in nodes) or 1)

    return instances, model, {i: margin(nodes) for i, _, nodes in rows}


@pytest.mark.parametrize("broadcast_rows", [100, 5, 0])
def test_margins_for_any_share_of_broadcast_features(problem, broadcast_rows):
    instances, model, expected = problem
    found = ffm.score(instances, model, ["row_id"], broadcast_rows=broadcast_rows).collect()
    assert len(found) == len(expected)
    assert {r.row_id: r.margin for r in found} == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_rows", [100, 5])
def test_interactions_add_up_to_the_margins(problem, broadcast_rows):
    instances, model, expected = problem
    pairs = ffm.field_interactions(instances, model, ["row_id"], broadcast_rows)
    assert pairs.agg(F.sum(F.col("mean_c") * F.col("instances"))).first()[0] == pytest.approx(sum(expected.values()))
    terms = ffm.attach_weights(instances, model, broadcast_rows).select("row_id", X.margin(F.col("terms")).alias("margin"))
    assert {r.row_id: r.margin for r in terms.collect()} == pytest.approx(expected)


def test_scoring_does_not_group_nodes_with_their_weights(problem):
    instances, model, _ = problem
    plan = ffm.score(instances, model, ["row_id"], broadcast_rows=100)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "collect_list" not in plan


def test_stored_rows_leave_no_shuffle_files(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = folders.getAllFiles().size()
    assert store_rows(spark.range(1000).repartition(5).orderBy("id")).count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == before
    assert folders.getAllFiles().size() <= files + 8  # those of the count alone
