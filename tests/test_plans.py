"""Physical plans: filters reach the scan, no Cartesian products and no row-at-a-time Python."""

from __future__ import annotations

import pytest

from clickfactor.plans import modelling, profiles, taxonomy, warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_range_is_pushed_to_the_scan(spark, small):
    text = plan_text(warehouse.collapse_impressions(spark, small))
    assert "PushedFilters" in text and "GreaterThanOrEqual(ts,2026030200)" in text
    assert "LessThanOrEqual(ts,2026032723)" in text


def test_extract_reads_one_domain(spark, small):
    t = warehouse.Tables(spark, small)
    text = plan_text(profiles.extract_slice(t, 1, "x.example"))
    assert "EqualTo(domain_name,x.example)" in text


def test_null_counts_prune_nothing_but_scan_once(spark, small):
    text = plan_text(profiles.column_null_counts(spark, small))
    assert text.count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [warehouse.daily_feature_table_load, warehouse.labelled_impressions,
                                 taxonomy.category_pair_similarity, modelling.sparse_encoding,
                                 profiles.numeric_correlation_matrix, taxonomy.related_pair_flag])
def test_no_cartesian_product_or_row_udf(spark, small, job):
    text = plan_text(job(spark, small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_unclicked_views_go_before_the_log_is_shuffled(spark, small):
    text = plan_text(warehouse.labelled_impressions(spark, small))
    # Below the shuffle on all columns, the first join drops the views without a click.
    lines = text.splitlines()
    shuffle = next(k for k, line in enumerate(lines) if "Exchange hashpartitioning(creative_id" in line)
    first_join = next(line for line in lines[shuffle:] if "Join" in line)
    assert "LeftSemi" in first_join and "view_id" in first_join
