"""The extract of one domain and chunk of the stored feature table."""

from __future__ import annotations

from collections import Counter

from clickfactor.plans import warehouse
from clickfactor.sources.tables import Tables


def test_extract_holds_all_supported_rows_of_the_largest_domain(spark, odd):
    whole = warehouse.build_feature_table(Tables(spark, odd), *warehouse.ALL_DAYS, staged=True).collect()
    sizes = Counter(r.domain_name for r in whole if r.domain_name is not None)
    domain = min(sizes, key=lambda d: (-sizes[d], d.encode()))
    found = warehouse.feature_table_chunk_extract(spark, odd, least=10)
    expected = [r for r in whole if r.domain_name == domain and (r.url_tot_imp or 0) > 10 and (r.kwd_tot_imp or 0) > 10]
    key = ["view_id", "kid", "kwp", "hour_id", "canonical_url_hash", "url_category", "chunk_no"]
    assert Counter(tuple(r[c] for c in key) for r in found.collect()) == Counter(tuple(r[c] for c in key) for r in expected)
    assert "PartitionFilters: [isnotnull(chunk_no" in found._jdf.queryExecution().executedPlan().toString()


def test_extract_of_a_domain_outside_the_chunk_is_empty(spark, odd):
    assert warehouse.feature_table_chunk_extract(spark, odd, domain="no such domain", chunk=1).isEmpty()
