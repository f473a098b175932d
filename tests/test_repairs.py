"""Small worked examples: page categories, sparse text, delimited text, hours and missing categories."""

from __future__ import annotations

import os
import tempfile

from clickfactor.functions.columns import hour_number
from clickfactor.operators import encoding, enrichment
from clickfactor.plans.profiles import text_roundtrip


def test_logged_category_names_do_not_double_rows_of_mapped_pages(spark):
    rows = spark.createDataFrame([("mapped", 7), ("other", 7)], "canonical_url_hash string, url_category_id long")
    pages = spark.createDataFrame([("mapped", 1)], "canonical_url_hash string, url_category_id long")
    categories = spark.createDataFrame([(1, "Top/A"), (7, "Top/B"), (7, "Top/C")], "category_id long, category_name string")
    found = enrichment.resolve_url_category(rows, pages, categories).select("canonical_url_hash", "url_category").collect()
    assert sorted(map(tuple, found)) == [("mapped", "Top/A"), ("other", "Top/B"), ("other", "Top/C")]


def test_sparse_text_keeps_unseen_values_and_long_rows(spark):
    nodes = [(0, None, 1.0), (1, 5, 0.5), *[(2, k, 1.0) for k in range(3000)]]
    rows = spark.createDataFrame([(1, nodes)], f"label int, nodes {encoding.NODES.simpleString()}")
    read = encoding.parse_sparse_lines(encoding.sparse_lines(rows)).first()
    assert read.label == 1 and list(map(tuple, read.nodes)) == nodes


def test_delimited_text_keeps_spaces_quotes_and_line_breaks(spark):
    # Made-up texts that are hard to keep in delimited files.
    texts = ["  outer  ", "two\nlines", 'a "quoted" ~ word', "back\\slash", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "text")
    read, malformed = text_roundtrip(rows, path)
    assert [r.text for r in read.orderBy("id").select("text").collect()] == texts
    assert malformed.first().malformed == 0


def test_hours_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(2026030801, 2026030803), (2026030825, 2026030823)], "a long, b long")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips an hour on that day
        hours = [r[0] for r in rows.select(hour_number("b") - hour_number("a")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [2, None]
