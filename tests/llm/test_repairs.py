"""Cases that text operators once got wrong, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickfactor.llm import decontamination, language_model, mixing, storage, warc
from clickfactor.llm.page_text import page_text


@pytest.mark.parametrize("sizes", [[1000] * 6, [100, 200], [0, 0, 5], [7]])
def test_targets_of_tied_sources_share_all_words(spark, sizes):
    rows = [(f"s{k}", n) for k, n in enumerate(sizes)]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).orderBy("source").collect()
    left, weights, expected = float(sum(sizes)), [1 + k % 3 for k in range(len(sizes))], [0.0] * len(sizes)
    open_sources = set(range(len(sizes)))
    while open_sources:  # fills sources one by one, the first to be full first
        level = left / sum(weights[k] for k in open_sources)
        first = min(open_sources, key=lambda k: 3 * sizes[k] / weights[k])
        if level <= 3 * sizes[first] / weights[first]:
            for k in open_sources:
                expected[k] = weights[k] * level
            break
        expected[first] = 3.0 * sizes[first]
        left -= expected[first]
        open_sources.remove(first)
    assert [r.target for r in found] == pytest.approx(expected) and sum(expected) == pytest.approx(sum(sizes))


def test_mix_keeps_rows_without_a_key_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a b", "x", 1, 2, 3), (2, "c d", "x", 1, 2, 3), (2, "e f", "x", 4, 5, 6)],
                                 "doc_id long, text string, source string, key int, copies int, row int")
    mixed = mixing.mix(docs, weights=(1,))
    assert mixed.columns == [*docs.columns, "copy"] and sorted(r.text for r in mixed.collect()) == ["a b", "c d", "e f"]


def test_a_word_with_one_frequent_successor_may_be_followed_by_others(spark):
    docs = spark.createDataFrame([(1, "new york " * 110_000), (2, "new rome")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score(docs, language_model.fit(docs)).collect()}
    assert -20 < scores[2] < -5 and math.isfinite(scores[1])


def test_copies_with_every_third_word_replaced_are_found(spark):
    item = [f"w{k}" for k in range(60)]
    edited = ["other" if k % 3 == 2 else w for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "before " + " ".join(edited)), (2, " ".join(reversed(item)))], "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 5)]


@pytest.mark.parametrize("block", [
    '<div style="overflow:hidden"><p>Main text.</p></div>', '<div data-id="social-policy"><p>Main text.</p></div>',
    '<table class="share-price-table"><tr><td>Main text.</td></tr></table>', "<p>Main <math><mi>text</mi></math>.</p>"])
def test_content_with_misleading_attributes_stays(block):
    page = f'<body><nav class="menu">Menu</nav><article><p>First.</p>{block}<div hidden>Gone</div><p>Last.</p></article></body>'
    assert page_text(page, None) == "First.\n\nMain text.\n\nLast."


def test_title_in_a_header_by_class_stays():
    page = '<body><div class="header"><h1>Site</h1></div><article><div class="entry-header"><h1>Title</h1></div><p>Text.</p></article></body>'
    assert page_text(page, None) == "Title\n\nText."


@pytest.mark.parametrize("block_lines", [1, 3000])
def test_captures_with_one_id_and_url_are_all_read(spark, monkeypatch, block_lines):
    monkeypatch.setattr(warc, "BLOCK_LINES", block_lines)
    long = "<p>" + "x" * 1000
    texts = [(1, "<p>a"), (1, "<p>b"), (1, "<p>b"), (1, long), (2, long), (2, long + "y"), (3, long + "y"), (None, "<p>c"), (None, None)]
    pages = spark.createDataFrame([(k, "http://a.example/", html) for k, html in texts], "page_id long, url string, html string")
    found = sorted(((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect()), key=str)
    refers_to = {(1, long): 2, (2, long + "y"): 3}
    assert found == sorted(((k, hashlib.sha1((html or "").encode()).hexdigest(), "revisit" if (k, html) in refers_to else "response",
                             refers_to.get((k, html))) for k, html in texts), key=str)


def test_stored_tables_are_removed_on_request(spark):
    with storage.stored_tables() as made:
        table = storage.store(spark.range(5).toDF("id"), "numbers")
    assert made == [table] or made[0] is table
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    storage.discard(table)
    assert not os.path.exists(folder)


def test_corpus_pipeline_keeps_clean_documents_of_every_source(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = storage.store(stage(spark, docs, small), "kept")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert mixed.where(F.col("copy") > 3).isEmpty() and mixed.select("source").distinct().count() == docs.select("source").distinct().count()


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return {b for b in blocks.split() if b.startswith("shuffle_")}

    before = shuffled()
    stored = storage.store(spark.range(1000).groupBy((F.col("id") % 7).alias("part")).count(), "counts")
    for _ in range(50):  # files go in the background
        left = shuffled() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and stored.count() == 7
