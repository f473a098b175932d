"""The 14-field click model, its reports and the stored training set."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickfactor.operators import encoding as enc


def test_decoding_returns_every_cell(spark):
    cells = [(1, "a", 0.0, 7), (2, "", None, None), (3, None, 2.5, 7), (4, " A\n", 1.0, -1), (4, " A\n", 1.0, -1), (5, None, None, None)]
    rows = spark.createDataFrame(cells, "label int, text string, number double, code long")
    encoder = enc.fit_dictionaries(rows, ["code", "number", "text"], ["number"])
    back = enc.decode(enc.encode(rows, encoder, ["label"]), encoder, ["label"]).select("label", "text", "number", F.col("code").cast("long"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(cells, key=str)
