"""Keyword click analytics on Spark.

Turns keyword impression and ad-click logs into labelled, partitioned feature
tables, profiles them, adds page, keyword, taxonomy and text-similarity
features, encodes them for a field-aware factorization machine (FFM), trains
and applies that model as distributed Spark jobs, and evaluates and ranks
keywords for each page.

Every operator is a function from DataFrames to a DataFrame; the ``plans``
package wires them into named jobs that read a folder of Parquet tables.
"""

__all__ = ["session"]
