"""The licence of every file of a source tree, in DataFrame operations only.

Lines that name a licence, the comment at the head of a file, and the whole text
of licence files are compared with known notices and full licence texts by the cosine of sparse TF-IDF vectors. A file without a
notice of its own takes the licence of the nearest directory above it that
holds a licence file.

A null or empty text has no notice. A file with a null path inherits nothing.
Repeated rows give repeated results; ties go to the licence first by name.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import store

# Notices as files commonly carry them, by SPDX licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "Use of this source code is governed by the BSD 2-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by the BSD 3-Clause License"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 Universal License"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
]
# Longer headers of source files.
NOTICES += [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
    *((name, f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
     Public License as published by the Free Software Foundation; either version {version} of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
     without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
     License for more details. You should have received a copy of the GNU General Public License along with this program.""")
      for name, version in (("GPL-2.0", 2), ("GPL-3.0", 3))),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
     was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]
NOTICES += [(f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--)"
NAMES_LICENCE = r"(?i)licen[cs]|copyright|\bCC[ -]?(BY|0)|public domain"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def _terms(text: Column) -> Column:
    """Lower-case runs of letters, digits and inner dots."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+)*"), F.lit(0))


def _weights(passages: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors as rows of ``passage``, ``term`` and ``weight``."""
    counts = passages.select("passage", F.explode(_terms(F.col("text"))).alias("term")).groupBy("passage", "term").count()
    weighted = counts.join(idf, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norms = weighted.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, "passage").select("passage", "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_notices(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """``text``, ``licence`` and ``similarity`` for the distinct texts that resemble a notice."""
    spark = texts.sparkSession
    known = spark.createDataFrame([(-1 - k, name, text) for k, (name, text) in enumerate(notices)],
                                  "passage long, licence string, text string")
    found = texts.select("text").distinct().select(F.xxhash64("text").alias("passage"), "text")
    both = found.unionByName(known.select("passage", "text"))
    total = both.agg(F.count("*").alias("total"))
    idf = both.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("df")).join(F.broadcast(total)).select("term", (F.log(F.col("total") / F.col("df")) + 1).alias("idf"))
    ours = _weights(found, idf)
    theirs = _weights(known.select("passage", "text"), idf).select(
        F.col("passage").alias("notice"), "term", F.col("weight").alias("other"))
    cosines = ours.join(F.broadcast(theirs), "term").groupBy("passage", "notice").agg(
        F.sum(F.col("weight") * F.col("other")).alias("similarity")).where(F.col("similarity") >= least)
    best = cosines.join(F.broadcast(known.select(F.col("passage").alias("notice"), "licence")), "notice").groupBy("passage").agg(
        F.min_by(F.struct("licence", "similarity"), F.struct(-F.round("similarity", 9), F.col("licence"))).alias("best"))
    return found.join(best, "passage").select("text", "best.licence", "best.similarity")


def file_licences(files: DataFrame, key: str = "file_id", path: str = "path", text: str = "text",
                  notices: list[tuple[str, str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """One row per file: key, path, ``licence``, ``similarity`` of its notice and ``found_in``.

    ``found_in`` is ``file`` for a notice of its own, or the directory whose
    licence file it inherits; all three are null where no licence is known.
    """
    names = F.split(F.col("path"), "/")
    is_licence = F.coalesce(F.element_at(names, -1).rlike(LICENCE_FILE), F.lit(False))
    lines = F.filter(F.split(F.col("text"), r"\r?\n"), lambda x: x.rlike(NAMES_LICENCE))
    every = F.split(F.col("text"), r"\r?\n")
    code = F.array_position(F.transform(every, lambda x: x.rlike(COMMENT)), False)  # the first line that is no comment, or 0
    header = F.array_join(F.slice(every, 1, F.when(code > 0, code - 1).otherwise(F.size(every)).cast("int")), "\n")
    stating = F.when(header.rlike(NAMES_LICENCE), F.array_append(lines, header)).otherwise(lines)
    passages = F.when(is_licence, F.array_append(stating, F.col("text"))).otherwise(stating)
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
    stated = store(rows.where(F.col("text").rlike(NAMES_LICENCE) | is_licence).select(
        "key", "path", is_licence.alias("is_licence"), F.explode(F.array_distinct(passages)).alias("text")), "notices")
    matched = stated.join(match_notices(stated, notices, least), "text")
    order = F.struct(-F.round("similarity", 9), F.col("licence"))
    own = matched.groupBy("key").agg(F.min_by(F.struct("licence", "similarity"), order).alias("own"))
    folder = F.array_join(F.slice(names, 1, F.size(names) - 1), "/")
    folders = matched.where("is_licence").groupBy(folder.alias("folder")).agg(
        F.min_by(F.struct("licence", "similarity"), order).alias("given"))
    above = F.transform(F.sequence(F.lit(0), F.size(names) - 1), lambda n: F.struct(
        n.alias("depth"), F.when(n > 0, F.array_join(F.slice(names, 1, n), "/")).otherwise("").alias("folder")))
    inherited = rows.where(F.col("path").isNotNull()).select("key", F.explode(above).alias("a")).select("key", "a.*").join(
        folders, "folder").groupBy("key").agg(F.max_by(F.struct("given", "folder"), "depth").alias("near"))
    all_files = rows.select("key", "path").join(own, "key", "left").join(inherited, "key", "left")
    chosen = F.coalesce(F.col("own"), F.col("near.given"))
    return all_files.select(
        F.col("key").alias(key), F.col("path").alias(path), chosen["licence"].alias("licence"),
        chosen["similarity"].alias("similarity"), F.when(F.col("own").isNotNull(), "file").otherwise(F.col("near.folder")).alias("found_in"))
