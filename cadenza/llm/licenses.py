"""Licences of files: notices matched to templates, then inherited from the
nearest directory above."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import bind, words, written

# Usual notice lines of common licences, as their publishers word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, a Creative Commons Attribution license",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, a Creative Commons Attribution-ShareAlike license",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, a Creative Commons Attribution-NonCommercial license",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "proprietary": "All rights reserved. Copying without permission is prohibited",
}
GNU_HEADER = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} "
              "as published by the Free Software Foundation, either version {version} of the License, or (at your "
              "option) any later version.")
GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
# Titles of full texts, and the headers that publishers ask for in each file.
HEADERS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. "
                   "See the NOTICE file distributed with this work for additional information regarding copyright "
                   "ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "
                   '"License"); you may not use this file except in compliance with the License. You may obtain a '
                   "copy of the License at"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("proprietary", "All rights reserved"),
]
NOTICE = (r"(?i)licen[cs]e|public domain|rights reserved|spdx|\bCC[ -]?(BY|0)|permission is hereby granted"
          r"|redistribution and use")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|\"\"\")"


def _terms(text: Column) -> Column:
    return words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)", " "))


def templates() -> list[tuple[str, str]]:
    """Licences with their notices, titles, file headers, SPDX lines and full texts."""
    known = [*TEMPLATES.items(), *HEADERS]
    for license, (name, version, date) in GNU.items():
        known.append((license, f"{name} Version {version}, {date}"))
        known += [(license, GNU_HEADER.format(work=work, name=name, version=version)) for work in ("program", "library")]
    texts = resources.files("cadenza.llm") / "license_texts"
    known += [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts.iterdir() if f.name.endswith(".txt")]
    for license in sorted({name for name, _ in known} - {"proprietary"}):
        endings = ("", "-only", "-or-later") if license in GNU else ("",)
        known += [(license, f"SPDX-License-Identifier: {license}{ending}") for ending in endings]
    return known


def match_notices(notices: DataFrame, min_cosine: float) -> DataFrame:
    """The closest template of each ``notice``, by TF-IDF cosine.

    ``notices`` has one row per ``key``. Terms weigh by how few templates hold
    them, so a verdict does not depend on other notices. Returns ``key``,
    ``license`` and ``cosine`` for notices that reach ``min_cosine``; ties go
    to the first licence by name.
    """
    spark = notices.sparkSession
    listed = templates()
    total = len(listed)
    weight = (1 + F.log("tf")) * F.log((1 + total) / (F.coalesce("df", F.lit(0)) + 0.5))

    def counted(texts: DataFrame) -> DataFrame:
        names = [c for c in texts.columns if c != "notice"]
        return (texts.select(*names, F.explode(_terms(F.col("notice"))).alias("term"))
                .groupBy(*names, "term").agg(F.count("*").alias("tf")))

    # The templates are a fixed list, so their terms may be broadcast.
    known = written(counted(spark.createDataFrame([(i, *t) for i, t in enumerate(listed)],
                                                  "template int, license string, notice string")), "templates")
    spread = known.groupBy("term").agg(F.count("*").alias("df"))
    known = known.join(spread, "term").withColumn("weight", weight)
    norms = known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    known = (known.join(norms, "template")
             .select("template", "license", "term", (F.col("weight") / F.col("norm")).alias("share")))

    weighted = (counted(notices.select("key", "notice")).join(F.broadcast(spread), "term", "left")
                .select("key", "term", weight.alias("weight")))
    lengths = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    cosines = (weighted.join(F.broadcast(known), "term")
               .groupBy("key", "template", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
               .join(lengths, "key").withColumn("cosine", F.round(F.col("dot") / F.col("length"), 9)))
    best = F.min(F.struct((-F.col("cosine")).alias("minus"), "license"))
    return (cosines.where(F.col("cosine") >= min_cosine).groupBy("key").agg(best.alias("best"))
            .select("key", F.col("best.license").alias("license"), (-F.col("best.minus")).alias("cosine")))


def _notices(text: Column, path: Column) -> Column:
    """The parts of a file that may grant a licence: lines, paragraphs, the
    comment at its top, and all of a licence file."""
    lines = F.split(text, "\n")

    def header(lines: Column) -> Column:
        code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT) & (F.trim(line) != "")), True)
        return F.array_join(F.slice(lines, 1, F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n")

    whole = F.when(path.rlike(LICENCE_FILE), text).otherwise("")
    parts = F.concat(lines, F.split(text, r"\n(?:[^\p{L}\p{N}\n]*\n)+"), F.array(bind(lines, header), whole))
    return F.when(text.rlike(NOTICE), F.filter(parts, lambda part: part.rlike(NOTICE))).otherwise(F.array().cast("array<string>"))


def license_scan(files: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """The licence of every file, and where it comes from.

    ``files`` has ``doc_id``, ``path`` (parts joined by ``/``) and ``text``.
    Every line and paragraph that speaks of a licence, the comment at the top
    of a file and the whole of a licence file are matched to notices, standard
    headers and full licence texts; a file's best match is its own licence.
    Files without one take the licence of the nearest directory above them
    that has a licence file (LICENSE, COPYING or NOTICE) with a match.

    Returns ``doc_id``, ``path``, ``license``, ``origin`` (``notice``,
    ``inherited`` or NULL), ``cosine`` and ``from_dir``. NULL or empty texts
    have no licence of their own; files without a path inherit nothing;
    repeated rows are each answered; other columns are ignored.
    """
    texts = files.select("doc_id", "path", F.coalesce("text", F.lit("")).alias("text"))
    plain = F.transform(_notices(F.col("text"), F.coalesce("path", F.lit(""))), lambda part: F.array_join(_terms(part), " "))
    keyed = F.transform(F.array_distinct(plain), lambda n: F.struct(F.xxhash64(n).alias("key"), n.alias("notice")))
    files = written(texts.select("doc_id", "path", keyed.alias("notices")), "notices")
    lines = files.select("doc_id", "path", F.explode("notices.key").alias("key"))
    # Boilerplate repeats: each distinct notice is matched once.
    matched = match_notices(files.select(F.inline("notices")).dropDuplicates(["key"]), min_cosine)
    # Free licences, too, often stand below a line that reserves all rights.
    grants = (F.col("license") != "proprietary").alias("grants")
    own = (lines.join(matched, "key").groupBy("doc_id", "path")
           .agg(F.max(F.struct(grants, "cosine", "license")).alias("own")))

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    granted = (own.where(F.col("path").rlike(LICENCE_FILE)).select(directory.alias("from_dir"), "own")
               .groupBy("from_dir").agg(F.max("own").alias("granted")))
    parts = F.split(directory, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    dirs = files.where("path is not null").select(directory.alias("dir"), F.array_distinct(above).alias("above")).distinct()
    nearest = (dirs.select("dir", F.posexplode("above").alias("depth", "from_dir"))
               .join(granted, "from_dir").groupBy("dir")
               .agg(F.max(F.struct("depth", "from_dir", "granted")).alias("near")))
    joined = (files.withColumn("dir", directory)
              .join(own.select(F.col("doc_id").alias("_id"), F.col("path").alias("_path"), "own"),
                    F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left")
              .join(nearest, "dir", "left"))
    has_own = F.col("own").isNotNull()
    source = F.coalesce("own", "near.granted")
    return joined.select(
        "doc_id", "path", source.license.alias("license"),
        F.when(has_own, "notice").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        source.cosine.alias("cosine"), F.when(~has_own, F.col("near.from_dir")).alias("from_dir"))
