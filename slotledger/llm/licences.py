"""Find the licence of every file: its own notice, or that of the nearest directory above.

Lines and paragraphs that may be notices are compared with standard headers, licence titles and
short notices by TF-IDF cosine. A header wrapped over several comment lines is one paragraph.
Licence files then cover their directory and all below it that has no licence file of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.staging import staged

_GNU = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
_GNU_LICENCES = (
    ("AGPL-3.0", "program", "Affero General Public License", "3", "19 November 2007"),
    ("GPL-1.0", "program", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "program", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "library", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3", "29 June 2007"),
)
#: Standard headers, titles of licence texts and usual short notices, as (licence, notice).
NOTICES = (
    *((key, _GNU.format(what=what, name=name, version=version)) for key, what, name, version, _ in _GNU_LICENCES),
    *((key, f"GNU {name} Version {version}, {date}") for key, _, name, version, date in _GNU_LICENCES),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
                "use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((key, f"SPDX-License-Identifier: {key}") for key in (
        "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "GPL-1.0", "GPL-2.0",
        "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0")),
)
#: Licences whose text is that of another one with a paragraph more.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
#: Lines and paragraphs without any of these words are no notices.
CUE = r"(?i)licen[cs]e|redistribution|permission is hereby|is hereby granted|used to endorse"
#: Names of licence files; source code about licences is none.
LICENCE_FILE = (r"(?i)^(?!.*\.(?:c|cc|cpp|cs|css|go|h|hpp|java|jsx?|json|kt|php|pl|py|rb|rs|scala|sh|sql|swift|tsx?|xml|ya?ml)$)"
                r"(?:(?:un)?licen[cs]e|copying|notice)")
#: Lines without a letter or digit, such as empty comment lines, part paragraphs.
BETWEEN = r"\n[^\p{L}\p{N}]*\n"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def notice_weights(spark: SparkSession) -> DataFrame:
    """(term, idf, notices): per term of any notice, its weight in each as (licence, notice, weight)."""
    notices = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(NOTICES)], "notice int, licence string, body string")
    terms = (notices.select("notice", "licence", F.explode(_terms(F.col("body"))).alias("term"))
             .groupBy("notice", "licence", "term").agg(F.count(F.lit(1)).alias("times")))
    idf = terms.groupBy("term").agg((F.log(F.lit(float(len(NOTICES) + 1)) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    weighted = terms.join(idf, "term").withColumn("weight", F.col("times") * F.col("idf"))
    norms = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (weighted.join(norms, "notice").groupBy("term", "idf")
            .agg(F.collect_list(F.struct("licence", "notice", (F.col("weight") / F.col("norm")).alias("weight"))).alias("notices")))


def own_licences(files: DataFrame, threshold: float) -> DataFrame:
    """(path, licence, score) of files with a line or paragraph that is like a notice; the best one counts."""
    # The few lines in question are stored, so the texts are read once.
    pieces = F.concat(F.split("text", r"\r?\n"), F.split("text", BETWEEN))
    lines = staged(files.where(F.col("text").rlike(CUE)).select(
        "path", F.explode(F.array_distinct(F.filter(pieces, lambda x: x.rlike(CUE)))).alias("body"))
        .select("path", F.xxhash64("body").alias("line"), _terms(F.col("body")).alias("terms")), "notice-lines")
    terms = (lines.select("path", "line", F.explode("terms").alias("term"))
             .groupBy("path", "line", "term").agg(F.count(F.lit(1)).alias("times")))
    # A word that no notice has weighs as much as the rarest one.
    unknown = F.lit(1 + F.log(F.lit(float(len(NOTICES) + 1))))
    known = F.broadcast(notice_weights(files.sparkSession))  # one row per word of NOTICES
    met = terms.join(known, "term", "left").withColumn("own", F.col("times") * F.coalesce("idf", unknown))
    norms = met.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("norm"))
    dots = (met.select("path", "line", "own", F.inline("notices")).groupBy("path", "line", "licence", "notice")
            .agg(F.sum(F.col("own") * F.col("weight")).alias("dot")))
    scores = dots.join(norms, ["path", "line"]).withColumn("score", F.round(F.col("dot") / F.col("norm"), 6))
    best = F.max(F.struct("score", "licence")).alias("best")
    found = (scores.where(F.col("score") >= threshold).groupBy("path").agg(best, F.collect_set("licence").alias("all"))
             .select("path", "best.*", "all"))
    licence = F.col("licence")
    for plain, longer in EXTENDED.items():
        licence = F.when((licence == plain) & F.array_contains("all", longer), longer).otherwise(licence)
    return found.select("path", licence.alias("licence"), "score")


def scan_licences(files: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The licence of every file, one row per input row.

    ``files`` needs file_id, path (parts joined by /) and text; other columns are ignored.
    Returns file_id, path, licence, score (of the notice) and found_in: the file itself, or
    the licence file of the nearest directory at or above it. Files without either, and those
    without a path, have null there. A licence file that is like no known notice still decides:
    what it covers has a null licence. Null and empty texts have no notice of their own.
    """
    own = own_licences(files.select("path", "text"), threshold)
    name, folder = F.regexp_extract("path", r"[^/]*$", 0), F.regexp_replace("path", r"/?[^/]*$", "")
    stated = (files.where(name.rlike(LICENCE_FILE)).select("path").distinct().join(own, "path", "left").groupBy(folder.alias("above"))
              .agg(F.max(F.struct("score", "licence", "path")).alias("cover")))
    # Directories are resolved once each, so a directory of very many files is one row here.
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = F.transform(depths, lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    covered = (files.select(folder.alias("folder")).where("folder is not null").distinct().select("folder", F.inline(above))
               .join(stated, "above").groupBy("folder").agg(F.max_by("cover", "depth").alias("cover")))
    named = own.select("path", F.col("licence").alias("own"), F.col("score").alias("own_score"))
    own_or = lambda a, b: F.when(F.col("own").isNotNull(), a).otherwise(b)
    return (files.select("file_id", "path", folder.alias("folder")).join(named, "path", "left").join(covered, "folder", "left")
            .select("file_id", "path", own_or(F.col("own"), F.col("cover.licence")).alias("licence"),
                    own_or(F.col("own_score"), F.col("cover.score")).alias("score"),
                    own_or(F.col("path"), F.col("cover.path")).alias("found_in")))
