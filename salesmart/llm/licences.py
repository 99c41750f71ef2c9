"""Finds the licence of each file: from its text, or else from the directories above.

Whole texts, the comments at their top and each sentence in them are compared with full
licence texts and the usual headers, so a licence file or a header of many lines is known.

Every line that could be a notice becomes a sparse TF-IDF vector and is compared with the
known notices by cosine. Lines are first reduced to those with a telling term: for each
notice, the terms without which no line can reach the least similarity. A licence file
speaks for its directory, and a file without a notice takes the licence of the nearest
directory above it that has one.

All steps are column expressions, joins and aggregates. Equal lines are compared once, and
directories, not files, are joined with those above them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from salesmart.session import stored

LEAST_SIMILARITY = 0.7
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
RESERVED = "LicenseRef-all-rights-reserved"
#: Texts without any of these words hold no licence text and no header.
SPEAKS = r"(?i)licen[cs]e|redistribut|permission"
#: A line of comment or without words, and where sentences and paragraphs end.
COMMENT = r"^\s*(#|//|/?\*|--|;|%|\W*$)"
SENTENCE_END = r"[.:;][\"')]*\s+(?=\W*[A-Z])|\n[^A-Za-z0-9\n]*(?=\n)"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Usual short notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    (RESERVED, "All rights reserved"),
]
GNU_HEADER = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation, {}"
)
#: Sentences of the usual headers by SPDX identifier.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    *(
        (f"{kind[:1]}GPL-{version}-{end}".removeprefix(" "), GNU_HEADER.format("This program", kind[1:], until.format(version.removesuffix(".0"))))
        for kind, versions in ((" ", ("2.0", "3.0")), ("LLesser ", ("2.1", "3.0")), ("LLibrary ", ("2.0",)), ("AAffero ", ("3.0",)))
        for version in versions
        for end, until in (("only", "version {} of the License"), ("or-later", "either version {} of the License, or (at your option) any later version"))
    ),
]


def notice_weights(notices: list[tuple[str, str]]) -> tuple[dict[str, float], list[tuple[str, int, str, float]], set[str]]:
    """The inverse frequency of each term, unit vectors of the notices, and the telling terms.

    If a line and a notice have cosine s, the terms that they share carry at least s squared of
    the notice's squared length. So once the terms left over carry less, one of those taken must
    be among them. Long terms are taken first, since ordinary lines seldom have them.
    """
    counts = [(licence, set(re.findall(TERM, text.lower()))) for licence, text in notices]
    holders = Counter(term for _, terms in counts for term in terms)
    rarity = {term: 1 + math.log((1 + len(notices)) / (1 + n)) for term, n in holders.items()}
    vectors, telling = [], set()
    for number, (licence, terms) in enumerate(counts):
        weights = {t: rarity[t] for t in terms}
        length, rest = math.sqrt(sum(w * w for w in weights.values())), 1.0
        for term, weight in sorted(weights.items(), key=lambda x: (len(x[0]), x[0]), reverse=True):
            vectors.append((licence, number, term, weight / length))
            if rest >= LEAST_SIMILARITY**2:
                telling.add(term)
            rest -= (weight / length) ** 2
    return rarity, vectors, telling


def licence_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of the best notice in each file that has one.

    A term counts once in a line. Terms that no known notice has weigh most, so a notice must
    fill its line. Of equal similarities the first licence by name counts,
    and reserved rights only without a licence. NULL and empty texts
    have no notice.
    """
    spark = files.sparkSession
    rarity, vectors, telling = notice_weights(notices)
    pattern = r"(?i)\b(?:" + "|".join(map(re.escape, sorted(telling))) + r")\b"
    squares = F.create_map(*(F.lit(x) for term, weight in rarity.items() for x in (term, weight**2)))
    unknown = (1 + math.log(1 + len(notices))) ** 2
    lines = files.where(F.col("text").rlike(pattern)).select("path", F.explode(F.split(F.lower("text"), "\n")).alias("line"))
    terms = F.array_distinct(F.regexp_extract_all("line", F.lit(TERM), F.lit(0)))
    lines = lines.where(F.col("line").rlike(pattern)).withColumn("terms", terms)
    lines = lines.withColumn("known", F.array_intersect("terms", F.array(*map(F.lit, rarity))))
    shared = F.aggregate("known", F.lit(0.0), lambda total, term: total + squares[term])
    lines = lines.withColumn("shared", shared).withColumn("square", F.col("shared") + unknown * (F.size("terms") - F.size("known")))
    # Known terms must carry their part of the line's length as well.
    lines = stored(lines.where(F.col("shared") >= LEAST_SIMILARITY**2 * F.col("square")).drop("terms", "shared"), "notice-lines")
    terms = lines.select("line", "known", "square").distinct().select("line", "square", F.explode("known").alias("term"))
    known = F.broadcast(spark.createDataFrame([(*v, rarity[v[2]]) for v in vectors], "licence string, notice int, term string, share double, weight double"))
    products = terms.join(known, "term").groupBy("line", "licence", "notice").agg(
        F.round(F.sum(F.col("weight") * F.col("share")) / F.sqrt(F.first("square")), 6).alias("similarity")
    )
    reserved = (F.col("licence") == RESERVED).alias("reserved")
    best = F.min(F.struct(reserved, (-F.col("similarity")).alias("below"), "licence")).alias("best")
    found = products.where(F.col("similarity") >= LEAST_SIMILARITY).groupBy("line").agg(best)
    return lines.join(found, "line").groupBy("path").agg(F.min("best").alias("best")).select(
        "path", "best.licence", (-F.col("best.below")).alias("similarity")
    )


#: What the Affero licence says beyond the GPL of the same version.
AFFERO = (
    "GNU Affero General Public License. Remote Network Interaction. If you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server"
)


@cache
def licence_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier."""
    texts = {path.stem: path.read_text("utf-8") for path in (Path(__file__).parent / "licence_texts").glob("*.txt")}
    return sorted((texts | {"AGPL-3.0-only": f"{texts['GPL-3.0-only']}\n{AFFERO}."}).items())


def licence_blocks(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``whole`` of each block of text that is a licence or a header.

    Blocks are the whole text, the comments at its top, and every sentence. ``whole`` tells
    that a full licence text was met. A term counts once in a block.
    """
    spark = files.sparkSession
    full = licence_texts()
    tags = sorted({licence for licence, _ in [*full, *HEADERS, *notices]} - {RESERVED})
    known = [*full, *HEADERS, *notices, *((tag, f"SPDX-License-Identifier: {tag}") for tag in tags)]
    sets = [set(re.findall(TERM, text.lower())) for _, text in known]
    holders = Counter(term for terms in sets for term in terms)
    rarity = {term: 1 + math.log((1 + len(known)) / (1 + n)) for term, n in holders.items()}
    lengths = [math.sqrt(sum(rarity[t] ** 2 for t in terms)) for terms in sets]
    shares = [(t, rarity[t], [(i, rarity[t] / lengths[i]) for i, terms in enumerate(sets) if t in terms]) for t in rarity]
    weights = F.broadcast(spark.createDataFrame(shares, "term string, weight double, shares array<struct<known:int,share:double>>"))
    names = F.broadcast(spark.createDataFrame([(i, tag, i < len(full)) for i, (tag, _) in enumerate(known)], "known int, licence string, whole boolean"))

    lines = F.split("text", "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT)), False).cast("int")
    comments = F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0))), "\n")
    top = F.when(F.ltrim("text").startswith("/*"), F.substring_index("text", "*/", 1)).otherwise(comments)
    blocks = F.array_distinct(F.concat(F.array("text", top), F.split("text", SENTENCE_END)))
    found = files.where(F.col("text").rlike(SPEAKS)).select("path", F.explode(blocks).alias("block"))
    found = found.select("path", F.array_distinct(F.regexp_extract_all(F.lower("block"), F.lit(TERM), F.lit(0))).alias("terms"))
    found = stored(found.where(F.size("terms") > 0).withColumn("block", F.monotonically_increasing_id()), "licence-blocks")

    # Dealt by block once, so that neither sum below shuffles the many products.
    weighed = found.repartition("block").select("path", "block", F.explode("terms").alias("term")).join(weights, "term", "left")
    weight = F.coalesce("weight", F.lit(1 + math.log(1 + len(known))))
    # Number -1 stands for the block itself, whose product is its squared length.
    own = F.array(F.struct(F.lit(-1).alias("known"), weight.alias("share")))
    pairs = weighed.select("path", "block", weight.alias("weight"), F.inline(F.concat(own, F.coalesce("shares", F.slice(own, 1, 0)))))
    products = pairs.groupBy("path", "block", "known").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    best = products.groupBy("path", "block").agg(
        F.sum(F.expr("if(known < 0, product, 0)")).alias("square"),
        F.min(F.expr("if(known < 0, NULL, struct(-round(product, 6) AS below, known))")).alias("best"),
    )
    similar = best.select("path", "best.known", F.round(-F.col("best.below") / F.sqrt("square"), 6).alias("similarity"))
    return similar.where(F.col("similarity") >= LEAST_SIMILARITY).join(names, "known").select("path", "licence", "similarity", "whole")


def _clearest() -> Column:
    """Of several finds: a licence before reserved rights, a full text before a notice, then the most similar."""
    rank = F.struct((F.col("licence") == RESERVED).alias("reserved"), (~F.col("whole")).alias("part"), (-F.col("similarity")).alias("below"), "licence")
    return F.min(rank).alias("best")


def licence_scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """For each file of ``files`` (``path``, ``text``): ``licence``, ``similarity`` and ``inherited_from``.

    ``inherited_from`` is the directory whose licence file decided, and NULL if the file has a
    notice of its own. Without either, all three are NULL. A directory with several licence
    files takes the clearest one. Reserved rights count only in texts that name no licence. Paths use slashes; the top directory is the empty path.
    A NULL path has no notice and inherits nothing. Repeated rows give repeated rows.
    """
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    named = files.where("path IS NOT NULL")
    found = licence_notices(named, notices).withColumn("whole", F.lit(False)).unionByName(licence_blocks(named, notices))
    own = stored(found.groupBy("path").agg(_clearest()).select("path", "best.licence", (-F.col("best.below")).alias("similarity"), (~F.col("best.part")).alias("whole")), "notices")
    speaking = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(_clearest())
    paths = files.select("path", directory.alias("directory"))
    parts = F.split("directory", "/")
    up = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = paths.select("directory").distinct().where("directory IS NOT NULL").select("directory", F.explode(F.array_distinct(up)).alias("above"))
    nearest = above.join(speaking, "above").groupBy("directory").agg(
        F.max_by(F.struct("above", "best"), F.length("above")).alias("from")
    )
    joined = paths.join(own.drop("whole"), "path", "left").join(nearest, "directory", "left")
    return joined.select(
        "path",
        F.coalesce("licence", "from.best.licence").alias("licence"),
        F.coalesce("similarity", -F.col("from.best.below")).alias("similarity"),
        F.when(F.col("licence").isNull(), F.col("from.above")).alias("inherited_from"),
    )
