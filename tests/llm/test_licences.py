"""Licence notices against plain cosines, and inheritance over a small tree."""

from __future__ import annotations

import math
import re

from salesmart.llm import licences as lc


def plain_best(text):
    """The best notice of any line by cosine of all its terms."""
    rarity, _, _ = lc.notice_weights(lc.NOTICES)
    other = 1 + math.log(1 + len(lc.NOTICES))
    vector = lambda t: {k: rarity.get(k, other) for k in re.findall(lc.TERM, t.lower())}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    found = []
    for line in (text or "").split("\n"):
        a = vector(line)
        for name, notice in lc.NOTICES:
            b = vector(notice)
            if a and (s := sum(a.get(k, 0) * w for k, w in b.items()) / size(a) / size(b)) >= lc.LEAST_SIMILARITY:
                found.append((-round(s, 6), name))
    return min(found, default=(None, None))


def test_notices(spark):
    texts = [t + "." for _, t in lc.NOTICES] + [t.upper() + " by me" for _, t in lc.NOTICES]
    texts += ["a\n  Licensed under CC BY-NC 4.0.\nAll rights reserved.", "the license of the public is under version 3", None, "", "x\n\n", "MIT", "Apache"]
    files = spark.createDataFrame([(str(i), t, "x") for i, t in enumerate(texts)], "path string, text string, line string")
    got = {int(r.path): (-r.similarity, r.licence) for r in lc.licence_notices(files).collect()}
    assert got == {i: plain_best(t) for i, t in enumerate(texts) if plain_best(t)[0]}


def test_inheritance(spark):
    mit, apache, gpl = lc.NOTICES[1][1], lc.NOTICES[0][1], lc.NOTICES[5][1]
    rows = [
        ("LICENSE", mit), ("a.py", "code"), ("lib/COPYING.txt", gpl), ("lib/x/y/z.py", None), ("lib/x/y/own.py", f"# {apache}\ncode"),
        ("library/b.py", ""), ("lib/x/LICENSE", "no notice"), (None, "code"), ("a.py", "code"),
    ]
    got = sorted(map(str, ((r.path, r.licence, r.inherited_from) for r in lc.licence_scan(spark.createDataFrame(rows, "path string, text string")).collect())))
    gpl_name = "GPL-3.0-only"
    assert got == sorted(map(str, [
        ("LICENSE", "MIT", None), ("a.py", "MIT", ""), ("a.py", "MIT", ""), ("lib/COPYING.txt", gpl_name, None), ("lib/x/y/z.py", gpl_name, "lib"),
        ("lib/x/y/own.py", "Apache-2.0", None), ("library/b.py", "MIT", ""), ("lib/x/LICENSE", gpl_name, "lib"), (None, None, None),
    ]))
    assert lc.licence_scan(spark.createDataFrame([], "path string, text string")).count() == 0


def test_full_texts_and_headers(spark):
    gnu = """#!/bin/sh
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.
run"""
    texts = dict(lc.licence_texts())
    commented = "".join(f" * {line}\n" for line in texts["BSD-2-Clause"].split("\n"))
    # The holders and files are made up for the test.
    cases = [(tag, f"Copyright (c) 2020 Some Body. All rights reserved.\n\n{text}") for tag, text in texts.items()] + [
        ("GPL-3.0-or-later", gnu.format("", 3)), ("GPL-2.0-or-later", gnu.format("", 2)), ("LGPL-2.1-or-later", gnu.format("Lesser ", 2.1)),
        ("AGPL-3.0-or-later", gnu.format("Affero ", 3)), ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint x;"),
        ("MIT", "// Copyright (c) Some Body. All rights reserved. Licensed under the MIT License. See LICENSE in the project root for license information."),
        ("BSD-2-Clause", f"/*\n{commented} */\n" + "int some_name = other_name(1);\n" * 3 + " ".join(f"name{i}" for i in range(2000))),
        (lc.RESERVED, "Copyright Some Body.\nAll rights reserved.\nNo license is given."), (None, "You need a license to drive. Ask for permission."),
        (None, "SPDX-License-Identifier: Unheard-Of"),
    ]
    files = spark.createDataFrame([(f"{i}/a.c", text) for i, (_, text) in enumerate(cases)], "path string, text string")
    got = {int(r.path.split("/")[0]): r.licence for r in lc.licence_scan(files).collect()}
    assert got == {i: tag for i, (tag, _) in enumerate(cases)}
