"""License notices against exact containment at every place."""

from __future__ import annotations

import random

from clinspark.llm.licenses import NOTICES, NoticeIndex, find_licenses


def test_every_notice_is_found_in_place():
    rng, index = random.Random(2), NoticeIndex(NOTICES)
    filler = lambda n: " ".join(rng.choices(["under", "the", "license", "all", "word", "été", "version", "2"], k=n))
    for name, text in NOTICES:
        for before in (0, 3, 70_000):
            found = index.scan(f"{filler(before)} {text.upper()} xyz {filler(5)}")
            assert [(n, a) for n, a, *_ in found] == [(name, before)], (name, before, found)
            assert found[0][3] == 1.0


def test_changed_notices_need_four_fifths():
    index = NoticeIndex(NOTICES)
    long_ = NOTICES[6][1].split()
    assert [x[0] for x in index.scan(" ".join(["so", *long_[2:], "then"]))] == ["BSD"]
    assert index.scan(" ".join(long_[:12])) == []
    assert index.scan("licensed under the apache foundation") == []
    assert [x[0] for x in index.scan("Licensed under CC BY-NC 4.0. All rights reserved. All rights reserved.")] == ["CC-BY-NC-4.0", *["All rights reserved"] * 2]


def test_relatives_keep_their_own_names():
    index = NoticeIndex(NOTICES)
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    later = "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = next(t for n, t in NOTICES if n == "BSD-3-Clause" and "1. Redis" in t)
    for text, name in {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        f"{free} Affero General Public License": "AGPL",
        f"{free} General Public License {later.format(2)}": "GPL-2.0-or-later",
        f"{free} Lesser General Public License {later.format(3)}": "LGPL-3.0-or-later",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": "CC-BY-NC-SA-3.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Released under the ISC License.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Released under the BSD 3-Clause License.": "BSD-3-Clause",
        bsd.replace("the copyright holder", "Example Ltd"): "BSD-3-Clause",
        "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;": "Apache-2.0 OR MIT",
    }.items():
        assert [x[0] for x in index.scan(f"So é. {text} Then")] == [name], text
    assert index.scan("a SPDX-License-Identifier: EPL-2.0\n") == [("EPL-2.0", 1, 7, 1.0)]
    assert index.scan("This work is licensed under the GNU General Public License, version 9.")[0][0] == "GPL"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "all rights reserved", 1)], "doc_id bigint, text string, notices int")
    out = sorted((str(r.doc_id), [tuple(n) for n in r.notices]) for r in find_licenses(docs).collect())
    assert out == [("1", []), ("1", []), ("None", [("All rights reserved", 0, 3, 1.0)])]
    assert find_licenses(docs.limit(0)).count() == 0
