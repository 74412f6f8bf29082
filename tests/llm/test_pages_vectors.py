"""Page, licence and vector operators over small made-up rows."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotledger.llm.licences import CUE, NOTICES, scan_licences
from slotledger.llm.main_text import container_scores, main_texts, read_page, text_under
from slotledger.llm.neighbours import RECALL, audited_recall, near_duplicates, unit_vectors
from slotledger.llm.web_archive import archive_pages, merged
from slotledger.sources.workspace import fresh_run_dir

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav class=menu><a href=/>Home</a></nav><div class="sidebar">Most read</div><div id="post-12" class="content">
<h1>A &amp; B</h1><p>First   <b>bold</b> line<br>goes on.<p>Second one.<div class="advert">Buy</div><form>Mail</form></div>
<div class="comments"><p>Nice!</p></div><script>var x="</p>";</script><footer>&copy; me</footer></body></html>"""


def test_archives_keep_order_with_odd_urls_and_missing_times(spark):
    rows = [(i, f"http://a.example/{'%c' % (i % 7 + 10) * (i % 3)}{i % 5}", i / 10 if i % 4 else None) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, at double").withColumn("html", F.lit("x")).repartition(3)
    got = archive_pages(pages, fresh_run_dir(spark, "archives"), F.timestamp_seconds("at")).collect()
    keys = [(r.url_key, r.captured_at is not None, r.captured_at, r.page_id) for r in got]
    assert len(got) == 200 and keys == sorted(keys) and sum(not k[1] for k in keys) == 50


def test_main_text_leaves_out_everything_around_the_article(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("12", "13")), (3, "http://b.example/", None),
            (4, None, ""), (5, "no url", "plain &lt;text&gt;"), (6, "http://c.example/", "<p>unclosed <i>text"), (7, "http://a.example/3", "<p>other")]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    article = "A & B\nFirst bold line goes on.\nSecond one."
    assert [got[i].text for i in range(1, 8)] == [article, article, "", "", "plain <text>", "unclosed text", "other"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert main_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


LEAD, MORE = "The lead of the article says what it is about.", "A long paragraph of running text follows it. " * 6
BESIDE = '<div class="sidebar"><p>Most read</p></div><ul class="menu"><li><a href="/">Home</a></li></ul>'
LAYOUTS = {
    "sidebar wrapper": f'<div class="content with-sidebar"><h1>Head</h1><p>{LEAD}</p><p>{MORE}</p>{BESIDE}</div>',
    "named like an aside": f'<section class="social science"><p>Head</p><p>{LEAD}</p><p>{MORE}</p></section>',
    "form around the page": f'<form action="/"><label>Search</label><input><div><h1>Head</h1><p>{LEAD}</p><p>{MORE}</p></div>{BESIDE}</form>',
    "headline outside the inner div": f'<div class="post"><h1>Head</h1><p>{LEAD}</p><div class="entry"><p>{MORE}</p></div></div>{BESIDE}',
    "sibling sections": f'{BESIDE}<div class="all"><div class="s-a"><h2>Head</h2><p>{LEAD}</p></div><div class="s-b"><p>{MORE}</p></div></div>',
    "stray quote": f'<div class="content"><h1 class="a>Head</h1><p title=" x>{LEAD}</p><p class="b"">{MORE}</p></div>',
    "comments longer than the article": f'<article><h1>Head</h1><p>{LEAD}</p><p>{MORE}</p></article><div class="comments"><p>{MORE * 9}</p></div>',
    "small print beside it": f'<div><h1>Head</h1><p>{LEAD}</p><p>{MORE}</p></div><div>\u00a9 Someone, some time</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_common_layouts(layout):
    assert text_under(read_page(f"<html><body>{LAYOUTS[layout]}</body></html>"), None) == f"Head\n{LEAD}\n{MORE.strip()}"


def test_deep_pages_take_linear_time():
    begin = time.perf_counter()
    page = read_page("<div><p>some text here.</i>" * 4000)
    assert len(text_under(page, None).split("\n")) == 4000 and container_scores(page)
    assert time.perf_counter() - begin < 1


def test_archives_round_trip(spark):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.example/x", big), (2, "http://a.example/\r\nX: 1", big), (3, None, big + "!"), (4, "http://a.example/", None),
            (5, "http://a.example/", "small"), (6, "http://a.example/", "small")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit("x"))
    got = archive_pages(pages, fresh_run_dir(spark, "archives"), F.timestamp_seconds("page_id")).collect()
    want = {(i, len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(), "revisit" if i == 1 else "response",
             2 if i == 1 else None) for i, _, t in rows}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys)
    assert archive_pages(pages.limit(0), fresh_run_dir(spark, "archives"), F.timestamp_seconds("page_id")).count() == 0


def test_loser_tree_merges_runs_of_any_length():
    draw = random.Random(1)
    for n in range(10):
        runs = [sorted((draw.randint(0, 9),) for _ in range(draw.randint(0, 8))) for _ in range(n)]
        assert list(merged(runs)) == sorted(x for r in runs for x in r)


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/b/x.txt", "text"), (3, "r/a/LICENSE.md", "Licensed under CC BY-NC 4.0."),
            (4, "r/y.txt", "# Licensed under the Apache License, Version 2.0\ncode"), (5, "s/z.txt", "a driving licence is needed here, sir"),
            (6, None, "t"), (7, "r/q.txt", None), (8, "top.txt", "")]
    got = {r.file_id: (r.licence, r.found_in) for r in scan_licences(spark.createDataFrame(rows, "file_id bigint, path string, text string")).collect()}
    assert got == {1: ("MIT", "r/LICENSE"), 2: ("CC-BY-NC-4.0", "r/a/LICENSE.md"), 3: ("CC-BY-NC-4.0", "r/a/LICENSE.md"),
                   4: ("Apache-2.0", "r/y.txt"), 5: (None, None), 6: (None, None), 7: ("MIT", "r/LICENSE"), 8: (None, None)}


BSD = """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
"""


def test_licences_are_told_apart_by_cosine(spark):
    """The same scores as a plain cosine over all notices, with repeated terms counted."""
    files = ["// SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: Apache-2.0\ncode", BSD, BSD + "\nNeither the name of Someone nor the names of its\n"
             "contributors may be used to endorse or promote products derived from\nthis software without specific prior written permission.\n",
             "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
             "provided that the above\ncopyright notice and this permission notice appear in all copies.", "license " * 50, "Licensed under the licence of licences"]
    terms = lambda t: Counter(re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", t.lower()))
    notices = [(k, terms(t)) for k, t in NOTICES]
    df = Counter(t for _, c in notices for t in c)
    idf = lambda t: math.log((len(notices) + 1) / (df[t] + 1)) + 1
    norm = lambda c: math.sqrt(sum((n * idf(t)) ** 2 for t, n in c.items()))
    want = {}
    for i, text in enumerate(files):
        pieces = {p for cut in ("\n", r"\n[^A-Za-z0-9]*\n") for p in re.split(cut, text) if re.search(CUE[4:], p, re.I)}
        scores = [(round(sum(n * c[t] * idf(t) ** 2 for t, n in terms(p).items()) / norm(terms(p)) / norm(c), 6), k) for p in pieces for k, c in notices]
        want[i] = max(s for s, _ in scores)
    rows = [(i, f"d{i}/f.txt", t) for i, t in enumerate(files)]
    got = {r.file_id: (r.licence, r.score) for r in scan_licences(spark.createDataFrame(rows, "file_id bigint, path string, text string")).collect()}
    assert [got[i][0] for i in range(7)] == ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", None, None]
    assert all((got[i][1] is None and want[i] < 0.75) or abs(got[i][1] - want[i]) < 2e-6 for i in want)


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = random.Random(2)
    base = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in base[0 if i % 3 else i % 30]]) for i in range(900)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [float("inf")] * 16)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")).collect()}
    unit = {i: [x / math.sqrt(sum(y * y for y in v)) for x in v] for i, v in rows}
    links = {i: {j for j in unit if j != i and sum(map(float.__mul__, unit[i], unit[j])) >= 0.9} for i in unit}
    group = {i: i for i in unit}
    while (new := {i: min([group[i], *(group[j] for j in links[i])]) for i in unit}) != group:
        group = new
    right = sum((got[i].n_links, got[i].component_id) == (len(links[i]), group[i]) for i in unit)
    assert right >= 0.98 * len(unit)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_many_equal_vectors_are_one_group(spark):
    rows = [(i, [1.0, 2.0, -3.0, 0.5]) for i in range(2000)] + [(2000, [2.0, 4.0, -6.0, 1.0])]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(2000, 0)} and len(got) == 2001


def test_full_lists_do_not_part_groups(spark):
    # Two tight bunches of 20 directions; only the first of each are near enough to link the bunches.
    apart = math.acos(0.9) - 0.0005
    angles = [-0.001 * i for i in range(20)] + [apart + 0.001 * i for i in range(20)]
    rows = [(i, [math.cos(x), math.sin(x)]) for i, x in enumerate(angles)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert {r.component_id for r in got.values()} == {0}
    assert [got[i].n_links for i in (0, 1, 20, 21)] == [20, 19, 20, 19]


def test_recall_audit_sees_lost_pairs_beside_a_large_group(spark):
    draw = random.Random(4)
    base = [[draw.gauss(0, 1) for _ in range(32)] for _ in range(51)]
    rows = [(i, [x + draw.gauss(0, 0.01) for x in base[0 if i < 300 else i // 2 - 149]]) for i in range(400)]
    units = unit_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "embedding").select("vec_id", "unit")
    whole = [(i, 0 if i < 300 else i - i % 2) for i in range(400)]
    assert audited_recall(units, spark.createDataFrame(whole, "node bigint, component bigint"), 0.9) == 1
    assert audited_recall(units, spark.createDataFrame(whole[:300], "node bigint, component bigint"), 0.9) < RECALL


def test_wrapped_headers_and_licence_titles_are_recognised(spark):
    gnu = """/* Copyright (C) 2020 A. Person
 *
 * This %s is free software; you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation; either version %s of the License, or
 * (at your option) any later version.
 */
int x;"""
    texts = {
        "GPL-3.0": gnu % ("program", "", "3"), "GPL-2.0": gnu % ("program", "", "2"), "LGPL-2.1": gnu % ("library", "Lesser ", "2.1"),
        "AGPL-3.0": gnu % ("program", "Affero ", "3"),
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\n// file, You can obtain one at http://mozilla.org/MPL/2.0/.\n\nint x;",
        "BSD-2-Clause": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
                        "following conditions are\n# met:\n#\n# 1. Keep this.",
        "Apache-2.0": "# Licensed under the Apache License, Version 2.0 (the\n# \"License\"); you may not use this file except in compliance\n"
                      "# with the License.  You may obtain a copy of the License at\n#\n#   http://www.apache.org/licenses/LICENSE-2.0\n"}
    rows = [(i, f"{k}/x.c", t) for i, (k, t) in enumerate(texts.items())]
    rows.append((99, "GPL-3.0/COPYING", "              GNU GENERAL PUBLIC LICENSE\r\n                Version 3, 29 June 2007\r\n\r\n Copyright"))
    for r in scan_licences(spark.createDataFrame(rows, "file_id bigint, path string, text string")).collect():
        assert (r.licence, r.found_in) == (r.path.split("/")[0], r.path)


def test_an_unknown_licence_file_ends_inheritance(spark):
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/own/LICENSE", "All rights reserved."), (3, "r/own/a/x.c", "int x;"),
            (4, "r/b/licences.py", "x = 1"), (5, "r/b/y.py", "y = 1"), (6, "r/none/COPYING", None)]
    got = {r.file_id: (r.licence, r.found_in) for r in scan_licences(spark.createDataFrame(rows, "file_id bigint, path string, text string")).collect()}
    mit, unknown = ("MIT", "r/LICENSE"), (None, "r/own/LICENSE")
    assert got == {1: mit, 2: unknown, 3: unknown, 4: mit, 5: mit, 6: (None, "r/none/COPYING")}
