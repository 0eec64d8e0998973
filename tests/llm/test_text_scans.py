"""Licences, benchmark passages, secrets and main text on small made-up rows."""

import random
import re
import string
import textwrap
import time

import numpy as np
import pytest

from orbis.llm.decontaminate import best_passage, find_benchmark
from orbis.llm.licenses import NOTICES, find_licenses, plain_words
from orbis.llm.main_text import BlockField, extract, extract_main_text, layout_pages
from orbis.llm.secret_scan import find_spans, redact, scan_secrets

RNG = random.Random(8)
VOCABULARY = ["".join(RNG.choices(string.ascii_lowercase, k=RNG.randint(2, 9))) for _ in range(500)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_licences_are_found_where_they_stand(spark):
    rows, want = [(0, None), (1, ""), (2, prose(300)), (3, "licensed under")], set()
    for name, texts in NOTICES.items():
        for text in texts:
            before = prose(RNG.randint(0, 90))
            rows.append((len(rows), f"{before} {text} {prose(40)}"))
            want.add((len(rows) - 1, name, len(before) + 1, len(before) + 1 + len(text)))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.start, r.end) for r in found} == want
    assert all(r.containment == 1 for r in found)


def test_licences_in_comments_and_like_licences(spark):
    def commented(text, mark):
        return "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 70))

    rows, want = [], []
    for name, texts in NOTICES.items():
        for mark in ("#", "//", " *", ";;"):
            rows.append((len(rows), f"{prose(20)}\n{commented(max(texts, key=len), mark)}\n{prose(20)}"))
            want.append(name)
    like = {
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
        "BSD-2-Clause": NOTICES["BSD-3-Clause"][0].replace(
            NOTICES["BSD-3-Clause"][0].split(" 3. ")[1].split("permission. ")[0] + "permission. ", ""
        ),
    }
    for name, text in like.items():
        rows.append((len(rows), text))
        want.append(name)
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(want))


def test_licences_equal_a_full_scan_alone_and_together(spark):
    """Notices cut short at either end of a text, against the containment in every window."""
    cut = []
    for name in ("ISC", "MIT", "Apache-2.0", "BSD-2-Clause", "Unlicense"):
        text = max(NOTICES[name], key=len)
        words = text.split()
        for share in (0.5, 0.7, 0.86, 0.9, 0.95):
            n = round(len(words) * share)
            cut += [(name, text, " ".join(words[:n])), (name, text, prose(30) + " " + " ".join(words[:n]))]
            cut += [(name, text, " ".join(words[-n:])), (name, text, " ".join(words[-n:]) + " " + prose(30))]

    def shingles(text):
        words = plain_words(text)
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {i for i, (_, notice, text) in enumerate(cut) if len(shingles(notice) & shingles(text)) >= 0.8 * len(shingles(notice))}
    rows = [(i, text) for i, (_, _, text) in enumerate(cut)]
    only = {name: [max(NOTICES[name], key=len)] for name, _, _ in cut}
    found = []
    for parts in (1, len(rows)):
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts, "doc_id")
        found.append(sorted(map(tuple, find_licenses(frame, only).collect())))
    assert found[0] == found[1]
    assert [(doc, name) for doc, name, *_ in found[0]] == [(i, cut[i][0]) for i in sorted(want)]


def test_one_line_licences(spark):
    want = {
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "This package is licensed under the MIT license.": "MIT",
        "licensed under the MIT License": "MIT",
        "distributed under the terms of the GNU General Public License version 2": "GPL-2.0",
        "It is available under the BSD 3-Clause License, see below": "BSD-3-Clause",
        "under the MIT rules a license is due": None,
        "SPDX-License-Identifier:": None,
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, name in enumerate(want.values()) if name}
    own = find_licenses(spark.createDataFrame([(1, "a Free Beer licence b"), (2, "free"), (3, "beer")], "doc_id long, text string"), {"Beer": ["free beer"]})
    assert [(r.doc_id, r.start, r.end) for r in own.collect()] == [(1, 2, 11)]


def edits(a, b):
    cost = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, cost[0] = cost[0], i
        for j, y in enumerate(b, 1):
            last, cost[j] = cost[j], min(cost[j] + 1, cost[j - 1] + 1, last + (x != y))
    return cost[-1]


def test_best_passage_equals_brute_force():
    for _ in range(60):
        item, text = ([RNG.randrange(4) for _ in range(RNG.randint(1, 9))] for _ in range(2))
        found, start, end = best_passage(np.array(item), np.array(text))
        every = min(edits(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        assert found == every == edits(item, text[start:end])


def test_benchmark_passages_with_edits(spark):
    items = [(i, prose(RNG.randint(15, 60))) for i in range(30)] + [(30, "only four words here"), (31, None), (32, "")]
    docs, want = [(900, prose(400)), (901, None), (902, "")], set()
    for i, text in items[:31]:
        words = text.split()
        for k in RNG.sample(range(len(words)), len(words) // 10):
            words[k] = "changed"
        docs.append((i, f"{prose(RNG.randint(0, 50))} {' '.join(words).upper()}\n{prose(20)}"))
        want.add((i, i))
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = find_benchmark(*frames).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert find_benchmark(frames[0], frames[1].where("item_id < 0")).count() == 0


def test_benchmark_copies_with_all_allowed_edits(spark):
    # Five copies of an item of each length, each with as many edits as a fifth of its words.
    items = [(n, prose(n)) for n in range(5, 61)]
    docs = []
    for n, text in items:
        for copy in range(5):
            words = text.split()
            for k in range(n // 5):
                at = RNG.randrange(len(words))
                words[at : at + RNG.randint(0, 1)] = [f"new{k}"] * RNG.randint(0, 1)
            docs.append((n * 10 + copy, f"{prose(RNG.randint(0, 50))} {' '.join(words)} {prose(20)}"))
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in find_benchmark(*frames).collect()}
    assert {(doc, doc // 10) for doc, _ in docs} <= found


def test_pattern_secrets():
    # Credentials are made up for the test.
    assert find_spans('x API_KEY = "abcd1234" and token=short') == ["assign:2:21"]
    assert find_spans("token=secret:abcdefghijk") == []
    assert find_spans("AKIAABCDEFGHIJKL AKIASHORT") == ["access:0:16"]
    assert find_spans("é " + "0a" * 16 + "g") == ["hex:2:34"]
    assert find_spans("toKen=abcdefghij") == []
    assert find_spans(None) == find_spans("") == []
    assert redact("password: abcdefgh, bye") == "[SECRET], bye" and redact(None) is None


def test_random_strings_stand_out_from_words():
    keys = ["".join(RNG.choices(string.ascii_letters + string.digits, k=40)) for _ in range(50)]
    assert sum(find_spans(f"see {k} there") == [f"random:4:{4 + 40}"] for k in keys) >= 45
    names = ["_".join(RNG.choices(VOCABULARY, k=6)) for _ in range(200)]
    assert sum(bool(find_spans(n)) for n in names) <= 4


@pytest.mark.parametrize("others", [0, 100])
@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789abcdef",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_random_keys_of_common_lengths(alphabet, others):
    # Keys are made up for the test; each stands alone or after many ordinary names.
    names = "".join(f"read_customer_orders_from_table_{i} " for i in range(others))
    for size in (20, 24, 32, 40):
        keys = ["".join(RNG.choices(alphabet, k=size)) for _ in range(100)]
        spans = [find_spans(f"{names}{key} there") for key in keys]
        at = f":{len(names)}:{len(names) + size}"
        assert sum(len(found) == 1 and found[0].endswith(at) for found in spans) >= 80


def test_ordinary_names_are_no_secrets():
    names = (
        "getUserNameFromDatabase /usr/local/share/applications/default read-the-docs-2024-01-15-draft "
        "INTERNATIONALIZATION2024 donaudampfschifffahrtsgesellschaft 12345678901234567890 ABCDEFGHIJKLMNOPQRSTUVWXYZ "
        "org/apache/spark/sql/catalyst/expressions 20240115093512000017 ======================== --------------------------"
    )
    assert find_spans(names) == []


def test_secrets_keep_every_row(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "token=abcdefgh")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.spans) for r in scan_secrets(docs).collect()) == [(0, ["assign:0:14"]), (1, []), (1, [])]


@pytest.fixture(scope="module")
def field():
    return BlockField.train(layout_pages())


def test_field_labels_held_out_layouts():
    pages = layout_pages(600)
    trained = BlockField.train(pages[:450])
    assert sum(trained.label(page) != labels for page, labels in pages[450:]) <= 8


def test_viterbi_equals_brute_force(field):
    for page, _ in layout_pages(40):
        page = page[:8]
        gains = [field._gain(names) for names in map(__import__("orbis.llm.main_text", fromlist=["features"]).features, page)]

        def score(labels, gains=gains):
            steps = sum(field.steps[a, b] for a, b in zip(labels, labels[1:], strict=False))
            return steps + sum(g[x] for g, x in zip(gains, labels, strict=True))

        every = [[n >> i & 1 for i in range(len(page))] for n in range(1 << len(page))]
        assert score(field.label(page)) == pytest.approx(max(map(score, every)))


def test_main_text(spark, field):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>A  head</h1><p><b>Fish &amp; chips<br>are <i>go</i>od.<script>x('</p>')</script><p>Sec\tond.</article>"
        "<div class='comments'><p>Nice one, thanks.</p></div><footer>&copy; X</footer>"
    )
    assert extract(page, field) == "A head Fish & chips are good. Sec ond."
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(rows, field).collect()}
    assert found[2] == found[3] == "" and re.match("A head", found[1])


ARTICLE = "<h1>A head</h1><p>The first paragraph says something.</p><p>The second one adds to it, at some length.</p>"
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Other</a></li></ul></nav>"
FOOT = "<div class='comments'><p>Nice one, thanks.</p></div><footer>&copy; X</footer>"
MAIN = "A head The first paragraph says something. The second one adds to it, at some length."


@pytest.mark.parametrize(
    "page",
    [
        f"<body class='comments-open sidebar-right'>{MENU}<article>{ARTICLE}</article>{FOOT}</body>",
        f"<body><form id='page' action='x'>{MENU}<div class='content'>{ARTICLE}</div>{FOOT}</form></body>",
        f"<body>{MENU}<article class='post category-advert tag-ad'>{ARTICLE}</article>{FOOT}</body>",
        f"<body><div class='with-sidebar menu-left'>{MENU}<main>{ARTICLE}</main>{FOOT}</div></body>",
        f"<body>{MENU}<article>{ARTICLE.replace('<p>', '<p data-x=it' + chr(39) + 's>')}</article>{FOOT}</body>",
        f"<body>{MENU}<article>{ARTICLE.replace('<p>', '<p class=' + chr(34) + 'a' + chr(34) * 2 + '>')}</article>{FOOT}</body>",
        f"<body>{MENU}<article>{ARTICLE.replace('<p>', '<svg viewBox=x /><p title = ' + chr(34) + 'a > b' + chr(34) + '>')}</article>{FOOT}</body>",
    ],
    ids=["body class", "page in a form", "topic classes", "page in a named div", "apostrophe", "stray quote", "quoted bracket"],
)
def test_main_text_of_common_layouts(field, page):
    assert extract(page, field) == MAIN


@pytest.mark.parametrize(
    "piece", ["<div class='c{}'>a", "<p a", "<div>", "</div>", "<a href=\"x", "<b>x</i>", "<!--", "<script>", "&amp"]
)
def test_long_odd_pages_take_time_in_proportion(field, piece):
    def seconds(n):
        page = "<div>" * n + "".join(piece.format(i) for i in range(n)) + '"'
        began = time.process_time()
        extract(page, field)
        return time.process_time() - began

    # Quadratic time would be 16 times as long.
    assert min(seconds(32_000) for _ in range(2)) < 9 * max(min(seconds(8_000) for _ in range(3)), 0.02)
