"""Text corpus operators against plain re-statements, on small invented rows.

The passwords, keys and insults below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedscope.llm import (decontamination, extraction, licences, near_duplicates, quality, repeats, revisits, secrets,
                           tokens, toxicity)

DOCS = "doc_id long, text string, id string, words string, row int"  # the last three clash with names used inside
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def _words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n)]


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + k, t, "x", "y", 1) for k, t in enumerate(texts)], DOCS)


LONG = " ".join(_words(1, 80))
ODD = [None, "", " \t\n", "one", "two words", "é" * 300, LONG, LONG, LONG + " tail", " ".join(_words(3, 20))]


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for group in range(3):  # chains of edits, where the first and last text are not linked
        words = _words(50 + group, 120)
        for step in range(6):
            words = [*words[:step * 15], f"new{step}", *words[step * 15 + 1:]]
            texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_components(_docs(spark, texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == component
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [found[k].kept for k in range(len(texts))] == [c == k for k, c in enumerate(component)]


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(1, LONG), (1, LONG), (None, LONG), (2, LONG)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]
    assert near_duplicates.near_duplicate_components(_docs(spark, [])).count() == 0


def test_repeats_equal_byte_by_byte_search(spark):
    passage = " ".join(_words(7, 40))
    texts = [*ODD, f"before {passage} after", f"{_words(8, 1)[0]} {passage}", passage[:99], passage[3:103], "ab" * 200,
             *(f"{k} {passage[k:150]} {k}" for k in range(12))]
    seen, expected = set(), []
    for text in texts:
        data, hit = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                hit.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        expected.append(bytes(b for k, b in enumerate(data) if k not in hit))
    for group_bytes in (repeats.GROUP_BYTES, 100):  # with so few, windows around common anchors are dealt out singly
        found = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts), group_bytes=group_bytes).collect()}
        assert [bytes(found[k].kept_bytes) for k in range(len(texts))] == expected
    assert repeats.remove_repeats(_docs(spark, [])).count() == 0


def test_merged_transforms_find_equal_windows():
    strings = [" ".join(_words(k % 3, 30)).encode()[k:] for k in range(9)]
    seen, expected = set(), []
    for s in strings:
        starts = range(len(s) - 99)
        expected.append([k for k in starts if s[k:k + 100] in seen])
        seen |= {s[k:k + 100] for k in starts}
    assert [f.tolist() for f in repeats.earlier_windows(strings)] == expected
    assert [f.tolist() for f in repeats.earlier_windows(strings[:1])] == [[]]


@pytest.mark.parametrize(("letters", "width"), [(8, 5), (14, 4), (90, 2)])
def test_merged_transforms_with_symbols_of_every_width(letters, width):
    text = bytes(np.random.default_rng(letters).integers(33, 33 + letters, 200_000, dtype=np.uint8))
    strings = [text[:120_000], text[500:650], text[110_000:], text[119_000:119_300]]
    assert repeats.symbols_before([np.frombuffer(text, np.uint8)])[1] == width
    assert [len(f) for f in repeats.earlier_windows(strings)] == [0, 51, 9_901, 201]


def test_quality_measures_and_cascade(spark):
    texts = [*ODD, "a b c d e f a b c d e x", "same line\nsame line\n\n other", "# * $ a|b <c>", "word*** " * 30]
    expected = []
    for text in texts:
        words, windows = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
        for k in range(len(words) - 4):
            windows.setdefault(tuple(words[k:k + 5]), []).append(k)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)),
                         len({k + j for ks in windows.values() if len(ks) > 1 for k in ks for j in range(5)})))
    judged = quality.judge(_docs(spark, texts))
    found = {r["row"].doc_id: r for r in judged.collect()}
    assert [tuple(found[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
            for k in range(len(texts))] == expected
    assert found[6].kept and not found[0].kept and not found[len(texts) - 1].kept
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString()
    reverse = quality.cascade(quality.text_measures(_docs(spark, texts)), quality.default_rules()[::-1])
    forward = quality.cascade(quality.text_measures(_docs(spark, texts)), quality.default_rules())
    kept = lambda df: {r["row"].doc_id for r in df.where("rejected_by is null").collect()}
    assert kept(reverse) == kept(forward)
    assert quality.judge(_docs(spark, [])).count() == 0


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no folder with the rank file")
def test_tokens_round_trip_and_pieces(spark):
    texts = [*ODD, " " * 5000 + "x", "<|endoftext|> it's 10 o'clock\r\n", "漢字 " * 3000, (LONG + "\n\n ") * 300]
    packed = _docs(spark, texts).select("doc_id", "text", tokens.encode_column("text", RANKS).alias("ids"))
    for row in packed.withColumn("back", tokens.decode_column("ids", RANKS)).collect():
        assert bytes(row.back).decode() == (row.text or "")
        whole = tokens.encoding(RANKS).encode_ordinary(row.text or "")
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in whole)
    for text in texts[-4:]:
        whole = tokens.encoding(RANKS).encode_ordinary(text)
        assert [i for p in tokens.pieces(text, 50) for i in tokens.encoding(RANKS).encode_ordinary(p)] == whole


def test_secrets_by_pattern_and_by_randomness(spark):
    key = hashlib.sha256(b"x").hexdigest()[:40]
    random_key = "qX7vR2mK9pLw4TzB8nYc3HdF"
    texts = [*ODD, f'Token = "{key}" end', "password=short", "AKIAABCDEFGHIJKL012", f"é {random_key} x", "ſecret: abcdefghij"]
    docs = _docs(spark, texts)
    names = _docs(spark, ["".join(w.title() for w in _words(k, 200, string.ascii_lowercase)) for k in range(200)], 100)
    keys = _docs(spark, [f"token={hashlib.sha256(str(k).encode()).hexdigest()}" for k in range(200)], 300)
    ratio = secrets.fit_ratio(names.union(keys))
    found = docs.withColumn("spans", secrets.secrets_column("text", ratio))
    rows = {r.doc_id: r for r in found.select("doc_id", secrets.spans_text("spans").alias("s"),
                                              secrets.redacted("text", "spans").alias("masked")).collect()}
    assert rows[10].s == "assign:0:49,hex:9:49" and rows[10].masked == '[secret]" end'
    assert [rows[k].s for k in (0, 1, 3, 6, 11, 14)] == [""] * 6
    assert rows[12].s == "access:0:19" and rows[13].s == f"random:2:{2 + len(random_key)}"
    assert secrets.fit_ratio(_docs(spark, [])).shape == ratio.shape


def test_edited_passages_are_found(spark):
    rng, items, texts, truth = random.Random(5), [], [], set()
    for k in range(30):
        words = _words(900 + k, rng.randint(7, 60))
        items.append((k, " ".join(words)))
        for _ in range(decontamination.allowed_edits(len(words))):
            words[rng.randrange(len(words))] = "changed"
        truth.add((len(texts), k))
        texts.append(f"{LONG}, {' '.join(words).upper()}. {LONG}")
    items += [(98, None), (99, "too short")]
    docs = _docs(spark, [*texts, *ODD])
    passages = spark.createDataFrame(items, "item_id long, text string")
    pairs = lambda size: {(r.doc_id, r.item_id) for r in
                          decontamination.find_passages(docs, passages, block_chars=size).collect()}
    found = pairs(10**7)
    assert found <= truth and len(found) >= 0.9 * len(truth)
    assert pairs(2000) == found
    in_blocks = decontamination.find_passages(docs, passages, block_chars=2000)
    assert "MapInArrow" not in in_blocks._jdf.queryExecution().executedPlan().toString()  # no block of items is kept
    assert decontamination.find_passages(docs, passages.limit(0)).count() == 0


def test_documents_without_an_id_lose_their_passages_too(spark, tmp_path):
    passage = " ".join(_words(70, 20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{LONG} {passage}"), (None, LONG), (1, passage), (2, LONG), (None, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, LONG), (2, LONG), (None, None)], key=str)


@pytest.mark.parametrize("at_end", [False, True])
@pytest.mark.parametrize("kind", ["cut off", "deleted", "inserted"])
def test_passages_edited_at_the_edge_of_a_text_are_found(kind, at_end):
    rng, items, texts = random.Random(6), [], []
    for k in range(60):
        words = _words(3000 + k, rng.randint(7, 60))
        items.append((k, " ".join(words)))
        words = words[::-1] if at_end else words
        edits = decontamination.allowed_edits(len(words))
        if kind == "cut off":
            words = words[edits:]
        for _ in range(edits if kind != "cut off" else 0):
            place = rng.randrange(3)
            words[place:place + (kind == "deleted")] = ["new"] * (kind == "inserted")
        texts.append(f"{LONG} {' '.join(words[::-1])}" if at_end else f"{' '.join(words)} {LONG}")
    found = {(row, item) for row, item, _, _ in decontamination.Matcher(items).find(pa.array(texts))}
    assert found == {(k, k) for k in range(60)}


def test_items_that_share_a_phrase_are_told_apart():
    phrase = ["which", "one", "of", "the", "following"]
    rng, items, texts = random.Random(8), [], []
    for k in range(300):
        words = phrase + _words(5000 + k, 25)
        items.append((k, " ".join(words)))
        for _ in range(decontamination.allowed_edits(len(words)) - 1):
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{LONG} {' '.join(words)} {LONG}")
    matcher = decontamination.Matcher(items)
    found = {(row, item) for row, item, _, _ in matcher.find(pa.array([*texts, " ".join(phrase * 20_000)]))}
    assert found <= {(k, k) for k in range(300)} and len(found) >= 0.97 * 300
    assert max(np.unique(matcher.keys, return_counts=True)[1]) <= decontamination.COMMON_RUN


def test_toxicity_on_held_out_texts(spark):
    rng, rows = random.Random(2), []
    for k in range(600):
        words = _words(2000 + k, 40)
        if toxic := int(k % 5 == 0):
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["blorgface", "snarkwit", "you dumbclod"])
        rows.append((k, " ".join(words), toxic))
    data = spark.createDataFrame([*rows, (600, None, 1), (601, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(data.where("doc_id % 3 != 0"))
    scored = data.where("doc_id % 3 = 0").withColumn("score", toxicity.score_column("text", model)).collect()
    known = [r for r in scored if r.text]
    assert sum((r.score >= 0.7) == r.toxic for r in known) >= 0.97 * len(known)
    assert all(0 <= r.score <= 1 for r in scored)
    assert toxicity.fit(data.limit(0)).stems == []


def test_grammar_marks_the_clause():
    attacks = toxicity.Model(["idiot"]).automaton()
    read = lambda text: list(toxicity.patterns(text, attacks))
    assert read("You are an idiot. A fine day") == [("insult", "aimed")]
    assert read("He is not an idiot") == [("insult", "aimed", "negated")]
    assert read("Ann said that Bob the old idiot") == [("insult", "reported")]
    assert read("not now. Idiots!") == [("insult",)]


def test_extraction_by_host(spark):
    page = ('<html><body><nav><p>Menu menu menu</p></nav><div class="ad">Buy</div><div class="post p{0}"><h1>Title {0}</h1>'
            '<p>Fish &amp; chips,<br>a  long\n story {0}.<p>More <b>text</b>.<script>var x="</p>";</script></p>'
            '<div class="comments"><p>First!</p></div></div><footer>end</footer>')
    pages = [(k, "http://a.example/", page.format(k)) for k in range(4)] + [(9, None, None), (10, "x", ""), (11, "x", "plain")]
    found = extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert [texts[k] for k in range(4)] == [f"Title {k}\n\nFish & chips, a long story {k}.\n\nMore text." for k in range(4)]
    assert texts[9] == texts[10] == ""
    assert extraction.extract_text(found.limit(0)).count() == 0


def test_extraction_is_the_same_however_hosts_are_joined(spark):
    body = "<body><div class='story'><p>Story {0} of this host, told in a line.</p></div><div class='more'><a href='/'>More stories</a></div>"
    pages = [(k, f"http://{'busy' if k % 3 else k}.example/", body.format(k), "x", k, "y") for k in range(90)]
    pages += [pages[0], (None, None, None, None, None, None)]
    table = spark.createDataFrame(pages, "page long, url string, html string, host string, part int, path string").repartition(3)
    results = []
    for broadcast_bytes in (extraction.BROADCAST_BYTES, 0):
        found = extraction.extract_text(table, broadcast_bytes=broadcast_bytes)
        assert found.columns == [*table.columns, "text"]
        results.append(sorted(map(tuple, found.collect()), key=repr))
    assert results[0] == results[1] and len(results[0]) == len(pages)
    assert all(row[-1] == ("" if row[0] is None else f"Story {row[0]} of this host, told in a line.") for row in results[0])
    assert sorted((row[:-1] for row in results[0]), key=repr) == sorted(pages, key=repr)


def test_extraction_keeps_titles_and_all_sections(spark):
    body = "".join(f"<p>Sentence number {k} of the story goes on for a while.</p>" for k in range(9))
    story = "\n\n".join(f"Sentence number {k} of the story goes on for a while." for k in range(9))
    inner = f'<h1>Title</h1><p>Lead.</p><div class="entry-content">{body}</div>'
    parts = f'<section class="intro"><p>It began early.</p></section><section class="rest">{body}</section>'
    links = '<div class="more"><a href="/a">Another story.</a></div><div class="legal">\u00a9 Example. All rights reserved.</div>'
    pages = [("a", f"<body><article>{inner}</article>{links}"), ("b", f"<body><main><article>{parts}</article></main>"),
             ("c", f'<body><div class="page">{inner}</div>{links}'), ("d", f'<body><div class="page">{parts}</div>{links}')]
    found = extraction.extract_text(spark.createDataFrame([(f"http://{h}.example/", p) for h, p in pages], "url string, html string"))
    texts = {r.url[7]: r.text for r in found.collect()}
    assert texts["a"] == texts["c"] == f"Title\n\nLead.\n\n{story}"
    assert texts["b"] == texts["d"] == f"It began early.\n\n{story}"


def test_wrappers_named_like_furniture_are_no_furniture():
    text = lambda page: extraction.text_at(page, None)
    story = "<p>A story of some length, told in one line.</p>"
    told = "A story of some length, told in one line."
    side = "<p>Words at the side that are a little longer than the story itself.</p>"
    for name in ("layout has-sidebar", "no-sidebar", "elementor-widget", "widget", "page-header"):
        assert text(f'<body><div class="{name}"><article>{story}</article></div>') == told
        assert text(f'<body><div class="{name}"><div class="text">{story}</div></div><p>End</p>').startswith(told)
    assert text(f'<body><form id="all"><main>{story}</main></form>') == told
    for name in ("sidebar", "site-footer", "comment-list", "cookie-notice", "widget_2", "related-posts", "ad-300x250"):
        assert text(f'<body><article>{story}<div class="{name}">{side}</div></article>') == told
        assert text(f'<body><article>{story}</article><div class="{name}"><article>{side}</article></div>') == told
    assert text(f'<body><div class="post">{story}</div><div id="comments">{side}</div>') == told


def test_licence_rules(spark):
    mit = " ".join(licences.SENTENCES[k] for k in ("mit-grant", "mit-notice"))
    texts = [*ODD, "x\nReleased under the MIT licence", "a b\nLicensed under CC BY-NC 4.0.", mit.replace(" ", "\n "),
             licences.SENTENCES["mit-notice"]]
    rows = _docs(spark, texts).select("doc_id", licences.licences_column("text").alias("found")).collect()
    names = {r.doc_id: [x.licence for x in r.found] for r in rows}
    assert {k: v for k, v in names.items() if v} == {11: ["CC-BY-NC-4.0"], 12: ["MIT"]}


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
GNU = """# {0} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {1} Public License as published by
# the Free Software Foundation; either version {2} of the License, or
# (at your option) any later version."""


@pytest.mark.parametrize("text, expected", [
    (GNU.format("This program", "General", "2"), ["GPL-2.0-or-later"]),
    (GNU.format("Example", "General", "3"), ["GPL-3.0-or-later"]),
    (GNU.format("This library", "Lesser General", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("This program", "Affero General", "3"), ["AGPL-3.0-or-later"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", ["CC-BY-NC-SA-3.0"]),
    ("Licensed under the MIT License", ["MIT"]),
    ("To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this.", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("The law is free software for nobody; work licensed under the table", []),
])
def test_common_licence_notices(text, expected):
    assert [x["licence"] for x in licences.licences(text)] == expected


def test_a_licence_takes_its_closest_sentences():
    third = "Nor the names of its contributors may be used to endorse or promote products derived from this software without " \
            "specific prior written permission"
    found = licences.licences(f"{BSD}{BSD}{third}")
    assert [(x["licence"], x["start"]) for x in found] == [("BSD-2-Clause", 0), ("BSD-3-Clause", len(BSD))]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)
    row = lambda i, url, h, status, tag, body: (i, url, at(h) if h is not None else None, status,
                                                {"ETag": tag, "Content-Length": str(i)}, body)
    captures = spark.createDataFrame([
        row(1, "http://www.a.example/x/?b=2&a=1#top", 0, 200, "one", "old"),
        row(2, "https://a.example/x?a=1&b=2&utm_source=q", 5, 200, "two", "new"),
        row(3, "http://a.example/x?a=1&b=2", 5.5, 304, 'W/"', None), row(4, "http://a.example/x?a=1&b=2", 9, 304, "two", None),
        row(5, "http://a.example/x?a=1&b=2", 5, 304, "one", None), row(6, "http://b.example/", 1, 304, "one", None),
        row(7, None, 1, 304, "one", None), row(8, "http://a.example/x", None, 404, "one", "gone")],
        "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    found = {r.capture_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: r.state for k, r in found.items()} == {1: "full", 2: "full", 3: "changed", 4: "resolved", 5: "resolved",
                                                      6: "missing", 7: "missing", 8: "other"}
    assert (found[4].body, found[4].source_id, found[5].body) == ("new", 2, "old")
    assert found[4].headers == {"etag": "two", "content-length": "2"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
