"""Vector codes, spelling variants and packed sequences against plain re-statements."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedscope.llm import packing, revisits, spelling, toxicity, vector_codes


def test_nearest_entry_equals_a_full_search():
    rng = np.random.default_rng(1)
    for k in (1, 2, 16):
        entries = rng.integers(-3, 4, (k, 3))  # so close together that ties are common
        entries[-1] = entries[0]
        points = rng.integers(-5, 6, (500, 3))
        distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        index, distance = vector_codes.nearest(points, entries)
        assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_vector_codes_equal_plain_rounds(spark):
    rng = random.Random(3)
    vectors = [(k, [rng.gauss(k % 5, 0.4) for _ in range(16)]) for k in range(120)]
    odd = [(200, None), (201, []), (202, [None] * 16), (203, [math.nan] * 16), (204, [math.inf] * 16), (205, [1.0] * 8)]
    data = spark.createDataFrame([(*v, "x") for v in [*odd, *vectors, vectors[7]]], "vec_id long, embedding array<double>, code string")
    usable = vector_codes.codeable(data)
    books = vector_codes.fit(usable)
    found = {r.vec_id: r.c for r in usable.select("vec_id", vector_codes.code_column("embedding", books).alias("c")).collect()}

    whole = [(k, [math.floor(4096 * x) for x in v]) for k, v in sorted([*vectors, vectors[7]])]
    plain = [[v[2 * p:2 * p + 2] for _, v in whole[:16]] for p in range(8)]
    near = lambda v, p: min((math.dist(v[2 * p:2 * p + 2], e) ** 2, k) for k, e in enumerate(plain[p]))
    for _ in range(6):
        for p in range(8):
            parts = {}
            for _, v in whole:
                parts.setdefault(near(v, p)[1], []).append(v[2 * p:2 * p + 2])
            for k, members in parts.items():
                plain[p][k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    assert books.components() == [x for part in plain for entry in part for x in entry]
    assert {k: r.code for k, r in found.items()} == {k: "".join(f"{near(v, p)[1]:02x}" for p in range(8)) for k, v in whole}
    assert {k: r.error for k, r in found.items()} == {k: round(sum(near(v, p)[0] for p in range(8))) for k, v in whole}
    assert vector_codes.fit(vector_codes.codeable(data.limit(0))) is None


def test_spelling_variants_equal_all_pairs(spark):
    rng, words = random.Random(4), []
    for _ in range(60):
        word = "".join(rng.choice("abénostz") for _ in range(rng.randint(7, 12)))
        words += [word] * rng.choice([2, 30, 400])
        for _ in range(6):
            k = rng.randrange(len(word) + 1)
            words += [word[:k] + rng.choice(["", "a", "é"]) + word[k + rng.randint(0, 1):]] * rng.choice([1, 2, 30])
    words += ["a" * 3000] * 2 + ["a" * 2999] * 20 + ["grapevine"] * 400 + ["grapevinz"] * 30 + ["grapevinzz"] * 2
    texts = [None, "", "short words, 123 only", *(" ".join(words[k::7]) for k in range(7)), "ABÉNOSTZ abÉnostz"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    counted = spelling.count_words(docs)
    assert {r.word: r.n for r in counted.collect()} == n

    def one_apart(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and (a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:] and len(a) == len(b))

    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(counted).collect()}
    assert found == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert any(f in form for f in form.values())  # a chain of forms is followed
    assert spelling.group_variants(counted.limit(0)).count() == 0


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_sequences_hold_every_token_once_and_are_full(spark, id_bytes):
    rng, documents = random.Random(5), []
    for k in range(300):
        topic = 1000 * (k % 6)
        documents.append((k if k % 50 else None, [topic + rng.randrange(300) for _ in range(rng.choice([1, 20, 90, 700]))]))
    documents += [(7, []), (8, None)]
    packed = lambda ids: None if ids is None else bytearray(np.array(ids, f"<u{id_bytes}").tobytes())
    docs = spark.createDataFrame([(k, packed(ids), 1) for k, ids in documents], "doc_id long, ids binary, sequence int")
    pieces = packing.pack(docs, length=64, id_bytes=id_bytes).collect()
    sequences, texts = {}, {}
    for r in pieces:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences.setdefault(r.sequence, []).append((r.offset, r.length, ids))
        if r.doc_id is not None:
            texts.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n, _ in sorted(parts)]).tolist()]
        assert [at for at, _, _ in sorted(parts)] == ends[:-1] and ends[-1] in (1, 2, 4, 8, 16, 32, 64)
    assert sum(r.length for r in pieces) == sum(len(ids or ()) for _, ids in documents)
    for key, ids in documents:
        if key is not None and ids:
            parts = sorted(texts[key])
            assert [x for _, part, _ in parts for x in part] == ids and {n for _, _, n in parts} == {len(ids)}
            assert [s for s, _, _ in parts] == [0, *np.cumsum([len(p) for _, p, _ in parts])[:-1].tolist()]
    mixed = [len({x // 1000 for _, _, ids in parts for x in ids}) for parts in sequences.values()]
    assert np.mean(mixed) < 1.5  # six topics, mostly one to a sequence
    assert packing.pack(docs.limit(0)).count() == 0


def test_mostly_toxic_labels_give_a_model(spark):
    # Labels made up for the test: 1960 of 2000 texts are toxic.
    rows = [(f"word{k} blorgface{k % 3} some text {k}", int(k % 50 > 0)) for k in range(2000)]
    model = toxicity.fit(spark.createDataFrame([*rows, *rows[:5]], "text string, toxic int"), max_rows=1900)
    assert 0 <= model.without_match <= 1
    chosen = toxicity.training_rows(spark.createDataFrame([("copy", 1)] * 50 + rows[:9], "text string, toxic int"), "text", "toxic", 20, 10**6)
    assert len(chosen) == 20


def test_header_names_that_differ_in_case_are_joined(spark):
    captures = spark.createDataFrame(
        [(1, "http://a.example/", None, 200, {"Set-Cookie": "b=2", "set-cookie": "a=1", "X": None}, "body"), (None, None, None, 304, None, None),
         (None, None, None, 304, None, None)],
        "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    found = revisits.resolve_revisits(captures).collect()
    assert sorted((r.capture_id or 0, r.state) for r in found) == [(0, "missing"), (0, "missing"), (1, "full")]
    assert next(r.headers for r in found if r.capture_id) == {"set-cookie": "a=1, b=2", "x": None}
