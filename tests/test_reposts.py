"""Near-copy detection against brute force, and clusters against union-find."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from feedscope.operators.posts import post_catalog
from feedscope.operators.reposts import rare_word_candidates, repost_clusters, repost_pairs, similar_sets, word_sets
from feedscope.sources.tables import read_table

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def _words(title):
    return frozenset(TOKEN.findall(title.lower())) if title else frozenset()


def _brute_pairs(titles, threshold=0.8):
    sets = {pid: _words(t) for pid, t in titles if t is not None and len(_words(t)) >= 3}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        j = inter / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


# Titles made up for the test: exact copies, light edits, case and punctuation changes.
TITLES = [
    (1, "Big match report from the final day"),
    (2, "big MATCH report from the final day!!"),
    (3, "Big match report from the final day today"),
    (4, "Totally different words here now"),
    (5, "Totally different words here now"),
    (6, "Totally different words here"),
    (7, "one two"),
    (8, "one two"),
    (9, None),
    (10, "Repost: Big match report from the final day"),
    (11, "Quiet evening walk along the river bank"),
]


def test_pairs_match_brute_force(spark):
    posts = spark.createDataFrame(TITLES, "post_id long, title string")
    got = {(r.post_a, r.post_b): r.jaccard for r in repost_pairs(posts).collect()}
    assert got.keys() == _brute_pairs(TITLES).keys()
    for key, j in got.items():
        assert abs(j - _brute_pairs(TITLES)[key]) < 1e-12


def test_recall_and_precision_on_stored_titles(spark, sf001):
    posts = post_catalog(read_table(spark, sf001, "submission_polls")).select("post_id", "title")
    titles = [(r.post_id, r.title) for r in posts.collect()]
    truth = _brute_pairs(titles)
    got = {(r.post_a, r.post_b): r.jaccard for r in repost_pairs(posts).collect()}
    assert set(got) <= set(truth)
    assert len(got) == len(set(got))
    assert len(got) >= 0.95 * len(truth)


def test_clusters_are_components(spark):
    posts = spark.createDataFrame(TITLES, "post_id long, title string")
    got = {r.post_id: (r.cluster_id, r.cluster_size) for r in repost_clusters(posts).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in _brute_pairs(TITLES):
        parent[find(a)] = find(b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected


def _word(k):
    return "".join(chr(97 + k // 26**p % 26) for p in range(4))


def _edited_titles(seed, sizes, vocabulary):
    """Titles made up for the test, each followed by a copy with some words dropped and added."""
    rng, titles = random.Random(seed), []
    for n in sizes:
        words = rng.sample(range(vocabulary), n)
        kept = rng.sample(words, n - rng.randint(0, n // 4))
        added = rng.sample(range(vocabulary), rng.randint(0, n // 5))
        titles += [" ".join(map(_word, words)), " ".join(map(_word, kept + added))]
    return list(enumerate(titles))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_similar_sets_of_all_sizes_are_found(spark, threshold):
    titles = _edited_titles(1, [*range(3, 60), *range(3, 30), 95, 120, 250], 400)
    sets = word_sets(spark.createDataFrame(titles, "post_id long, title string"))
    members, pairs = similar_sets(sets, threshold)
    set_of = {r.post_id: r.set_id for r in members.collect()}
    expected = {(set_of[a], set_of[b]): j for (a, b), j in _brute_pairs(titles, threshold).items() if set_of[a] != set_of[b]}
    assert {(r.set_a, r.set_b): r.jaccard for r in pairs.collect()} == pytest.approx(expected)


def test_titles_of_few_words_make_few_candidates(spark):
    rng = random.Random(2)
    titles = [(k, " ".join(map(_word, rng.sample(range(300), rng.randint(5, 12))))) for k in range(6000)]
    sets = word_sets(spark.createDataFrame(titles, "post_id long, title string")).withColumnRenamed("post_id", "set_id")
    assert rare_word_candidates(sets, 0.8).count() < len(titles) / 10


def test_clusters_miss_no_pair_at_the_threshold(spark):
    titles = []
    for k in range(4000):  # four of five words shared
        words = [_word(5 * k + j) for j in range(5)]
        titles += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:4]))]
    found = repost_clusters(spark.createDataFrame(titles, "post_id long, title string")).collect()
    assert {(r.post_id, r.cluster_id, r.cluster_size) for r in found} == {(k, k - k % 2, 2) for k in range(8000)}


def test_pairs_miss_none_at_the_threshold(spark):
    titles = []
    for k in range(4000):  # four of five words shared
        words = [_word(5 * k + j) for j in range(5)]
        titles += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:4]))]
    found = repost_pairs(spark.createDataFrame(titles, "post_id long, title string")).collect()
    assert sorted((r.post_a, r.post_b) for r in found) == [(k, k + 1) for k in range(0, 8000, 2)]
