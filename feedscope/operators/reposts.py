"""Near-copy titles (reposts) and their clusters.

Candidate pairs come from the rarest words of each title's word set.  Two sets
that reach the similarity threshold share so many words that several of the
shared ones are among the first few of each, when words are put in one order
(prefix filtering with more than one word; Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012).  No pair is missed, so no cluster is split, and few
titles share several rare words by chance, even where all titles are written
with a few hundred words.

Every candidate is then verified with its exact Jaccard similarity, so each
pair is a true pair.

Identical word sets are collapsed first: the search runs once per distinct
set, and copies are paired only when the output is expanded to posts.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import word_set
from feedscope.operators.graph import connected_components
from feedscope.session import stored, work_path

# Words that candidates share at least, and the most choices of them per set;
# long sets have more choices and are compared by fewer words.
MOST_WORDS = 5
MOST_CHOICES = 300
# Sets of this size and more are compared by single words whatever the threshold.
LONG_SET = 200
# Words are counted in this many groups by hash, which is enough to tell rare words from common ones.
WORD_GROUPS = 4096


def word_sets(posts: DataFrame, min_words: int = 3) -> DataFrame:
    """``post_id, words`` for posts whose title has at least ``min_words`` distinct words."""
    return (posts.where(F.col("title").isNotNull())
            .select("post_id", word_set(F.col("title")).alias("words"))
            .where(F.size("words") >= min_words))


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _at_least(share: float, size: int) -> int:
    """Whole words in a share of a size, safe from rounding."""
    return ceil(size * share - 1e-9)


def _compared_words(smaller: int, threshold: float) -> int:
    """By how many words a pair is found whose smaller set has ``smaller`` words."""
    larger = floor(smaller / threshold + 1e-9)
    spare = larger - _at_least(threshold, larger)
    shared = _at_least(2 * threshold / (1 + threshold), smaller)
    return max(k for k in range(1, MOST_WORDS + 1)
               if k == 1 or k <= shared and comb(spare + k, k) <= MOST_CHOICES)


def _choices(threshold: float) -> tuple[list[tuple], int]:
    """Places of the words to compare, for each size of a set, and the size
    from which pairs are found by single words."""
    single = next((m for m in range(MOST_WORDS, LONG_SET) if _compared_words(m, threshold) == 1), LONG_SET)
    rows = []
    for n in range(1, floor(single / threshold) + 1):
        least = _at_least(threshold, n)
        for k in {_compared_words(m, threshold) for m in range(least, min(n + 1, single))}:
            rows += [(n, k, *places, *[None] * (MOST_WORDS - k))
                     for places in combinations(range(min(n, n - least + k)), k)]
    return rows, single


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``set_id, hashes``: the hashes of each set's words, rare words first."""
    hashed = sets.select("set_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))

    def group(word: Column) -> Column:
        return F.pmod(word, F.lit(WORD_GROUPS)).cast("int")

    # At most WORD_GROUPS rows.
    seen = dict(hashed.select(F.explode("hashes").alias("word")).groupBy(group(F.col("word"))).count().collect())
    counts = F.split(F.lit(",".join(str(seen.get(g, 0)) for g in range(WORD_GROUPS))), ",").cast("array<long>")
    ordered = F.sort_array(F.transform("hashes", lambda w: F.struct(F.get(counts, group(w)).alias("seen"), w.alias("word"))))
    return hashed.select("set_id", ordered["word"].alias("hashes"))


def rare_word_candidates(distinct: DataFrame, threshold: float) -> DataFrame:
    """``set_a < set_b`` for all word sets that can reach the threshold.

    Each set is listed under every choice of a few of its first words; pairs
    meet under a choice that they share.  A bit per word, by its hash, drops
    most pairs that differ in too many words before they leave the join.
    """
    spark = distinct.sparkSession
    rows, single = _choices(threshold)
    places = [f"place_{i}" for i in range(MOST_WORDS)]
    choices = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in ["n", "k", *places]))
    bits = F.aggregate("hashes", F.lit(0).cast("long"), lambda all_bits, w: all_bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(w, 20), F.lit(64)).cast("int"))))
    sets = stored(_rarest_first(distinct).select("set_id", F.size("hashes").alias("n"), bits.alias("bits"), "hashes"),
                  work_path(spark, "repost_words"))
    several = sets.join(F.broadcast(choices), "n").select(
        F.xxhash64("k", *[F.get("hashes", F.col(p)) for p in places]).alias("choice"), "set_id", "n", "bits")
    first = F.slice("hashes", F.lit(1), (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int"))
    one = sets.where(F.col("n") >= single).select(F.explode(first).alias("choice"), "set_id", "n", "bits")
    listed = several.unionByName(one)
    a, b = listed.alias("a"), listed.alias("b")
    both = F.col("a.n") + F.col("b.n")
    differing = both - 2 * F.ceil(both * (threshold / (1 + threshold)) - 1e-9)
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.set_id") < F.col("b.set_id"))
                   & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= differing)
                   & (F.abs(F.col("a.n") - F.col("b.n")) <= differing))
            .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
            .distinct())


def similar_sets(sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Distinct word sets and all pairs of them that reach the threshold.

    Returns ``(members, pairs)``: members maps post_id to set_id (the smallest
    post_id with that word set); pairs holds ``set_a < set_b`` with their exact
    Jaccard similarity at or above ``threshold``.
    """
    spark = sets.sparkSession
    # Each step's rows are read by several later ones, so they are stored once.
    sets = stored(sets, work_path(spark, "repost_sets"))
    words = stored(sets.groupBy("words").agg(F.min("post_id").alias("set_id")).select("set_id", "words"),
                   work_path(spark, "repost_sets"))
    members = stored(sets.join(words, "words").select("post_id", "set_id"), work_path(spark, "repost_members"))
    candidates = stored(rare_word_candidates(words, threshold), work_path(spark, "repost_candidates"))
    wa = words.toDF("set_a", "words_a")
    wb = words.toDF("set_b", "words_b")
    pairs = (candidates.join(wa, "set_a").join(wb, "set_b")
             .withColumn("jaccard", jaccard(F.col("words_a"), F.col("words_b")))
             .where(F.col("jaccard") >= threshold)
             .select("set_a", "set_b", "jaccard"))
    return members, stored(pairs, work_path(spark, "repost_pairs"))


def repost_pairs(posts: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs of different posts (post_a < post_b) whose titles' word sets have
    Jaccard similarity at or above ``threshold``."""
    members, pairs = similar_sets(word_sets(posts, min_words), threshold)
    ma = members.toDF("post_x", "set_a")
    mb = members.toDF("post_y", "set_b")
    across = (pairs.join(ma, "set_a").join(mb, "set_b")
              .select(F.least("post_x", "post_y").alias("post_a"),
                      F.greatest("post_x", "post_y").alias("post_b"), "jaccard"))
    m1, m2 = members.alias("m1"), members.alias("m2")
    within = (m1.join(m2, (F.col("m1.set_id") == F.col("m2.set_id"))
                      & (F.col("m1.post_id") < F.col("m2.post_id")))
              .select(F.col("m1.post_id").alias("post_a"), F.col("m2.post_id").alias("post_b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


def repost_clusters(posts: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Connected components of the near-copy graph: ``post_id, cluster_id,
    cluster_size`` for every post with at least one near copy.

    Components are found over distinct word sets; posts sharing a word set are
    in the same component, and the cluster id is the smallest post id in it.
    """
    members, pairs = similar_sets(word_sets(posts, min_words), threshold)
    components = connected_components(pairs, "set_a", "set_b").toDF("set_id", "component")
    copies = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("_copies"))
    linked = (members.join(copies, "set_id").join(components, "set_id", "left")
              .where(F.col("component").isNotNull() | (F.col("_copies") > 1))
              .withColumn("cluster_id", F.coalesce("component", "set_id")))
    sizes = linked.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return linked.join(sizes, "cluster_id").select("post_id", "cluster_id", "cluster_size")
