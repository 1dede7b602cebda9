"""Quality rules over texts, cheapest rejection first.

All measures are Spark SQL expressions.  The rules of a cascade run in a
``CASE``, so a text that one rule rejects is not looked at by the next.  Their
order comes from a sample: each rule's cost and the share it rejects are
measured there, and rules with more rejections per second go first.  The order
changes the time a run takes and which rule is named, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.session import work_path

SAMPLE_ROWS = 2000
WINDOW = 5
_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` reads the columns of ``text_measures``."""

    name: str
    rejects: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _once(df: DataFrame, keep: list[str], **new: Column) -> DataFrame:
    """Add columns behind a one-row generator.  The optimiser moves no filter
    through it, so a filter on a measure doesn't compute the measure again."""
    return df.select(*keep, F.inline_outer(F.array(F.struct(*[c.alias(k) for k, c in new.items()]))))


def _repeated_words(words: str) -> Column:
    """Words inside windows that occur twice or more in an array of words."""
    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, s: F.struct((s + WINDOW).alias("end"),
                                  (a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n")),
            lambda a: a["n"])

    def repeated(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(ordered, a)["x"] == F.get(ordered, b)["x"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(ordered, lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["i"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(ordered, lambda o: covered(repeated(o))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.coalesce(F.when(F.size(words) >= WINDOW, _let(windows, count)), F.lit(0))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the struct ``row`` with all its columns,
    ``text`` without null, and the measures.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_lines and n_dup_lines (lines with a word, and those equal to an earlier
    one), n_repeat_words (words inside five-word windows that occur twice or
    more, the first occurrence included).  Words are runs without space or
    control characters 9 to 13.  Null texts have zero everywhere.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    split = _once(rows, ["row", "text"], words=F.array_remove(F.split("text", _SPACE), ""),
                  lines=F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counts = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
              "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")), "n_lines": F.size("lines"),
              "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": _repeated_words("words")}
    return _once(split, ["row", "text"], **{k: c.cast("long") for k, c in counts.items()})


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules on top of ``base_failed``; limits lie well outside ordinary prose of any language with spaces."""
    c = F.col
    return [
        Rule("symbols", 2 * c("n_symbols") > c("n_words")),
        Rule("repeated_lines", 10 * c("n_dup_lines") > 3 * c("n_lines")),
        Rule("word_length", (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 15 * c("n_words"))),
        Rule("capitals", 2 * F.regexp_count(c("text"), F.lit(r"\p{Lu}")) > c("word_chars")),
        Rule("exclamations", F.regexp_count(c("text"), F.lit("[!?]")) > c("n_words")),
    ]


def order_rules(measured: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by rejections per second on a sample, best first; ties keep their order.

    ``measured`` must be small and stored, as each rule reads it twice.
    """
    def seconds(value: Column) -> tuple[float, int]:
        took = []
        for _ in range(2):
            began = time.monotonic()
            hits = measured.agg(F.sum(value.cast("int"))).first()[0] or 0
            took.append(time.monotonic() - began)
        return min(took), hits

    idle, _ = seconds(F.col("n_words") < 0)
    gain = {}
    for rule in rules:
        cost, hits = seconds(rule.rejects)
        gain[rule.name] = hits / max(cost - idle, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def cascade(measured: DataFrame, rules: list[Rule], out: str = "rejected_by") -> DataFrame:
    """Name of the first rule that rejects each row, null if none does."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(rule.name)).otherwise(first)
    return measured.withColumn(out, first)


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``row``, ``text`` and measures of every row (see ``text_measures``) with
    ``base_failed``, ``rejected_by`` and ``kept``.

    About ``sample_rows`` rows of the table set the order of the rules.
    """
    rules = default_rules() if rules is None else rules
    total = docs.count()
    if total and len(rules) > 1:
        sample = text_measures(docs.select(text_col).sample(min(1.0, sample_rows / total), seed=11), text_col)
        path = work_path(docs.sparkSession, "quality_sample")
        sample.drop("row").where(~base_failed()).write.parquet(path)
        rules = order_rules(docs.sparkSession.read.parquet(path), rules)
    measured = text_measures(docs, text_col).withColumn("base_failed", base_failed())
    found = cascade(measured, [Rule("base", F.col("base_failed")), *rules])
    return found.withColumn("kept", F.col("rejected_by").isNull())
