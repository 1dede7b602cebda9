"""Toxic texts by a weighted finite-state grammar over clauses.

A clause is read as a sequence of token classes: insult, threat, target,
negation, report, other.  Three small transducers each mark attacks (insults
and threats) that follow a trigger within a reach of tokens: aimed at someone,
negated, or part of reported speech.  Composed, they give each attack one
pattern, such as "aimed insult in reported speech".  A pattern's weight is the
share of labelled texts with it that are toxic, and a text's score joins the
weights of its matches, so words count by the clause they stand in.

Insults are word stems learned from the labelled texts; the other classes are
short word lists.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a model is fitted on, and most characters in them.
TRAINING_ROWS, TRAINING_CHARS = 5000, 100_000_000

#: Verbs of harm: English, German, French, Spanish.
THREATS = """kill hurt destroy strangle murder töte töten umbringen verprügeln erwürgen tuer tuerai frapper
    étrangler matar mataré golpear estrangular""".split()
#: Second and third persons.
TARGETS = """you your he she they him her them du dich dir ihr euch sie er tu te toi vous il elle ils elles tú
    usted ustedes él ella ellos ellas""".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás".split()
#: Words that bring in someone else's speech.
REPORTS = """said says wrote writes claimed called quoted sagte sagt schrieb behauptete nannte dit écrit affirmé
    appelé dijo dice escribió afirmó llamó""".split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_CLASSES = {w: kind for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
            for w in words}
_ORDERS = (1, 2654435761, 2246822519, 3266489917)
_ATTACKS = ("insult", "threat")
Symbol = tuple[str, ...]  # a token class, then the marks it has so far


@dataclass(frozen=True)
class Transducer:
    """``step(state, symbol)`` gives the next state and the symbol written."""

    start: object
    step: Callable[[object, Symbol], tuple[object, Symbol]]

    def then(self, after: Transducer) -> Transducer:
        """Composition: ``after`` reads what this one writes."""
        def step(state, symbol):
            mine, written = self.step(state[0], symbol)
            other, written = after.step(state[1], written)
            return (mine, other), written
        return Transducer((self.start, after.start), step)


def marker(trigger: str, mark: str, reach: int) -> Transducer:
    """Mark attacks up to ``reach`` tokens after a trigger word.

    The state is how many more tokens the trigger reaches.
    """
    def step(left: int, symbol: Symbol) -> tuple[int, Symbol]:
        if symbol[0] == trigger:
            return reach, symbol
        written = (*symbol, mark) if left and symbol[0] in _ATTACKS else symbol
        return max(0, left - 1), written
    return Transducer(0, step)


GRAMMAR = reduce(Transducer.then, [marker("target", "aimed", 4), marker("negation", "negated", 3),
                                   marker("report", "reported", 12)])


@dataclass
class Model:
    stems: list[str]
    weights: dict[Symbol, float] = field(default_factory=dict)
    class_weight: float = 0.9  # for patterns that no labelled text has
    without_match: float = 0.05

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem in self.stems:
            found.add_word(stem, (len(stem), "insult"))
        for word in THREATS:
            if not any(word.startswith(stem) for stem in self.stems):
                found.add_word(word, (len(word), "threat"))
        found.make_automaton()
        return found


def patterns(text: str, attacks: ahocorasick.Automaton) -> Iterator[Symbol]:
    """The pattern of every attack in a text, clause by clause."""
    low, done = text.lower(), 0
    for at, (size, _) in attacks.iter(low):
        start = at - size + 1
        if start < done or start and low[start - 1].isalpha():
            continue
        begin = max(done, 1 + max(low.rfind(c, done, start) for c in ".!?;\n"))
        end = _CLAUSE_END.search(low, start)
        done = end.end() if end else len(low)
        state = GRAMMAR.start
        for word in _WORD.findall(low, begin, done):
            known = _CLASSES.get(word)
            if not known:
                hit = attacks.longest_prefix(word)
                kind = attacks.get(word[:hit], (0, ""))[1] if hit else ""
                while hit and not kind:  # the longest path may run past a shorter stem
                    hit -= 1
                    kind = attacks.get(word[:hit], (0, ""))[1] if hit else ""
                known = kind if kind == "insult" or hit == len(word) else ""
            state, written = GRAMMAR.step(state, (known or "other",))
            if written[0] in _ATTACKS:
                yield written


def learn_stems(rows: list[tuple[str, int]]) -> list[str]:
    """Word beginnings that only toxic texts have, more often than chance explains.

    Texts that share their lowest four-word run in one of four hash orders count once,
    as they are mostly copies.  A stem stands if fewer than 0.2 stems as frequent are expected to
    look as one-sided when labels are dealt out at random.
    """
    families: dict[int, tuple[int, set[str]]] = {}
    owner: dict[tuple[int, int, int], int] = {}
    for number, (text, toxic) in enumerate(rows):
        words = [w.lower() for w in _WORD.findall(text)]
        if words:
            hashes = [zlib.crc32(" ".join(words[k:k + 4]).encode()) for k in range(max(1, len(words) - 3))]
            keys = [(toxic, k, min(h * odd % 2**32 for h in hashes)) for k, odd in enumerate(_ORDERS)]
            own = next((owner[k] for k in keys if k in owner), number)
            owner.update(dict.fromkeys(keys, own))
            families.setdefault(own, (toxic, set()))[1].update(words)
    count = {0: Counter(), 1: Counter()}
    for toxic, found in families.values():
        count[toxic].update({w[:k] for w in found for k in (4, 5, 6, 7, 8, 9, 99) if k == 99 or k < len(w)})
    n_toxic = sum(toxic for toxic, _ in families.values())
    share = n_toxic / max(1, len(families))
    if not 0 < share < 1:
        return []
    sizes = Counter(n + count[0][stem] for stem, n in count[1].items())
    at_least, total = {}, 0
    for n in range(max(sizes), 0, -1):
        total += sizes[n]
        at_least[n] = total

    def by_chance(n: int, clean: int) -> float:
        return sum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                            + (n - k) * math.log(share) + k * math.log(1 - share)) for k in range(clean + 1))

    good = {}
    for stem, n in count[1].items():
        clean = count[0][stem]
        if len(stem) >= 4 and n >= 3 and clean <= n // 10 and at_least[n + clean] * by_chance(n + clean, clean) < 0.2:
            good[stem] = n * math.log(n * (len(families) - n_toxic + 1) / (n_toxic * (clean + 0.5)))
    stems: list[str] = []
    for stem in sorted(good, key=lambda s: (-round(good[s], 6), -len(s), s)):  # of stems that begin alike, the most telling
        if not any(stem.startswith(s) or s.startswith(stem) for s in stems):
            stems.append(stem)
    return sorted(stems)


def training_rows(labelled: DataFrame, text_col: str, label_col: str, max_rows: int, max_chars: int,
                  labels: DataFrame | None = None, id_col: str = "doc_id") -> list[tuple[str, int]]:
    """At most ``max_rows`` labelled texts of ``max_chars`` in all, those with the lowest hashes.

    The cut is found from hashes and lengths alone.  Only the texts below it
    are then joined with their labels and collected, copies of one text as one
    row with their number.
    """
    text, toxic = F.col(text_col).cast("string"), (F.col(label_col) > 0).cast("int").alias("toxic")
    known = labelled.select(text.alias("text"), F.xxhash64(text).alias("hash"), F.length(text).alias("size"),
                            toxic if labels is None else F.col(id_col).alias("id"))
    if labels is not None:
        known = known.join(labels.select(F.col(id_col).alias("id"), toxic), "id")
    known = known.where("size is not null and toxic is not null")
    lowest = known.select("hash", "size").orderBy("hash", "size").limit(max_rows).collect()
    total, wanted = 0, 0
    while wanted < len(lowest) and (total := total + lowest[wanted].size) <= max_chars:
        wanted += 1
    if not wanted:
        return []
    groups = known.where(F.col("hash") <= lowest[wanted - 1].hash).groupBy("hash", "text", "toxic").count().collect()
    rows = ((r.text, r.toxic) for r in sorted(groups) for _ in range(r["count"]))
    return list(islice(rows, wanted))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAINING_ROWS,
        max_chars: int = TRAINING_CHARS, labels: DataFrame | None = None, id_col: str = "doc_id") -> Model:
    """Learn stems and pattern weights from labelled texts.

    Uses at most ``max_rows`` rows with ``max_chars`` characters, chosen by a
    hash of the text; only these reach the driver.  Rows without a text or label
    are left out.  Without toxic or without other rows the model knows threats
    only.  Labels may come in a table of their own, joined by ``id_col``.
    """
    rows = training_rows(labelled, text_col, label_col, max_rows, max_chars, labels, id_col)
    model = Model(learn_stems(rows))
    attacks = model.automaton()
    seen: dict[Symbol, list[int]] = {}
    unmatched, single = [0, 0], [0, 0]
    for text, toxic in rows:
        found = list(patterns(text, attacks))
        if not found:
            unmatched[toxic] += 1
        elif len(found) == 1:  # what one match says by itself
            single[toxic] += 1
            seen.setdefault(found[0], [0, 0])[toxic] += 1
    if rows:
        model.without_match = (unmatched[1] + 0.5) / (sum(unmatched) + 10)
        model.class_weight = (single[1] + 0.9) / (sum(single) + 1)
        model.weights = {p: (n[1] + 2 * model.class_weight) / (sum(n) + 2) for p, n in seen.items()}
    return model


def score_column(text: str | Column, model: Model) -> Column:
    """Score from 0 to 1: one minus the chance that no match makes the text toxic.

    Texts without a match, null and empty ones included, have the share of
    toxic texts among labelled texts without a match.
    """
    state: dict[str, ahocorasick.Automaton] = {}
    stems, weights, other, rest = model.stems, model.weights, model.class_weight, model.without_match

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        attacks = state.setdefault("attacks", Model(stems).automaton())
        return pa.array((1 - (1 - rest) * math.prod(1 - weights.get(p, other) for p in patterns(x.as_py() or "", attacks))
                         for x in column), pa.float64())

    return score(text)
