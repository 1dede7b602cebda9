"""Main text of web pages by paths that a host's pages agree on.

Pages of one host share a template, so where the article sits is decided per
host and not per page.  Each page scores its containers by the prose directly
in them and names the best one by its path of tags and classes, with digits
generalised.  Votes are summed per host.  The path that won is widened to the
whole article around it, titles and further sections included; every page is
then read again and its text taken from there.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from feedscope.session import stored, work_path

#: Elements that end the block of text before them.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW_TAGS = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that hold no article text.
SKIPPED_TAGS = RAW_TAGS | frozenset("""nav header footer aside form head noscript template button select dialog svg
    math canvas object menu""".split())
#: Classes, ids and roles that mark page furniture.
SKIPPED_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices pager pagination
    popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe widget""".split())
#: Words that may stand before or after them in one name, as in site-footer or comment-list.
NAME_PREFIXES = frozenset("""article blog bottom entry global inline left main mobile page post primary right
    secondary site sticky top wp""".split())
NAME_SUFFIXES = frozenset("""area bar block body box button buttons column container content form icons inner item items
    left link links list message panel posts right section signup slot text thread title top unit widgets wrap
    wrapper""".split())
#: Furniture whose text is no article however long it is.
SIDE_TEXTS = frozenset("""ad ads advert adverts advertisement comment comments consent cookie cookies disqus newsletter
    popup promo promoted related respond sponsor sponsored subscribe""".split())
#: Start tags that end an open element of the same group.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Outside quotes a "<" ends an unclosed tag, which is then text; so no tag is looked for twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>|[^<]+|<""",
                    re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
#: Steps of a path that count; deeper elements belong to the last of them.
MAX_DEPTH = 64
_NO_LETTERS = re.compile(r"[^a-z]+")
#: Host names and paths that may be copied to every task.
BROADCAST_BYTES = 32 << 20
#: Tasks that share a host's pages where there are more of them.
HOST_PARTS = 32


@lru_cache(1 << 14)
def furniture_words(name: str) -> frozenset[str]:
    """The words by which one class, id or role marks furniture; none if it doesn't.

    A layout's name such as has-sidebar only mentions furniture, and the
    header of an entry holds its title.
    """
    words = [w for w in _NO_LETTERS.split(name) if len(w) > 1]
    first, last = 0, len(words)
    while first < last and words[first] in NAME_PREFIXES:
        first += 1
    while last > first and words[last - 1] in NAME_SUFFIXES:
        last -= 1
    found = frozenset(words[first:last])
    own_title = found == {"header"} and first and words[first - 1] in ("article", "entry", "post")
    return found if found <= SKIPPED_NAMES and not own_title else frozenset()


def _open(tag: str, attributes: str) -> tuple[str, set[str]]:
    """An element's step in a path, and the words that mark it as page furniture."""
    classes, names = "", set()
    if "=" in attributes:
        for kind, *values in _NAMES.findall(attributes):
            value = html.unescape("".join(values)).lower()
            for name in value.split():
                names |= furniture_words(name)
            if kind.lower() == "class":
                classes = ".".join(["", *sorted(re.sub(r"\d+", "0", value).split())])
    return tag + classes, names


class _Furniture:
    """Elements hidden for their names or as forms, by where they start, and
    what speaks for showing them after all."""

    def __init__(self):
        self.mains: set[int] = set()
        self.articles: set[int] = set()
        self.prose: dict[int, int] = defaultdict(int)
        self.side_texts: set[int] = set()
        self.total, self.article_outside = 0, False

    def misjudged(self) -> frozenset[int]:
        """Elements around the page's main part.  Articles in furniture are
        teasers or comments if the page has one elsewhere."""
        if self.article_outside:
            return frozenset(self.mains)
        most = {k for k, size in self.prose.items() if 2 * size > self.total} - self.side_texts
        return frozenset(self.mains | self.articles | most)


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """``(path, text, share outside links)`` of each block of text outside furniture.

    Character references are decoded, white space is one space.  An element
    named like furniture counts as a wrapper if it holds the page's main part.
    """
    furniture = _Furniture()
    found = list(_blocks(page, frozenset(), furniture))
    shown = furniture.misjudged()
    return list(_blocks(page, shown, _Furniture())) if shown else found


def _blocks(page: str, shown: frozenset[int], furniture: _Furniture) -> Iterator[tuple[tuple[str, ...], str, float]]:
    """Blocks outside furniture; elements that start at ``shown`` are none."""
    stack: list[tuple[str, bool, tuple[int, ...]]] = []  # tag, hidden for its tag, furniture around
    opened: Counter[str] = Counter()  # tags in the stack
    steps: list[tuple[int, str]] = []  # where blocks stand in the stack, and their steps in the path
    parts: list[str] = []
    linked, at = 0, 0

    def flush():
        nonlocal linked
        text = _SPACE.sub(" ", "".join(parts)).strip()
        share = 1 - min(1.0, linked / max(1, len(text)))
        parts.clear()
        linked = 0
        if text:
            yield tuple(step for _, step in steps[:MAX_DEPTH]), text, share

    def leave(first: int):
        while len(stack) > first:
            opened[stack.pop()[0]] -= 1
        while steps and steps[-1][0] >= first:
            steps.pop()

    while token := _TOKEN.match(page, at):
        at = token.end()
        end, tag = token[1], (token[2] or "").lower()
        if not tag:
            hidden, around = stack[-1][1:] if stack else (False, ())
            if not hidden and not token[0].startswith(("<!", "<?")):
                in_link = opened["a"] > 0
                if not in_link:
                    furniture.total += len(token[0])
                    for k in around:
                        furniture.prose[k] += len(token[0])
                if not around:
                    text = html.unescape(token[0])
                    parts.append(text)
                    linked += len(text) * in_link
            continue
        if tag in BLOCK_TAGS:
            yield from flush()
        elif tag == "br":
            parts.append(" ")
        if end:
            if opened[tag]:
                leave(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
        elif tag not in VOID_TAGS:
            if tag in BLOCK_TAGS and steps and stack[steps[-1][0]][0] in _CLOSES.get(tag, {"p"}):
                leave(steps[-1][0])
            hidden, around = stack[-1][1:] if stack else (False, ())
            if tag in RAW_TAGS:
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = close.end() if close else len(page)
            elif not token[3].endswith("/") or tag in BLOCK_TAGS:
                step, names = _open(tag, token[3])
                hidden = hidden or tag in SKIPPED_TAGS and tag != "form"
                if tag in ("article", "main"):
                    if not hidden and tag == "main":
                        furniture.mains.update(around)
                    if not hidden and not names:
                        furniture.articles.update(around)
                        furniture.article_outside |= not around
                elif (names or tag == "form") and tag not in ("body", "html") and token.start() not in shown:
                    around = (*around, token.start())
                    if names & SIDE_TEXTS:
                        furniture.side_texts.add(token.start())
                if tag in BLOCK_TAGS:
                    steps.append((len(stack), step))
                stack.append((tag, hidden, around))
                opened[tag] += 1
    yield from flush()


_LEAVES = re.compile(r"(p|h\d|li|dd|dt|pre|blockquote|ul|ol|dl|td|th|tr|tbody|figcaption)(\.|$)")


_HEADING = re.compile(r"h[1-6](\.|$)")
_ARTICLE = re.compile(r"(article|main)(\.|$)")
_SENTENCE_END = re.compile(r"""[.!?:;\u2026\u3002\uff01\uff1f]["'\u00bb\u201c\u201d\u2019)\]]*$""")
_RIGHTS = re.compile(r"\u00a9|\(c\)|\bcopyright\b|\ball rights reserved\b", re.IGNORECASE)


def whole_article(path: str, found: list[tuple[tuple[str, ...], str, float]]) -> str:
    """The path of the whole article that the container at ``path`` is part of.

    That is the outermost article or main element around it.  Without one it
    is the highest ancestor that adds more headings and sentences than links,
    labels and copyright lines.
    """
    steps = path.split("/")
    for k, step in enumerate(steps):
        if _ARTICLE.match(step):
            return "/".join(steps[:k + 1])
    gain = [0.0] * len(steps)  # by the number of steps shared with the path
    for around, text, share in found:
        shared = next((k for k, (a, b) in enumerate(zip(around, steps, strict=False)) if a != b), min(len(around), len(steps)))
        if shared < len(steps):
            good = _HEADING.match(around[-1]) if around else None
            good = share > 0.5 and (good or _SENTENCE_END.search(text)) and not _RIGHTS.search(text)
            gain[shared] += len(text) if good else -len(text)
    total, best = 0.0, len(steps)
    for k in range(len(steps) - 1, 0, -1):
        total += gain[k]
        if gain[k] and total > 0:
            best = k
    return "/".join(steps[:best])


def best_path(page: str) -> tuple[str, str, float]:
    """The container with the most prose, the path of the whole article around
    it, and the container's score; no prose, no path.

    A block counts in full for the nearest container and half for the next.
    Equal scores go to the first path by name.
    """
    scores: dict[str, float] = defaultdict(float)
    found = blocks(page)
    for path, text, share in found:
        around = list(path)
        while len(around) > 1 and _LEAVES.match(around[-1]):
            around.pop()
        for weight in (1.0, 0.5):
            if around:
                scores["/".join(around)] += weight * share * len(text)
                around.pop()
    path, score = min(scores.items(), key=lambda x: (-x[1], x[0]), default=("", 0.0))
    return path, whole_article(path, found), score


def text_at(page: str, path: str | None) -> str:
    """Blocks under ``path`` with an empty line between them.

    A page without that path uses the article around its own best container.
    """
    found = [("/".join(p) + "/", text) for p, text, _ in blocks(page)]
    if not path or not any(p.startswith(path + "/") for p, _ in found):
        path = best_path(page)[1]
    return "\n\n".join(text for p, text in found if p.startswith(path + "/"))


def host_of(url: str | Column) -> Column:
    """Host of a URL in lower case, without port; empty if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)),
                      F.lit(""))


@F.arrow_udf(StructType().add("path", StringType()).add("whole", StringType()).add("score", DoubleType()))
def _vote(column: pa.Array) -> pa.Array:
    found = [best_path(x.as_py() or "") for x in column]
    return pa.StructArray.from_arrays([pa.array([p for p, _, _ in found], pa.string()),
                                       pa.array([w for _, w, _ in found], pa.string()),
                                       pa.array([s for _, _, s in found], pa.float64())],
                                      names=["path", "whole", "score"])


@F.arrow_udf(StringType())
def _extract(column: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array((text_at(x.as_py() or "", p.as_py()) for x, p in zip(column, path, strict=True)), pa.string())


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, path)``: the path most pages of each host chose, ties by score,
    widened to the whole article as most of these pages have it."""
    votes = pages.select(host_of(url_col).alias("host"), _vote(F.col(html_col).cast("string")).alias("v"))
    # Pages without a path are counted out after the sum; a filter before it would read every page twice.
    return (votes.groupBy("host", "v.path", "v.whole")
            .agg(F.count_if(F.col("v.path") != "").alias("n"), F.sum("v.score").alias("score")).where("n > 0")
            .groupBy("host", "path").agg(F.max_by("whole", F.struct("n", "whole")).alias("whole"),
                                         F.sum("n").alias("n"), F.sum("score").alias("score"))
            .groupBy("host").agg(F.max_by("whole", F.struct("n", F.round("score"), "path")).alias("path")))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text",
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``pages`` with the article text of each page in column ``out``.

    Null and empty pages, and pages without prose, have empty text.  Pages
    without a host vote together.  An existing column ``out`` is replaced;
    rows are otherwise kept as they are, repeated ones too.

    The hosts' paths are stored first.  Up to ``broadcast_bytes`` of them go to
    every task, and pages stay where they are.  Beyond that, both sides are
    shuffled, with each host's pages dealt to ``HOST_PARTS`` tasks.
    """
    spark = pages.sparkSession
    paths = stored(host_paths(pages, url_col, html_col), work_path(spark, "host_paths"))
    # Pages are one column here, so that no name of theirs meets those of the join.
    rows = pages.select(F.struct("*").alias("page"), host_of(url_col).alias("host"))
    size = paths.agg(F.sum(F.octet_length("host") + F.octet_length("path"))).first()[0] or 0
    if size <= broadcast_bytes:
        found = rows.join(F.broadcast(paths), "host", "left")
    else:
        parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part")
        dealt = rows.withColumn("part", (F.monotonically_increasing_id() % HOST_PARTS).cast("int"))
        found = dealt.join(paths.select("*", parts), ["host", "part"], "left")
    columns = {c: F.col("page").getField(c) for c in pages.columns}
    columns[out] = _extract(columns[html_col].cast("string"), "path")
    return found.select(*[value.alias(c) for c, value in columns.items()])
