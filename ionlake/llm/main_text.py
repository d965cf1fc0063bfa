"""Extracting the main text of web pages.

A page becomes a row of words and tags. Elements that hold no main text (menus, forms, adverts,
reader comments and so on) are taken out first, unless they are a frame around the main text. An
article or main element is main text as a whole. Of the rest, each word scores one point and each
tag costs some, and the stretch with the highest total is the main text: one linear scan finds it.
Words are counted by their letters, as some scripts have no blanks between them.
What a tag costs is learnt from pages that label their main text with an article or main element:
tags that stand outside of it more often than inside cost the most.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionlake.llm.tables import free_name

#: Comments and declarations, elements whose content is not markup, and tags with their attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^'">]|"[^"]*"|'[^']*')*+)>""",
    re.S | re.I,
)
NAMING = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Blocks that may stand in a paragraph; any other start tag of a block ends it.
IN_LINES = (EMPTY - {"hr"}) | set("audio button canvas object option picture select video".split())
#: Elements whose end tag ends no blocks that began in them.
ALONE = INLINE | {"form"}
#: Elements that end where one of the first group begins, unless one of the second began in between.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}
MAIN = {"article", "main"}
#: Elements that are no main text, by name and by the words of their class, id or role.
OTHER = set("aside button dialog footer form menu nav object select".split())
OTHER_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Words that go with these in the name of a page part, like "share-buttons"; "search-methods" is none.
PART_WORDS = set(
    "area article bar block body bottom box btn button buttons col column container content entry form group icon icons "
    "inner item items label left link links list main media page panel post posts primary right secondary section site "
    "slot top unit wrap wrapper zone".split()
)
HEADINGS = {f"h{n}" for n in range(1, 7)}
#: Such elements are page headers only outside of the main text.
PAGE_ONLY = {"header", "masthead"}

#: Elements whose text names something to click or fill in.
LABELS = set("a button label legend option select".split())
#: Words from which a block is a line of text and no label.
LINE = 5.0
#: Part of the lines of text from which an element is a frame around all, if it is a form, has the page's
#: title or is only vaguely named after a page part, like "page with-sidebar".
FRAME_SHARE = 0.8

#: Words that a tag costs for each factor e by which it is more frequent outside the main text.
WORDS_PER_NAT = 20.0
LEAST_COST = 0.01


def size(text: str) -> float:
    """How much a text says, in words of five letters; scripts without blanks between words count too."""
    return len("".join(unescape(text).split()).encode(errors="replace")) / 5


class Elements:
    """Where the elements of a page end: at their end tag, or where their parent ends.

    ``end`` has the index of that tag for each start tag, ``closed`` whether it is its own end tag.
    """

    def __init__(self, page: str):
        self.page, self.tags = page, list(MARKUP.finditer(page))
        self.names = [(m["name"] or "").lower() for m in self.tags]
        self.end, self.closed = [len(self.tags)] * len(self.tags), [False] * len(self.tags)
        self.open: list[int] = []
        self.blocks: list[int] = []
        self.named: defaultdict[str, list[int]] = defaultdict(list)
        for k, m in enumerate(self.tags):
            name = self.names[k]
            if m["close"]:
                self.close(name, k)
            elif name:
                self.begin(name, k, m["attributes"].endswith("/"))
        while self.open:
            self.pop(len(self.tags))

    def pop(self, at: int) -> int:
        """End the innermost open element at a tag."""
        k = self.open.pop()
        name = self.names[k]
        if self.named[name] and self.named[name][-1] == k:  # others ended alone before
            self.named[name].pop()
            self.end[k] = at
        if name not in ALONE:
            self.blocks.pop()
        return k

    def begin(self, name: str, k: int, empty: bool) -> None:
        if name not in INLINE and name not in IN_LINES and self.blocks and self.names[self.blocks[-1]] == "p":
            last = self.blocks[-1]
            while self.pop(k) != last:
                pass
        same, around = SIBLINGS.get(name, ((), ()))
        last = max((self.named[n][-1] for n in same if self.named[n]), default=-1)
        if last > max((self.named[n][-1] for n in around if self.named[n]), default=-1):
            while self.pop(k) != last:
                pass
        if name in EMPTY or empty:
            self.end[k] = k
            return
        self.open.append(k)
        self.named[name].append(k)
        if name not in ALONE:
            self.blocks.append(k)

    def close(self, name: str, k: int) -> None:
        if not self.named[name]:
            return
        start = self.named[name][-1]
        self.closed[start] = True
        if name in ALONE:
            while self.open[-1] != start and self.names[self.open[-1]] in INLINE:
                self.pop(k)
            if self.open[-1] != start:  # wrongly nested: the blocks in it go on
                self.named[name].pop()
                self.end[start] = k
                return
        while self.pop(k) != start:
            pass

    def text(self, k: int) -> str:
        """The text between a tag and the next one; -1 is the start of the page."""
        start = self.tags[k].end() if k >= 0 else 0
        return self.page[start : self.tags[k + 1].start() if k + 1 < len(self.tags) else len(self.page)]

    @cached_property
    def amounts(self) -> tuple[list[float], list[float]]:
        """Words before each tag, links and labels left out: all, and those in lines of LINE or more."""
        plain, lines, line, until = [0.0, size(self.text(-1))], [0.0], 0.0, -1
        line = plain[1]
        for k, name in enumerate(self.names):
            if name and name not in INLINE:
                lines += [lines[-1]] * (k + 1 - len(lines))
                lines[-1] += line if line >= LINE else 0.0
                line = 0.0
            if name in LABELS and not self.tags[k]["close"]:
                until = max(until, self.end[k])
            words = size(self.text(k)) if k >= until else 0.0
            plain.append(plain[-1] + words)
            line += words
        lines += [lines[-1]] * (len(self.tags) + 1 - len(lines))
        lines[-1] += line if line >= LINE else 0.0
        return plain[1:], lines

    def share(self, k: int, lines: bool) -> float:
        """The part of the page's text, or of its lines of text, that an element holds."""
        before = self.amounts[lines]
        return (before[self.end[k]] - before[k]) / before[-1] if before[-1] else 0.0


def other_elements(page: Elements) -> tuple[set[int], set[int]]:
    """Start tags of the elements that are no main text, and of those labelled as main text."""
    around = [-1]
    outer: dict[int, int] = {}
    mains, titles = [], []
    inside = -1
    for k, (m, name) in enumerate(zip(page.tags, page.names)):
        if not name or m["close"]:
            continue
        while len(around) > 1 and page.end[around[-1]] <= k:
            around.pop()
        if name == "h1":
            titles.append(k)
        if name in MAIN and k >= inside:
            inside = page.end[k]
            mains.append((len(around), k, around[-1]))
        elif name not in EMPTY and is_other(name, m["attributes"], k < inside):
            outer[k] = around[-1]
            around.append(k)
    # The main elements with the fewest others around them are the page's; what is around is a frame.
    least = min(mains, default=(0,))[0]
    frames = set()
    for k in (k for n, _, k in mains if n == least):
        while k >= 0 and k not in frames:
            frames.add(k)
            k = outer[k]

    def is_frame(k: int) -> bool:
        name = page.names[k]
        if k in frames and page.share(k, False) > 0.5:
            return True
        if not page.closed[k] and name not in SIBLINGS and name not in ("p", "footer") and page.share(k, True) > 0:
            return True  # without an end tag, it would take the text after it along
        at = bisect(titles, k)
        titled = at < len(titles) and titles[at] < page.end[k]
        vague = name == "form" or not is_other(name, page.tags[k]["attributes"], True)
        return (vague or titled) and page.share(k, True) >= FRAME_SHARE

    return {k for k in outer if not is_frame(k)}, {k for n, k, _ in mains if n == least}


def pieces(page: str) -> list[tuple[str, str, bool]]:
    """(tag, text, labelled) for each tag of a page and the text after it, in order.

    End tags begin with /; ``labelled`` tells if the text stands in an element for main text. What is
    no main text is left out. Where a whole block was, a piece without a tag begins.
    """
    found = Elements(page)
    others, mains = other_elements(found)
    out = [("", found.text(-1), False)]
    skip = inside = -1
    for k, (m, name) in enumerate(zip(found.tags, found.names)):
        if k < skip:
            continue
        if k in others:
            skip = found.end[k] + found.closed[k]
            if name not in INLINE:
                out.append(("", "", k < inside))
            if found.closed[k]:
                out[-1] = (out[-1][0], out[-1][1] + found.text(found.end[k]), out[-1][2])
            continue
        if k in mains:
            inside = found.end[k]
        if name:
            out.append(((m["close"] or "") + name, found.text(k), k < inside))
        else:
            out[-1] = (out[-1][0], out[-1][1] + found.text(k), out[-1][2])
    return out


def is_other(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is no main text, by its name, class, id and role; ``inside`` main text or not."""
    if name in OTHER or (name in PAGE_ONLY and not inside):
        return True
    if name in ("html", "body"):
        return False
    for kind, values in NAMING.findall(attributes):
        kind = kind.lower()
        if kind == "id" and name in HEADINGS:
            continue
        for value in values.strip("\"'").lower().split():
            words = set(re.findall("[a-z]+", value))
            named = words & OTHER_WORDS or (not inside and words & PAGE_ONLY)
            # An id is often a title, and within main text a class can tell what the text is about.
            if named and (not (inside or kind == "id") or words <= OTHER_WORDS | PAGE_ONLY | PART_WORDS):
                return True
    return False


def best_stretch(found: list[tuple[str, str, bool]], costs: dict[str, float]) -> tuple[int, int]:
    """First and last-but-one index of the pieces with the highest total; (0, 0) without words."""
    best = total = 0.0
    stretch, start = (0, 0), 0
    for k, (tag, text, _) in enumerate(found):
        total -= costs.get(tag, LEAST_COST)
        if total <= 0:
            total, start = 0.0, k
        total += size(text)
        if total > best:
            best, stretch = total, (start, k + 1)
    return stretch


def main_stretches(found: list[tuple[str, str, bool]], costs: dict[str, float]) -> list[tuple[int, int]]:
    """The pieces of the main text: all that is labelled, and what is worth its tags before and after it.

    Without labelled text it is the best stretch of the page.
    """
    labelled = [k for k, (_, _, inside) in enumerate(found) if inside]
    if not any(found[k][1].strip() for k in labelled):
        return [best_stretch(found, costs)]
    first, last = labelled[0], labelled[-1] + 1

    def reach(texts: range, tags: range) -> int:
        """How many pieces to add on one side; to get to a text, its tag has to be paid."""
        best = total = 0.0
        count = 0
        for n, (text, tag) in enumerate(zip(texts, tags), 1):
            total += size(found[text][1]) - costs.get(found[tag][0], LEAST_COST)
            if total > best:
                best, count = total, n
        return count

    before = reach(range(first - 1, -1, -1), range(first, 0, -1))
    after = reach(range(last, len(found)), range(last, len(found)))
    out = [(first - before, first)]
    for k in labelled:
        if k > out[-1][1]:  # text between two labelled elements
            gap = range(out[-1][1], k)
            worth = sum(size(found[j][1]) - costs.get(found[j][0], LEAST_COST) for j in gap)
            if worth <= costs.get(found[k][0], LEAST_COST):
                out.append((k, k))
        out[-1] = (out[-1][0], k + 1)
    out[-1] = (out[-1][0], last + after)
    return out


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The blocks of a page's main text, joined by line ends; empty if there is none."""
    found = pieces(page or "")
    blocks = []
    for start, end in main_stretches(found, costs):
        blocks.append("")
        for k, (tag, text, _) in enumerate(found[start:end]):
            name = tag.lstrip("/")
            if k and name not in INLINE:
                blocks.append("")
            blocks[-1] += (" " if name == "br" else "") + text
    return "\n".join(b for b in (" ".join(unescape(b).split()) for b in blocks) if b)


def count_tags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tags inside and outside the main element of pages that have exactly one."""
    for batch in batches:
        inner, outer = Counter(), Counter()
        for page in batch["html"]:
            tags = [tag for tag, _, _ in pieces(page) if tag]
            opened = [k for k, tag in enumerate(tags) if tag in MAIN]
            if len(opened) == 1 and "/" + tags[opened[0]] in tags[opened[0] :]:
                end = tags.index("/" + tags[opened[0]], opened[0])
                inner.update(tags[opened[0] + 1 : end])
                outer.update(tags[: opened[0] + 1] + tags[end:])
        names = sorted(inner | outer)
        yield pd.DataFrame({"tag": names, "inner": [inner[t] for t in names], "outer": [outer[t] for t in names]})


def fit_costs(pages: DataFrame, sample_pages: int = 5000, most_tags: int = 1000) -> dict[str, float]:
    """What each tag costs, learnt from about ``sample_pages`` pages chosen by hash.

    Keeps the ``most_tags`` most frequent tags; others cost LEAST_COST, as all do if no page labels
    its main text.
    """
    pages = pages.select("html").where("html IS NOT NULL")
    part = sample_pages / max(1, pages.count())
    sample = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < part * 1_000_000)
    counts = sample.mapInPandas(count_tags, "tag string, inner long, outer long").groupBy("tag")
    counts = counts.agg(F.sum("inner").alias("inner"), F.sum("outer").alias("outer"))
    top = counts.orderBy((F.col("inner") + F.col("outer")).desc(), "tag").limit(most_tags).collect()
    return {
        r["tag"]: max(LEAST_COST, WORDS_PER_NAT * math.log((r["outer"] + 1) / (r["inner"] + 1))) for r in top
    }


def extract(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``pages`` with a column ``text``: the main text of html, empty for NULL or if there is none.

    Other columns pass through; if one is named text, the new one gets a leading underscore (it is
    the last one).
    """
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, costs) for page in html], dtype=object)

    return pages.withColumn(free_name(pages, "text"), texts("html"))
