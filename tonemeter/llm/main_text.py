"""Main text of web pages, from containers that the pages of a host agree on.

Pages of one host share a layout. Every page scores its containers by how much of its text they hold
and how little else, and votes for the best. Containers are named by their generalised path: the tags
from the root with their classes, without digits. Votes are counted per host in Spark, and each page
is then read again with the path that won. A page without a host uses its own best path, and so does one
whose host's path holds clearly less of its text: hosts may have several layouts.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out wherever
they stand, by tag, role and class. A class name alone doesn't drop the part that the page consists of.
Paths are kept as a tree with one step for each element, so memory grows with the page, not with its depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace, read_table

# In a tag, quotes count only after an equals sign, as browsers read them.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>|<[!?/][^>]*>|([^<]+|<)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|([^\s=/]+)""")
_PIECE = re.compile(r"[a-z]+")

#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements inside a line of text. All others begin and end blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
#: Elements that never belong to the main text.
_OTHER = frozenset("nav header footer aside form head button select dialog menu svg object audio video canvas math".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar note".split())
#: Words in a class or id that mark a part as something else than the main text.
_OTHER_CLASSES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments reply "
    "replies disqus sidebar nav navbar navigation menu breadcrumb breadcrumbs header masthead footer cookie cookies "
    "consent notice notices alert popup modal overlay newsletter subscribe subscription signup login search share "
    "sharing social related recommended widget toolbar pagination pager copyright".split()
)
_LAYOUT_WORDS = frozenset("has with no without".split())
#: An open element of the first kind ends where one of the second kind begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


#: Share of its own best container's score below which a page leaves the path of its host.
CLEARLY_LESS = 0.5
#: A part with a telling class name is main text if it holds so much of a page, or half of it with the title.
WHOLE_PAGE = 0.95


class Block(NamedTuple):
    """A run of text, the element that holds it, and whether it is main text, a link or other."""

    text: str
    element: int
    kind: str


class Page(NamedTuple):
    """The blocks of a page in order, and its elements: equal paths are one element, parents come first."""

    blocks: list[Block]
    parents: list[int]
    steps: list[str]

    def path(self, element: int) -> str:
        steps = []
        while element:
            steps.append(self.steps[element])
            element = self.parents[element]
        return ">".join(reversed(steps))

    def find(self, path: str) -> int | None:
        """The element with this path."""
        known, element = {(p, s): n for n, (p, s) in enumerate(zip(self.parents, self.steps, strict=True)) if n}, 0
        for step in path.split(">"):
            element = known.get((element, step))
            if element is None:
                return None
        return element

    def below(self, top: int) -> list[bool]:
        """For each element, whether it is ``top`` or below it."""
        inside = [False] * len(self.parents)
        for n, parent in enumerate(self.parents):
            inside[n] = n == top or (n > 0 and inside[parent])
        return inside


def _attributes(source: str) -> dict[str, str]:
    found = {}
    for name, *values, alone in _ATTRIBUTE.findall(source):
        found.setdefault((name or alone).lower(), unescape("".join(values)))
    return found


def _is_other(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is no main text by its tag, role or style."""
    if tag in _OTHER or "hidden" in attributes or attributes.get("role", "").lower() in _OTHER_ROLES:
        return True
    return attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")


def _sounds_other(tag: str, attributes: dict[str, str]) -> bool:
    """Whether the names in class and id mark an element as no main text."""
    if tag in ("html", "body", "main", "article"):
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split():
        pieces = _PIECE.findall(name)
        if not _LAYOUT_WORDS & {*pieces[:-1]} and _OTHER_CLASSES & {*pieces}:
            return True
    return False


def _step(tag: str, attributes: dict[str, str]) -> str:
    """An element's part of the path: its tag and classes without digits. Classes of the whole body tell of the page, not the layout."""
    if tag == "body":
        return tag
    classes = sorted({re.sub(r"[\d>]+", "", c) for c in attributes.get("class", "").lower().split()} - {""})
    return ".".join([tag, *classes])


class _Parts:
    """Parts whose names sound like no main text, each with the part around it."""

    def __init__(self) -> None:
        self.around, self.sizes, self.titled = [0], [0], [False]

    def open(self, part: int) -> int:
        self.around.append(part)
        self.sizes.append(0)
        self.titled.append(False)
        return len(self.around) - 1

    def left_out(self) -> list[bool]:
        """For each part, whether it or one around it is left out."""
        for part in range(len(self.around) - 1, 0, -1):
            self.sizes[self.around[part]] += self.sizes[part]
            self.titled[self.around[part]] |= self.titled[part]
        out = [False]
        for part in range(1, len(self.around)):
            share = self.sizes[part] / max(self.sizes[0], 1)
            kept = share >= WHOLE_PAGE or share > 0.5 and self.titled[part]
            out.append(out[self.around[part]] or not kept)
        return out


def read_page(html: str) -> Page:
    """All blocks of a page in order. Tags may be missing or cross each other; text is kept wherever it stands."""
    blocks: list[tuple[str, int, str, int]] = []
    parents, steps, known, parts = [0], [""], {}, _Parts()
    pieces: list[str] = []
    linked = 0
    #: Tag, element, whether it is no main text, and the innermost part with a telling name.
    opened: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    open_tags: Counter[str] = Counter()

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            _, element, other, part = opened[-1]
            blocks.append((text, element, "other" if other else "link" if linked > len(text) / 2 else "main", part))
            parts.sizes[part] += 0 if other else len(text)
        pieces.clear()
        linked = 0

    inline: list[str] = []
    place, end = 0, len(html)
    while place < end:
        match = _TOKEN.match(html, place)
        if match is None:
            pieces.append(html[place])
            place += 1
            continue
        place = match.end()
        closes, tag, source, text = match.groups()
        if text is not None:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) * ("a" in inline)
            continue
        if tag is None:
            continue
        tag, attributes = tag.lower(), {}
        if tag == "br":
            pieces.append(" ")
            continue
        if source and not closes:
            attributes = _attributes(source)
        if tag in _INLINE and not (attributes and (_is_other(tag, attributes) or _sounds_other(tag, attributes))):
            if closes and tag in inline:
                inline.remove(tag)
            elif not closes and tag == "a":
                inline.append(tag)
        elif closes:
            if open_tags[tag]:
                finish()
                while True:
                    name = opened.pop()[0]
                    open_tags[name] -= 1
                    if name == tag:
                        break
                inline.clear()
        else:
            finish()
            inline.clear()
            if tag in _RAW:
                closing = re.compile(f"</{re.escape(tag)}", re.I).search(html, place)
                place = closing.start() if closing else end
                continue
            if tag in _VOID or tag in ("p", "html"):
                continue
            if opened[-1][0] in _ENDS.get(tag, ()):
                open_tags[opened.pop()[0]] -= 1
            _, element, other, part = opened[-1]
            key = element, _step(tag, attributes)
            if key not in known:
                known[key] = len(parents)
                parents.append(element)
                steps.append(key[1])
            part = parts.open(part) if _sounds_other(tag, attributes) else part
            parts.titled[part] |= tag in ("h1", "main", "article")
            opened.append((tag, known[key], other or _is_other(tag, attributes), part))
            open_tags[tag] += 1
    finish()
    out = parts.left_out()
    return Page([Block(text, element, "other" if out[part] else kind) for text, element, kind, part in blocks], parents, steps)


def score_containers(page: Page) -> dict[int, float]:
    """Score of each element: its share of the page's main text, times the share of main text in all it holds.

    Parts that are left out anyway count for neither, so a title beside the text is not lost to a menu beside it.
    """
    main, everything = [0] * len(page.parents), [0] * len(page.parents)
    for block in (b for b in page.blocks if b.kind != "other"):
        everything[block.element] += len(block.text)
        main[block.element] += len(block.text) * (block.kind == "main")
    for element in range(len(page.parents) - 1, 0, -1):
        everything[page.parents[element]] += everything[element]
        main[page.parents[element]] += main[element]
    return {n: main[n] / main[0] * main[n] / everything[n] for n in range(1, len(main)) if main[n]}


def best_element(page: Page, scores: dict[int, float]) -> int | None:
    """The element with the highest score; the deepest one among equals."""
    depths = [0] * len(page.parents)
    for n in range(1, len(depths)):
        depths[n] = depths[page.parents[n]] + 1
    best = max((round(score, 9), depths[n]) for n, score in scores.items()) if scores else None
    return max((n for n, score in scores.items() if (round(score, 9), depths[n]) == best), key=page.path, default=None)


def extract(html: str, path: str | None) -> str:
    """Main text below ``path``, or below the page's own best element if that path holds clearly less."""
    page = read_page(html)
    scores = score_containers(page)
    best = best_element(page, scores)
    top = page.find(path) if path else None
    if top is None or scores.get(top, 0) < CLEARLY_LESS * scores.get(best, 0):
        top = best
    inside = page.below(top or 0)
    return " ".join(b.text for b in page.blocks if b.kind != "other" and inside[b.element])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [read_page(html.as_py() or "") for html in batch.column("html")]
        best = [best_element(page, score_containers(page)) for page in pages]
        paths = [page.path(element) if element else None for page, element in zip(pages, best, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(h.as_py() or "", p.as_py()) for h, p in zip(batch.column("html"), batch.column("path"), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def host_of(url: str = "url") -> Column:
    """Host name of a web address in lower case; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//(?:[^/@?#]*@)?([^/:?#\s]+)", 1))
    return F.when(host != "", host)


def extract_main_text(pages: DataFrame, space: Workspace) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null page or one without main text gets an empty text. Repeated rows stay repeated, and each votes.
    """
    named = pages.select("page_id", "url", "html", host_of().alias("host"))
    votes = named.where("host IS NOT NULL").select("host", "html").mapInArrow(_votes, "host string, path string")
    counts = votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("votes"))
    best = counts.groupBy("host").agg(F.max(F.struct("votes", F.size(F.split("path", ">")).alias("depth"), "path")).alias("best"))
    paths = space.save(best.select(F.col("host").alias("_host"), "best.path"), "paths")
    chosen = named.join(paths, F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "path")
    return chosen.mapInArrow(_texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"), Workspace(spark, "main-text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
