"""The main text of web pages, by rules over their blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"</?([a-z][a-z0-9:-]*)|<[!?/]", re.I)
IN_TAG = re.compile("[>\"']")
# Elements whose content is no text of the page.
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
       ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select")}
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
BOILERPLATE = frozenset("nav header footer aside form button menu dialog".split())
# Names of page parts that are not the article.
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget)(?:$|[\s_-])", re.I)
# Names that never belong to a wrapper of the article, however much text they hold.
READERS_NAME = re.compile(r"(?:^|\s)(?:comments?|disqus|related|sponsor\w*)(?:$|[\s_]|-(?!open|closed|o[nf]))", re.I)
ARTICLE = frozenset(("article", "main"))
# Articles in other parts that are certainly boilerplate are teasers or comments; these parts may lack an end tag.
LEFT_OPEN = BOILERPLATE - {"aside", "footer"}
VOID = frozenset("area base br col embed hr link meta param source track".split())
# Elements that end when one of these tags opens after them.
ENDS_P = frozenset("address article aside blockquote details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hr li main menu nav ol p pre section table ul dd dt td th tr".split())
ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
# The most frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset((
    "the of and to in a is that it was for on are as with his they at be this from have or by one had not but what all were "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son "
    "el y los del las por con no una su para es al lo como más o pero sus le ha me sin sobre este ya entre cuando").split())
SHORT, LONG = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.15, 0.30
MOST_LINKS = 0.5
GOOD, NEAR_GOOD, UNSURE, BAD = "good", "near good", "unsure", "bad"


@dataclass
class Part:
    """An element whose tag or name is not the article's, or an article or main element.

    A form or a name may also belong to a wrapper of the page's text.
    """

    parent: Part | None
    tag: str
    suspect: bool  # by its tag or name
    certain: bool = False  # no wrapper, however much text it holds
    size: int = 0  # characters of text in it, and in no article within
    plain: int = 0  # those in no other part
    boilerplate: bool = False
    in_article: bool = False  # or an article itself
    in_teasers: bool = False  # where no article is the page's

    def __post_init__(self):
        self.in_article = self.tag in ARTICLE or self.parent is not None and self.parent.in_article
        self.in_teasers = (self.certain and self.tag not in LEFT_OPEN
                           or self.parent is not None and self.parent.in_teasers)


@dataclass
class Block:
    """Text between two block borders, what of it is links, and where it stands."""

    part: Part | None
    parts: list[str] = field(default_factory=list)
    link_parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def judge_parts(found: list[Block], parts: list[Part]) -> None:
    """Tell page parts that are no text of the article from wrappers around it.

    The article is the article or main element with the most text of its own,
    or else the page. Suspect parts around it are wrappers, and so are those
    that hold more than half of its text.
    """
    total = 0
    for block in found:
        if block.part:
            block.part.plain += len(block.text())
        else:
            total += len(block.text())
    for part in reversed(parts):  # inner parts come later
        part.size += part.plain
        if part.tag not in ARTICLE:
            if part.parent:
                part.parent.size += part.size
            elif not part.certain:
                total += part.size
    article = max((p for p in parts if p.tag in ARTICLE and p.size and not p.suspect and not p.in_teasers),
                  key=lambda p: (p.plain, p.size), default=None)
    whole = article.size if article else total
    wrappers, part = set(), article
    while part:
        wrappers.add(id(part))
        part = part.parent
    within = {id(article)}
    for part in parts:
        if part.parent and id(part.parent) in within:
            within.add(id(part))
        large = part.size > max(LONG, whole / 2) and not part.certain and (article is None or id(part) in within)
        part.boilerplate = (part.suspect and not large and id(part) not in wrappers
                            or part.parent is not None and part.parent.boilerplate)


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Each tag's start, the place where text goes on, its name (empty for comments), whether it opens, its attributes.

    The scan moves forward only, so broken markup takes no longer than other.
    """
    at, last, spent = 0, html.rfind(">"), set()
    while 0 <= (start := html.find("<", at)) < last:
        if html.startswith("<!--", start):
            end = html.find("-->", start)
            at = len(html) if end < 0 else end + 3
            yield start, at, "", False, ""
            continue
        found = TAG.match(html, start)
        if not found:
            at = start + 1
            continue
        end = found.end()
        while (mark := IN_TAG.search(html, end)) and mark[0] != ">":
            close = -1 if mark[0] in spent else html.find(mark[0], mark.end())
            if close < 0:  # a quotation mark without a partner is an ordinary character
                spent.add(mark[0])
            end = max(close + 1, mark.end())
        end = mark.end() if mark else html.find(">", start) + 1
        name, attributes = (found[1] or "").lower(), html[found.end():end - 1]
        opens = html[start + 1] != "/"
        at = end
        if opens and name in RAW and not (name == "svg" and attributes.endswith("/")):
            close = RAW[name].search(html, end)
            at, name = close.end() if close else len(html), ""
        yield start, at, name, opens, attributes


def blocks(html: str) -> list[Block]:
    """Cut a page at its block elements; unclosed and stray tags do no harm."""
    out: list[Block] = []
    at = breaks = links = 0
    parts: list[Part] = []
    inside: list[tuple[str, Part | None]] = []  # open elements, each with the innermost part it is in
    opened: Counter[str] = Counter()
    block = Block(None)

    def leave() -> str:
        tag = inside.pop()[0]
        opened[tag] -= 1
        return tag

    def say(raw: str) -> None:
        if raw:
            text = unescape(raw)
            block.parts.append(text)
            if links:
                block.link_parts.append(text)

    for start, end, tag, opens, attributes in tags(html):
        gap = html[at:start]
        say(gap)
        breaks = 0 if gap.strip() else breaks
        at = end
        if not tag:
            continue
        if tag == "a":
            links = int(opens)
        if tag in INLINE:
            continue
        if tag == "br":  # one is white space, two in a row start a block
            breaks += 1
            if breaks < 2:
                block.parts.append(" ")
                continue
        links = 0
        if not opens:
            while opened[tag] and leave() != tag:
                pass
        else:
            if tag in ENDS_P and inside and inside[-1][0] == "p":
                leave()
            while inside and inside[-1][0] in ENDED.get(tag, ()):
                leave()
            if tag not in VOID and not (attributes.endswith("/") and tag not in ARTICLE):
                part = inside[-1][1] if inside else None
                if tag not in ("html", "body"):
                    named = " ".join(n.strip("\"'") for n in NAMES.findall(attributes))
                    headline = tag == "header" and (opened["article"] or opened["main"])
                    tagged = tag in BOILERPLATE and not headline
                    suspect = tagged or bool(BOILERPLATE_NAME.search(named)) and not headline
                    if suspect or tag in ARTICLE:
                        certain = suspect and (tagged and tag != "form" or bool(READERS_NAME.search(named)))
                        part = Part(part, tag, suspect, certain)
                        parts.append(part)
                inside.append((tag, part))
                opened[tag] += 1
        out.append(block)
        block = Block(inside[-1][1] if inside else None)
    say(html[at:])
    out.append(block)
    judge_parts(out, parts)
    return out


def first_pass(block: Block, text: str) -> str:
    """Judge a block by itself: where it stands, its links, its length and its share of stop words."""
    if block.part and block.part.boilerplate:
        return BAD
    if block.part and block.part.in_article:  # also headlines and references that are links
        return GOOD
    linked = len(" ".join("".join(block.link_parts).split()))
    if linked > MOST_LINKS * len(text):
        return BAD
    if len(text) < SHORT:
        return BAD if linked else UNSURE
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
    if stops >= MANY_STOP_WORDS:
        return GOOD if len(text) > LONG else NEAR_GOOD
    return NEAR_GOOD if stops >= FEW_STOP_WORDS else BAD


def second_pass(labels: list[str]) -> list[bool]:
    """Let undecided blocks follow their nearest decided neighbours.

    A near good block is kept unless both neighbours are bad and some block of
    the page is good; an unsure one is kept only between two good ones.
    """
    before, after, last = [], [], BAD
    for label in labels:
        before.append(last)
        last = label if label in (GOOD, BAD) else last
    last = BAD
    for label in reversed(labels):
        after.append(last)
        last = label if label in (GOOD, BAD) else last
    any_good = GOOD in labels
    return [label == GOOD
            or label == NEAR_GOOD and (GOOD in (a, b) or not any_good)
            or label == UNSURE and a == b == GOOD
            for label, a, b in zip(labels, before, reversed(after))]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    found = [(b, t) for b in blocks(html or "") if (t := b.text())]
    kept = second_pass([first_pass(b, t) for b, t in found])
    return "\n".join(t for (_, t), keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars; null pages count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
