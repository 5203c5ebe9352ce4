"""Main-text extraction from web pages, with container paths that pages of a host agree on.

Every page scores its own containers by how much text and how few links they
hold.  The best container's path (tags with their classes, numbers generalised)
is the page's vote.  Votes are summed per host in Spark, and each page is then
read at the most voted path of its host that it contains.  A page whose own
choice was misled by a long menu or comment list thus follows its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.common import checkpointed, small

# A comment, an element whose content is no text, or a tag (quoted attribute values may hold ">").
ATTRIBUTES = r"""(?>[^<>"']+|"[^"]*"|'[^']*')*+[^<>]*"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|object|textarea|select|title|annotation)\b"
    rf"{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})>"
    r"|<[!?/][^>]*>"
    r"|<[a-zA-Z][^<>]*>",  # a tag with a quote that never ends
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
SPACE = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr"
    # formulas
    " math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover"
    " munderover mmultiscripts mtable mtr mtd semantics".split()
)
# Elements that never belong to an article's text.
ASIDE = frozenset("nav header footer aside form button dialog menu head fieldset".split())
# These may also enclose the whole page, article included.
WRAPPERS = frozenset("form fieldset".split())
# Words in class, id or role that mark the same parts in pages built from plain containers.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog disclaimer disqus footer form forms gdpr header login masthead"
    " menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popup"
    " promo promoted promotion recommended related replies reply responses search share sharing sidebar signup social"
    " sponsor sponsored subscribe subscription toc toolbar topbar widget widgets".split()
)
# Of these, words that often describe an article's subject, as in "share-price": they count only at the end of a name
# or before a word for a piece of a page.
SUBJECTS = frozenset(
    "ad ads alert alerts form forms menu notice notices promotion related response responses search share social".split()
)
PIECES = frozenset(
    "area bar block body box button buttons container content group icon icons inner item items links list panel section"
    " slot tools unit widget wrap wrapper 0".split()
)
REMARKS = frozenset("comment comments disqus replies reply response responses".split())
# First parts of names that speak about another element, as in "with-sidebar".
ABOUT = frozenset("has with without no".split())
# Containers that enclose an article, by element or class word.
WHOLE = ("article", "main", "post", "entry", "story", "content")
# A new start tag of the first kind ends an open element of the second.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
SECTION = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p"
    " pre section table ul".split()
)
# Elements whose text counts for the container around them.
PARTS = frozenset("p li td th tr dd dt pre".split())
MAX_DEPTH = 400  # paths grow no longer from here on


class Container:
    """An element: its path, what its tag and names say about it, and the text it holds.

    ``mark`` is 0 for a part of the page proper, 1 for furniture by tag, 2 by name and 3
    for reader comments.  Text counts for ``holder``, the container around paragraphs.
    """

    __slots__ = ("tag", "path", "mark", "parent", "holder", "whole", "out", "text", "links", "blocks", "carried")

    def __init__(self, tag: str, path: str, mark: int, parent: Container | None = None) -> None:
        self.tag, self.path, self.mark, self.parent = tag, path, mark, parent
        self.holder: Container = parent.holder if parent and tag in PARTS else self
        self.whole = self.out = False
        self.text = self.links = self.blocks = 0
        self.carried = 0.0  # scores of the containers in it


def labels(attributes: str) -> list[str]:
    """Words of class, id and role, digits generalised, so that post-17 and post-18 are one."""
    found = []
    for match in NAMES.finditer(attributes):
        value = match[1] or match[2] or match[3] or ""
        found += DIGITS.sub("0", value.lower()).split()
    return found


def furniture(tag: str, names: list[str]) -> int:
    """The mark of an element by its tag, and by the words of its class, id and role."""
    if tag in ASIDE:
        return 2 if tag in WRAPPERS else 1
    if tag in ("body", "html", "article", "main"):
        return 0
    found = set()
    for name in names:
        parts = re.split(r"[-_]+", name)
        if parts[0] not in ABOUT:
            found |= {p for i, p in enumerate(parts) if p in FURNITURE and (p not in SUBJECTS or PIECES.issuperset(parts[i + 1 :]))}
    return 3 if found & REMARKS else 2 if found else 0


def settle(elements: list[Container], blocks: list[tuple[Container, str, int]]) -> None:
    """Decide which elements are furniture.

    A marked element around an ``article`` or ``main`` is a wrapper of the page, and so
    is one outside which next to no text would be left (for reader comments: none at
    all).  Wrappers lose their mark; what lies in them is judged by itself.
    """
    for element in elements:
        if element.tag in ("article", "main") and not element.mark:
            up = element.parent
            while up is not None and not up.whole:
                up.whole = True
                up = up.parent
    for element in elements:
        if element.whole and element.mark > 1:
            element.mark = 0
    while True:
        outer: dict[Container, Container | None] = {}  # the outermost marked element around each
        depth: dict[Container, int] = {}
        for element in elements:  # parents come first
            above = outer[element.parent] if element.parent else None
            outer[element] = above or (element if element.mark else None)
            depth[element] = (depth[element.parent] if element.parent else 0) + (element.mark > 0)
        free, inside = 0, Counter()
        for element, text, links in blocks:
            if not depth[element]:
                free += len(text) - links
            elif depth[element] == 1 and outer[element].mark > 1:
                inside[outer[element]] += len(text) - links
        # a wrapper may hold nothing but further marked elements
        nested = {outer[e] for e, _, _ in blocks if outer[e] and outer[e].mark > 1 and outer[e] is not e}
        best = max(inside or nested, key=lambda e: inside[e], default=None)
        if best is None or free * 4 >= max(inside[best], 1) or (best.mark == 3 and free > 0):
            break
        best.mark = 0
    for element in elements:
        element.out = element.mark > 0 or (element.parent is not None and element.parent.out)


def read(html: str) -> tuple[list[tuple[str, str]], dict[str, float]]:
    """A page's text blocks with the path of the container each lies in, and the containers' scores by path.

    Furniture and hidden elements are left out.  Unclosed elements end where their parent does.
    """
    root = Container("", "", 0)
    stack, elements = [root], [root]
    blocks: list[tuple[Container, str, int]] = []
    still_open: Counter[str] = Counter()
    pending: list[str] = []
    linked = 0
    in_link = 0
    muted: tuple[str, int] | None = None  # a hidden inline element, and the depth at which it began
    nested = 0

    def flush() -> None:
        nonlocal linked
        if pending:
            text = SPACE.sub(" ", unescape("".join(pending))).strip()
            if text:
                blocks.append((stack[-1], text, min(linked, len(text))))
            pending.clear()
        linked = 0

    def close() -> None:
        nonlocal muted
        flush()
        still_open[stack.pop().tag] -= 1
        if muted and len(stack) < muted[1]:
            muted = None

    at = 0
    for match in TOKEN.finditer(html):
        if match.start() > at and not muted:
            raw = html[at : match.start()]
            pending.append(raw)
            if in_link:
                linked += len(raw.strip())
        at = match.end()
        tag = match[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if match[2] else 1
            elif tag == "br" and not muted:
                pending.append(" ")
            if muted:
                if tag == muted[0]:
                    nested += -1 if match[2] else 1
                    muted = muted if nested else None
            elif match[4] and not match[2] and tag not in VOID and HIDDEN.search(match[4]) and not match[4].endswith("/"):
                muted, nested = (tag, len(stack)), 1
            continue
        flush()
        if match[2]:
            if still_open[tag] > 0:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in VOID:
            continue
        if tag in SECTION and stack[-1].tag == "p":
            close()
        while len(stack) > 1 and stack[-1].tag in CLOSES.get(tag, ()):
            close()
        names = labels(match[4]) if match[4] else []
        hidden = bool(muted or (match[4] and HIDDEN.search(match[4])))
        path = stack[-1].path
        if len(stack) < MAX_DEPTH:
            path += "/" + tag + "".join(f".{n}" for n in sorted(set(names)))
        stack.append(Container(tag, path, 1 if hidden else furniture(tag, names), stack[-1]))
        elements.append(stack[-1])
        still_open[tag] += 1
    if not muted:
        pending.append(html[at:])
    flush()
    settle(elements, blocks)
    return [(e.path, text) for e, text, _ in blocks if not e.out], score(elements, blocks)


def score(elements: list[Container], blocks: list[tuple[Container, str, int]]) -> dict[str, float]:
    """The score of each path: its best container's."""
    for element, text, links in blocks:
        if not element.out:
            element.holder.text += len(text)
            element.holder.links += links
            element.holder.blocks += 1
    scores: dict[str, float] = {}
    for element in reversed(elements):  # what lies in an element comes before it
        if (element.text or element.carried) and not element.out:
            # text that is not link text counts; paragraphs rather than snippets make an article
            own = (element.text - 2 * element.links) * (1 + min(element.blocks, 10) / 10) + element.carried / 2
            scores[element.path] = max(scores.get(element.path, own), own)
            if element.parent:
                element.parent.carried += own
    if not elements[0].text:  # no text outside any element
        scores.pop("", None)
    return scores


def vote(scores: dict[str, float]) -> str | None:
    """The path of the best container, widened to the article that encloses it."""
    if not scores:
        return None
    best = max(scores, key=lambda path: (scores[path], path))
    steps = best.split("/")
    for word in WHOLE:
        for i, step in enumerate(steps):
            if word in re.split(r"[.-]", step):
                return "/".join(steps[: i + 1])
    return best


def inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def path_key(path: str) -> int:
    return xxhash.xxh3_64_intdigest(path.encode("utf-8", "replace")) - (1 << 63)


def containers(blocks: list[tuple[str, str]]) -> list[int]:
    """Keys of all paths that a page has text at."""
    found: set[str] = set()
    for path in {path for path, _ in blocks}:
        while path not in found:
            found.add(path)
            path = path.rpartition("/")[0]
    return [path_key(path) for path in found]


def main_text(html: str | None, agreed: str | None) -> str:
    """Text blocks below the agreed path if the page has text there; else below its own choice."""
    blocks, scores = read(html or "")
    for container in (agreed, vote(scores)):
        found = [text for path, text in blocks if container is not None and inside(path, container)]
        if found:
            return "\n\n".join(found)
    return ""


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` (blocks joined by an empty line).

    Reads ``page_id``, ``url`` and ``html``.  A page without html or without an
    article gives an empty text; pages without a host in their url vote as one
    host.  A page follows the most voted path of its host among all those it has
    text at, however many paths the host has.  Repeated rows vote and return each.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]*)", 1))
    page = [F.xxhash64("html").alias("key"), F.hash("html").alias("key2")]
    source = pages.select("page_id", "url", "html", host.alias("host"), *page)

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [(vote(scores), containers(blocks)) for blocks, scores in (read(html or "") for html in batch["html"])]
            table = pd.DataFrame(own, columns=["path", "held"])
            table["path_key"] = pd.array([None if path is None else path_key(path) for path in table["path"]], dtype="Int64")
            yield pd.concat([batch[["host", "key", "key2"]].reset_index(drop=True), table], axis=1).dropna(subset=["path"])

    voted = source.select("host", "key", "key2", "html").mapInPandas(
        votes, "host string, key long, key2 int, path string, held array<long>, path_key long"
    )
    voted = checkpointed(voted)
    counted = small(voted.groupBy("host", "path_key").agg(F.min("path").alias("agreed"), F.count(F.lit(1)).alias("n")))
    held = voted.select("host", "key", "key2", "path", F.explode("held").alias("path_key"))
    best = held.join(counted, ["host", "path_key"]).groupBy("host", "key", "key2")
    best = best.agg(F.min(F.struct(-F.col("n"), "agreed"))["agreed"].alias("agreed"), F.first("path").alias("path"))
    # a page that agrees with its host needs no row here, so few remain
    best = small(best.where("agreed <> path").drop("path"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(html, agreed) for html, agreed in zip(batch["html"], batch["agreed"], strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": found})

    joined = source.join(best, ["host", "key", "key2"], "left").select("page_id", "url", "html", "agreed")
    return joined.mapInPandas(texts, "page_id long, url string, text string")
