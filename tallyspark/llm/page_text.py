"""Main text of web pages, from the container paths that pages of one host agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import slices, staged
from tallyspark.session import job_dir

#: Elements whose content is not text to read.
SILENT = frozenset("script style noscript template textarea select datalist button svg iframe object title head "
                   "annotation annotation-xml".split())
#: What a head can hold; anything else ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("head title meta link base script style noscript template".split())
#: Elements around the main text rather than in it.
ASIDE = frozenset("nav header footer aside form dialog menu".split())
#: Words that say the same: for sure as a whole class, id or role, perhaps as a part of one.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies dialog disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Of these, parts of names that count inside an article too, where other parts may name its subject.
COMMENTS = frozenset("comment comments disqus".split())
#: Elements that can hold the main text.
CONTAINERS = frozenset("html body main article section div td blockquote figure table tbody tr ul ol dl".split()) | ASIDE
#: Containers that are parts of a text rather than texts of their own.
PARTS = frozenset("section ul ol dl table tbody tr td blockquote figure".split())
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd th pre address caption figcaption fieldset hr details summary".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """A container: its generalised path, and whether it stands beside the main text.

    ``mark`` says how surely its tag and names put it there; ``size`` counts the
    characters of all text in it.
    """

    name: str
    path: str
    parent: Node | None
    mark: int = 0
    aside: bool = False
    size: int = 0
    gain: int = 0
    score: float = 0.0


#: Marks of a container: a part of a name (one about comments), a whole name, or the tag says that it stands aside.
PERHAPS, COMMENTED, NAMED, TAGGED = 1, 2, 3, 4


@dataclass
class Page:
    """Containers of a page, and its blocks of text with the container of each."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[Node, str]] = field(default_factory=list)


def _mark(name: str, names: dict[str, str]) -> int:
    if name in ASIDE:
        return PERHAPS if name == "form" else TAGGED  # some pages are one form as a whole
    if name in ("html", "body"):
        return 0
    text = " ".join(names.values()).lower()
    if ASIDE_WORDS.intersection(text.split()):
        return NAMED
    parts = ASIDE_WORDS.intersection(re.split(r"[^a-z]+", text))
    return (COMMENTED if parts & COMMENTS else PERHAPS) if parts else 0


def _set_aside(nodes: list[Node]) -> None:
    """Tell surroundings from wrappers and articles that are only named after them.

    Names do not count for what holds the page's largest article, nor parts of
    names for what holds most of its text.  Inside that article a part of a name
    counts only if it tells of comments.
    """
    for node in reversed(nodes[1:]):  # parents come first
        node.parent.size += node.size
    sure = set()
    rest = nodes[0].size
    for node in nodes[1:]:
        if id(node.parent) in sure:
            sure.add(id(node))
        elif node.mark >= NAMED:
            sure.add(id(node))
            rest -= node.size
    tagged = set()
    article = None
    for node in nodes[1:]:
        if node.mark == TAGGED or id(node.parent) in tagged:
            tagged.add(id(node))
        elif (node.name == "article" and (not node.mark or id(node) not in sure and 2 * node.size > rest)
              and node.size > (article.size if article else 0)):
            article = node
    holders, inside = set(), {id(article)}
    while article:
        holders.add(id(article))
        article = article.parent
    for node in nodes[1:]:
        most = node.mark in (PERHAPS, COMMENTED) and 2 * node.size > rest
        if id(node.parent) in inside and not node.parent.aside:
            inside.add(id(node))
            most |= node.mark == PERHAPS
        node.aside = node.parent.aside or node.mark == TAGGED or (node.mark > 0 and id(node) not in holders and not most)


def parse(html: str) -> Page:
    """Split a page into blocks of text; unclosed, stray and broken tags do no harm.

    Paths are made of tags and classes without digits, so that numbered variants
    agree.  A container scores the characters of its blocks outside links, all that
    its lists, tables, quotes, figures and sections score, and half of what its
    other children's blocks score.  Surroundings score nothing.
    """
    root = Node("", "", None)
    page, open_, text = Page([root]), [root], []
    silent, link, linked = None, False, 0

    def finish() -> None:
        nonlocal linked
        block = _SPACE.sub(" ", unescape("".join(text))).strip()
        if block:
            page.blocks.append((open_[-1], block))
            open_[-1].size += len(block)
            open_[-1].gain += max(0, len(block) - 2 * linked)
        text.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(html):
        if silent == "head" and html[at:token.start()].strip():
            silent = None
        if not silent and token.start() > at:
            text.append(html[at:token.start()])
            linked += link * (token.start() - at)
        at = token.end()
        name = (token["name"] or "").lower()
        if silent == "head" and name and not token["close"] and name not in HEAD_PARTS:
            silent = None
        if silent:
            silent = None if token["close"] and name == silent else silent
            continue
        if not name:
            continue
        if token["close"]:
            if name == "a":
                link = False
            if name in BLOCKS:
                finish()
            if name in CONTAINERS and any(n.name == name for n in open_[1:]):
                while open_.pop().name != name:
                    pass
            continue
        if name in SILENT:
            silent = name if not token["more"].endswith("/") else None
            continue
        if name == "a":
            link = True
        elif name == "br":
            text.append("\n")
        elif name in BLOCKS:
            finish()
        if name in CONTAINERS:
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(token["more"])}
            kind = ".".join(sorted({re.sub(r"\d+", "", c) for c in names.get("class", "").split()} - {""}))
            above = open_[-1]
            node = Node(name, f"{above.path}>{name}{'.' * bool(kind)}{kind}", above, _mark(name, names))
            page.nodes.append(node)
            open_.append(node)
    if not silent or silent == "head":
        text.append(html[at:])
    finish()
    _set_aside(page.nodes)
    _score(page.nodes)
    return page


def _score(nodes: list[Node]) -> None:
    for node in nodes:
        gain, at = node.gain, node
        if node.aside or not gain:
            continue
        at.score += gain
        while at.name in PARTS and at.parent:
            at = at.parent
            at.score += gain
        if at.parent:
            at.parent.score += gain / 2


def best_node(page: Page, path: str | None = None) -> Node | None:
    """The highest-scoring container, the first of equals; with ``path``, among those at it."""
    found = [n for n in page.nodes if not n.aside and n.score > 0 and (path is None or n.path == path)]
    return max(found, key=lambda n: n.score, default=None)


def main_text(page: Page, path: str | None) -> str:
    """Blocks of all containers at the host's path, else at that of the page's own best one, joined by line breaks."""
    node = best_node(page, path) or best_node(page)
    path = node and node.path
    inside: dict[int, bool] = {id(None): False}

    def within(other: Node | None) -> bool:
        chain = []
        while id(other) not in inside and other.path != path:
            chain.append(other)
            other = other.parent
        answer = inside[id(other)] if id(other) in inside else True
        inside.update((id(n), answer) for n in chain)
        return answer

    return "\n".join(text for holder, text in page.blocks if node and not holder.aside and within(holder))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        nodes = [best_node(parse(html or "")) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([n and n.path for n in nodes], pa.string())],
                                         ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(parse(html or ""), path) for html, path in
                 zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            [*names, "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    Each page votes for the path of its best container, and each host's most
    voted path (the first by name among equals) says where its pages have their
    main text.  Menus, headers, footers, sidebars, forms, adverts, notices and
    comments are left out.  Pages without a host form a group of their own; null
    html gives an empty text.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("host"))
    votes = (hosted.select("host", "html").mapInArrow(_votes, "host string, path string").where("path is not null")
             .groupBy("host", "path").count())
    winners = staged(votes.groupBy("host").agg(F.min(F.struct((-F.col("count")).alias("votes"), "path")).alias("top"))
                     .select("host", "top.path"), f"{job_dir(pages.sparkSession, 'page-text')}/paths")
    kept = pages.select("page_id", "url")
    schema = kept.schema.simpleString()[len("struct<"):-1] + ",text:string,n_chars:bigint"
    return hosted.join(winners, "host", "left").drop("host").mapInArrow(partial(_extract, names=kept.columns), schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
