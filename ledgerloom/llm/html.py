"""Main text of web pages: site templates are the element subtrees that recur across a host's pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import persist
from ledgerloom.llm.urls import host_of

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of a page's article.
NO_TEXT = frozenset("head script style noscript template nav header footer aside form button select textarea iframe svg canvas object dialog menu".split())
#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold running text; articles quote each other, so these never count as templates.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr tbody thead caption figcaption html body main article".split())
#: A start tag of the key ends open elements of the value, as their end tags may be left out.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
ENDS_P = BLOCKS - {"html", "body", "caption", "dd", "dt", "td", "th", "tr", "tbody", "thead", "tfoot", "summary"}
#: Words in a class, id or role that mark adverts, notices, menus, side boxes and reader comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|footer|share|social|related|comment\w*|disqus|replies|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that join with those in names of page parts, such as ``related-posts``.  An article's own ``related-work`` has another word.
PART_WORDS = re.compile(
    r"area|articles?|bars?|block|bottom|box|buttons?|code|container|content|form|global|group|icons?|inner|inline|items?|labels?|left|links?|list|main|"
    r"message|more|outer|page|panel|posts?|primary|reader|right|row|secondary|section|site|slots?|social|stories|text|thread|top|unit|user|widgets?|wrap|wrapper|\d*",
    re.IGNORECASE,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MIN_PAGES = 10


def names_page_part(marks: str) -> bool:
    """Whether one of the names consists only of marked words and words for parts of a page."""
    return any(MARKED.search(name) and all(MARKED.search(w) or PART_WORDS.fullmatch(w) for w in re.split("[_-]", name)) for name in marks.split())


class Node:
    """An element: its tag, its children (elements and texts), whether its text never counts, and whether its attributes say so.

    ``doubtful``: they only share a word with names of page parts, which says nothing inside an article.
    """

    __slots__ = ("tag", "parts", "dropped", "marked", "doubtful")

    def __init__(self, tag: str, dropped: bool = False, marked: bool = False, doubtful: bool = False):
        self.tag, self.parts, self.dropped, self.marked, self.doubtful = tag, [], dropped or marked, marked, doubtful


class TreeBuilder(HTMLParser):
    """A tolerant tree: elements left open end with their parent, stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def close_open(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_P:
            self.close_open({"p"}, BLOCKS - {"p"})
        if tag in CLOSES and tag != "p":
            self.close_open(CLOSES[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        content = tag in ("html", "body", "main", "article")
        marked = not content and bool(MARKED.search(marks))
        node = Node(tag, tag in NO_TEXT, hidden or marked, marked and not hidden and not names_page_part(marks))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    keep_content(builder.root)
    return builder.root


def walk(root: Node) -> Iterator[tuple[Node | str, bool]]:
    """Elements and texts in page order; each element comes again, with True, when it ends."""
    stack: list[tuple[Node | str, bool]] = [(root, False)]
    while stack:
        part, ended = stack.pop()
        yield part, ended
        if isinstance(part, Node) and not ended:
            stack.append((part, True))
            stack.extend((p, False) for p in reversed(part.parts))


def keep_content(root: Node) -> None:
    """Take back the drop of an article's own heading and sections, and of a form around the article.

    A header inside an article is the article's own if it has a heading.  Some sites put the whole
    page into one form: it stays if it holds an article, a main part, or the page's title and paragraphs.
    """
    held: list[set[str]] = [set()]
    articles = 0
    for part, ended in walk(root):
        if isinstance(part, str):
            continue
        if not ended:
            articles += part.tag == "article"
            held.append(set())
            continue
        articles -= part.tag == "article"
        tags = held.pop()
        if part.doubtful and articles:
            part.marked, part.dropped = False, part.tag in NO_TEXT
        heading = not tags.isdisjoint(HEADINGS)
        own_header = part.tag == "header" and articles and heading
        around_all = part.tag == "form" and (not tags.isdisjoint({"article", "main"}) or (not articles and {"h1", "p"} <= tags))
        if part.dropped and not part.marked and (own_header or around_all):
            part.dropped = False
        held[-1] |= tags | {part.tag}


def subtree_hashes(root: Node) -> dict[int, int]:
    """A hash of each element's markup and text, by the element's id."""
    hashes: dict[int, int] = {}
    for node, ended in walk(root):
        if ended:
            state = blake2b(node.tag.encode(), digest_size=8)
            for part in node.parts:
                state.update(b"\0" + (part.strip().encode("utf-8", "replace") if isinstance(part, str) else hashes[id(part)].to_bytes(8, "little", signed=True)))
            hashes[id(node)] = int.from_bytes(state.digest(), "little", signed=True)
    return hashes


def text_sizes(root: Node) -> dict[int, int]:
    """Characters of text in each element that is not dropped, by the element's id."""
    sizes: dict[int, int] = {}
    for node, ended in walk(root):
        if ended:
            inside = sum(len(p.strip()) if isinstance(p, str) else sizes[id(p)] for p in node.parts)
            sizes[id(node)] = 0 if node.dropped else inside
    return sizes


def template_candidates(html: str) -> dict[str, int | list[int]]:
    """The boxes that may be the site's templates: hashes of those that hold less than half of the page's text, and of the page's main text."""
    root = parse(html)
    hashes, sizes = subtree_hashes(root), text_sizes(root)
    boxes = (n for n, ended in walk(root) if ended and n.tag in BLOCKS and n.tag not in PROSE)
    small = list({hashes[id(n)] for n in boxes if 0 < sizes[id(n)] * 2 < sizes[id(root)]})
    content = blake2b(text_of(root).encode("utf-8", "replace") if small else b"", digest_size=8)
    return {"content": int.from_bytes(content.digest(), "little", signed=True), "boxes": small}


def article_of(root: Node) -> Node:
    """The article with the most text, else the main part, else the whole page."""
    sizes = text_sizes(root)
    for tag in ("article", "main"):
        found = [n for n, ended in walk(root) if ended and n.tag == tag and sizes[id(n)]]
        if found:
            return max(found, key=lambda n: sizes[id(n)])
    return root


def main_text(html: str, templates: frozenset[int] = frozenset()) -> str:
    """The article's blocks, joined by an empty line; white space inside a block is one space."""
    return text_of(parse(html), templates)


def text_of(root: Node, templates: frozenset[int] = frozenset()) -> str:
    """The main text of a parsed page."""
    hashes = subtree_hashes(root) if templates else {}
    blocks, text = [], []

    def end_block() -> None:
        block = " ".join("".join(text).split())
        if block:
            blocks.append(block)
        text.clear()

    outside = 0
    for part, ended in walk(article_of(root)):
        if isinstance(part, str):
            if not outside:
                text.append(part)
            continue
        if part.dropped or hashes.get(id(part)) in templates:
            outside += -1 if ended else 1
        if part.tag in BLOCKS:
            end_block()
        elif part.tag == "br":
            text.append(" ")
    end_block()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, side boxes, notices, adverts, forms, scripts, styles and reader
    comments go by their tag, class, id or role.  So does every other box whose whole subtree
    recurs on at least ten pages of its host, however many others the host has, unless it holds
    half of a page's text or more.  Pages with the same main text count once.  Paragraphs and
    headings never go by themselves.  A null page has an empty text; a null URL belongs to the
    empty host.
    """
    parts = pages.select("page_id", "url", "html").withColumns({"host": host_of(F.col("url")), "page": F.xxhash64("html")})

    @F.arrow_udf("struct<content:bigint,boxes:array<bigint>>")
    def candidates(html: pa.Array) -> pa.Array:
        kind = pa.struct({"content": pa.int64(), "boxes": pa.list_(pa.int64())})
        return pa.array([template_candidates(h.as_py() or "") for h in html], kind)

    @F.arrow_udf("string")
    def texts(html: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", frozenset(t.as_py() or ())) for h, t in zip(html, templates)], pa.string())

    found = parts.select("host", "page", candidates("html").alias("found")).select("host", "page", "found.content", F.explode("found.boxes").alias("box"))
    boxes = persist(found.distinct())
    recurring = boxes.select("host", "box", "content").distinct().groupBy("host", "box").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_PAGES)
    # A page gets its own templates only, as a large host has very many.
    templates = boxes.join(recurring, ["host", "box"], "left_semi").groupBy("host", "page").agg(F.collect_list("box").alias("templates"))
    return parts.join(templates, ["host", "page"], "left").select("page_id", "url", texts("html", "templates").alias("text"))
