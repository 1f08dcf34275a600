"""Main-text extraction from web pages by composite text density.

A page is parsed into a tree. Every node gets a density: its characters per tag, corrected by how many of them
stand in links compared with the whole body. Each node's sum of its children's densities says how much dense text
it holds directly together, and the node with the largest sum is the core of the main text. The least
density on the way from the body to that node is the threshold above which the surroundings count as main text too.
So do headings, paragraphs and articles beside it, however short, and an article around it is taken whole.
Elements that say themselves what they are (navigation, footers, adverts, comments, forms, scripts) go first, unless
they wrap the page's article or nearly all of its text: then only the side parts within them go.

Defined results: pages are read whole, however long; null, empty or tagless html gives what text there is, possibly none; repeated rows give equal
texts; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section "
                   "summary table tbody td tfoot th thead tr ul".split())
SIDE_TAGS = frozenset("aside audio button canvas datalist dialog embed fieldset footer form head iframe input label "
                      "menu nav noscript object optgroup option script search select style svg template textarea title "
                      "video".split())
# Text beside the core that counts whatever its density, unless most of it is links.
PROSE = frozenset("article blockquote h1 h2 h3 h4 h5 h6 header hgroup p pre".split())
# Side parts by their tag that may also stand around a whole page.
WRAPPERS = frozenset("fieldset form header".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in an element's class or id that mark it as something beside the main text, unless they only
# say that the element has or lacks such a part.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?<!\bwithout-)(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|side-?bar|footer|masthead|site-?header|page-?header|comments?|comment-?list|replies|disqus|respond|cookies?|consent|"
    r"gdpr|notice|notification|alert|newsletter|subscribe|signup|login|share|sharing|social(?=$|\s|[_-](?:media|links?|shar|icons?|buttons?|bar|nav))|related|recommended|popup|modal|"
    r"overlay|widget|pagination|pager|toolbar|skip-?link)(?:$|[\s_-])", re.I)
# Which open elements a start tag ends, and at which it stops looking for them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
P_SCOPE = frozenset("html body table td th caption button object article section div main".split())


class Node:
    __slots__ = ("tag", "parent", "items", "side", "may_wrap", "story", "shown", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, side: bool = False, may_wrap: bool = False, story: bool = False):
        self.tag, self.parent, self.side, self.items = tag, parent, side, []
        self.may_wrap, self.story = may_wrap, story
        self.shown = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree, ending paragraphs, list items and cells where their end tag is left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.open = Counter()  # elements started and not ended, by tag: end tags without a start aren't looked for

    def _end(self, tags: set[str], stop: frozenset[str] | set[str]) -> None:
        node = self.at
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                self._close(node)
                return self._end(tags, stop)
            node = node.parent

    def _close(self, node: Node) -> None:
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag == "html" or tag == "body" and any(n.tag == "body" for n in self.nodes[1:9]):
            return
        if tag in BLOCKS:
            self._end({"p"}, P_SCOPE)
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag == "body" or tag in BLOCKS and self.at.tag == "head":
            self._end({"head"}, set())
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        named = bool(SIDE_NAMES.search(names)) and not (tag in PROSE and self._inside({"article"}))
        never = (tag in SIDE_TAGS and tag not in WRAPPERS or "hidden" in given
                 or "display:none" in (given.get("style") or "").replace(" ", "").lower())
        side = (never or tag in SIDE_TAGS or tag == "header" and not self._inside({"article", "main"})
                or tag not in ("body", "article", "main") and named or (given.get("role") or "").lower() in SIDE_ROLES)
        node = Node(tag, self.at, side, not never, tag in ("article", "main") and not named)
        self.nodes.append(node)
        self.at.items.append(node)
        if tag not in VOID:
            self.open[tag] += 1
            self.at = node

    def _inside(self, tags: set[str]) -> bool:
        return any(self.open[tag] for tag in tags)

    def handle_endtag(self, tag):
        node = self.at if self.open[tag] else self.root
        while node.parent is not None and node.tag != tag:
            if node.tag in P_SCOPE and tag not in BLOCKS:
                return
            node = node.parent
        if node.parent is not None:
            self._close(node)

    def handle_data(self, data):
        self.at.items.append(data)


def _open_wrappers(nodes: list[Node], body: Node) -> None:
    """Side parts that wrap the page's article, or over four times the text outside side parts, are none. Where an
    article or main element stands open, only its own text and parts count."""
    for node in reversed(nodes):
        if not node.side or node.may_wrap:
            node.shown += sum(len("".join(i.split())) for i in node.items if isinstance(i, str))
            if node.parent is not None:
                node.parent.shown, node.parent.story = node.parent.shown + node.shown, node.parent.story or node.story
    text, parts, declared, article, todo = 0, [], False, False, [(body, False)]
    while todo:
        node, inside = todo.pop()
        if node.tag in ("article", "main") and node.shown:
            inside, article = True, article or node.tag == "article"
            if not declared:
                declared, text, parts = True, 0, []
        for item in node.items:
            if isinstance(item, str):
                text += len("".join(item.split())) if inside == declared else 0
            elif not item.side:
                todo.append((item, inside))
            elif item.may_wrap and inside == declared:
                parts.append((item, inside))
        if parts and not todo:
            part = max(parts, key=lambda p: (p[0].story and not article, p[0].shown))
            if part[0].story and not article or part[0].shown > 4 * text:
                part[0].side = False
                parts.remove(part)
                todo.append(part)


def _weigh(nodes: list[Node], body: Node) -> None:
    """Counts, densities and sums of densities. Nodes stand in page order, so children come after parents."""
    kept = []
    for node in nodes:
        node.side = node.side or node.parent is not None and node.parent.side
        if not node.side:
            kept.append(node)
    for node in reversed(kept):
        node.chars += sum(len("".join(i.split())) for i in node.items if isinstance(i, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    linked = body.link_chars / max(1, body.chars)
    for node in reversed(kept):
        chars, tags, link_chars, link_tags = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        if chars:
            base = log(chars / max(1, chars - node.link_chars) * node.link_chars + linked * chars + e)
            node.density = chars / tags * log(max(1.0, chars / link_chars * tags / link_tags) + 1e-9) / log(base + e - 1)
        if node.parent is not None:
            node.parent.total += node.density


def _blocks(top: Node) -> list[str]:
    blocks, words = [], []

    def flush():
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    stack = [iter([top])]
    while stack:
        item = next(stack[-1], None)
        if item is None:
            stack.pop()
            if stack and stack[-1] is flush:
                stack.pop()
                flush()
        elif isinstance(item, str):
            words.append(item)
        elif item.tag == "br":
            words.append(" ")
        elif not item.side:
            if item.tag in BLOCKS:
                flush()
                stack.append(flush)
            stack.append(iter(item.items))
    flush()
    return blocks


def _mostly_links(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


def main_text(html: str) -> str:
    """The main text's blocks in page order, parted by an empty line."""
    tree = TreeBuilder()
    tree.feed(html)
    tree.close()
    body = next((n for n in tree.nodes if n.tag == "body"), tree.root)
    _open_wrappers(tree.nodes, body)
    _weigh(tree.nodes, body)
    inner = [n for n in tree.nodes if not n.side and n.chars]
    top = max(inner, key=lambda n: n.total, default=tree.root)
    path = [top]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    whole = next((i for i, n in enumerate(path) if n.tag in ("article", "main")), 0)
    top = path[whole]
    for below, up in zip(path[whole:], path[whole + 1:]):  # take in the surroundings while another part of them is main text
        beside = [n for n in up.items if isinstance(n, Node) and n is not below and not n.side and n.chars]
        dense = any(n.density >= threshold for n in beside)
        if dense or any(n.tag in PROSE and not _mostly_links(n) for n in beside) or any(isinstance(n, str) and n.strip() for n in up.items):
            top = up
            for n in beside:
                n.side = _mostly_links(n)
    return "\n\n".join(_blocks(top))


@F.pandas_udf(T.StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(html or "") for html in pages], dtype=object)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
