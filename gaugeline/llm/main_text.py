"""Main text of web pages by scoring the tree of elements.

Paragraph-like blocks earn points for their length and commas and pass them to their parent and,
halved, to its parent. A container's points are discounted by its link density. The best
container is kept, with all that stands beside it and isn't mostly links. If the page marks its
articles, these bound the text, and all of them are kept.

Tags are found in one pass over the page, so time grows in proportion to its length whatever it
holds. Null and empty pages, and pages without text, give an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dt dd figcaption caption div section article main body "
             "ul ol dl table tr tbody thead tfoot header hr address details summary figure nav footer aside form menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set("script style noscript template title button select textarea iframe svg object canvas dialog".split())
# Parts that are not the article, by tag and by words of class, id and role, unless the article lies in them.
_ASIDES = set("nav footer aside form menu".split())
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])", re.I)
# Words that only say where a part stands or what shape it has.
_LAYOUT = set("area article articles bar block body bottom box button buttons container content entry footer form global group header "
              "inner item items left link links list main outer page post posts primary right row secondary section site top wrap wrapper".split())
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_TO_VALUE = re.compile(r"""[^>=]*+(?:>|=\s*+["']?)""")  # up to a tag's end, or to where an attribute's value begins
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
_RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in ("script", "style")}
_CLOSES_P = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body"}


class _Node:
    __slots__ = ("articles", "aside", "doubtful", "free", "inside", "linked", "links", "parent", "parts", "points", "size", "tag", "text", "under_links")

    def __init__(self, tag: str, parent: _Node | None, aside: bool = False, articles: int = 0):
        self.tag, self.parent = tag, parent
        self.aside = aside  # whether it looks like boilerplate
        self.doubtful = False  # whether only a piece of its name does, inside an article
        self.articles = articles  # elements marked as the article, in the end with those below
        self.linked = tag == "a" or parent is not None and parent.linked
        self.inside = tag in ("article", "main") or parent is not None and parent.inside
        self.parts: list[_Node | str] = []  # text comes as strings, a line break as a space
        self.points = 0.0
        self.size = self.links = self.text = self.free = self.under_links = 0


def _only_layout(about: str) -> bool:
    """Whether a name says boilerplate and nothing else, as in site-footer, not in related-work."""
    return any(_BOILERPLATE.search(name) and all(w in _LAYOUT for w in re.split(r"[\s_-]+", _BOILERPLATE.sub(" ", name).lower()) if w)
               for name in about.split())


class _Tree:
    """Builds the element tree; tolerates unclosed elements."""

    def __init__(self, html: str):
        self.root = self.at = _Node("body", None)
        self._read(html)

    def _read(self, html: str):
        """Pass on start tags, end tags and text, in one pass over the page."""
        at = text_from = 0
        while (start := html.find("<", at)) >= 0:
            mark = html[start + 1:start + 2]
            name = _NAME.match(html, start + 2 if mark == "/" else start + 1)
            if not name and mark not in ("/", "!", "?"):
                at = start + 1  # a plain sign
                continue
            if name:
                end = self._tag_end(html, name.end())
            else:
                comment = html.startswith("<!--", start)
                end = html.find("-->" if comment else ">", start + 2)
                end = len(html) if comment and end < 0 else end + 2 * comment
            if end < 0:
                break  # no tag ends any more
            self.handle_data(unescape(html[text_from:start]))
            at = text_from = end + 1
            if not name:
                continue
            tag = name.group().lower()
            if mark == "/":
                self.handle_endtag(tag)
                continue
            inner = html[name.end():end]
            self.handle_starttag(tag, {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(inner)} if inner else {})
            closed = tag not in VOID and _SELF_CLOSED.search(inner)
            if tag in _RAW_END and not closed:
                found = _RAW_END[tag].search(html, at)
                at = text_from = found.start() if found else len(html)
            if closed:
                self.handle_endtag(tag)
        self.handle_data(unescape(html[text_from:]))

    @staticmethod
    def _tag_end(html: str, at: int) -> int:
        """Where the tag's > is, outside quoted values; -1 without one."""
        while found := _TO_VALUE.match(html, at):
            at = found.end()
            last = html[at - 1]
            if last == ">":
                return at - 1
            if last in "\"'":
                close = html.find(last, at)
                if close < 0:
                    return html.find(">", at)
                at = close + 1
        return -1

    def handle_starttag(self, tag: str, attrs: dict[str, str]):
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.parts.append(" ")
            return
        if tag in ("html", "head", "body"):
            return  # their ends are often missing; what they hold decides for itself
        if tag in _CLOSES_P:
            self._close("p", BLOCKS - {"p"})
        if tag in ("li", "td", "th", "tr", "dt", "dd"):
            self._close(tag, {"ul", "ol", "menu", "table", "dl"} | ({"tr"} if tag in ("td", "th") else set()))
        if tag == "a":
            self._close(tag, BLOCKS)
        about = " ".join(attrs[k] for k in ("class", "id", "role") if attrs.get(k))
        named = bool(about and _BOILERPLATE.search(about))
        marked = tag in ("article", "main")
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        header = tag == "header" and not self.at.inside
        clear = tag in _ASIDES or hidden or header
        # Single comments are often marked as articles, too.
        node = _Node(tag, self.at, clear or named and not marked, int(marked and not named))
        node.doubtful = named and not clear and self.at.inside and not _only_layout(about)
        if tag not in DROPPED:
            self.at.parts.append(node)
        self.at = node

    def _close(self, tag: str, barriers: set[str]):
        node = self.at
        while node.parent and node.tag != tag and node.tag not in barriers:
            node = node.parent
        if node.parent and node.tag == tag:
            self.at = node.parent

    def handle_endtag(self, tag: str):
        self._close(tag, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str):
        if data:
            self.at.parts.append(data)
        if size := len(data.strip()):
            self.at.size += size
            self.at.links += size * self.at.linked


def _drop_asides(root: _Node):
    """Remove what looks like boilerplate, but not what holds the article or nearly all text.

    Text in links doesn't count. What lies in a part that stays is judged by itself. Inside an
    article, a part of which only a piece of the name looks like boilerplate stays unless it is
    mostly links.
    """
    order = [root]
    for node in order:
        order.extend(p for p in node.parts if isinstance(p, _Node))
    for node in reversed(order):
        node.text += node.size - node.links
        node.free += node.size - node.links  # text outside further boilerplate
        node.under_links += node.links
        if node.doubtful and node.under_links <= node.text:
            node.aside = False
        if node.parent:
            node.parent.under_links += node.under_links
            node.parent.text += node.text
            node.parent.free += 0 if node.aside else node.free
            node.parent.articles += node.articles
    rest = root.free
    order = [root]
    for node in order:
        kept = []
        for part in node.parts:
            if isinstance(part, _Node):
                if part.aside:
                    if not (part.articles and part.articles == root.articles or part.text > max(10 * rest, root.text / 2)):
                        continue
                    rest += part.free
                order.append(part)
            kept.append(part)
        node.parts = kept


def _blocks(top: _Node) -> list[tuple[_Node, str]]:
    """Each block of running text under a node, with the element that holds it."""
    found: list[tuple[_Node, str]] = []
    text: list[str] = []

    def end(node: _Node):
        if line := _SPACE.sub(" ", "".join(text)).strip():
            found.append((node, line))
        text.clear()

    work: list[tuple[_Node, Iterator]] = [(top, iter(top.parts))]
    holder = top
    while work:
        node, parts = work[-1]
        part = next(parts, None)
        if part is None:
            work.pop()
            if node.tag in BLOCKS:
                end(node)
                holder = node.parent or top
        elif isinstance(part, str):
            text.append(part)
        else:
            if part.tag in BLOCKS:
                end(holder)
                holder = part
            work.append((part, iter(part.parts)))
    return found


def _score(root: _Node) -> dict[int, _Node]:
    """Containers that got points, by identity; also adds up text and link sizes."""
    order, scored = [root], {}
    for node in order:
        order.extend(p for p in node.parts if isinstance(p, _Node))
    for node in reversed(order):
        if node.parent:
            node.parent.size += node.size
            node.parent.links += node.links
    for node, text in _blocks(root):
        points = 1 + text.count(",") + text.count("،") + text.count("、") + min(len(text) / 100, 3)
        above = node.parent if node.tag not in ("div", "section", "article", "main", "body") else node
        for share in (1, 2):
            if above:
                above.points += points / share
                scored[id(above)] = above
                above = above.parent
    for node in scored.values():
        node.points *= 1 - node.links / max(node.size, 1)
    return scored


def _with_siblings(best: _Node) -> list[_Node | str]:
    """The parts of the best container's parent without those that are mostly links.

    Text that stands directly in the parent is judged together with the inline elements in it.
    """
    kept: list[_Node | str] = []
    for block, parts in groupby(best.parent.parts, lambda p: p if isinstance(p, _Node) and (p is best or p.tag in BLOCKS) else None):
        run = list(parts)
        nodes = [p for p in run if isinstance(p, _Node)]
        size = sum(n.size for n in nodes) + sum(len(p.strip()) for p in run if isinstance(p, str))
        if block is best or block and block.points >= max(10, best.points * 0.2) or sum(n.links for n in nodes) <= 0.5 * size:
            kept += run
    return kept


def _articles(root: _Node) -> list[_Node]:
    """Elements marked as articles, in page order, without those inside others or mostly of links."""
    found, order = [], [root]
    while order:
        node = order.pop()
        if node.tag == "article" and node.articles and node.links <= 0.5 * node.size:
            found.append(node)
        else:
            order.extend(p for p in reversed(node.parts) if isinstance(p, _Node))
    return found


def extract(html: str) -> str:
    """The main text: blocks in page order, joined by empty lines; empty if there is none."""
    tree = _Tree(html)
    _drop_asides(tree.root)
    scored = _score(tree.root)
    if not scored:
        return ""
    best = max(scored.values(), key=lambda n: n.points)
    while best.parent and best.parent.points >= best.points * 0.75 and best.tag not in ("article", "main"):
        best = best.parent
    article = best
    while article and article.tag not in ("article", "main"):
        article = article.parent
    tops = [article or best]  # an element marked as the article bounds it
    if article and article.tag == "article":
        others = _articles(tree.root)
        tops = others if article in others else tops
    elif not article and best.parent:
        best.parent.parts = _with_siblings(best)
        tops = [best.parent]
    return "\n\n".join(text for top in tops for _, text in _blocks(top))


def main_texts(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """The pages' columns without ``html_col``, and ``text_col``, their main text; empty for a null page."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(h) if h else "" for h in batch.column(len(kept)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema=pa.schema(
                [*list(batch.schema)[:-1], pa.field(text_col, pa.string())]))

    schema = pages.select(*(F.col(f"`{c}`") for c in kept)).schema.add(text_col, "string")
    return pages.select(*(F.col(f"`{c}`") for c in [*kept, html_col])).mapInArrow(run, schema)
