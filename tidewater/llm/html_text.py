"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Elements that never belong to an article (menus, forms,
adverts, notices, reader comments and the like, known by tag, role or class) are taken out.  Forms and
names in a class can also belong to a wrapper around the article; one that holds most of it stays.
Each remaining element gets a density: its characters per tag, marked down by how much of them
is link text compared with the whole body.  An element's score is the sum of its children's
densities, so the element right above the paragraphs scores highest.  The lowest density on
the path from there up to the body is the threshold that whatever lies beside the path, elements and bare
text alike, must reach to belong to the text as well.  Lists of links inside the text are left out.

Each page is parsed where it lies, from its whole HTML.

Defined results for odd input: null, empty and text-free pages give an empty text; a page without
tags is one block; unclosed and misnested tags are closed as browsers do in the common cases; rows
that repeat an id give one result each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where a comment lies or a tag begins.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?]", re.S)
_QUOTE_OR_END = re.compile("[\"'>]")
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")

# Elements that have no content and no end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag.
_RAW = frozenset("script style textarea title noscript iframe xmp".split())
# Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never belong to an article's text.
_OUTSIDE = frozenset(
    "head script style noscript template nav footer aside button select textarea input iframe object svg canvas dialog menu title".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
# Words in class and id that mark menus, notices, adverts, comments and the like.
_OUTSIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscri\w+|signup|login|"
    r"nav|navbar|navigation|menu|breadcrumbs?|side-?bar|footer|comments?|disqus|respond|replies|related|recommend\w*|share|sharing|"
    r"social|widget|toolbar|pagination|pager|skip", re.I)
_HEADER_WORD = re.compile("header|masthead", re.I)
# Words that say nothing of their own beside them, as in "site-footer" or "share-buttons".
_NEUTRAL_WORDS = frozenset(
    "site page main top bottom left right global primary secondary post entry article box list item inner outer wrap wrapper container block "
    "area bar panel link links button buttons icon icons unit slot side".split())
# Names of what readers add below an article and of pointers to others, which can be longer than the article itself.
_BELOW_NAMES = re.compile(r"(?:^|\s)(?:comments?|disqus|respond|replies|related|recommend\w*)(?=$|[\s_-])", re.I)
# An open element of the first kind ends where one of the second kind begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_STOPS = frozenset("ul ol dl table body html article section div main".split())


#: Elements nested deeper are taken as neighbours, as browsers do.
_DEEPEST = 512


class Node:
    __slots__ = ("tag", "parent", "depth", "within", "parts", "outside", "doubtful", "plain", "named", "chars", "tags", "link_chars", "link_tags", "density", "score")

    def __init__(self, tag: str, parent: Node | None, outside: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.outside, self.doubtful = tag, parent, outside, doubtful
        self.depth = parent.depth + 1 if parent else 0
        # the kinds of article element that it lies in or is
        self.within: frozenset[str] = parent.within if parent else frozenset()
        if tag in ("article", "main"):
            self.within |= {tag}
        self.parts: list[Node | str] = []

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node) and not part.outside]

    def possible_children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node) and (part.doubtful or not part.outside)]


Part = Node | str | None


def _named_outside(names: str, in_article: bool) -> bool:
    """Whether one of an element's names as a whole says that it lies outside.  An article's own header holds its headline."""
    for name in names.split():
        words = [word for word in re.split("[-_]+", name.lower()) if word]
        telling = [word for word in words if _OUTSIDE_WORD.fullmatch(word) or not in_article and _HEADER_WORD.fullmatch(word)]
        if telling and all(word in telling or word in _NEUTRAL_WORDS or word.isdigit() for word in words):
            return True
    return False


def _is_outside(tag: str, attributes: str, parent: Node) -> tuple[bool, bool]:
    """Whether an element seems to lie outside the article, and whether it could still be a wrapper around it."""
    if tag in _OUTSIDE:
        return True, False
    if tag in ("html", "body", "article", "main") or not attributes.strip("/ ") and tag != "header":
        return tag == "form", True
    in_article = bool(parent.within)
    if tag == "header" and not in_article:
        return True, False
    values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true" or values.get("role", "").lower() in _OUTSIDE_ROLES:
        return True, False
    names = f"{values.get('class', '')} {values.get('id', '')}"
    if tag in _HEADINGS and in_article:
        return False, True
    if _BELOW_NAMES.search(names):
        return True, False
    return tag == "form" or _named_outside(names, in_article), True


def _keep_wrappers(root: Node) -> None:
    """Take back in what seemed to lie outside but holds most of the article.

    The article is the text in ``article`` and ``main`` elements, or all text if there is none; link text doesn't
    count.  Inside such an element, a wrapper needs most of that element's text."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += node.possible_children()
    for node in reversed(order):
        inner = node.possible_children()
        node.plain = 0 if node.tag == "a" else sum(len(part.strip()) for part in node.parts if isinstance(part, str)) + sum(child.plain for child in inner)
        node.named = node.plain if node.tag in ("article", "main") else sum(child.named for child in inner)
    todo = [(root, root.named or root.plain, bool(root.named))]  # element, length of the article around it, whether only named text counts
    while todo:
        node, whole, only_named = todo.pop()
        if node.tag in ("article", "main"):
            whole, only_named = node.plain, False
        if node.outside and (node.named if only_named else node.plain) * 2 > whole:
            node.outside = False
        if not node.outside:
            todo += [(child, whole, only_named) for child in node.possible_children()]


def _tag_end(page: str, position: int) -> int:
    """Where the ``>`` lies that ends a tag; one inside quotes doesn't, unless there is no other."""
    at = position
    while match := _QUOTE_OR_END.search(page, at):
        if match[0] == ">":
            return match.start()
        closing = page.find(match[0], match.end())
        if closing < 0:
            break
        at = closing + 1
    return page.find(">", position)


def parse(page: str) -> Node:
    """Tree of a page's elements; ``outside`` marks those that can't hold article text."""
    root = at = Node("html", None)
    position, last_end = 0, page.rfind(">")
    while (match := _TOKEN.search(page, position)) and (match.start() < last_end or match[0].startswith("<!--")):
        if match.start() > position:
            at.parts.append(html.unescape(page[position:match.start()]))
        position = match.end()
        tag, attributes = (match[2] or "").lower(), ""
        if not match[0].startswith("<!--"):
            end = _tag_end(page, position) if tag else page.find(">", position)
            attributes, position = page[position:end], end + 1
        if not tag or tag == "html":
            continue
        if match[1]:
            node = at
            while node is not root and node.tag != tag and not (node.tag in _STOPS and tag not in _STOPS):
                node = node.parent
            if node.tag == tag and node is not root:
                at = node.parent
            continue
        if tag in _BLOCKS:  # a block ends an open paragraph with all that is open inside it
            node = at
            while node is not root and node.tag != "p" and node.tag not in _STOPS:
                node = node.parent
            at = node.parent if node.tag == "p" else at
        if at.tag in _ENDS and tag in _ENDS[at.tag] or at.tag == "head" and tag == "body":
            at = at.parent
        node = Node(tag, at, *_is_outside(tag, attributes, at))
        at.parts.append(node)
        if tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, position)
            position = page.find(">", closing.end()) + 1 if closing else 0
            position = position or len(page)
        elif tag not in _VOID and not attributes.endswith("/") and node.depth < _DEEPEST:
            at = node
    at.parts.append(html.unescape(page[position:]))
    _keep_wrappers(root)
    return root


def _measure(root: Node) -> list[Node]:
    """Fill in the counts, densities and scores; return the elements, parents first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += node.children()
    for node in reversed(order):
        _count(node)
    for node in reversed(order):
        node.density = _density(node, root)
        node.score = sum(child.density for child in node.children())
    return order


def _count(node: Node) -> None:
    inner = node.children()
    node.chars = sum(len(part.strip()) for part in node.parts if isinstance(part, str)) + sum(child.chars for child in inner)
    node.tags = sum(child.tags + 1 for child in inner)
    link = node.tag == "a"
    node.link_chars = node.chars if link else sum(child.link_chars for child in inner)
    node.link_tags = node.tags + 1 if link else sum(child.link_tags for child in inner)


def _density(node: Node, root: Node) -> float:
    chars, links = node.chars, node.link_chars
    base = math.log(chars * links / max(chars - links, 1) + root.link_chars * chars / max(root.chars, 1) + math.e)
    weight = chars / max(links, 1) * (max(node.tags, 1) / max(node.link_tags, 1))
    return chars / max(node.tags, 1) * math.log(max(weight, 1)) / math.log(base) if chars and base > 1 else 0.0


def _main_parts(root: Node) -> list[Part]:
    """Elements and bare text that together hold the article, in page order; None ends a block."""
    best = max(_measure(root), key=lambda node: node.score)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    _leave_out_link_lists(best, threshold)
    chosen: deque[Part] = deque([best])
    for child, parent in zip(path, path[1:]):
        at = next(k for k, part in enumerate(parent.parts) if part is child)
        chosen.extendleft(reversed(_dense_parts(parent.parts[:at], root, threshold)))
        chosen.extend(_dense_parts(parent.parts[at + 1:], root, threshold))
    return list(chosen)


def _dense_parts(parts: list[Node | str], root: Node, threshold: float) -> list[Part]:
    """Those of an element's parts that reach the threshold.  Text and the inline elements in it count as one."""
    chosen: list[Part] = []
    for block, run in groupby(parts, key=lambda part: isinstance(part, Node) and part.tag in _BLOCKS):
        if block:
            for node in run:
                dense = not node.outside and (node.density >= threshold > 0 or node.tag in ("h1", "h2"))
                if dense:
                    _leave_out_link_lists(node, threshold)
                chosen.append(node if dense else None)
        else:
            text = Node("span", None)
            text.parts = list(run)
            _count(text)
            if _density(text, root) >= threshold > 0:
                chosen += text.parts
    return chosen


def _leave_out_link_lists(top: Node, threshold: float) -> None:
    """Mark blocks inside ``top`` that hold several links and little else, such as menus.

    Headings, paragraphs and whatever an ``article`` element holds are text for all their links."""
    stack = [] if "article" in top.within else top.children()
    while stack:
        node = stack.pop()
        if node.tag in ("p", "article") or node.tag in _HEADINGS:
            continue
        if node.tag in _BLOCKS and node.density < threshold and node.link_tags > 1 and node.link_chars * 2 > node.chars:
            node.outside = True
        else:
            stack += node.children()


def _blocks(parts: list[Part]) -> list[str]:
    """Text blocks of the parts, white space inside each made one space."""
    blocks, current = [], []

    def end_block() -> None:
        text = " ".join("".join(current).split())
        if text:
            blocks.append(text)
        current.clear()

    stack: list[Part] = [*reversed(parts)]
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            current.append(part)
        elif part.tag == "br":
            current.append(" ")
        elif not part.outside:
            if part.tag in _BLOCKS:
                end_block()
                stack.append(None)
            stack += reversed(part.parts)
    end_block()
    return blocks


def main_text(page: str) -> str:
    """The article's blocks, joined by line ends."""
    return "\n".join(_blocks(_main_parts(parse(page)))) if page else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
