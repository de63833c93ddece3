"""Parse possibly malformed HTML into a tree of layout elements and their text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML element categories. Bare paragraphs and row groups get no node; the parent holds their text.
_PARAGRAPHS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption".split()
)
_ROW_GROUPS = frozenset("thead tbody tfoot tr".split())
_BLOCKS = (
    _PARAGRAPHS
    | _ROW_GROUPS
    | frozenset(
        "address article aside center details dialog div dl fieldset figure footer form header hgroup "
        "main menu nav ol section summary table td th ul".split()
    )
)
_EMPTY_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any other block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Matches a non-content element, a comment, a tag or a declaration.
_MARKUP = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
         |!--.*?(?:-->|\Z)
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"[-_]\d+$")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A layout element. Parents come before their children, and the body is its own parent."""

    parent: int
    kind: str  # tag, id and first class
    ordinal: int = 0  # index among siblings of the same kind
    marked: bool = False  # flagged as boilerplate by tag, role or visibility
    suspect: bool = False  # flagged by name only, which can also match article wrappers
    in_article: bool = False
    has_headline: bool = False
    style: list[str] = field(default_factory=list)  # the kinds of its children
    chars: int = 0
    link_chars: int = 0


class Page(NamedTuple):
    nodes: list[Node]
    blocks: list[tuple[int, str]]  # (node index, text) in document order


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block: int  # stack depth of the nearest block element
    muted: bool


def parse(source: str, use_markup: bool = True) -> Page:
    """Parse HTML into a tree. If ``use_markup`` is false, no block is flagged by tag or name."""
    builder = _TreeBuilder(use_markup)
    parts = _MARKUP.split(source)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finished()


class _TreeBuilder:
    def __init__(self, use_markup: bool):
        self._use_markup = use_markup
        self._page = Page([Node(0, "body")], [])
        self._stack = [_OpenElement("body", 0, 0, False)]
        self._depths = defaultdict(list)
        self._ordinals = Counter()
        self._paragraph_nodes = {}
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._stack[-1].muted:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._pieces.append(text)
            self._link_chars += len(text) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr" or tag in _BLOCKS:
            self._end_block()
            while self._stack[self._stack[-1].block].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._pop_to(self._stack[-1].block)
        if tag in _EMPTY_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        _, node_index, block_depth, muted = self._stack[-1]
        element = self._described(tag, attributes, node_index)
        if tag in _BLOCKS:
            node_index = self._placed(tag, element)
            block_depth = len(self._stack)
        else:
            muted = (
                muted
                or element.marked
                or (element.suspect and not self._depths["code"])
            )
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node_index, block_depth, muted))

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        self._in_link &= tag != "a"
        if tag in _BLOCKS:
            self._end_block()
        # The end tag of a misnested inline element leaves the blocks within it open.
        if depths and (
            tag in _BLOCKS
            or depths[-1] > self._stack[-1].block
            or self._stack[depths[-1]].muted
        ):
            self._pop_to(depths[-1])

    def finished(self) -> Page:
        """Classify suspect nodes, propagate boilerplate flags to children and return the page."""
        self._end_block()
        nodes = self._page.nodes
        non_link_chars = [node.chars - node.link_chars for node in nodes]
        has_main_content = [
            node.has_headline or node.kind.split()[0] == "main" for node in nodes
        ]
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            if not node.marked and (has_main_content[index] or not node.suspect):
                non_link_chars[node.parent] += non_link_chars[index]
                has_main_content[node.parent] |= has_main_content[index]
        for index, node in enumerate(nodes):
            wraps_article = (
                has_main_content[index]
                and 2 * non_link_chars[index] > non_link_chars[0]
            )
            node.marked |= nodes[node.parent].marked or (
                node.suspect and not wraps_article
            )
        return self._page

    def _described(self, tag: str, attributes: str, parent: int) -> Node:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        names = [*attrs.get("id", "").split()[:1], *attrs.get("class", "").split()]
        kind_names = names[: 2 if attrs.get("id") else 1]
        node = Node(
            parent, " ".join([tag, *[_SERIAL_NUMBER.sub("", n) for n in kind_names]])
        )
        if self._use_markup:
            words = {word.lower() for name in names for word in _WORD.findall(name)}
            node.in_article = (
                self._page.nodes[parent].in_article
                or tag in ("article", "main")
                or not words.isdisjoint(_ARTICLE_WORDS)
            )
            is_page_header = (
                tag == "header" or "header" in words
            ) and not node.in_article
            node.suspect = (
                is_page_header
                or tag == "form"
                or not words.isdisjoint(_BOILERPLATE_WORDS)
            )
            node.marked = (
                tag in _BOILERPLATE_TAGS
                or "hidden" in attrs
                or attrs.get("role") in _BOILERPLATE_ROLES
                or ("style" in attrs and _INVISIBLE.search(attrs["style"]) is not None)
            )
        return node

    def _placed(self, tag: str, node: Node) -> int:
        """Add the element and return the node index for its text. Matching paragraphs share one."""
        nodes = self._page.nodes
        nodes[node.parent].style.append(node.kind)
        if tag in _PARAGRAPHS or tag in _ROW_GROUPS:
            if node.kind == tag and not node.marked:
                return node.parent
            node_key = (node.parent, node.kind, node.marked, node.suspect)
            if self._paragraph_nodes.setdefault(node_key, len(nodes)) < len(nodes):
                return self._paragraph_nodes[node_key]
        node.ordinal = self._ordinals[node.parent, node.kind]
        self._ordinals[node.parent, node.kind] += 1
        nodes.append(node)
        return len(nodes) - 1

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            self._in_link &= tag != "a"

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node_index = self._stack[-1].node
            node = self._page.nodes[node_index]
            node.chars += len(text)
            node.link_chars += min(self._link_chars, len(text))
            node.has_headline |= bool(self._depths["h1"])
            self._page.blocks.append((node_index, text))
        self._pieces, self._link_chars = [], 0
