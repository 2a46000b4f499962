"""Parse HTML pages into trees of block elements and align the trees using simple tree matching.

Inline markup is flattened into text. Sibling paragraphs, headings and list items with the same label share one node,
so pages generated from the same template have a similar shape regardless of article length.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# A node's label and the shapes of its children.
Shape = tuple[str, tuple["Shape", ...]]

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = HEADING_TAGS | set(
    "#text p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split()
)
_CONTAINER_TAGS = set(
    "div section article main center details fieldset hgroup table thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
_CONTROL_TAGS = set(
    "button select label datalist object video audio canvas svg".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _FLOW_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate, and layout qualifiers that override them ("has-sidebar").
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe topbar widget""".split()
)
_QUALIFIERS = {"has", "with", "no", "without", "category", "tag"}
# ARIA roles for notices and controls. Matched only as roles, since the same class names may mark article content.
_BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "dialog",
    "form",
    "menubar",
    "search",
    "toolbar",
}
# Elements beyond these limits are merged into shared nodes, which bounds the alignment cost without losing text.
_MAX_DEPTH, _MAX_CHILDREN = 64, 96

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a group of siblings with the same label. `furniture` flags markup that indicates boilerplate.

    Siblings with the same `kind` (a container's classes, or 'section') belong to the same logical unit.
    """

    tag: str
    label: str
    parent: Node | None = None
    furniture: bool = False
    depth: int = 0
    kind: str = ""
    runs: dict[str, Node] = field(default_factory=dict)
    containers: list[Node] = field(default_factory=list)

    def child(
        self, tag: str, label: str, is_boilerplate: bool = False, kind: str = ""
    ) -> Node:
        """Get or create the node for the next child element."""
        if self.depth >= _MAX_DEPTH and (self.furniture or not is_boilerplate):
            return self
        if len(self.runs) + len(self.containers) >= _MAX_CHILDREN:
            label = f"{tag}*{'!' * is_boilerplate}"
        elif tag not in _FLOW_TAGS:
            self.containers.append(
                Node(tag, label, self, is_boilerplate, self.depth + 1, kind)
            )
            return self.containers[-1]
        if label not in self.runs:
            self.runs[label] = Node(tag, label, self, is_boilerplate, self.depth + 1)
        return self.runs[label]

    def children(self) -> list[Node]:
        return [self.runs[label] for label in sorted(self.runs)] + self.containers

    def shape(self) -> Shape:
        return self.label, tuple(child.shape() for child in self.children())

    def lineage(self) -> Iterator[Node]:
        """Yield this node and its ancestors, innermost first."""
        node = self
        while node:
            yield node
            node = node.parent

    def container(self) -> Node:
        return next(node for node in self.lineage() if node.tag not in _FLOW_TAGS)


class Block(NamedTuple):
    """Text between block boundaries. `linked` is the approximate number of characters inside links."""

    node: Node
    text: str
    linked: int


@lru_cache(maxsize=8192)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, str]:
    """Return an element's label, whether its attributes mark it as hidden or boilerplate, and its classes."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text, such as "related-work".
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = [name for key in keys for name in attrs.get(key, "").split()]
    word_sets = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    ]
    is_boilerplate = (
        any(
            words & _BOILERPLATE_KEYWORDS and not words & _QUALIFIERS
            for words in word_sets
        )
        or any(words - {"site", "page"} == {"header"} for words in word_sets)
        or "hidden" in attrs
        or attrs.get("role", "").lower() in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    label = ".".join([tag, *(re.sub("[0-9]+", "", name[:40]) for name in names[:1])])
    return label + "!" * is_boilerplate, is_boilerplate, attrs.get("class", "")


class _TreeBuilder:
    """Builds blocks from tags and text, tolerating unclosed and unmatched tags much as a browser does."""

    def __init__(self):
        self.root = Node("body", "body")
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, node). The node is None if the element's text is suppressed.
        self.open: list[tuple[str, Node | None]] = [("", self.root)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.in_link, self.linked = False, 0

    def text(self, text: str) -> None:
        if self.open[-1][1]:
            self.parts.append(html.unescape(text))
            self.linked += len(self.parts[-1]) * self.in_link

    def flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                node = next(node for _, node in reversed(self.open) if node)
                text_node = (
                    node if node.tag in _FLOW_TAGS else node.child("#text", "#text")
                )
                self.blocks.append(Block(text_node, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        label, is_boilerplate, classes = (
            _classify_element(tag, attributes)
            if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else (tag, False, "")
        )
        if tag in _BLOCK_TAGS:
            self.flush()
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.end(self.open[-1][0])
            is_article_header = tag == "header" and (
                self.open_tags["article"] or self.open_tags["main"]
            )
            is_boilerplate |= tag in _BOILERPLATE_TAGS and not is_article_header
            parent = self.open[-1][1]
            self._push(
                tag,
                parent
                and parent.child(
                    tag, label, is_boilerplate, tag if tag == "section" else classes
                ),
            )
        elif tag in ("br", "hr"):
            self.flush()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or tag != "a"
            and attributes.endswith("/")
        ):
            return
        elif (
            is_boilerplate
            and not self.open_tags.get("pre")
            or tag in _CONTROL_TAGS
            or self.open_tags.get(tag)
        ):
            self._push(tag, None)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.flush()
        if tag in _BLOCK_TAGS or tag == "a":
            self.in_link = False
        closed_tag = None
        while self.open_tags.get(tag) and closed_tag != tag:
            closed_tag, _ = self.open.pop()
            self.open_tags[closed_tag] -= 1

    def _push(self, tag: str, node: Node | None) -> None:
        self.open.append((tag, node))
        self.open_tags[tag] += 1


def parse(markup: str) -> tuple[Node, list[Block]]:
    """Parse HTML into a tree and its text blocks in document order, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    offset = int(markup.startswith("\ufeff"))
    for markup_match in _MARKUP_PATTERN.finditer(markup):
        if markup_match.start() > offset:
            builder.text(markup[offset : markup_match.start()])
        offset = markup_match.end()
        _, closing, tag, attributes = markup_match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(markup[offset:])
    builder.flush()
    return builder.root, builder.blocks


@lru_cache(maxsize=1024)
def read_shape(text: str) -> Shape:
    """Deserialize a shape from JSON."""

    def to_shape(label: str, children: list) -> Shape:
        return label, tuple(to_shape(*child) for child in children)

    return to_shape(*json.loads(text))


@lru_cache(maxsize=65536)
def match(first: Shape, second: Shape) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Run simple tree matching, preserving labels, parent relationships and sibling order.

    Returns the maximum number of matched nodes and the index pairs of the matched children.
    """
    if first[0] != second[0]:
        return 0, ()
    row = [(0, ())] * (len(second[1]) + 1)
    for i, left in enumerate(first[1]):
        prev_row, row = row, [(0, ())]
        for j, right in enumerate(second[1]):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if (
                left[0] == right[0]
                and (size := prev_row[j][0] + match(left, right)[0]) > best[0]
            ):
                best = size, (*prev_row[j][1], (i, j))
            row.append(best)
    return 1 + row[-1][0], row[-1][1]


def merge(template: Shape, shape: Shape) -> Shape:
    """Return `template` extended with the unmatched nodes of `shape`."""
    children, template_pos, shape_pos = [], 0, 0
    for i, j in match(template, shape)[1]:
        children += [
            *template[1][template_pos:i],
            *shape[1][shape_pos:j],
            merge(template[1][i], shape[1][j]),
        ]
        template_pos, shape_pos = i + 1, j + 1
    return template[0], (*children, *template[1][template_pos:], *shape[1][shape_pos:])


@lru_cache(maxsize=1024)
def align(shape: Shape, template: Shape) -> dict[str, str]:
    """Map the path of each matched node in `shape` to its path in `template`. Paths look like "/2/0"."""
    slots = {"": ""}
    for i, j in match(shape, template)[1]:
        slots.update(
            (f"/{i}{path}", f"/{j}{slot}")
            for path, slot in align(shape[1][i], template[1][j]).items()
        )
    return slots


def iter_paths(node: Node, path: str = "") -> Iterator[tuple[Node, str]]:
    """Yield (node, path) for every node in the tree, in pre-order."""
    yield node, path
    for index, child in enumerate(node.children()):
        yield from iter_paths(child, f"{path}/{index}")
