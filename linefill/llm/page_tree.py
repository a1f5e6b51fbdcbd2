"""A page as a tree of blocks, named inline elements and runs of text."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from linefill.functions.entities import unescape

# Elements that start a new text block, followed by the subset that browsers close implicitly.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}
_IGNORED_OPEN_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Inline elements that get their own node even without a class or id.
_CONTROL_TAGS = frozenset("button label select svg template".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_TOKEN_RE = re.compile(
    r"([^<]++|<(?![a-z/!?]))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<!(?=--).*?(?:--!?>|\Z)|<[^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Prefix length used to stem the words in a name, so that compounds and inflections share a feature.
_STEM_LENGTH = 5
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# On labelled pages, this attribute is "yes" or "no" to indicate whether an element's text is main content.
LABEL_ATTRIBUTE = "data-main-text"


@dataclass(eq=False, slots=True)
class Node:
    """A node in the page tree. Parents precede their children, and leaf nodes have ``text``.

    Nested elements that contain exactly the same text are merged into one node, with the union of their ``tags`` and
    attribute ``words``; ``tag`` is the outermost tag. ``text`` starts with a space unless it directly continues the
    preceding text.
    """

    parent: int
    tag: str
    label: bool | None = None
    words: set[str] = field(default_factory=set)
    tags: set[str] = field(default_factory=set)
    is_inline: bool = False
    text: str = ""
    # Totals for the node and all its descendants.
    chars: int = 0
    link_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Accepts any input, tolerating stray and missing tags."""
    nodes = [Node(-1, "body")]
    # The stack pairs each open tag with the index of the node that owns its text. For a plain inline element, that is
    # the enclosing node.
    stack, open_tags, tags_with_nodes = [("", 0)], Counter(), set()
    text_buffer, link_chars, in_link, needs_space = [], 0, False, True

    def flush_text(ends_block: bool) -> None:
        nonlocal link_chars, needs_space
        raw = "".join(text_buffer)
        if text := " ".join(raw.split()):
            leaf = Node(
                stack[-1][1], "text", nodes[stack[-1][1]].label, chars=len(text)
            )
            leaf.text, leaf.link_chars = " " * (
                needs_space or raw[0].isspace()
            ) + text, min(link_chars, len(text))
            nodes.append(leaf)
        needs_space, link_chars = (
            ends_block or raw[-1:].isspace() or needs_space and not text,
            0,
        )
        text_buffer.clear()

    def close_element(tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. A plain inline end tag cannot close a block."""
        while open_tags[tag]:
            top_tag, node_index = stack[-1]
            if node_index != stack[-2][1]:
                if (
                    top_tag != tag
                    and top_tag in _BLOCK_TAGS
                    and tag not in tags_with_nodes
                ):
                    return
                flush_text(top_tag in _BLOCK_TAGS)
            stack.pop()
            open_tags[top_tag] -= 1
            if top_tag == tag:
                return

    for text, _, closing_slash, tag, attributes in _TOKEN_RE.findall(html):
        tag = tag.lower()
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1]) if in_link and open_tags["a"] else 0
        elif tag == "br":
            text_buffer.append(" ")
        elif closing_slash:
            in_link = in_link and tag != "a"
            if tag == "p":
                flush_text(True)
            close_element(tag)
        elif tag == "body":
            nodes[0].label = _build_element_node(tag, attributes, -1, nodes[0]).label
        elif tag:
            in_link = in_link or tag == "a"
            if tag in _BLOCK_TAGS:
                flush_text(True)
                while (
                    current_tag := nodes[stack[-1][1]].tag
                ) == "p" or current_tag in _CLOSED_BY.get(tag, ()):
                    close_element(current_tag)
            if (
                tag in _IGNORED_OPEN_TAGS
                or tag not in _BLOCK_TAGS
                and attributes.endswith("/")
                and tag != "a"
            ):
                continue
            owner_index = stack[-1][1]
            element = _build_element_node(
                tag, attributes, owner_index, nodes[owner_index]
            )
            if tag in _BLOCK_TAGS or tag in _CONTROL_TAGS or element.words:
                flush_text(False)
                owner_index = len(nodes)
                nodes.append(element)
                tags_with_nodes.add(tag)
            stack.append((tag, owner_index))
            open_tags[tag] += 1
    flush_text(True)
    return _collapse_tree(nodes)


def get_node_labels(nodes: list[Node]) -> list[bool]:
    """Return, for each node, whether its subtree contains any text labelled as main content."""
    labels = [bool(node.text and node.label) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        labels[nodes[index].parent] |= labels[index]
    return labels


def join_node_text(nodes: list[Node], mask: Iterable[bool]) -> str:
    """Join the text of the nodes selected by ``mask`` in document order.

    Blocks are separated by one space, and each run of whitespace is collapsed to one space.
    """
    return " ".join(
        "".join(
            node.text if keep else " " * (" " in node.text)
            for node, keep in zip(nodes, mask)
        ).split()
    )


def _build_element_node(
    tag: str, attributes: str, parent_index: int, parent: Node
) -> Node:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    label = (
        values[LABEL_ATTRIBUTE] == "yes" if LABEL_ATTRIBUTE in values else parent.label
    )
    element = Node(parent_index, tag, label, is_inline=tag not in _BLOCK_TAGS)
    for attribute in values.keys() & {"class", "id", "itemprop"}:
        for name in values[attribute].split():
            words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
            element.words.update(
                words, (f"stem:{word[:_STEM_LENGTH]}" for word in words)
            )
            element.words.add(
                f"{attribute}:{'compound' if len(words) > 1 else 'simple'}"
            )
    if role := values.get("role"):
        element.tags.add(role.lower())
    if "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", "")):
        element.words.add("style:hidden")
    return element


def _collapse_tree(nodes: list[Node]) -> list[Node]:
    """Drop elements with no text, and merge each node that contains all of its parent's text into that parent."""
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].link_chars += node.link_chars
    collapsed = nodes[:1]
    new_indices = [0] * len(nodes)
    for index, node in enumerate(nodes):
        node.tags.add(node.tag)
        if index and node.chars:
            node.parent = new_indices[index] = new_indices[node.parent]
            if (parent := collapsed[node.parent]).chars > node.chars:
                new_indices[index] = len(collapsed)
                collapsed.append(node)
            else:
                parent.tags |= node.tags
                parent.words |= node.words
                parent.text, parent.label = node.text, node.label
    return collapsed
