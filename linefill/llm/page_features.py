"""Feature extraction for page nodes: categorical features from markup, numeric features from text and position.

No rules here decide what is main content. The model learns the significance of every tag, name and numeric feature.
"""

import math
import sys
from collections import Counter

from linefill.llm.page_tree import Node
from linefill.llm.tree_crf import Vertex

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(["p", "text"])
# Tags used as context features when they occur in a node's ancestors or subtree, before it, or anywhere on its page.
_STRUCTURAL_TAGS = frozenset("article main h1 h2 header form pre li table".split())
_LANDMARK_TAGS = frozenset("article main h1".split())


def featurize_nodes(nodes: list[Node]) -> list[Vertex]:
    """Return the model features for each node of a page. *Prose* means non-link text, measured in characters."""
    num_nodes = len(nodes)
    total_prose = max(_non_link_chars(nodes[0]), 1)
    children = [[] for _ in nodes]
    subtree_tags = [node.tags & _STRUCTURAL_TAGS for node in nodes]
    direct_prose = [0] * num_nodes
    max_text_lengths = [len(node.text) for node in nodes]
    leaf_counts = [int(bool(node.text)) for node in nodes]
    for index in range(num_nodes - 1, 0, -1):
        node = nodes[index]
        children[node.parent].append(node)
        subtree_tags[node.parent] |= subtree_tags[index]
        leaf_counts[node.parent] += leaf_counts[index]
        max_text_lengths[node.parent] = max(
            max_text_lengths[node.parent], max_text_lengths[index]
        )
        direct_prose[node.parent] += _non_link_chars(node) * (
            node.tag in _PARAGRAPH_TAGS
        )
    max_direct_prose = max(*direct_prose, 1)
    page_features = {f"page:{tag}" for tag in subtree_tags[0] & _LANDMARK_TAGS}
    sibling_tag_counts = Counter((node.parent, node.tag) for node in nodes)

    vertices = []
    ancestor_tags = []
    prior_tags = []
    last_child = {}
    prose_before = 0
    prose_since_h1 = 0
    prose_since_heading = 0
    for index, node in enumerate(nodes):
        parent, sibling = nodes[max(node.parent, 0)], last_child.get(node.parent)
        last_child[node.parent] = index
        ancestor_tags.append(
            ancestor_tags[node.parent] | parent.tags & _STRUCTURAL_TAGS
            if index
            else frozenset()
        )
        prior_tags.append(
            prior_tags[sibling] | subtree_tags[sibling]
            if sibling
            else prior_tags[node.parent] if index else frozenset()
        )
        categorical_features = {
            *node.words,
            *page_features,
            f"outer:{node.tag}",
            f"after:{nodes[sibling].tag if sibling else ''}",
            *(f"tag:{tag}" for tag in node.tags),
            *(f"in:{tag}" for tag in ancestor_tags[index]),
            *(f"holds:{tag}" for tag in subtree_tags[index]),
            *(f"earlier:{tag}" for tag in prior_tags[index] & _LANDMARK_TAGS),
            *(f"parent:{tag}" for tag in parent.tags if index),
            *(f"child:{child.tag}" for child in children[index]),
        }
        prose = _non_link_chars(node)
        chars = max(node.chars, 1)
        sibling_prose = (
            direct_prose[node.parent] - prose * (node.tag in _PARAGRAPH_TAGS)
            if index
            else 0
        )
        numeric_features = (
            _scale_char_count(node.chars),
            _scale_char_count(max_text_lengths[index]),
            _scale_char_count(direct_prose[index]),
            _scale_char_count(sibling_prose),
            _scale_char_count(prose_before),
            _scale_char_count(prose_since_h1),
            _scale_char_count(prose_since_heading),
            _scale_char_count(total_prose - prose_before - prose),
            node.link_chars / chars,
            node.link_chars > 0.7 * chars,
            parent.link_chars / max(parent.chars, 1),
            prose / total_prose,
            prose / max(_non_link_chars(parent), 1),
            direct_prose[index] / chars,
            direct_prose[index] / max_direct_prose,
            direct_prose[node.parent] / max_direct_prose if index else 0,
            1 / max(leaf_counts[index], 1),
            1 / sibling_tag_counts[node.parent, node.tag],
            node.is_inline,
            node.tag in _HEADING_TAGS,
            bool(children[index]) and children[index][-1].tag in _HEADING_TAGS,
        )
        # Weight a node by the text outside its largest child, so that nesting alone adds no weight.
        weight = (
            node.chars - max((child.chars for child in children[index]), default=0)
        ) / max(nodes[0].chars, 1)
        depth = vertices[node.parent].depth + 1 if index else 0
        vertices.append(
            Vertex(
                node.parent,
                depth,
                weight,
                numeric_features,
                tuple(map(sys.intern, categorical_features)),
            )
        )
        if node.text:
            prose_before += prose
            prose_since_h1 = 0 if "h1" in node.tags else prose_since_h1 + prose
            prose_since_heading = (
                0 if node.tags & _HEADING_TAGS else prose_since_heading + prose
            )
    return vertices


def _non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _scale_char_count(chars: int) -> float:
    """Log-scale a character count to roughly the range 0 to 2, clipping large counts."""
    return math.log1p(min(chars, 1500) / 10) * 0.4
