"""A tree-structured conditional random field (CRF) that labels each node as content or non-content.

Each node has a potential over its parent's state and its own. A small neural network maps the node's numeric features
and markup words to three outputs: the log-odds of content under each parent state, and a unary content score. The
unary score is scaled by the node's ``weight``, so that many small nodes cannot dominate the rest of a tree. Exact
marginals come from sum-product message passing, leaves to roots and back, vectorized across trees one level at a time.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from linefill.llm.optimizer import Adam

HIDDEN_UNITS = 48
# Minimum number of training trees a word must appear in to get its own embedding.
MIN_TREES_PER_WORD = 3
_TREES_PER_BATCH = 40


class Vertex(NamedTuple):
    """The model inputs for one node. ``parent`` is an index into the same tree; a root has depth 0."""

    parent: int
    depth: int
    weight: float
    measures: Sequence[float]
    words: Iterable[str]


Tree = Sequence[Vertex]


class Forest:
    """A batch of trees flattened into arrays. Word ids start at 1; id 0 is a bias word added to every node."""

    def __init__(self, trees: Sequence[Tree], word_to_id: Mapping[str, int]):
        parents, depths, weights, features, words = zip(
            *(vertex for tree in trees for vertex in tree)
        )
        sizes = np.array(list(map(len, trees)))
        self.parents = parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.weights = np.array(weights)
        self.measures = np.array(features, np.float32)
        word_ids = [
            [0, *sorted(word_to_id[word] for word in node_words if word in word_to_id)]
            for node_words in words
        ]
        self.words = np.concatenate(word_ids)
        self.word_counts = np.array(list(map(len, word_ids)))
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )


def edge_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Compute edge marginals from log ``potentials``, indexed by ``[node, parent state, node state]``.

    Roots are treated as having a parent in the content state.
    """
    child_messages = np.zeros((len(potentials), 2))
    conditionals = np.empty_like(potentials)
    for level in [*reversed(forest.levels), forest.roots]:
        joint = potentials[level] + child_messages[level, None, :]
        upward_messages = np.logaddexp(joint[..., 0], joint[..., 1])
        conditionals[level] = np.exp(joint - upward_messages[..., None])
        if level is not forest.roots:
            np.add.at(child_messages, forest.parents[level], upward_messages)

    marginals = np.zeros_like(potentials)
    marginals[forest.roots, 1] = conditionals[forest.roots, 1]
    for level in forest.levels:
        parent_marginals = marginals[forest.parents[level]].sum(axis=1)
        marginals[level] = parent_marginals[..., None] * conditionals[level]
    return marginals


@dataclass(frozen=True)
class TreeModel:
    """The model's word-to-id vocabulary (``numbers``) and network weights."""

    numbers: Mapping[str, int]
    of_words: np.ndarray
    of_measures: np.ndarray
    of_hidden: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays, in the same order as ``gradients``."""
        return [self.of_words, self.of_measures, self.of_hidden, self.bias]

    def content_marginals(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        forest = Forest(trees, self.numbers)
        return edge_marginals(forest, self.potentials(forest)[0])[..., 1].sum(axis=1)

    def predict(self, trees: Sequence[Tree]) -> np.ndarray:
        """Predict whether each node is content, choosing top-down its most likely state given its parent's state.

        Per-node marginals decay with depth, so using them would drop the end of a page whose tags are never closed.
        """
        forest = Forest(trees, self.numbers)
        marginals = edge_marginals(forest, self.potentials(forest)[0])
        states = marginals[:, 1].argmax(axis=1)
        for level in forest.levels:
            states[level] = marginals[level, states[forest.parents[level]]].argmax(
                axis=1
            )
        return states == 1

    def potentials(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the log potentials and the hidden-layer activations."""
        pooled_words = np.add.reduceat(
            self.of_words[forest.words],
            np.cumsum(forest.word_counts) - forest.word_counts,
        )
        hidden = np.maximum(pooled_words + forest.measures @ self.of_measures, 0)
        logits, unary = np.split(
            (hidden @ self.of_hidden + self.bias).astype(float), [2], axis=1
        )
        log_non_content = -np.logaddexp(0, logits)
        return (
            np.stack(
                [
                    log_non_content,
                    log_non_content + logits + unary * forest.weights[:, None],
                ],
                axis=2,
            ),
            hidden,
        )

    def gradients(self, forest: Forest, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood of the node ``labels``."""
        potentials, hidden = self.potentials(forest)
        parent_labels = labels[forest.parents]
        parent_labels[forest.roots] = 1
        residuals = edge_marginals(forest, potentials)
        residuals[np.arange(len(labels)), parent_labels, labels] -= 1
        d_logits = residuals[..., 1] + np.expm1(potentials[..., 0]) * residuals.sum(
            axis=2
        )
        d_outputs = np.column_stack(
            [d_logits, residuals[..., 1].sum(axis=1) * forest.weights]
        ).astype(hidden.dtype)
        d_hidden = d_outputs @ self.of_hidden.T * (hidden > 0)
        word_ids, rows = np.unique(forest.words, return_inverse=True)
        incidence = np.zeros((len(word_ids), len(labels)), hidden.dtype)
        d_words = np.zeros_like(self.of_words)
        incidence[rows, np.repeat(np.arange(len(labels)), forest.word_counts)] = 1
        d_words[word_ids] = incidence @ d_hidden
        return [
            d_words,
            forest.measures.T @ d_hidden,
            hidden.T @ d_outputs,
            d_outputs.sum(axis=0),
        ]


def fit(
    trees: Sequence[Tree],
    labels: Sequence[Sequence[bool]],
    steps: int = 1500,
    penalty: float = 0.02,
) -> TreeModel:
    """Train a model to maximize the likelihood of ``labels``, with L2 regularization of strength ``penalty``."""
    tree_counts = Counter(
        word
        for tree in trees
        for word in set().union(*(vertex.words for vertex in tree))
    )
    vocabulary = sorted(
        word
        for word, count in tree_counts.items()
        if count >= min(MIN_TREES_PER_WORD, len(trees))
    )
    rng = np.random.default_rng(0)
    model = TreeModel(
        {word: word_id for word_id, word in enumerate(vocabulary, 1)},
        np.zeros((len(vocabulary) + 1, HIDDEN_UNITS), np.float32),
        rng.standard_normal((len(trees[0][0].measures), HIDDEN_UNITS), np.float32) / 4,
        rng.standard_normal((HIDDEN_UNITS, 3), np.float32) / 4,
        np.array([-10, 2, 0], np.float32),
    )
    batches = [
        (
            Forest(batch_trees, model.numbers),
            np.concatenate(batch_labels).astype(np.intp),
        )
        for batch_trees, batch_labels in zip(
            batched(trees, _TREES_PER_BATCH), batched(labels, _TREES_PER_BATCH)
        )
    ]
    optimizer = Adam(model.weights())
    for step in range(steps):
        *gradients, bias_gradient = model.gradients(*batches[step % len(batches)])
        regularized = (
            gradient + penalty * weights
            for gradient, weights in zip(gradients, model.weights())
        )
        optimizer.step([*regularized, bias_gradient], 0.03 * (1 - step / steps))
    return model
