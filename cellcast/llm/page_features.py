"""Extract DOM node features from parsed pages for the tree model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from cellcast.llm.dom import CONTENT_WORDS, BOILERPLATE_WORDS, DomTree
from cellcast.llm.tree_model import Forest

# HTML tags that mark the main content, the surrounding boilerplate, and prose.
LANDMARK_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
LIST_TAGS = frozenset(["dl", "ol", "ul"])

# Each feature's weights before training, for a node that starts, leaves and continues content, respectively.
PRIOR_WEIGHTS = {
    "is_text": (-8, -12, 0),
    "is_prose": (-7, -10, 0),
    "is_container": (-6, -4, 0),
    "is_furniture": (-6, 10, -12),
    "is_furniture_container": (0, -6, 0),
    "within_furniture": (-4, 0, -2),
    "group_link_density": (-6, 4, -8),
    "text_share": (2, 0, 2),
    "has_most_prose": (12, 0, 7),
    "wraps_most_prose": (0, 0, -1),
    "is_nearest_landmark": (12, 0, 6),
    "joins_title_and_prose": (9, 0, 4),
    "is_named_content": (2, 0, 1),
    "resembles_most_prose": (10, 0, 5),
}
PRIOR = np.array(list(PRIOR_WEIGHTS.values()), float)

# Prose score multipliers for containers inside a landmark, with the page title, or named with a content keyword.
_LANDMARK_BONUS = 20
_TITLE_BONUS = 8
_NAME_BONUS = 3
_LINK_TEXT_WEIGHT = 0.01


def anonymous(tree: DomTree) -> DomTree:
    """Return a copy of the tree with landmark and boilerplate tags replaced by ``div`` and name keywords cleared."""
    tags = [
        "div" if tag in LANDMARK_TAGS or tag in BOILERPLATE_TAGS else tag
        for tag in tree.tags
    ]
    return replace(tree, tags=tags, words=[frozenset()] * len(tags))


def _path_to_root(tree: DomTree, node: int) -> list[int]:
    """Return the node followed by its ancestors, ending at the root."""
    path = []
    while node >= 0:
        path.append(node)
        node = tree.parents[node]
    return path


def _propagate_to_descendants(tree: DomTree, flags: Sequence[bool]) -> list[bool]:
    inherited = list(flags)
    for node in range(1, len(inherited)):
        inherited[node] = inherited[node] or inherited[tree.parents[node]]
    return inherited


def _subtree_sums(tree: DomTree, values: Sequence[int]) -> list[int]:
    sums = list(values)
    for node in range(len(sums) - 1, 0, -1):
        sums[tree.parents[node]] += sums[node]
    return sums


def _flag_boilerplate(tree: DomTree, in_landmark: Sequence[bool]) -> list[bool]:
    """Flag elements whose tag or name indicates boilerplate.

    Elements that contain ``main`` or an article title are exempt, as are those that contain the page title and most
    of the page's text, such as a form or named wrapper around the content.
    """
    is_content_marker = [
        tag == "main" or (tag == "h1" and inside)
        for tag, inside in zip(tree.tags, in_landmark)
    ]
    marker_counts = _subtree_sums(tree, is_content_marker)
    title_counts = _subtree_sums(tree, [tag == "h1" for tag in tree.tags])
    chars = _subtree_sums(tree, list(map(len, tree.texts)))
    return [
        (tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS))
        and not (
            marker_counts[node] or (title_counts[node] and 2 * chars[node] > chars[0])
        )
        for node, (tag, words) in enumerate(zip(tree.tags, tree.words))
    ]


def landmark_labels(tree: DomTree) -> list[bool] | None:
    """Label each text block as content or not from the markup; return ``None`` without a unique landmark with text."""
    in_boilerplate = _propagate_to_descendants(
        tree,
        _flag_boilerplate(
            tree,
            _propagate_to_descendants(
                tree, [tag in LANDMARK_TAGS for tag in tree.tags]
            ),
        ),
    )
    for landmark in ("article", "main"):
        is_landmark = [
            tag == landmark and not excluded
            for tag, excluded in zip(tree.tags, in_boilerplate)
        ]
        if sum(is_landmark) == 1:
            nodes = zip(
                tree.texts, _propagate_to_descendants(tree, is_landmark), in_boilerplate
            )
            labels = [
                inside and not excluded for text, inside, excluded in nodes if text
            ]
            return labels if any(labels) else None
    return None


def _prose_scores(
    tree: DomTree,
    prose_chars: Sequence[float],
    in_landmark: Sequence[bool],
    title_node: int,
) -> list[float]:
    """Score each container by the amount of prose it holds, excluding nested containers."""
    containers = [0] * len(prose_chars)
    scores = [0.0] * len(prose_chars)
    for node, tag in enumerate(tree.tags):
        containers[node] = (
            node if tag and tag not in PROSE_TAGS else containers[tree.parents[node]]
        )
        scores[containers[node]] += prose_chars[node]
    for node in set(containers):
        scores[node] *= _LANDMARK_BONUS if in_landmark[node] else 1
        scores[node] *= 1 if tree.words[node].isdisjoint(CONTENT_WORDS) else _NAME_BONUS
    if (
        title_node >= 0
        and sum(
            1
            for container, chars in zip(containers, prose_chars)
            if chars and container == containers[title_node]
        )
        > 1
    ):
        scores[containers[title_node]] *= _TITLE_BONUS
    return scores


def _extract_node_features(tree: DomTree) -> list[tuple]:
    """Return one tuple per node: its depth, followed by its features in ``PRIOR_WEIGHTS`` order."""
    in_landmark = _propagate_to_descendants(
        tree, [tag in LANDMARK_TAGS for tag in tree.tags]
    )
    is_boilerplate = _flag_boilerplate(tree, in_landmark)
    in_boilerplate = _propagate_to_descendants(tree, is_boilerplate)
    lengths = list(map(len, tree.texts))
    chars = _subtree_sums(tree, lengths)
    link_chars = _subtree_sums(tree, tree.link_chars)
    weighted_lengths = (
        length - (1 - _LINK_TEXT_WEIGHT) * link_length
        for length, link_length in zip(lengths, tree.link_chars)
    )
    prose_chars = [
        0 if excluded else count
        for count, excluded in zip(weighted_lengths, in_boilerplate)
    ]
    title_nodes = [
        node
        for node, tag in enumerate(tree.tags)
        if tag == "h1" and not in_boilerplate[node]
    ]
    title_node = max(
        title_nodes,
        key=lambda node: (in_landmark[node], chars[node] - link_chars[node]),
        default=-1,
    )

    scores = _prose_scores(tree, prose_chars, in_landmark, title_node)
    top_score = max(scores)
    total_prose_chars = sum(prose_chars) or 1
    top_node = scores.index(top_score) if top_score else -1
    top_path = _path_to_root(tree, top_node)
    title_path = set(_path_to_root(tree, title_node))
    nearest_landmark = next(
        (node for node in top_path if tree.tags[node] in LANDMARK_TAGS), -1
    )
    common_ancestor = next((node for node in top_path[:-1] if node in title_path), -1)
    top_ancestors = set(top_path[1:])
    top_signature = (tree.parents[top_node], tree.tags[top_node], tree.words[top_node])
    is_distinctive = top_node > 0 and (
        bool(tree.words[top_node]) or tree.tags[top_node] == "section"
    )

    rows = []
    for node, (parent, tag, words) in enumerate(
        zip(tree.parents, tree.tags, tree.words)
    ):
        is_container = bool(tag) and tag not in PROSE_TAGS
        is_group = (is_container or tag in LIST_TAGS) and not (
            is_boilerplate[node] or node == top_node or node in top_ancestors
        )
        rows.append(
            (
                rows[parent][0] + 1 if node else 0,
                not tag,
                tag in PROSE_TAGS,
                is_container,
                is_boilerplate[node],
                is_boilerplate[node] and is_container,
                in_boilerplate[node],
                (link_chars[node] / (chars[node] or 1)) ** 2 if is_group else 0,
                prose_chars[node] / total_prose_chars,
                node == top_node,
                node in top_ancestors,
                node == nearest_landmark,
                node == common_ancestor,
                not words.isdisjoint(CONTENT_WORDS),
                is_distinctive
                and node != top_node
                and (parent, tag, words) == top_signature,
            )
        )
    return rows


def build_forest(trees: Sequence[DomTree]) -> Forest:
    """Concatenate the nodes and features of one or more pages into a ``Forest``."""
    sizes = np.array([len(tree.tags) for tree in trees])
    parents = np.concatenate([tree.parents for tree in trees])
    feature_rows = np.array(
        [row for tree in trees for row in _extract_node_features(tree)], float
    )
    global_parents = np.where(
        parents < 0, -1, parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
    )
    return Forest(global_parents, feature_rows[:, 0].astype(int), feature_rows[:, 1:])
