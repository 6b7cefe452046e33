"""DOM node features for the classifier: node and ancestor roles, subtree density, depth and sibling statistics.

Each subtree is stored contiguously, so subtree and ancestor sums reduce to prefix sums regardless of depth.
"""

from __future__ import annotations

import numpy as np

from cardfolio.llm.batches import positions_within
from cardfolio.llm.pages.dom import ROLE_BITS, ROLES, Nodes

_BOILERPLATE_ROLES = (
    "hidden",
    "menu",
    "header",
    "footer",
    "sidebar",
    "notice",
    "advert",
    "form",
    "comments",
)


class _TreeStructure:
    def __init__(self, nodes: Nodes):
        self.parents = np.array(nodes.parents)
        self.ends = np.array(nodes.ends)
        self.roots = np.array(nodes.roots)
        self.index = np.arange(len(self.parents))
        self.pages = np.searchsorted(self.roots, self.index, "right") - 1
        self.has_parent = self.parents != self.index

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * self.has_parent, len(values))[
            self.parents
        ]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.index, self.parents)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page, taking the first on ties."""
        return np.lexsort((-scores, self.pages))[self.roots][self.pages]

    def share_of_page(self, subtree_sums: np.ndarray) -> np.ndarray:
        return subtree_sums / np.maximum(subtree_sums[self.roots][self.pages], 1)


def _find_content_containers(
    tree: _TreeStructure,
    roles: dict,
    boilerplate_depth: np.ndarray,
    non_link_chars: np.ndarray,
    block_counts: np.ndarray,
) -> dict:
    """For each node, find its page's ``core`` (the container with the most direct non-link text) and enclosing ``article``."""
    has_content_role = roles["article"] | roles["main"]
    containers = tree.nearest(
        roles["container"] & (has_content_role | (block_counts > 1))
    )
    has_headline = np.bincount(containers, roles["headline"], len(containers)) > 0
    weighted_chars = np.bincount(
        containers,
        non_link_chars * 0.001 ** np.minimum(boilerplate_depth, 9),
        len(containers),
    )
    core = tree.best_of_page(
        weighted_chars
        * (1 + 4 * has_headline)
        * (1 + 4 * (tree.above(roles["article"]) > 0))
    )
    is_titled_container = roles["container"] & (
        tree.below(roles["headline"] & (boilerplate_depth <= boilerplate_depth[core]))
        > 0
    )
    article = tree.nearest(roles["article"] & is_titled_container)[core]
    for fallback in (roles["article"], is_titled_container, tree.index == core):
        article = np.where(
            tree.has_parent[article], article, tree.nearest(fallback)[core]
        )
    return {"core": core, "article": article}


def node_features(nodes: Nodes) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    tree = _TreeStructure(nodes)
    role_bits = np.array(nodes.roles)
    ones = np.ones(len(role_bits))

    def scatter_to_leaves(values: np.ndarray | list) -> np.ndarray:
        node_values = np.zeros(len(role_bits))
        node_values[nodes.leaves] = values
        return node_values

    roles = {role: role_bits & ROLE_BITS[role] > 0 for role in ROLES}
    is_boilerplate = np.any([roles[role] for role in _BOILERPLATE_ROLES], axis=0)
    boilerplate_depth = tree.above(is_boilerplate)
    depth = tree.above(ones)
    leaf_chars = scatter_to_leaves([len(text.strip()) for text in nodes.texts])
    leaf_non_link_chars = leaf_chars * (1 - scatter_to_leaves(nodes.linked))
    chars = tree.below(leaf_chars)
    non_link_chars = tree.below(leaf_non_link_chars)
    block_counts = tree.below(scatter_to_leaves(np.diff(nodes.blocks, prepend=-1) > 0))
    link_density = 1 - non_link_chars / np.maximum(chars, 1)
    parent = tree.parents
    grandparent = tree.parents[tree.parents]

    density_features = [
        chars,
        block_counts,
        chars / np.maximum(block_counts, 1),
        chars / (tree.ends - tree.index),
    ]
    density_features += [
        link_density,
        link_density[parent],
        link_density[grandparent],
        tree.share_of_page(non_link_chars),
    ]
    density_features += [
        tree.above((link_density > 0.8) & (block_counts > 1)),
        chars[parent],
    ]

    sibling_counts = np.maximum(tree.among_siblings(ones), 1)
    position = np.empty(len(role_bits))
    position[np.argsort(parent, kind="stable")] = positions_within(np.bincount(parent))
    _, role_group_ids, role_group_sizes = np.unique(
        parent << len(ROLES) | role_bits, return_inverse=True, return_counts=True
    )
    sibling_features = [
        sibling_counts,
        position / sibling_counts,
        role_group_sizes[role_group_ids] / sibling_counts,
        chars / np.maximum(chars[parent], 1),
    ]
    sibling_features += [tree.among_siblings(roles["paragraph"]) / sibling_counts]

    context_features = [
        depth,
        is_boilerplate,
        boilerplate_depth,
        tree.below(roles["headline"]) > 0,
    ]
    context_features += [
        tree.above(roles[role]) > 0
        for role in ("article", "main", "headline", "list", *_BOILERPLATE_ROLES)
    ]
    for container in _find_content_containers(
        tree, roles, boilerplate_depth, leaf_non_link_chars, block_counts
    ).values():
        in_container = tree.above(tree.index == container)
        relative_boilerplate_depth = boilerplate_depth - boilerplate_depth[container]
        content_chars = tree.below(
            leaf_chars * in_container * (relative_boilerplate_depth <= 0)
        )
        context_features += [
            in_container,
            relative_boilerplate_depth,
            depth - depth[container],
            content_chars / np.maximum(chars, 1),
        ]
    return np.array(
        [*roles.values(), *density_features, *sibling_features, *context_features],
        np.float32,
    )
