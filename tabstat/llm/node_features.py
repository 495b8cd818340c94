"""DOM node features for the extractor, covering each node's subtree, markup, siblings and position on the page."""

import numpy as np

from tabstat.llm.arrays import lengths_to_offsets
from tabstat.llm.dom import CUES, KINDS, OTHER_WORD_BIT, Forest

# The first text run after the headline with at least this many non-link characters is treated as the article's start.
LEAD_CHARS = 80


class _TreeOps:
    """Vectorized aggregations and traversals over all nodes of a forest."""

    def __init__(self, forest: Forest):
        self.parent = forest.parent
        self.end = forest.end
        self.roots = forest.roots
        self.nodes = np.arange(len(self.parent))
        self.is_root = self.parent == self.nodes
        self.page = np.cumsum(self.is_root) - 1
        self.root = self.roots[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parent, values * ~self.is_root, len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self matching ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page, breaking ties by document order."""
        max_scores = np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(scores == max_scores, self.nodes, len(scores)), self.roots
        )[self.page]

    def holds(self, target: np.ndarray) -> np.ndarray:
        """Return whether each node's subtree contains its page's ``target`` node."""
        return (self.nodes <= target) & (target < self.end)


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node. Features depend only on the node's own page."""
    tree = _TreeOps(forest)
    kind = {name: forest.kind == code for name, code in KINDS.items()}
    is_text = kind["text"]
    is_heading = kind["title"] | kind["heading"]
    # An id like 'sidebar' identifies a page region, but one like 'related-work' could just be a section topic.
    is_topic_id = (
        (forest.id_cues & OTHER_WORD_BIT > 0) | (forest.slugged > 0) | is_heading
    )
    cue = {
        name: (forest.cues | forest.id_cues * ~is_topic_id) & bit > 0
        for name, bit in CUES.items()
    }
    weak_cues = [
        forest.id_cues * is_topic_id & bit > 0
        for name, bit in CUES.items()
        if name != "content"
    ]
    element = np.where(is_text, tree.parent, tree.nodes)
    depth = tree.above(np.ones(len(element)))

    own_prose = forest.chars - forest.links
    chars, prose, runs, tags = map(
        tree.below, (forest.chars, own_prose, is_text, ~is_text)
    )
    first_run = np.minimum.accumulate(
        np.where(is_text, tree.nodes, len(element) - 1)[::-1]
    )[::-1]
    first_run = np.where(runs > 0, first_run, tree.nodes)
    link_density = (chars - prose) / np.maximum(chars, 1)
    prose_ratio = prose / np.maximum(prose[tree.root], 1)
    direct_prose = (
        tree.children(prose * (tags <= 1)) * (tags > 1)
        + prose * (tags == 1) * ~kind["paragraph"]
    )

    boilerplate_masks = [kind[name] for name in ("chrome", "header", "form", "control")]
    boilerplate_masks += [mask for name, mask in cue.items() if name != "content"]
    has_boilerplate_cue = np.any(boilerplate_masks, axis=0)
    has_content_cue = kind["article"] | kind["main"] | cue["content"]
    boilerplate_node = tree.nearest(has_boilerplate_cue)
    content_node = tree.nearest(has_content_cue & ~has_boilerplate_cue)
    non_header_boilerplate = tree.nearest(
        has_boilerplate_cue & ~kind["header"] & ~cue["header"]
    )
    headline_scores = (
        4 * kind["title"]
        + 3 * (tree.below(forest.echoes) > 0)
        + 2 * (content_node > non_header_boilerplate)
        - 3 * link_density
    )
    headline_scores += (
        np.minimum(chars / 60, 1)
        + prose_ratio[tree.parent]
        - 3 * (non_header_boilerplate > content_node)
        - (boilerplate_node > content_node)
    )
    headline = tree.best(np.where(is_heading & (runs > 0), headline_scores, -99))
    is_aside = has_boilerplate_cue & ~tree.holds(headline)
    in_main_flow = tree.above(is_aside) == 0
    is_lead_candidate = is_text & in_main_flow & ~is_heading[element]
    lead = tree.best(
        is_lead_candidate
        * np.minimum(own_prose, LEAD_CHARS)
        * np.where(tree.nodes > headline, 4, 1)
    )
    densest = tree.best(direct_prose * in_main_flow)

    _, sibling_group, group_sizes = np.unique(
        tree.parent << 32 | forest.signature, return_inverse=True, return_counts=True
    )
    repeat_count = group_sizes[sibling_group]
    sibling_count = np.maximum(tree.children(np.ones(len(element)))[tree.parent], 1)
    group_prose_ratio = np.bincount(sibling_group, prose)[sibling_group] / np.maximum(
        prose[tree.parent], 1
    )
    following = np.minimum(tree.end, len(element) - 1)
    has_next = (tree.end < tree.end[tree.parent]) & ~tree.is_root
    next_sibling = np.where(has_next, following, tree.nodes)
    previous_sibling = tree.nodes.copy()
    previous_sibling[following[has_next]] = tree.nodes[has_next]

    link_run_ratio = tree.below(forest.links > own_prose) / np.maximum(runs, 1)
    subtree_features = [
        chars,
        link_density,
        link_run_ratio,
        prose_ratio,
        chars / np.maximum(runs, 1),
        tags,
        repeat_count,
    ]
    starts_with_heading = is_heading[tree.parent[first_run]]
    text_features = [
        forest.chars[first_run],
        forest.links[first_run] > 0,
        starts_with_heading,
        group_prose_ratio,
    ]
    repeated_block = tree.nearest((repeat_count > 1) & (tags > 1))
    branch = tree.nearest(tree.holds(lead)[tree.parent])
    lead_child_signature = np.zeros(len(element), np.int64)
    lead_child_signature[tree.parent[tree.holds(lead) & ~tree.is_root]] = (
        forest.signature[tree.holds(lead) & ~tree.is_root]
    )
    matches_lead = forest.signature == lead_child_signature[tree.parent]
    is_container = kind["box"] | kind["section"]

    features = [
        is_text,
        depth,
        chars,
        prose,
        runs,
        link_density,
        chars / np.maximum(tags, 1),
        in_main_flow,
    ]
    features += [
        tree.below(forest.stops) / np.maximum(chars, 1),
        tree.below(forest.echoes),
        prose[tree.root],
    ]
    features += [mask[element] for name, mask in kind.items() if name != "text"]
    features += [
        tree.above(mask)
        for mask in (*boilerplate_masks, kind["article"], kind["main"], cue["content"])
    ]
    features += [tree.above(kind[name]) for name in ("quote", "list", "table")]
    features += [
        tree.below(kind["article"])[tree.root],
        tree.below(kind["paragraph"]),
        tree.below(own_prose * in_main_flow),
    ]
    features += [
        content_node > boilerplate_node,
        tree.holds(headline)[content_node] & ~tree.is_root[content_node],
        kind["title"][headline],
    ]
    features += [
        tree.holds(headline)[boilerplate_node],
        tree.holds(lead)[boilerplate_node],
        prose_ratio[boilerplate_node],
    ]
    features += [
        sibling_count[element],
        (chars * sibling_count / np.maximum(chars[tree.parent], 1))[element],
        has_next[element],
    ]
    features += [
        matches_lead[branch],
        is_container[branch],
        is_container[tree.parent[branch]],
        is_container[repeated_block],
        tree.holds(lead)[repeated_block],
    ]
    features += [
        (direct_prose / np.maximum(direct_prose[densest], 1))[tree.parent[element]]
    ]
    has_weak_cue = np.any(weak_cues, axis=0)
    weak_cue_node = tree.nearest(has_weak_cue)
    is_anchor = is_heading | kind["section"] | (forest.slugged > 0)
    features += [
        tree.above(mask)
        for mask in (
            *weak_cues,
            has_weak_cue & is_anchor,
            has_weak_cue & ~is_anchor,
            forest.slugged,
        )
    ]
    features += [
        np.where(has_weak_cue, values, -1)[weak_cue_node]
        for values in (link_density, starts_with_heading)
    ]
    for context_node in (element, tree.parent[element], repeated_block, branch):
        features += [
            values[context_node] for values in (*subtree_features, *text_features)
        ]
    for context_node in (
        previous_sibling[element],
        next_sibling[element],
        tree.parent[branch],
    ):
        features += [
            chars[context_node],
            link_density[context_node],
            kind["paragraph"][context_node],
        ]
    link_prefix_sums = lengths_to_offsets(forest.links)
    for target in (headline, lead, densest):
        common_ancestor_depth = tree.above(tree.holds(target))
        features += [
            depth[element] - common_ancestor_depth,
            depth[target] - common_ancestor_depth,
            np.sign(tree.nodes - target),
        ]
        features += [abs(link_prefix_sums[:-1] - link_prefix_sums[target])]
    return np.array(features, np.float32)
