"""Feature extraction for DOM nodes: tags and attribute tokens, depth, subtree densities and sibling statistics."""

import numpy as np

from unspent.llm.arrays import lengths_to_offsets
from unspent.llm.dom import FLAGS, BOILERPLATE_FLAGS, Page, has_flag

# Groups of flags that a node inherits from its ancestors.
INHERITED_FLAG_GROUPS = (
    ("article",),
    ("content",),
    ("header", "masthead"),
    ("form",),
    ("navigation", "footer", "aside", "hidden"),
    ("discussion",),
)


def extract_node_features(pages: list[Page]) -> np.ndarray:
    """Return a feature matrix with one row per node across all pages."""
    nodes = _NodeBatch(pages)
    features = (
        _markup_features(nodes)
        | _position_features(nodes)
        | _density_features(nodes)
        | _sibling_features(nodes)
    )
    return np.array(list(features.values()), np.float32).T


class _NodeBatch:
    """The nodes of several pages flattened into one index space, with statistics shared between features.

    `chars` counts the characters in a subtree, `plain` excludes link text, and `trusted` also excludes text flagged
    as boilerplate. A node's `block` is its outermost ancestor that contains no other text.
    """

    def __init__(self, pages: list[Page]):
        self.pages = pages
        node_counts = [len(page.parents) for page in pages]
        self.root = np.repeat(lengths_to_offsets(node_counts)[:-1], node_counts)
        self.number = np.arange(len(self.root))
        self.parent, self.end = (
            self.joined("parents") + self.root,
            self.joined("ends") + self.root,
        )
        self.flags, self.is_root = self.joined("flags"), self.number == self.root
        self.is_text, self.is_title = has_flag(self.flags, "text"), has_flag(
            self.flags, "title"
        )

        node_chars = self.of_texts(lambda text: len(text.strip()))
        non_link_chars = np.maximum(node_chars - self.joined("link_chars"), 0)
        self.chars, self.plain, self.runs = map(
            self.in_subtree, (node_chars, non_link_chars, self.is_text)
        )
        # Ignore boilerplate flags (e.g. a form, or "sidebar-left") on elements that contain the headline or all text.
        contains_headline = self.in_subtree(has_flag(self.flags, "title", "main")) > 0
        contains_all_text = (self.chars == self.chars[self.root]) & (self.runs > 2)
        self.suspicion = self.on_path(
            has_flag(self.flags, *BOILERPLATE_FLAGS)
            & ~contains_headline
            & ~contains_all_text
        )
        self.own_trusted = non_link_chars * (self.suspicion == 0)
        self.trusted = self.in_subtree(self.own_trusted)

        is_wrapped = (self.runs[self.parent] == self.runs) & (self.parent != self.root)
        self.wrapper = self.block = np.where(is_wrapped, self.parent, self.number)
        while (self.block != self.block[self.block]).any():
            self.block = self.block[self.block]
        self.container = self.parent[self.block]

    def joined(self, attribute: str) -> np.ndarray:
        return np.array(
            [value for page in self.pages for value in getattr(page, attribute)]
        )

    def of_texts(self, metric_fn) -> np.ndarray:
        """Apply `metric_fn` to each text run. Element nodes get 0."""
        values = np.zeros_like(self.number)
        values[self.is_text] = [
            metric_fn(text) for page in self.pages for text in page.texts.values()
        ]
        return values

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def in_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's children."""
        return np.bincount(self.parent, values * ~self.is_root, len(values))

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the nodes that precede each node in its page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]


def _markup_features(nodes: _NodeBatch) -> dict[str, np.ndarray]:
    flags = nodes.flags | nodes.flags[nodes.wrapper] * nodes.is_text
    inherited_flags = nodes.joined("inherited")
    is_article = has_flag(nodes.flags, "article", "main") & (nodes.suspicion == 0)
    article_counts = nodes.in_subtree(is_article)
    return {
        **{f"is_{name}": has_flag(flags, name) for name in FLAGS},
        **{
            f"within_{names[0]}": has_flag(inherited_flags, *names)
            for names in INHERITED_FLAG_GROUPS
        },
        "surroundings_above": nodes.suspicion,
        "articles_above": nodes.on_path(is_article),
        "articles_below": article_counts,
        "page_has_article": article_counts[nodes.root] > 0,
    }


def _position_features(nodes: _NodeBatch) -> dict[str, np.ndarray]:
    title_counts = nodes.in_subtree(nodes.is_title)
    return {
        "depth": nodes.joined("depths"),
        "depth_away_from_title": nodes.on_path(
            (title_counts == 0) & (nodes.block == nodes.number) & ~nodes.is_root
        ),
        "titles": title_counts,
        "titles_in_container": title_counts[nodes.container],
        "titles_in_page": title_counts[nodes.root],
        "titles_so_far": nodes.before(nodes.is_title) + nodes.is_title,
        "trusted_share_before": _share(
            nodes.before(nodes.own_trusted), nodes.trusted[nodes.root]
        ),
    }


def _density_features(nodes: _NodeBatch) -> dict[str, np.ndarray]:
    tag_counts = (
        nodes.end - nodes.number + nodes.in_subtree(nodes.joined("inline_tags"))
    )
    # Prose is the text in an element's children that have a single text run each, such as an article's paragraphs.
    prose_chars = nodes.in_children(nodes.trusted * (nodes.runs == 1))
    max_prose_chars = np.maximum.reduceat(prose_chars, np.flatnonzero(nodes.is_root))[
        np.cumsum(nodes.is_root) - 1
    ]
    node_features = {
        "chars_per_run": _share(nodes.chars, nodes.runs),
        "link_density": _share(nodes.chars - nodes.plain, nodes.chars),
        "controls_per_run": _share(
            nodes.in_subtree(nodes.joined("controls")), nodes.runs
        )[nodes.block],
        "trusted_share": _share(nodes.trusted, nodes.trusted[nodes.root]),
        "prose_share": _share(prose_chars, max_prose_chars),
    }
    return {
        **node_features,
        **{
            f"container_{name}": values[nodes.container]
            for name, values in node_features.items()
        },
        "chars": nodes.chars,
        "runs": nodes.runs,
        "runs_in_page": nodes.runs[nodes.root],
        "chars_per_tag": _share(nodes.chars, tag_counts),
        "stops_per_run": _share(
            nodes.in_subtree(nodes.of_texts(lambda text: sum(map(text.count, ".。")))),
            nodes.runs,
        ),
        "within_most_prose": nodes.on_path(
            (prose_chars == max_prose_chars) & (nodes.runs > 1) & ~nodes.is_root
        ),
    }


def _sibling_features(nodes: _NodeBatch) -> dict[str, np.ndarray]:
    name_to_id = {}
    name_ids = np.array(
        [
            name_to_id.setdefault(name, len(name_to_id))
            for page in nodes.pages
            for name in page.names
        ]
    )
    sibling_group_ids = np.unique_inverse(
        nodes.parent * len(name_to_id) + name_ids
    ).inverse_indices
    same_name_counts = np.bincount(sibling_group_ids)[sibling_group_ids]
    child_counts = nodes.in_children(nodes.chars > 0)
    max_child_chars = np.zeros_like(nodes.plain)
    np.maximum.at(max_child_chars, nodes.parent, nodes.plain * ~nodes.is_root)
    return {
        "children": child_counts,
        "siblings": child_counts[nodes.container],
        "siblings_named_alike": same_name_counts[nodes.block],
        "repeated_structures_above": nodes.on_path(
            (same_name_counts > 1) & (nodes.runs > 1)
        ),
        "share_among_siblings": _share(nodes.plain, nodes.plain[nodes.container]),
        "size_against_largest_sibling": _share(
            nodes.plain, max_child_chars[nodes.container]
        ),
    }


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
