"""Classifier features for a DOM node, derived from its kind, hints, subtree, ancestors and siblings."""

import numpy as np

from millrace.llm.extraction.dom import BOILERPLATE_HINTS, HINT, KIND, Forest


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _group_maxima(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value in each element's group."""
    maxima = np.zeros(len(groups))
    np.maximum.at(maxima, groups, values)
    return maxima[groups]


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per node."""
    nodes, n_nodes = forest.nodes, len(forest.page)
    parent = nodes.parent
    root = forest.roots[forest.page]
    is_child = nodes.depth > 0
    is_kind = {name: nodes.kind == kind_id for name, kind_id in KIND.items()}
    is_boilerplate = nodes.hints & BOILERPLATE_HINTS > 0
    is_content = nodes.hints == HINT["content"]

    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_child, n_nodes)[parent]

    def sum_preceding_in_page(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[root]

    stats = [
        nodes.chars,
        nodes.link_chars,
        nodes.hinted_chars,
        nodes.stops,
        nodes.tags,
        nodes.controls,
        nodes.chars > 0,
    ]
    stats += [
        is_kind["title"],
        is_kind["heading"],
        is_kind["article"] | is_kind["main"],
    ]
    sums = forest.subtree_sums(np.column_stack(stats))
    (
        chars,
        link_chars,
        hinted_chars,
        punctuation,
        tags,
        controls,
        blocks,
        titles,
        headings,
        articles,
    ) = sums.T
    prose = chars - link_chars
    # Length of the non-link text directly in an element or its child paragraphs. The article usually has the most.
    body = np.bincount(
        parent,
        prose
        * (is_kind["paragraph"] | is_kind["text"] & ~is_kind["paragraph"][parent]),
        n_nodes,
    )
    body_share = _ratio(body, _group_maxima(root, body))
    signatures = (parent * 2 ** len(HINT) + nodes.hints) * len(KIND) + nodes.kind
    _, signature_ids, signature_counts = np.unique(
        signatures, return_inverse=True, return_counts=True
    )

    subtree = {
        "chars": chars,
        "blocks": blocks,
        "text_density": _ratio(chars, tags),
        "block_length": _ratio(chars, blocks),
        "link_density": _ratio(link_chars, chars),
        "hinted_density": _ratio(hinted_chars, chars),
        "stop_density": _ratio(punctuation, chars),
        "page_share": _ratio(prose, prose[root]),
        "body_share": body_share,
        "controls": controls,
        "titles": titles,
        "headings": headings,
        "articles": articles,
    }
    siblings = {
        "siblings": sum_over_siblings(chars > 0),
        "alike_siblings": signature_counts[signature_ids],
        "paragraph_siblings": sum_over_siblings(is_kind["paragraph"]),
        "sibling_share": _ratio(prose, _group_maxima(parent, prose * is_child)),
    }
    flags = {
        "article": is_kind["article"],
        "main": is_kind["main"] | is_content,
        "periphery": is_kind["periphery"],
        "form": is_kind["form"] & (titles == 0),
        "clutter": is_boilerplate,
        "header": is_kind["header"] | (nodes.hints & HINT["header"] > 0),
        "title": titles > 0,
        "body": forest.subtree_sums(body_share == 1) > 0,
    }
    # 1-based depth of the nearest ancestor (or the node itself) with each flag set.
    nearest = dict(
        zip(
            flags,
            forest.path_maxima(
                np.column_stack(list(flags.values())) * (nodes.depth + 1)[:, None]
            ).T,
        )
    )
    ancestors = {
        f"below_{name}": np.where(depth, nodes.depth + 1 - depth, 99)
        for name, depth in nearest.items()
    }
    content_depth = np.maximum(nearest["article"], nearest["main"])
    boilerplate_depth = np.maximum(nearest["periphery"], nearest["clutter"])
    position = {
        "depth": nodes.depth,
        "clutter_is_nearer": np.sign(boilerplate_depth - content_depth),
        "prose_before": _ratio(
            sum_preceding_in_page(nodes.chars - nodes.link_chars), prose[root]
        ),
        "titles_before": sum_preceding_in_page(is_kind["title"]),
        "page_titles": titles[root],
        "page_articles": articles[root],
        "beside_article": (articles[root] > 0) & (articles == 0) & (content_depth == 0),
        "title_is_deeper": _group_maxima(root, nearest["title"]) - nearest["title"],
        "body_is_deeper": _group_maxima(root, nearest["body"]) - nearest["body"],
    }
    hints = {
        "clutter": is_boilerplate,
        **{f"hints_{name}": nodes.hints & bit > 0 for name, bit in HINT.items()},
    }
    base_features = is_kind | hints | subtree | siblings
    inherited = (
        "box",
        "cell",
        "blocks",
        "link_density",
        "page_share",
        "body_share",
        "alike_siblings",
    )
    return (
        base_features
        | ancestors
        | position
        | {f"parent_{name}": base_features[name][parent] for name in inherited}
    )


def feature_matrix(forest: Forest) -> np.ndarray:
    """Return the features as a matrix of shape (n_features, n_nodes)."""
    return np.array(list(node_features(forest).values()), np.float32)
