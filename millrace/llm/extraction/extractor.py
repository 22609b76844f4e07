"""Train the DOM node classifier and use it to extract main text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm import samples
from millrace.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from millrace.llm.extraction.dom import BOILERPLATE_HINTS, KIND, Forest
from millrace.llm.extraction.features import feature_matrix
from millrace.llm.extraction.layouts import compose_page
from millrace.llm.kernels import slice_batches, with_kernel_columns
from millrace.llm.texts import list_array, mix64

NODES_PER_PAGE = 60
_PLAIN_KINDS = [
    KIND[name]
    for name in ("text", "article", "title", "heading", "paragraph", "insert")
]


def generate_synthetic_pages(spark: SparkSession, count: int = 2500) -> DataFrame:
    """Generate ``count`` pages from `layouts`, with ``html`` and ``main_text`` columns."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(zip(*map(compose_page, batch["id"].to_pylist()))),
                ["html", "main_text"],
            )

    return spark.range(count).mapInArrow(
        generate_pages, "html string, main_text string"
    )


def _extract_article_text(pages: pa.Array) -> dict:
    forest = Forest(pages.to_pylist())
    nodes = forest.nodes
    is_article = forest.nodes.kind == KIND["article"]
    in_article = forest.path_maxima(is_article)
    prose = nodes.chars - nodes.link_chars
    ambiguous = (
        ~np.isin(nodes.kind, _PLAIN_KINDS)
        | (nodes.hints & BOILERPLATE_HINTS > 0)
        | (2 * prose < nodes.chars)
    )
    masks = (
        is_article,
        in_article & ambiguous,
        in_article & (nodes.kind == KIND["title"]),
    )
    n_articles, n_ambiguous, n_titles = (
        np.bincount(forest.page, mask) for mask in masks
    )
    is_plain = (n_articles == 1) & (n_ambiguous == 0) & (n_titles == 1)
    return {
        "main_text": [
            text if plain else None
            for text, plain in zip(forest.joined_texts(in_article), is_plain)
        ]
    }


def weakly_labelled_pages(pages: DataFrame, sample_size: int = 400) -> DataFrame:
    """Sample pages and return ``html`` and ``main_text`` for those whose markup clearly identifies the main text.

    These pages have exactly one ``article`` element, containing one title and only headings, paragraphs and quotations.
    """
    keyed = pages.select(
        (samples.draw("html") * pages.count()).alias("place"),
        F.make_valid_utf8("html").alias("html"),
    )
    labelled = with_kernel_columns(
        samples.bottom_k_sample(keyed, sample_size),
        _extract_article_text,
        "main_text string",
        "html",
    )
    return labelled.select("html", "main_text").where(F.isnotnull("main_text"))


def fit_extractor(labelled: DataFrame, max_nodes: int = 150_000) -> BoostedTrees:
    """Train a model on ``html`` and ``main_text`` (one block per line) to predict which nodes contain main text.

    Pages are parsed on the executors. Each contributes at most about `NODES_PER_PAGE` nodes, and the model is fitted
    on a sample of up to ``max_nodes`` of those.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            forest, lines = (
                Forest(batch["html"].to_pylist()),
                batch["lines"].to_pylist(),
            )
            lines, is_main = list(map(set, lines)), np.zeros(len(forest.page), bool)
            is_main[
                [
                    node
                    for node, text in forest.texts.items()
                    if text and text in lines[forest.page[node]]
                ]
            ] = True
            labels, has_text = (
                forest.subtree_sums(np.column_stack([is_main, forest.nodes.chars])) > 0
            ).T
            node_offsets = np.arange(len(labels)) - forest.roots[forest.page]
            draws = (
                mix64(
                    (batch["seed"].to_numpy()[forest.page] + node_offsets).view(
                        np.uint64
                    )
                )
                / 2.0**64
            )
            sample_keys = draws * np.bincount(forest.page, has_text)[forest.page]
            is_sampled = has_text & (sample_keys < NODES_PER_PAGE)
            rows = feature_matrix(forest).T[is_sampled]
            features = list_array(
                rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
            )
            yield pa.record_batch(
                {
                    "place": sample_keys[is_sampled],
                    "features": features,
                    "label": labels[is_sampled],
                }
            )

    pages = labelled.dropna(subset=["html", "main_text"]).select(
        F.make_valid_utf8("html").alias("html"),
        F.split("main_text", "\n").alias("lines"),
        F.xxhash64("html").alias("seed"),
    )
    with storage.scratch(labelled.sparkSession) as stage:
        nodes = stage(
            pages.mapInArrow(
                build_examples, "place double, features array<float>, label boolean"
            )
        )
        downsampled = nodes.where(samples.draw("place") * nodes.count() < max_nodes)
        sample = downsampled.toArrow().sort_by("place")[:max_nodes]
    if not len(sample):
        raise ValueError("there is no labelled page with any text to learn from")
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return fit_boosted_trees(np.ascontiguousarray(matrix.T), sample["label"].to_numpy())


def default_extractor(pages: DataFrame) -> BoostedTrees:
    """Train a model for an unlabelled crawl, using synthetic pages and weakly labelled pages from the crawl."""
    return fit_extractor(
        generate_synthetic_pages(pages.sparkSession).union(weakly_labelled_pages(pages))
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that satisfies the tree constraints.

    A selected node requires a selected parent, and a selected element requires at least one selected child. The
    bottom-up pass computes each node's gain given the best selection in its subtree. The top-down pass selects nodes
    with positive gain, falling back to the highest-gain child when a selected parent would otherwise have none.
    """
    parent = forest.nodes.parent
    is_leaf = forest.nodes.chars > 0
    gains = log_odds.astype(np.float64)
    best_child = np.where(is_leaf, 0, -np.inf)
    for level in reversed(forest.levels):
        gains[level] += np.minimum(best_child[level], 0)
        np.add.at(gains, parent[level], np.maximum(gains[level], 0))
        np.maximum.at(best_child, parent[level], gains[level])
    selected = (forest.nodes.depth == 0) & (gains + np.minimum(best_child, 0) > 0)
    for level in forest.levels:
        selected[level] = selected[parent[level]] & (
            (gains[level] > 0) | (gains[level] == best_child[parent[level]])
        )
    return selected


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text of each full ``html`` page, one block per line in document order.

    The text is empty if the page is null, empty or has no main text. Malformed markup is parsed on a best-effort basis.
    No shuffle is required.
    """

    def extract(column: pa.Array) -> dict:
        forest = Forest(column.to_pylist())
        return {
            "text": forest.joined_texts(
                decode(forest, model.log_odds(feature_matrix(forest)))
            )
        }

    return with_kernel_columns(pages, extract, "text string", F.make_valid_utf8("html"))
