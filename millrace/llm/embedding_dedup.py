"""Near-duplicate detection for embeddings by cosine similarity, using `binary_codes`.

Identical vectors are deduplicated first. Each label's vectors are then assigned to LSH buckets (``cells``), one per
band of their codes, with the band width chosen to minimize cost. Each bucket is split into tiles of bounded size.
Within a tile, every cosine is estimated from the codes, and only pairs whose upper confidence bound reaches the
threshold are recomputed exactly. A tile emits link counts and one edge per vector, never the full set of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.numbers import total
from millrace.llm.binary_codes import MAX_BAND_BITS, BinaryEncoder, normalize_rows
from millrace.operators.graphs import connected_components
from millrace.operators.lookups import Lookup

# Costs of shuffling one vector and of starting one tile, relative to estimating one pair's similarity.
ROW_COST, TILE_COST = 1000, 100_000
PAIRS_PER_BATCH = 4096
ROUNDING_TOLERANCE = 1e-4


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of unit vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, normalize_rows(
            vectors.take(rows).flatten().to_numpy().reshape(-1, dimension)
        )


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components joined by ``edges`` and return each vector's root, the lowest index in its component."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


@dataclass(frozen=True)
class SimilaritySearch:
    """Similarity search parameters, with the methods that run the search on executors.

    Pairs below ``threshold`` are never linked. A pair exactly at the threshold is missed by banding with probability
    ``miss_rate``, and is also missed if its estimate is more than ``confidence`` standard deviations too low. More
    similar pairs are missed far less often. By default the two probabilities are about equal, so recall is comparable
    for small labels and for labels large enough to use banding.
    """

    threshold: float = 0.93
    confidence: float = 5.0
    miss_rate: float = 2.8e-7
    tile_rows: int = 2048
    _coders: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _layouts: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def _coder(self, dimension: int) -> BinaryEncoder:
        if dimension not in self._coders:
            self._coders[dimension] = BinaryEncoder(dimension)
        return self._coders[dimension]

    def layout(self, dimension: int, scale: int) -> tuple[int, int]:
        """Return the lowest-cost (bits per band, number of bands) for a label with about ``2 ** scale`` vectors."""

        def estimate_cost(layout: tuple[int, int]) -> float:
            n_rows = 2.0 ** max(scale - layout[0], 0)
            n_blocks = math.ceil(n_rows / self.tile_rows)
            return layout[1] * (
                ROW_COST * n_blocks
                + TILE_COST * math.comb(n_blocks + 1, 2) / n_rows
                + n_rows / 2
            )

        if (dimension, scale) not in self._layouts:
            encoder = self._coder(dimension)
            widths = range(min(scale, MAX_BAND_BITS) + 1)
            layouts = [
                (bits, encoder.bands_needed(bits, self.threshold, self.miss_rate))
                for bits in widths
            ]
            self._layouts[dimension, scale] = min(
                (layout for layout in layouts if layout[1]), key=estimate_cost
            )
        return self._layouts[dimension, scale]

    def encode(self, vectors: pa.Array, scales: pa.Array) -> pa.Array:
        """Return each vector's binary ``code``, correction ``factor`` and LSH bucket keys (``cells``)."""
        encoded = [None] * len(vectors)
        scales = scales.to_numpy()
        for rows, unit_vectors in _group_by_dimension(vectors):
            encoder = self._coder(unit_vectors.shape[1])
            for scale in np.unique(scales[rows]).tolist():
                codes, factors = encoder.encode(unit_vectors[scales[rows] == scale])
                band_keys = encoder.band_keys(
                    codes, *self.layout(unit_vectors.shape[1], scale)
                )
                for row, code, factor, row_keys in zip(
                    rows[scales[rows] == scale], codes, factors, band_keys
                ):
                    encoded[row] = code.tobytes(), factor, row_keys
        return pa.array(
            encoded,
            pa.struct(
                {
                    "code": pa.binary(),
                    "factor": pa.float64(),
                    "cells": pa.list_(pa.int64()),
                }
            ),
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """For each linked vector in a tile, return its number of linked rows and the lowest node in its component."""
        # Input order is non-deterministic, so sort to make task retries produce the same result.
        tile = tile.sort_by("node")
        ((_, unit_vectors),) = _group_by_dimension(tile["vector"].combine_chunks())
        encoder, (band, scale) = self._coder(unit_vectors.shape[1]), (
            tile[col][0].as_py() for col in ("band", "scale")
        )
        nodes, copies, factors, block = (
            tile[col].to_numpy() for col in ("node", "copies", "factor", "block")
        )
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
        )

        earlier_band_keys = encoder.band_keys(
            codes, self.layout(unit_vectors.shape[1], scale)[0], band
        )
        cutoffs = (
            self.threshold
            - self.confidence * encoder.deviations(factors, self.threshold)
            - ROUNDING_TOLERANCE
        )
        candidates = (
            encoder.estimates(codes[left], factors[left], unit_vectors[right])
            >= cutoffs[left, None]
        )
        candidates = np.flatnonzero(
            np.triu(candidates, 1) if np.array_equal(left, right) else candidates
        )

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for start in range(0, len(candidates), PAIRS_PER_BATCH):
            rows, columns = np.divmod(
                candidates[start : start + PAIRS_PER_BATCH], len(right)
            )
            src, dst = pairs = np.stack([left[rows], right[columns]])
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[src], unit_vectors[dst])
                >= self.threshold
            )
            # Skip pairs that also collide in an earlier band, since they are counted there.
            edges = pairs[
                :,
                is_similar
                & (earlier_band_keys[src] != earlier_band_keys[dst]).all(axis=1),
            ]
            np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
            roots = _merge_components(roots, edges)
        return pa.table(
            {"node": nodes, "links": link_counts, "mate": nodes[roots]}
        ).filter(link_counts > 0)


def _find_edges_by_tile(
    nodes: DataFrame, search: SimilaritySearch, stage: storage.Stage
) -> DataFrame:
    """Hash-partition each bucket's vectors into blocks and compare each pair of blocks as one tile."""
    bucket = F.struct("kind", "band", "key").alias("cell")
    members = nodes.select(
        "node", "kind", F.posexplode("cells").alias("band", "key")
    ).select("node", bucket)
    bucket_sizes = stage(members.groupBy("cell").count().where("count > 1"))
    n_blocks = F.ceil(F.col("count") / search.tile_rows)
    block = F.pmod(F.xxhash64("node"), n_blocks)
    partner = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    paired = members.join(bucket_sizes, "cell").select(
        "node", "cell", block.alias("block"), partner.alias("partner")
    )
    cols = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
        "band": F.col("cell.band"),
    }
    tiles = paired.withColumns(cols).join(
        nodes.select("node", "copies", "scale", "vector", "code", "factor"), "node"
    )
    edge_schema = "node long, links long, mate long"
    return tiles.groupBy("cell", "left", "right").applyInArrow(
        lambda tile: search.link(tile), edge_schema
    )


def cosine_classes(
    vectors: DataFrame, search: SimilaritySearch = SimilaritySearch()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension, and their double-precision cosine similarity reaches
    the threshold. The component ID is the minimum ID in the connected component, and rows with that ID are kept. A row
    has no links if its label or vector is null, or the vector is zero or has a null or non-finite element. Duplicate
    rows link to each other. A row with a null ID links normally, but never supplies a component ID and is not kept.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(salt), "label", vector).alias(salt)
            for salt in ("high", "low")
        )
    )
    group = F.struct("label", F.size(vector).alias("dimension")).alias("kind")
    rows = vectors.select(
        "vec_id",
        group,
        vector.alias("vector"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )

    with storage.scratch(vectors.sparkSession) as write:
        stage = storage.make_sized_stage(
            rows.agg(total("kind.dimension")).first()[0], write
        )
        grouped = rows.where(F.isnotnull("fingerprint")).groupBy(
            "fingerprint", "kind", "vector"
        )
        distinct = stage(
            grouped.agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        )
        scales = Lookup.of(
            distinct.groupBy("kind").agg(
                F.round(F.log2(F.count("*"))).cast("int").alias("scale")
            )
        )
        encode = F.arrow_udf(
            search.encode, "code binary, factor double, cells array<long>"
        )
        encoded = scales.attach(distinct, ["kind"], ["fingerprint"]).withColumn(
            "coded", encode("vector", "scale")
        )
        nodes = write(
            encoded.select(
                "*", "coded.*", F.monotonically_increasing_id().alias("node")
            ).drop("coded")
        )

        edges = stage(_find_edges_by_tile(nodes, search, stage))
        roots = connected_components(edges.selectExpr("node AS src", "mate AS dst"))
        linked_nodes = (
            edges.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node")
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        members = nodes.join(linked_nodes, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        members = stage(
            members.select("fingerprint", "least", "root", n_links).where("n_links > 0")
        )
        component_ids = stage(
            members.groupBy("root").agg(F.min("least").alias("component_id"))
        )
        components = Lookup.of(
            members.join(component_ids, "root").select(
                "fingerprint", "n_links", "component_id"
            )
        )

    component_id = F.coalesce("component_id", "vec_id")
    return components.attach(
        rows.select("vec_id", "fingerprint"), ["fingerprint"], ["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
