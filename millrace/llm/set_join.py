"""An exact, size-aware Jaccard similarity self-join that returns similar pairs of sets or just their clusters.

Elements are sorted by ascending global frequency. Two similar sets must then share one element in their prefixes, and
two if the prefixes are extended by one position. Small sets enumerate the element pairs in that prefix and join on
them. Large sets would produce too many pairs, so they probe the posting lists of single elements instead. The size
boundary is chosen to minimize the estimated cost (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018).

A group of near-duplicates produces posting lists in which almost every pair matches, so each list is processed in two
passes. The first compares each set with the list's leader, which clusters such groups in linear time. The second
compares sets that are still in different clusters, using a bitmap per set to prune groups that fall just below the
threshold (Sandes et al., "Bitmap filter", 2020). No pair that would change a cluster is skipped.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.numbers import total
from millrace.operators.graphs import connected_components

# Approximate cost of shuffling one posting, relative to scanning one.
POSTING_COST = 50
SIZE_BUCKETS_PER_DOUBLING = 8
TILE_ROWS = 1000
LONG_POSTING_LIST_SIZE = 20
BITMAP_WORDS = 16


def _size(elements: Column | str) -> Column:
    return F.size(elements).cast("long")


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return overlap >= _ceil_fraction(size + other_size, threshold / (1 + threshold))


def _parity_bitmaps(elements: pa.Array) -> pa.Array:
    """Build a bitmap per set, flipping one bit per element so Hamming distance never exceeds symmetric difference size."""
    bitmaps = np.zeros(len(elements) * BITMAP_WORDS, np.int64)
    word_indices, bit_indices = np.divmod(
        elements.flatten().to_numpy() % (64 * BITMAP_WORDS), 64
    )
    offsets = np.arange(0, len(bitmaps) + 1, BITMAP_WORDS, np.int32)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(offsets[:-1], elements.value_lengths()) + word_indices,
        1 << bit_indices,
    )
    return pa.ListArray.from_arrays(offsets, bitmaps)


def _overlap_upper_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the overlap of two sets, assuming this is their first shared posting list."""
    hamming_distance = sum(
        F.bit_count(one.bitmap[i].bitwiseXOR(other.bitmap[i]))
        for i in range(BITMAP_WORDS)
    )
    bitmap_bound = F.shiftright(
        one.size - one.private + other.size - other.private - hamming_distance, 1
    )
    return F.least(one.reach, other.reach, bitmap_bound)


def build_prefixes(
    sets: DataFrame, threshold: Fraction, stage: storage.Stage
) -> DataFrame:
    """Compute each set's ``size``, ``private`` element count, and the ``prefix`` and ``bitmap`` of its shared elements.

    The prefix is long enough to contain the two rarest elements shared with any similar set. Private elements occur
    in no other set; sets with too many of them cannot meet the threshold and are dropped.
    """
    size = F.col("size")
    exploded = sets.select(
        "set_id",
        _size("elements").alias("size"),
        F.explode("elements").alias("element"),
    )
    # Stage the frequencies so they are a plain join input and AQE can split partitions skewed by frequent elements.
    frequencies = stage(
        exploded.groupBy("element")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    sorted_elements = F.sort_array(
        F.collect_list(F.struct("frequency", "element"))
    ).alias("shared")
    sorted_sets = (
        exploded.join(frequencies, "element")
        .groupBy("set_id", "size")
        .agg(sorted_elements)
    )
    overlap_slack = F.size("shared") - _ceil_fraction(size, threshold)
    prefix = F.slice("shared", 1, (overlap_slack + 2).cast("int")).alias("prefix")
    bitmap = F.arrow_udf(_parity_bitmaps, "array<long>")("shared.element").alias(
        "bitmap"
    )
    return sorted_sets.where(overlap_slack >= 0).select(
        "set_id", size, (size - F.size("shared")).alias("private"), prefix, bitmap
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the maximum set size for pair signatures, minimizing the estimated cost to write and scan postings."""

    def power_sum(power: int) -> Column:
        return F.aggregate(
            "prefix.frequency",
            F.lit(0.0),
            lambda acc, frequency: acc + F.pow(frequency, power),
        )

    prefix_length = F.size("prefix").cast("double")
    bucket_stats = prefixes.groupBy(
        F.ceil(F.log2("size") * SIZE_BUCKETS_PER_DOUBLING)
    ).agg(
        F.max("size"),
        F.count("*"),
        F.sum(
            POSTING_COST * (prefix_length - 1)
            + power_sum(1)
            - F.element_at("prefix", -1).frequency
        ),
        F.sum(POSTING_COST * prefix_length * (prefix_length - 1) / 2),
        F.sum((F.pow(power_sum(1), 2) - power_sum(2)) / 2),
    )
    if not (bucket_stats := sorted(bucket_stats.collect())):
        return 0
    _, max_sizes, set_counts, list_cost, pair_cost, frequency_products = np.array(
        bucket_stats, float
    ).T
    savings = np.cumsum(list_cost - pair_cost - frequency_products / set_counts.sum())
    return int(max_sizes[savings.argmax()]) if savings.max() > 0 else 0


def build_postings(
    prefixes: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Build one posting per set and ``signature``: an element pair for small sets, a single element for large sets.

    ``reach`` is the maximum overlap with another set if this is their first shared signature. ``scans`` marks postings
    that probe the list for sets of equal or smaller size; small sets are added to single-element lists only to be probed.
    """
    size = F.col("size")
    is_small = F.col("size") <= boundary
    prefix_elements = prefixes.select(
        "*", F.posexplode("prefix.element").alias("place", "element")
    )
    common_columns = "set_id", "size", (F.col("private") / size).alias("oddness")
    remaining = size - F.col("private") - F.col("place")

    # A set small enough to match on a single shared element may have no pair signature to join on.
    probes_by_element = ~is_small | (_ceil_fraction(size, threshold) < 2)
    is_indexed = probes_by_element | (
        size >= _ceil_fraction(F.lit(boundary + 1).cast("long"), threshold)
    )
    element_postings = prefix_elements.where(
        is_indexed & (remaining >= _ceil_fraction(size, threshold))
    ).select(
        *common_columns,
        F.col("element").alias("signature"),
        remaining.alias("reach"),
        probes_by_element.alias("scans"),
    )
    second_elements = F.posexplode(
        F.slice("prefix.element", F.col("place") + 2, F.size("prefix"))
    ).alias("gap", "second")
    pairs = prefix_elements.where(is_small).select("*", second_elements)
    return element_postings.union(
        pairs.select(
            *common_columns,
            F.xxhash64("element", "second"),
            remaining - F.col("gap"),
            F.lit(True),
        )
    )


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with its most frequent leader other than itself, and with the leaders of its long posting lists."""
    leader_counts = postings.where("leader != set_id").groupBy("set_id", "leader")
    leader_counts = leader_counts.agg(
        F.count("*").alias("lists"),
        F.bool_or(F.col("sets") >= LONG_POSTING_LIST_SIZE).alias("crowded"),
    )
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("lists"), "leader")
    )
    return (
        leader_counts.withColumn("rank", rank)
        .where("rank = 1 OR crowded")
        .selectExpr("set_id AS src", "leader AS dst")
    )


def _pending_postings(
    postings: DataFrame, clusters: DataFrame, threshold: Fraction, stage: storage.Stage
) -> DataFrame:
    """Return the postings left to compare, flagged as index side (``found``), probe side (``seeker``) or both.

    To skip comparisons within the leader's cluster, each posting list is split into two blocks by ``lane``. One indexes
    the leader's cluster and is probed only by the remaining sets; the other indexes those remaining sets. ``row`` and
    ``column`` hold the dimensions of a block's tile grid, with `TILE_ROWS` postings per tile side.
    """

    def with_cluster(df: DataFrame, id_col: str, cluster_col: str) -> DataFrame:
        return df.join(clusters.toDF(id_col, cluster_col), id_col, "left").withColumn(
            cluster_col, F.coalesce(cluster_col, id_col)
        )

    def count_tiles(role: str) -> Column:
        return F.ceil(F.count_if(role) / TILE_ROWS)

    size = F.col("size")
    in_leader_cluster = F.col("class") == F.col("leader_class")
    is_leader_block = F.col("lane")
    blocks = with_cluster(
        with_cluster(postings, "leader", "leader_class"), "set_id", "class"
    )
    blocks = blocks.withColumn(
        "lane", F.explode(F.array(F.lit(True), F.lit(False)))
    ).withColumns(
        {
            "found": (is_leader_block == in_leader_cluster)
            & _meets_threshold(F.col("reach"), size, size, threshold),
            "seeker": F.col("scans") & ~(is_leader_block & in_leader_cluster),
        }
    )
    blocks = stage(
        blocks.where("found OR seeker").drop("leader", "leader_class", "scans", "sets")
    )
    tile_counts = blocks.groupBy("signature", "lane").agg(
        count_tiles("found").alias("row"), count_tiles("seeker").alias("column")
    )
    return blocks.join(
        stage(tile_counts.where((F.col("row") > 0) & (F.col("column") > 0))),
        ["signature", "lane"],
    )


def _remaining_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the cross-cluster pairs within each block that pass the size, position and bitmap filters."""

    def build_join_side(role: str, salt_axis: str, replicate_axis: str) -> DataFrame:
        return blocks.where(role).select(
            "signature",
            "lane",
            F.pmod(F.xxhash64("set_id"), salt_axis).alias(salt_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
            F.struct("set_id", "size", "private", "reach", "bitmap", "class").alias(
                role
            ),
        )

    indexed, probe = F.col("found"), F.col("seeker")
    candidates = build_join_side("seeker", "column", "row").join(
        build_join_side("found", "row", "column"),
        ["signature", "lane", "row", "column"],
    )
    is_ordered = (indexed.size < probe.size) | (
        (indexed.size == probe.size) & (indexed.set_id < probe.set_id)
    )
    may_match = _meets_threshold(
        _overlap_upper_bound(indexed, probe), indexed.size, probe.size, threshold
    )
    candidates = candidates.where(
        (indexed["class"] != probe["class"]) & is_ordered & may_match
    )
    return candidates.select(
        indexed.set_id.alias("src"), probe.set_id.alias("dst")
    ).distinct()


def _links(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    sets = sets.select("set_id", "elements")
    joined = pairs.join(sets.toDF("src", "one"), "src").join(
        sets.toDF("dst", "other"), "dst"
    )
    overlap = _size(F.array_intersect("one", "other"))
    jaccard = (overlap / (_size("one") + _size("other") - overlap)).alias("jaccard")
    return joined.where(
        _meets_threshold(overlap, _size("one"), _size("other"), threshold)
    ).select("src", "dst", jaccard)


class _PrefixIndex:
    """A staged inverted index over set prefixes. ``lists`` holds the posting lists with more than one entry."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        boundary: int | None,
        base_stage: storage.Stage,
    ):
        self.stage = storage.make_sized_stage(
            sets.agg(total(_size("elements"))).first()[0], base_stage
        )
        self._threshold, self._prefixes = threshold, self.stage(
            build_prefixes(sets, threshold, self.stage)
        )
        boundary = (
            choose_size_boundary(self._prefixes) if boundary is None else boundary
        )
        postings = build_postings(self._prefixes, threshold, boundary)
        # The set with the lowest fraction of private elements best represents a group of near-duplicates.
        leader = F.min(F.struct("oddness", "set_id")).set_id.alias("leader")
        leaders = self.stage(
            postings.groupBy("signature")
            .agg(leader, F.count("*").alias("sets"))
            .where("sets > 1")
        )
        self.lists = self.stage(postings.join(leaders, "signature").drop("oddness"))

    def candidates(self, clusters: DataFrame) -> DataFrame:
        """Return candidate pairs, excluding those already in the same cluster."""
        blocks = _pending_postings(self.lists, clusters, self._threshold, self.stage)
        blocks = self.stage(
            blocks.join(self._prefixes.drop("size", "prefix"), "set_id")
        )
        return self.stage(_remaining_pairs(blocks, self._threshold))


def find_similarity_clusters(
    sets: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Return each set that has at least one match, with the ``root`` of its cluster.

    ``sets`` is a staged table of ``set_id`` and distinct ``elements``. ``boundary`` overrides the maximum size of a
    small set. It affects performance, but never the result.
    """
    with storage.scratch(sets.sparkSession) as scratch_stage:
        index = _PrefixIndex(sets, threshold, boundary, scratch_stage)
        leader_edges = index.stage(
            _links(index.stage(_leader_pairs(index.lists)), sets, threshold).drop(
                "jaccard"
            )
        )
        remaining_edges = _links(
            index.candidates(connected_components(leader_edges)), sets, threshold
        ).drop("jaccard")
        return connected_components(leader_edges.union(remaining_edges)).toDF(
            "set_id", "root"
        )


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Return each similar pair underlying `find_similarity_clusters` once, as ``src``, ``dst`` and ``jaccard``."""
    with storage.scratch(sets.sparkSession) as scratch_stage:
        empty_clusters = sets.select("set_id", F.col("set_id").alias("root")).where(
            F.lit(False)
        )
        return storage.stage(
            _links(
                _PrefixIndex(sets, threshold, boundary, scratch_stage).candidates(
                    empty_clusters
                ),
                sets,
                threshold,
            )
        )
