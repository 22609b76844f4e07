"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

Documents with equal sets of shingles become one set. Most of those share too little with any other to have a partner,
which a fraction of their shingles proves. The rest go into the size-aware join of `set_join`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.numbers import total
from millrace.llm.kernels import with_kernel_columns
from millrace.llm.repeats import (
    select_doc_ids,
    build_records,
    find_records_with_shared_keys,
)
from millrace.llm.set_join import find_similarity_clusters, find_similar_pairs
from millrace.llm.texts import (
    RollingHash,
    Texts,
    counts_to_offsets,
    enumerate_groups,
    group_sums,
    list_array,
    mix64,
)
from millrace.operators.lookups import Lookup

# Two sums of hashes, 128 bits in all, stand for a whole set.
_FINGERPRINT = ["high", "low"]
_PROBE = np.dtype([("key", "i8"), ("high", "i8"), ("needed", "i4")])


@dataclass(frozen=True)
class _Shingler:
    """The steps that run in tasks, each on a slice of documents."""

    ngram: int
    threshold: Fraction

    def sets(self, column: pa.Array) -> dict:
        """The distinct 64-bit digests of each text's shingles in ascending order, their number and fingerprint."""
        words = Texts.of(column).ascii_lower().words()
        counts = np.maximum(words.counts - self.ngram + 1, words.counts > 0)
        (rows, places), bounds = enumerate_groups(counts), counts_to_offsets(counts)
        starts = words.bounds[rows] + places
        shingles = RollingHash(words.digests()).digests(
            starts, np.minimum(starts + self.ngram, words.bounds[rows + 1])
        )
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        is_new = (places == 0) | (shingles != np.roll(shingles, 1))
        shingles = shingles[is_new]
        bounds = counts_to_offsets(is_new)[bounds]
        return {
            "elements": list_array(shingles, bounds),
            "n_shingles": np.diff(bounds),
            "high": group_sums(shingles, bounds),
            "low": group_sums(mix64(shingles.view(np.uint64)).view(np.int64), bounds),
        }

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _margin(self, sizes: np.ndarray) -> np.ndarray:
        overlap = self._least_overlap(sizes)
        return np.minimum(overlap, 3 + (sizes - overlap) // 2)

    def probes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Each set's least shingles: as many as it could have to itself and still have a partner, and a margin.

        The first common shingles of two partners are among the probes of both, as many as the smaller margin. So a
        set has no partner unless it shares ``needed`` probes, the margin of the smallest partner it could have.
        """
        sets = self.sets(batch["text"])
        sizes = sets["n_shingles"]
        overlap = self._least_overlap(sets["n_shingles"])
        rows, places = enumerate_groups(sizes - overlap + self._margin(sizes))
        keys = sets["elements"].values.to_numpy()[
            counts_to_offsets(sizes)[rows] + places
        ]
        return build_records(
            _PROBE, keys, high=sets["high"][rows], needed=self._margin(overlap)[rows]
        )


def _find_candidate_sets(
    docs: DataFrame,
    distinct: DataFrame,
    shingler: _Shingler,
    shingles: int,
    write: storage.Stage,
) -> DataFrame:
    """Of the ``distinct`` sets, those that share enough probes, each with a ``set_id`` and all its ``elements``."""
    shared = find_records_with_shared_keys(
        docs.select("text"),
        shingler.probes,
        _PROBE,
        int(2 * (1 - shingler.threshold) * shingles),
    )
    enough = shared.groupBy("high", "needed").count().where("count >= needed")
    ids = select_doc_ids(
        write(
            storage.gathered(
                distinct.join(enough, "high", "left_semi").select("first.doc_id"),
                shingles,
            )
        )
    )
    chosen = docs.join(ids, "doc_id", "left_semi")
    sets = with_kernel_columns(
        chosen, shingler.sets, "high long, low long, elements array<long>", "text"
    )
    sets = sets.select(*_FINGERPRINT, "elements").dropDuplicates(_FINGERPRINT)
    return write(
        storage.gathered(sets, shingles).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )


class _ShingledCorpus(NamedTuple):
    """Documents on their way into the join. Only ``members`` lasts beyond `_shingled`."""

    members: DataFrame
    """Each row's ``doc_id``, ``variant`` (a hash of its text), ``n_shingles`` and fingerprint."""
    distinct: DataFrame
    """Per fingerprint, the ``first`` row that has it and the number of ``copies``."""
    sets: DataFrame
    threshold: Fraction
    stage: storage.Stage


def _is_eligible() -> Column:
    return F.isnotnull("doc_id") & (F.col("n_shingles") > 0)


@contextmanager
def _shingle_corpus(
    docs: DataFrame, ngram: int, threshold: float
) -> Iterator[_ShingledCorpus]:
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError("ngram must be positive, and threshold above 0 and at most 1")
    shingler = _Shingler(ngram, Fraction(threshold).limit_denominator(10**6))
    docs = docs.select("doc_id", "text")
    members = with_kernel_columns(
        docs, shingler.sets, "n_shingles long, high long, low long", "text"
    )
    members = storage.stage(
        members.withColumn("variant", F.xxhash64("text")).drop("text")
    )
    shingles = members.agg(total("n_shingles")).first()[0]
    with storage.scratch(docs.sparkSession) as write:
        stage = storage.make_sized_stage(shingles, write)
        equal = members.where(_is_eligible()).groupBy(*_FINGERPRINT, "n_shingles")
        distinct = stage(
            equal.agg(
                F.min(F.struct("doc_id", "variant")).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        sets = _find_candidate_sets(docs, distinct, shingler, shingles, write)
        yield _ShingledCorpus(members, distinct, sets, shingler.threshold, stage)


def _classify(
    docs: DataFrame, ngram: int, threshold: float, boundary: int | None
) -> DataFrame:
    """Each row's ``doc_id``, ``variant`` and ``n_shingles``.

    Unless it is alone in its class, ``least`` holds the first two of these for the row that is least in them.
    """
    with _shingle_corpus(docs, ngram, threshold) as (
        members,
        distinct,
        sets,
        share,
        stage,
    ):
        roots = (
            find_similarity_clusters(sets, share, boundary)
            .join(sets, "set_id")
            .select(*_FINGERPRINT, "root")
        )
        grouped = stage(
            distinct.join(roots, _FINGERPRINT, "left").where(
                "copies > 1 OR root IS NOT NULL"
            )
        )
        least = stage(grouped.groupBy("root").agg(F.min("first").alias("least")))
        named = grouped.join(least, "root").select(*_FINGERPRINT, "least")
        classes = Lookup.of(
            named.union(grouped.where("root IS NULL").select(*_FINGERPRINT, "first"))
        )
    members = classes.attach(members, _FINGERPRINT, spread_by=["doc_id"])
    return members.select(
        "doc_id",
        "variant",
        "n_shingles",
        F.when(_is_eligible(), F.col("least")).alias("least"),
    )


def jaccard_classes(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: ``n_shingles``, and the least id that links reach as ``component_id``.

    Words are what ASCII white space separates, with A-Z lowered. A text's set is its distinct runs of ``ngram`` words,
    or all its words as one if it has fewer. Two documents link if their sets have a Jaccard similarity of at least
    ``threshold``. A row without words or without id links with nothing. Rows that share an id are compared like any
    others. ``boundary`` is passed to `similar_classes`.
    """
    component = F.coalesce("least.doc_id", "doc_id").alias("component_id")
    return _classify(docs, ngram, threshold, boundary).select(
        "doc_id", "n_shingles", component
    )


def deduplicate_by_jaccard(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Of each of the `jaccard_classes`, one row with the least ``doc_id``, unchanged.

    Rows without words or without id belong to no class and all stay.
    """
    key = ["doc_id", "variant"]
    members = _classify(docs, ngram, threshold, None).where(F.isnotnull("least"))
    contested = storage.stage(
        members.select(
            *key, (F.struct(*key) == F.col("least")).alias("wins")
        ).distinct()
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("variant")
    )
    ids = select_doc_ids(contested)
    judged = rows.join(ids, "doc_id", "left_semi").join(contested, key, "left")
    winners = (
        judged.where("wins")
        .dropDuplicates(key)
        .select("row")
        .union(judged.where("wins IS NULL").select("row"))
    )
    return (
        rows.join(ids, "doc_id", "left_anti")
        .select("row")
        .union(winners)
        .select("row.*")
    )


class Join(NamedTuple):
    """The links among documents. Those with equal sets are one group, which the least of their ids represents."""

    pairs: DataFrame
    """A row per two linked groups: their representatives ``doc_id`` and ``other_id`` in order, and ``jaccard``."""
    members: DataFrame
    """Each row's ``doc_id``, its ``representative``, and ``n_links``, the other rows that it links to."""


def jaccard_join(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> Join:
    """All the links from which `jaccard_classes` arise. A row without words or id represents just itself.

    Copies are never expanded into pairs. But a crowd of different texts that are all alike has as many links as pairs,
    so where only classes are needed, `jaccard_classes` is far cheaper.
    """
    with _shingle_corpus(docs, ngram, threshold) as (
        members,
        distinct,
        sets,
        share,
        stage,
    ):
        groups = distinct.join(sets.drop("elements"), _FINGERPRINT, "left").where(
            "copies > 1 OR set_id IS NOT NULL"
        )
        groups = stage(
            groups.select(
                *_FINGERPRINT,
                "set_id",
                F.col("first.doc_id").alias("representative"),
                "copies"
            )
        )
        ends = groups.select("set_id", F.struct("representative", "copies"))
        links = find_similar_pairs(sets, share, boundary)
        links = storage.stage(
            links.join(ends.toDF("src", "one"), "src").join(
                ends.toDF("dst", "other"), "dst"
            )
        )
        reached = links.selectExpr(
            "stack(2, src, other.copies, dst, one.copies) AS (set_id, linked)"
        )
        reached = reached.groupBy("set_id").agg(F.sum("linked").alias("linked"))
        n_links = (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias(
            "n_links"
        )
        counted = Lookup.of(
            groups.join(reached, "set_id", "left").select(
                *_FINGERPRINT, "representative", n_links
            )
        )
    ids = "one.representative", "other.representative"
    return Join(
        links.select(
            F.least(*ids).alias("doc_id"), F.greatest(*ids).alias("other_id"), "jaccard"
        ),
        counted.attach(members, _FINGERPRINT, spread_by=["doc_id"]).select(
            "doc_id",
            F.coalesce(F.when(_is_eligible(), F.col("representative")), "doc_id").alias(
                "representative"
            ),
            F.coalesce(F.when(_is_eligible(), F.col("n_links")), F.lit(0)).alias(
                "n_links"
            ),
        ),
    )
