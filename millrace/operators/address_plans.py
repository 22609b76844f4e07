"""Validation, host expansion and address lookup for tables of IPv4 ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ipv4
from millrace.operators.lookups import Lookup
from millrace.operators.nested import promote, with_evaluated
from millrace.session import get_shuffle_partitions

# Ranges are expanded in blocks of this many hosts, which are distributed across tasks.
HOSTS_PER_BLOCK = 4096
# Prefixes up to /16 are indexed by the /16 cells they cover, and longer prefixes by /24 cells.
WIDE_CELL, NARROW_CELL = 16, 24


def parse_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Keep rows whose ``cidr`` is a valid IPv4 range, adding its ``network`` address and ``prefix`` length."""
    parsed = with_evaluated(ranges, "_range", ipv4.parse_cidr(F.col("cidr")))
    return promote(parsed.where(F.col("_range").isNotNull()), "_range")


def invalid_ranges(ranges: DataFrame) -> DataFrame:
    """Return rows whose ``cidr`` is null, IPv6 or malformed, or has host bits set."""
    return ranges.where(ipv4.parse_cidr(F.col("cidr")).isNull())


def prefix_lengths(valid_ranges: DataFrame) -> Column:
    """Collect the distinct prefix lengths (at most 33) of `parse_valid_ranges` output into an array literal."""
    prefixes = valid_ranges.agg(F.collect_set("prefix")).first()[0]
    return F.lit(sorted(prefixes)).cast("array<int>")


def expand_hosts(ranges: DataFrame) -> DataFrame:
    """Explode each valid range into one row per usable host, adding a zero-based ``host_index`` and ``ip``.

    Only blocks are shuffled, never individual hosts, so a range of any size is distributed across tasks.
    """
    prefix = F.col("prefix")
    first_index = F.col("_first_index")
    last_index = ipv4.usable_hosts(prefix) - 1
    blocks = parse_valid_ranges(ranges).withColumn(
        "_first_index",
        F.explode(F.sequence(F.lit(0), last_index, F.lit(HOSTS_PER_BLOCK))),
    )
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    hosts = blocks.repartition(get_shuffle_partitions(ranges.sparkSession)).withColumn(
        "host_index",
        F.explode(
            F.sequence(
                first_index, F.least(first_index + HOSTS_PER_BLOCK - 1, last_index)
            )
        ),
    )
    address = F.col("network") + ipv4.reserved_per_end(prefix) + F.col("host_index")
    return hosts.select(
        *ranges.columns, "host_index", ipv4.format_address(address).alias("ip")
    )


class RangeIndex:
    """Longest-prefix matching using two equi-joins. Supports streaming and never duplicates input rows.

    Each cell of the address space lists the ranges that overlap it, most specific first. Identical ranges are
    deduplicated, so a cell has at most a few hundred candidates regardless of nesting or duplicates in the input.
    """

    def __init__(self, ranges: DataFrame, *columns: str):
        """Index ``ranges``. Each match contains the ``range_id`` and the given ``columns``."""
        prefix = F.col("prefix")
        network = F.col("network")
        unique_ranges = (
            parse_valid_ranges(ranges)
            .groupBy(network, prefix)
            .agg(F.min_by(F.struct("range_id", *columns), "range_id").alias("found"))
            .withColumn(
                "_level", F.when(prefix <= WIDE_CELL, WIDE_CELL).otherwise(NARROW_CELL)
            )
        )
        level = F.col("_level")
        size = ipv4.range_size(prefix)
        cells = F.sequence(
            ipv4.network_address(network, level),
            network + size - 1,
            ipv4.range_size(level),
        )
        candidates = F.sort_array(
            F.collect_list(F.struct(size.alias("size"), network, "found"))
        )
        index = Lookup.of(
            unique_ranges.withColumn("_cell", F.explode(cells))
            .groupBy(level, "_cell")
            .agg(candidates.alias("_candidates"))
        )
        self._narrow = index.where(level == NARROW_CELL)
        self._wide = index.where(level == WIDE_CELL)

    def match(
        self, df: DataFrame, column: str, into: str, spread_by: list[str]
    ) -> DataFrame:
        """Add the most specific range containing the address in ``column`` as a struct, or null if none matches.

        Ties between identical ranges are broken by the lowest ``range_id``. See `Lookup.attach` for ``spread_by``.
        """
        address = F.col("_address")

        def with_candidates(
            input_df: DataFrame, lookup: Lookup, level: int
        ) -> DataFrame:
            return lookup.attach(
                input_df.withColumn(
                    "_cell", ipv4.network_address(address, F.lit(level))
                ),
                ["_cell"],
                spread_by,
            )

        def contains_address(candidate: Column) -> Column:
            return (address - candidate["network"]).between(0, candidate["size"] - 1)

        parsed = with_evaluated(df, "_address", ipv4.parse_address(F.col(column)))
        narrow_matches = with_candidates(parsed, self._narrow, NARROW_CELL).select(
            *parsed.columns,
            F.get(F.filter("_candidates", contains_address), 0)["found"].alias(into)
        )
        # A wide range fully covers its cells, so the first candidate always contains the address.
        return with_candidates(narrow_matches, self._wide, WIDE_CELL).select(
            *df.columns, F.coalesce(into, F.get("_candidates", 0)["found"]).alias(into)
        )
