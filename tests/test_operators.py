"""Tests comparing the generic operators with plain Python and single-task Spark equivalents."""

import ipaddress
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.numbers import floor_div
from millrace.functions.times import HOUR, from_epoch_millis, time_bucket_start
from millrace.operators import windows
from millrace.operators.address_plans import RangeIndex, expand_hosts, invalid_ranges
from millrace.operators.cooccurrence import count_pairs
from millrace.operators.lookups import BROADCAST_LIMIT_SETTING, Lookup
from millrace.operators.nested import promote, prune_schema, select_paths, unnest
from millrace.operators.ranking import with_cumulative_weights, number_rows
from millrace.operators.words import tokenize
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


def test_tokenize_keeps_empty_tokens(spark):
    lines_df = make_df(
        spark, [(" a  b ",), ("",), (None,), ("c\td.e",)], "line_text string"
    )
    assert_same_rows(
        tokenize(lines_df), [(word,) for word in ("", "a", "", "b", "", "", "c\td.e")]
    )
    assert_same_rows(
        tokenize(lines_df, separator="."),
        [(word,) for word in (" a  b ", "", "c\td", "e")],
    )


def test_unnest_keeps_null_elements_and_drops_empty_arrays(spark):
    df = make_df(
        spark,
        [(1, [{"x": 5}, None]), (2, []), (3, None)],
        "id int, items array<struct<x: int>>",
    )
    assert_same_rows(
        promote(unnest(df, "items", "item", "place"), "item"), [(1, 1, 5), (1, 2, None)]
    )


def test_select_paths_rejects_duplicate_leaf_names(spark):
    with pytest.raises(ValueError, match="same name"):
        select_paths(spark.range(1), ["home.City", "work.City"])


def test_prune_schema_recurses_into_arrays():
    pruned = prune_schema(
        schemas.INVOICE,
        [
            "StoreID",
            "InvoiceLineItems.ItemQty",
            "DeliveryAddress.City",
            "DeliveryAddress",
        ],
    )
    assert pruned["InvoiceLineItems"].dataType.elementType.names == ["ItemQty"]
    assert pruned["DeliveryAddress"].dataType == schemas.ADDRESS


def test_floor_div_is_exact_for_all_longs(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    quotients_df = make_df(spark, zip(numbers), "n bigint").select(
        "n", floor_div(F.col("n"), 7)
    )
    assert_same_rows(quotients_df, [(number, number // 7) for number in numbers])


def test_out_of_range_epoch_millis_return_null(spark):
    millis_df = make_df(spark, zip([-(2**63), 2**63 - 1, 10**15]), "millis bigint")
    assert (
        millis_df.where(
            time_bucket_start(from_epoch_millis(F.col("millis")), HOUR).isNull()
        ).count()
        == 2
    )


@pytest.mark.parametrize("blocks", ["tiny", "single", "by range"])
def test_blocked_window_matches_native_window(spark, many_partitions, blocks):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "cold", None]
    values = [None, -3, 1, 8]
    rows = [
        (rng.choice(keys), position, rng.choice(values))
        for position in rng.sample(range(-200, 200), 120)
    ]
    df = make_df(spark, rows, "key string, place bigint, value bigint")
    window_spec = Window.partitionBy("key").orderBy("place")
    unbounded = Window.unboundedFollowing
    expected_df = df.select(
        "*",
        F.lag(F.struct("value")).over(window_spec),
        F.lead(F.struct("value")).over(window_spec),
        F.max("value").over(window_spec.rowsBetween(-unbounded, -1)),
        F.coalesce(
            F.sum("value").over(window_spec.rowsBetween(-unbounded, -1)), F.lit(0)
        ),
        F.coalesce(
            F.sum("value").over(window_spec.rowsBetween(1, unbounded)), F.lit(0)
        ),
    )
    block_col = {
        "tiny": F.shiftright("place", 3),
        "single": F.lit(0),
        "by range": windows.RANGE_BLOCK,
    }[blocks]
    actual_df = windows.apply_blocked_window(
        windows.with_range_blocks(df, ["key", "place"]),
        ["key"],
        ["place"],
        block_col,
        previous=windows.previous_row("value"),
        following=windows.next_row("value"),
        max_before=windows.max_before("value"),
        sum_before=windows.sum_before("value"),
        sum_after=windows.sum_after("value"),
    )
    assert_same_rows(actual_df.drop(windows.RANGE_BLOCK), expected_df)


def test_cumulative_weights_are_correct_across_blocks(spark, many_partitions):
    expected = [(key, value, 3, 3 * value, 120) for key in "ab" for value in range(40)]
    weights_df = make_df(
        spark, (row[:3] for row in expected), "key string, value int, weight int"
    )
    assert_same_rows(with_cumulative_weights(weights_df, ["key"], "value"), expected)


def test_row_numbers_are_dense_and_independent_of_partitioning(spark):
    def collect_numbered_rows(num_partitions):
        ids_df = (
            spark.range(300)
            .repartition(num_partitions)
            .withColumn("key", F.col("id") % 2)
        )
        return sorted(collect_rows(number_rows(ids_df, ["key"], "id", "number")))

    numbered_rows = collect_numbered_rows(1)
    assert numbered_rows == collect_numbered_rows(5)
    assert sorted(row[1:] for row in numbered_rows) == list(
        itertools.product((0, 1), range(150))
    )


def test_large_lookup_distributes_skewed_key_across_partitions(
    spark, setting, many_partitions
):
    lookup_df = make_df(spark, [(0, "hot"), (1, "cold")], "key bigint, label string")
    assert Lookup.of(lookup_df).is_small
    setting(BROADCAST_LIMIT_SETTING, 10)
    skewed_df = spark.range(700).withColumn(
        "key", F.when(F.col("id") < 3, F.col("id")).otherwise(0)
    )
    joined_rows = collect_rows(
        Lookup.of(lookup_df)
        .attach(skewed_df, ["key"], ["id"])
        .select("label", F.spark_partition_id())
    )
    assert Counter(label for label, _ in joined_rows) == {
        "hot": 698,
        "cold": 1,
        None: 1,
    }
    assert (
        max(Counter(partition_id for _, partition_id in joined_rows).values()) < 700 / 3
    )


def test_large_range_is_fully_expanded_across_partitions(spark, many_partitions):
    ranges_df = make_df(
        spark, [(1, "198.18.0.0/17"), (2, "198.18.0.1/17")], schemas.IP_RANGES
    )
    hosts = collect_rows(
        expand_hosts(ranges_df).select("host_index", "ip", F.spark_partition_id())
    )
    expected = enumerate(map(str, ipaddress.ip_network("198.18.0.0/17").hosts()))
    assert sorted(host[:2] for host in hosts) == list(expected)
    assert len({host[2] for host in hosts}) == 7
    assert collect_rows(invalid_ranges(ranges_df).select("range_id")) == [(2,)]


def test_range_index_finds_longest_prefix_match_at_every_length(spark):
    base_address = int(ipaddress.ip_address("203.0.113.77"))
    networks = [
        ipaddress.ip_network((base_address, prefix), strict=False)
        for prefix in range(33)
    ] * 2
    addresses = [
        ipaddress.ip_address(base_address ^ mask)
        for mask in (0, *(1 << bit for bit in range(32)))
    ]
    index = RangeIndex(make_df(spark, enumerate(map(str, networks)), schemas.IP_RANGES))
    matched_df = index.match(
        make_df(spark, zip(map(str, addresses)), "ip string"), "ip", "found", ["ip"]
    )
    expected = [
        (str(ip), max(net.prefixlen for net in networks if ip in net))
        for ip in addresses
    ]
    assert_same_rows(matched_df.select("ip", "found.range_id"), expected)


@pytest.mark.parametrize("items_per_tile", [1024, 4])
def test_count_pairs_matches_brute_force(spark, items_per_tile):
    rng = random.Random(2)
    codes = ["", "é", "Z", "😀", "￿", *"abcdefghij"]
    baskets = [rng.sample(codes, rng.randint(1, 6)) for _ in range(60)] + [
        codes + list("0123456789")
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    actual_df = count_pairs(
        make_df(spark, enumerate(baskets), "basket int, items array<string>"),
        3,
        items_per_tile,
    )
    assert_same_rows(
        actual_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 3
        ],
    )
