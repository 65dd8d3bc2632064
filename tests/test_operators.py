import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import median_low

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lag, lead, lit, pmod, xxhash64

from cupel.operators import windows
from cupel.operators.asof import asof_join
from cupel.operators.baskets import find_frequent_pairs
from cupel.operators.components import connected_components
from cupel.operators.dedupe import latest_per_key
from cupel.operators.joins import exclude_existing, find_orphans, keep_referenced
from cupel.operators.merge import merge_scd1
from cupel.operators.quality import Rule, first_failure_reason, passes_all_rules
from cupel.operators.quantiles import lower_median
from cupel.operators.ranking import sample_per_group, top_k
from cupel.operators.sessions import sessionize
from cupel.operators.sorting import with_file_position, write_sorted
from tests.support import (
    assert_same_rows,
    parse_instant,
    make_df,
    rows,
    settings,
    values,
)


def skewed_key(rng: random.Random) -> str:
    return rng.choice(["hot", "hot", "warm", f"k{rng.randrange(200)}"])


def test_latest_per_key_breaks_ties_by_remaining_columns(spark):
    records = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "x"),
        ("a", None, "y"),
        (None, 1, None),
    ]
    for ordering in (records, records[::-1]):
        latest = latest_per_key(
            make_df(spark, "k string, v int, w string", ordering), ["k"], ["v"]
        )
        assert rows(latest) == [(None, 1, None), ("a", 2, "x")]


def test_duplicate_parent_keys_do_not_fan_out_and_null_keys_are_orphans(spark):
    child = make_df(spark, "n int, k string", [(1, "a"), (1, "a"), (2, "b"), (3, None)])
    parent = make_df(spark, "k string", [("a",), ("a",), (None,)])
    assert rows(keep_referenced(child, parent, "k")) == [(1, "a"), (1, "a")]
    assert (
        rows(find_orphans(child, parent, "k"))
        == rows(exclude_existing(child, parent, "k"))
        == [(2, "b"), (3, None)]
    )


def test_merge_overwrites_full_rows_only_with_strictly_newer_versions(spark):
    schema = "k string, value string, version int"
    existing = [
        ("older", "x", 1),
        ("older", "y", 1),
        ("older", "z", 3),
        ("same", "x", 2),
        ("only", "x", 1),
    ]
    changes = [("older", None, 2), ("same", "y", 2), ("new", "y", 0)]
    merged = merge_scd1(
        make_df(spark, schema, existing),
        make_df(spark, schema, changes),
        ["k"],
        ["version"],
    )
    assert_same_rows(
        merged, [("older", None, 2)] * 2 + existing[2:] + [("new", "y", 0)]
    )


def test_null_rule_result_neither_passes_nor_sets_failure_reason(spark):
    rules = [Rule("negative", col("a") < 0), Rule("large", col("b") > 9)]
    df = make_df(spark, "a int, b int", [(None, 1), (None, 10), (-1, 10), (1, 1)])
    results = rows(
        df.select("a", "b", first_failure_reason(rules), passes_all_rules(rules))
    )
    assert [row[2:] for row in results] == [
        (None, False),
        ("large", False),
        ("negative", False),
        (None, True),
    ]


@pytest.mark.parametrize("slices", [1, 16, 5000])
def test_sliced_window_matches_native_window(spark, slices):
    rng = random.Random(slices)
    records = [
        (skewed_key(rng), n, rng.randrange(9), rng.choice([None] * 99 + [-n]))
        for n in range(3000)
    ]
    df = make_df(
        spark,
        "k string, n int, v int, rare int",
        records + [(None, 1, 1, 1), ("hot", None, 1, None)],
    )
    sliced_window = windows.SlicedWindow(["k"], ["n"])
    native_window = Window.partitionBy("k").orderBy("n")
    row_filter = ~col("n").between(500, 1500).eqNullSafe(True)

    result = sliced_window.compute(
        sliced_window.slice(df, slices).filter(row_filter),
        before=windows.previous("v"),
        after=windows.following("v"),
        so_far=windows.running_sum("v"),
        highest=windows.running_max("rare"),
        in_all=windows.total("v"),
    )
    window_cols = [
        function.over(native_window)
        for function in (lag("v"), lead("v"), F.sum("v"), F.max("rare"))
    ]
    expected = df.filter(row_filter).select(
        "*", *window_cols, F.sum("v").over(Window.partitionBy("k"))
    )
    assert_same_rows(result.drop(windows.SLICE), expected)


def test_asof_join_matches_brute_force_lookup(spark):
    rng = random.Random(0)
    probes = [
        (skewed_key(rng), rng.choice([None, 50, rng.randrange(400)]))
        for _ in range(1500)
    ]
    changes = [
        (skewed_key(rng), valid_from, rng.choice([None, "x", "y"]))
        for valid_from in range(20, 400)
    ]

    def lookup_asof(key, time):
        candidates = [
            change[1:]
            for change in changes
            if change[0] == key and time is not None and change[1] <= time
        ]
        return key, time, *max(candidates, default=(None, None))

    left = make_df(spark, "k string, t int", probes)
    right = make_df(spark, "k string, since int, v string", changes)
    assert_same_rows(
        asof_join(left, right, ["k"], "t", "since"),
        [lookup_asof(*probe) for probe in probes],
    )


def test_lower_median_is_exact(spark):
    rng = random.Random(0)
    groups = defaultdict(list)
    for _ in range(60_000):
        groups[skewed_key(rng)].append(rng.choice([0.75, rng.random(), rng.random()]))
    groups |= {"one": [3.0], "two": [2.0, 1.0], "same": [5.0] * 4}
    records = [(key, value) for key, group in groups.items() for value in group] + [
        ("one", None),
        ("none", None),
    ]
    medians = lower_median(
        make_df(spark, "k string, v double", records), ["k"], "v", "median"
    )
    assert dict(medians.collect()) == {
        key: median_low(group) for key, group in groups.items()
    }


def test_gap_equal_to_timeout_starts_new_session(spark):
    times = [
        "06-01 10:10",
        "06-01 10:39:59.999999",
        "06-01 10:40",
        "06-01 11:10",
        "06-01 11:11",
    ]
    df = make_df(
        spark,
        "k string, t timestamp",
        [("a", parse_instant(time)) for time in times]
        + [("b", parse_instant(times[1]))],
    )
    assert rows(sessionize(df, ["k"], "t", timedelta(minutes=30))) == [
        ("a", parse_instant(times[0]), parse_instant(times[2]), 3),
        ("a", parse_instant(times[3]), parse_instant(times[4]), 2),
        ("b", parse_instant(times[1]), parse_instant(times[1]), 1),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 1000)
    edges = (
        list(zip(chain, chain[1:]))
        + [(1999, leaf) for leaf in range(1000, 1999)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges), "a", "b"), expected
    )


@pytest.mark.parametrize("block_size", [2, 256])
def test_frequent_pairs_match_brute_force_counts(spark, block_size):
    rng = random.Random(block_size)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [1, 2, 2, 3, 5] * 30 + [20, 20, 45]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, n * len(baskets) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        find_frequent_pairs(
            make_df(spark, "b int, i int", basket_items * 2), ["b"], "i", block_size
        ),
        expected,
    )


def test_top_k_ranks_all_rows_when_fewer_than_k(spark):
    assert rows(top_k(make_df(spark, "v int", [(5,), (7,)]), [desc("v")], 3)) == [
        (1, 7),
        (2, 5),
    ]


def test_sample_per_group_is_deterministic_per_seed_and_uniform(spark):
    df = spark.range(20_000).select(
        (col("id") / 20).cast("int").alias("g"), pmod("id", 20).alias("member")
    )
    sample = rows(sample_per_group(df, ["g"], 5, seed=1))
    assert sample == rows(
        sample_per_group(
            df.repartition(3).sortWithinPartitions(desc("member")), ["g"], 5, seed=1
        )
    )
    assert sample != rows(sample_per_group(df, ["g"], 5, seed=2))
    # Each member is sampled 250 times on average, with a standard deviation of 14.
    assert all(
        190 < count < 310
        for count in Counter(member for _, member, _ in sample).values()
    )


def test_write_sorted_orders_files_by_name_and_splits_duplicates_across_files(
    spark, tmp_path
):
    skewed_df = spark.range(0, 900_000, 1, 8).select(
        greatest(xxhash64("id"), lit(0)).alias("v")
    )
    # At this scale the duplicates compress to almost nothing, so AQE would coalesce their partitions.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sorted(skewed_df, ["v"], str(tmp_path / "sorted"))
    values_by_file = [
        pq.read_table(file)["v"].to_pylist()
        for file in sorted((tmp_path / "sorted").glob("*.parquet"))
    ]
    written_values = sum(values_by_file, [])

    assert written_values == sorted(written_values) and len(written_values) == 900_000
    assert sum(0 in file_values for file_values in values_by_file) > 1
    numbered = (
        with_file_position(spark.read.parquet(str(tmp_path / "sorted")))
        .toArrow()
        .sort_by("position")
    )
    assert numbered["v"].to_pylist() == written_values
    assert numbered["position"].to_pylist() == list(range(1, 900_001))


def test_write_sorted_does_not_overwrite_existing_path(spark, tmp_path):
    write_sorted(spark.range(1), ["id"], str(tmp_path / "sorted"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_sorted(spark.range(2), ["id"], str(tmp_path / "sorted"))
    assert values(spark.read.parquet(str(tmp_path / "sorted")), "id") == [0]
