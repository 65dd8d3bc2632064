"""Test query plan properties that matter at scale but do not show in results on small inputs."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nullifzero,
    pmod,
    spark_partition_id,
    when,
)

from cupel.operators import joins, sorting
from cupel.operators.baskets import find_frequent_pairs
from cupel.operators.joins import exclude_existing, lookup_join, salted_join
from cupel.operators.ranking import top_k_per_group
from cupel.operators.windows import SLICE, SlicedWindow
from cupel.plans import bronze, dashboard, gold, history, reconciliation
from cupel.plans.common import read_table
from cupel.plans.customers import clean_customers
from cupel.tables import CUSTOMER_EVENTS
from tests.support import (
    assert_same_rows,
    make_customer,
    final_plan,
    make_order,
    rows,
    settings,
    values,
    write_inputs,
)

# Lower the size thresholds so that Spark plans small test inputs like large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame of 90,000 rows, a third of them with key 0."""
    return spark.range(0, 90_000, 1, 12).select(
        greatest(col("id") - 30_000, lit(0)).alias("key"), "id"
    )


def test_lookup_join_splits_skewed_partition_when_joining_aggregate(spark, skewed):
    aggregated_df = (
        spark.range(5000)
        .groupBy((col("id") * 2).alias("key"))
        .agg(F.max("id").alias("id"))
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in final_plan(lookup_join(skewed, aggregated_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicates_and_matches_plain_join(spark, how):
    join_key = when(pmod("id", 3) == 0, 0).when(pmod("id", 3) == 1, col("id"))
    skewed_df = spark.range(0, 30_000, 1, 32).select(join_key.alias("key"))
    lookup_df = spark.range(0, 30_000, 2).select(
        col("id").cast("int").alias("key"), "id"
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            salted_join(skewed_df, lookup_df, "key", how)
            .withColumn("task", spark_partition_id())
            .collect()
        )

    assert_same_rows(
        [row[:-1] for row in joined_rows], skewed_df.join(lookup_df, "key", how)
    )
    # A third of the rows have key 0 and a third have a null key.
    assert max(Counter((row.key, row.task) for row in joined_rows).values()) < 5000


@pytest.mark.parametrize(
    ("join", "how"),
    [(joins.keep_referenced, "left_semi"), (joins.find_orphans, "left_anti")],
)
def test_child_rows_are_shuffled_only_with_many_orphan_keys(
    spark, monkeypatch, join, how
):
    child_df = spark.range(3000).select(nullifzero(pmod("id", 1000)).alias("key"), "id")
    parent_df = spark.range(1900).select(
        nullifzero(pmod("id", 950)).cast("int").alias("key")
    )
    with settings(spark, LARGE_SCALE_CONF):
        broadcast_join_df = join(child_df, parent_df, "key")
        assert "hashpartitioning" not in final_plan(broadcast_join_df)
        monkeypatch.setattr(joins, "MISSING_KEYS_BYTES", 100)
        shuffle_join_df = join(child_df, parent_df, "key")
        assert "Broadcast" not in final_plan(shuffle_join_df)
        assert (
            joins.keep_referenced(
                child_df.where("id < 1000"), parent_df, "key", child_df.select("key")
            ).count()
            == 949
        )
    for result_df in (broadcast_join_df, shuffle_join_df):
        assert_same_rows(result_df, child_df.join(parent_df, "key", how))


def test_repartition_by_key_shuffles_once_and_skips_skewed_input(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        assert joins.repartition_by_key(skewed, "key") is skewed
        grouped_df = (
            joins.repartition_by_key(skewed.where("key > 0"), "key")
            .groupBy("key", "id")
            .count()
        )
        plan = final_plan(
            exclude_existing(grouped_df, spark.range(59_000).toDF("key"), "key")
        )
    assert (
        not re.search(r"hashpartitioning\(key#\d+L, id#", plan)
        and plan.count("Exchange") == 2
    )


def test_existing_rows_are_excluded_after_deduplication(spark, skewed):
    plan = final_plan(
        exclude_existing(
            skewed.groupBy("key").count(), spark.range(5).toDF("key"), "key"
        )
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_exclude_existing_does_not_shuffle_large_table_for_small_batch(spark):
    new_df = exclude_existing(spark.range(-2, 2), spark.range(3_000_000), "id")
    plan = final_plan(new_df)
    assert rows(new_df) == [(-2,), (-1,)]
    assert "SortMergeJoin" not in plan and re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n.*Range \(0, 3000000", plan
    )


def test_sliced_window_splits_only_hot_keys_into_bounded_slices(skewed):
    slice_sizes = rows(
        SlicedWindow(["key"], ["id"])
        .slice(skewed, 60)
        .dropna(subset=SLICE)
        .groupBy("key", SLICE)
        .count()
    )
    assert {key for key, _, _ in slice_sizes} == {0}
    assert max(size for _, _, size in slice_sizes) < 2 * 90_000 / 60


def test_top_k_per_group_limits_before_the_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        final_plan(top_k_per_group(skewed, ["key"], [col("id")], 3)),
    )


def test_frequent_pairs_avoids_pair_explosion_for_single_large_basket(spark):
    large_basket_df = spark.range(200_000).select(lit(0).alias("basket"), "id")
    small_basket_df = spark.range(3).select(lit(1).alias("basket"), "id")
    pairs_df = find_frequent_pairs(
        large_basket_df.union(small_basket_df), ["basket"], "id"
    )
    assert rows(pairs_df, "item_a", "item_b", "baskets") == [
        (0, 1, 2),
        (0, 2, 2),
        (1, 2, 2),
    ]


def test_filters_on_cleaned_fields_do_not_reparse_json(spark, tiny_dir):
    cleaned_df = clean_customers(read_table(spark, tiny_dir, CUSTOMER_EVENTS))
    assert (
        final_plan(
            cleaned_df.where("name != '' AND email LIKE '%@%' AND is_active")
        ).count("from_json")
        == 1
    )


def test_lookup_pushes_down_key_filters_to_both_scans(spark, tiny_dir):
    plan = final_plan(history.lookup_customer_history(spark, tiny_dir))
    assert (
        "PushedFilters: [In(customer_id" in plan
        and "PushedFilters: [In(document_id" in plan
    )


def test_report_prunes_unused_columns(spark, tiny_dir):
    assert set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            final_plan(dashboard.sales_by_product(spark, tiny_dir)),
        )
    ) == {
        "customer_id:string,product_id:string,amount:double",
        "customer_id:string,is_active:boolean",
    }


def test_period_report_skips_files_outside_date_range(spark, tmp_path):
    orders = [
        make_order("O1", when="02-28 23:59:59"),
        make_order("O2", when="03-07 23:59:59"),
    ]
    inputs = write_inputs(
        tmp_path / "inputs",
        stored_customers=[make_customer("c1")],
        stored_orders=orders,
    )
    report_df = dashboard.product_sales_in_period(spark, inputs, str(tmp_path / "shop"))
    (out_of_range_file,) = tmp_path.glob(
        "shop/gold/fact_sales/*/order_date=2026-02-28/*.parquet"
    )
    out_of_range_file.write_text("deliberately corrupted for the test")
    assert rows(report_df, "product_id", "order_count", "revenue") == [("P1", 1, 10.0)]


def test_date_filtered_warehouse_reports_prune_gold_partitions(spark, tmp_path, root):
    orders = [make_order("O1", when="02-28"), make_order("O2", amount=7, when="03-07")]
    gold.build_fact_sales(
        spark,
        write_inputs(
            tmp_path, stored_customers=[make_customer("c1")], stored_orders=orders
        ),
        root,
    )
    for job in (
        dashboard.sales_kpis,
        dashboard.sales_by_day,
        dashboard.sales_by_product,
        dashboard.top_customers,
    ):
        report_df = job(spark, root, start=date(2026, 3, 1))
        assert re.search(
            r"PartitionFilters: \[[^]]*order_date#\d+ >= 2026-03-01",
            final_plan(report_df),
        )
        assert values(report_df, "revenue") == [7.0]


def test_fact_changes_diffs_and_assigns_causes_in_one_shuffle(spark):
    def make_sales(start, end):
        column_exprs = (
            "'c1' customer_key",
            "'P1' product_id",
            "double(id) amount",
            "timestamp(id) order_timestamp",
        )
        return spark.range(start, end).selectExpr("string(id) order_id", *column_exprs)

    with settings(spark, LARGE_SCALE_CONF):
        changes_df = gold.fact_changes(
            make_sales(0, 1000), make_sales(1, 1002), make_sales(0, 1001)
        )
        assert not re.search(
            r"hashpartitioning\(order_id#\d+, \D", final_plan(changes_df)
        )
    expected = [
        ("0", -1, "customer_left"),
        ("1000", 1, "customer_entered"),
        ("1001", 1, "new_order"),
    ]
    assert rows(changes_df, "order_id", "row_delta", "cause") == expected


def test_write_sorted_caps_output_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorting, "MAX_ORDERED_FILES", 3)
    sorting.write_sorted(spark.range(1000), ["id"], str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*.parquet"))) == 3


@pytest.mark.parametrize(
    "job",
    [
        bronze.payload_schema_drift,
        history.customers_as_of,
        history.orders_with_customer_at_order_time,
        reconciliation.reconcile_customer_events,
        reconciliation.reconcile_order_rows,
        dashboard.top_customers,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(job(spark, tiny_dir))
    )
