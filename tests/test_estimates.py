"""Tests that check approximation and sampling jobs against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from cupel.plans import estimates, gold_sql
from cupel.plans.common_sql import WITH_TABLES
from cupel.plans.dashboard import preview_sales
from cupel.plans.quarantine import sample_rejects_for_review
from tests.odd_rows import generate_edge_case_tables
from tests.support import WHITE_SPACE, make_order_line, rows, run_sql, write_inputs


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "given":
        return str(data_root / "sf0.1")
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        **(generate_edge_case_tables(seed=4) if request.param == "odd" else {}),
    )


def assert_finds_heavy_hitters(spark, data_dir):
    counts = Counter(
        key.strip(WHITE_SPACE)
        for (key,) in run_sql(data_dir, "SELECT customer_id FROM orders_raw")[1]
    )
    total = counts.total()
    heavy_hitters = rows(estimates.approx_heavy_customers(spark, data_dir))

    assert len(heavy_hitters) == len({key for key, _, _ in heavy_hitters})
    assert {key for key, count in counts.items() if count >= 0.001 * total} <= {
        key for key, _, _ in heavy_hitters
    }
    for key, estimate, reported_total in heavy_hitters:
        assert (
            counts[key] >= 0.0005 * total
            and abs(estimate - counts[key]) <= 0.0005 * total
            and reported_total == total
        )


def test_finds_heavy_hitters(spark, data_dir):
    assert_finds_heavy_hitters(spark, data_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    customer_ids = (
        ["at the limit"] * 200 + ["below half"] * 99 + [" hot", "hot"] * 30_000
    )
    customer_ids += [f"c{i}" for i in range(200_000 - len(customer_ids))]
    assert_finds_heavy_hitters(
        spark,
        write_inputs(
            tmp_path, orders_raw=[make_order_line("o", key) for key in customer_ids]
        ),
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""{WITH_TABLES}
        SELECT ['day', 'month', NULL, 'all'][grouping(order_month, order_day) + 1], coalesce(order_day, order_month),
               count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM facts GROUP BY ROLLUP (order_month, order_day) HAVING count(*) > 0 ORDER BY ALL""",
    )
    for actual, expected in zip(
        rows(estimates.approx_distinct_orders_and_buyers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_percentiles_are_observed_amounts_within_half_percent_rank_error(
    spark, data_dir
):
    amounts = defaultdict(list)
    for product, amount in run_sql(
        data_dir, f"{WITH_TABLES} SELECT product_id, amount FROM facts"
    )[1]:
        if not math.isnan(amount):
            amounts[product].append(amount)

    result = rows(estimates.approx_ticket_percentiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (product, len(values)) for product, values in amounts.items()
    )
    for product, count, *percentiles in result:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in amounts[product]
            assert (
                sum(amount <= estimate for amount in amounts[product])
                >= (quantile - 0.005) * count
            )
            assert (
                sum(amount < estimate for amount in amounts[product])
                <= (quantile + 0.005) * count
            )


def test_samples_up_to_25_distinct_rejects_per_stratum(spark, data_dir):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for entity, reason, *reject in run_sql(
        data_dir,
        "SELECT table_name, error_reason, record_key, rejected_payload FROM invalid_records",
    )[1]:
        strata[entity, reason].add(tuple(reject))
    for entity, reason, sample_number, stratum_size, *reject in rows(
        sample_rejects_for_review(spark, data_dir)
    ):
        samples[entity, reason].append(tuple(reject))
        assert (sample_number, stratum_size) == (
            len(samples[entity, reason]),
            len(strata[entity, reason]),
        )
    for stratum, rejects in strata.items():
        assert (
            len(samples[stratum])
            == len(rejects.intersection(samples[stratum]))
            == min(25, len(rejects))
        )


def test_preview_returns_up_to_ten_rows_from_view(spark, data_dir):
    view_counts = Counter(
        map(repr, run_sql(data_dir, gold_sql.SALES_WITH_CUSTOMERS)[1])
    )
    preview_counts = Counter(map(repr, rows(preview_sales(spark, data_dir))))
    assert preview_counts <= view_counts and preview_counts.total() == min(
        10, view_counts.total()
    )
