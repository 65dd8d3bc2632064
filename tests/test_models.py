"""Evaluate the models on held-out orders from the provided datasets and check that they handle minimal input."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cupel.models import tastes
from cupel.models.demand import (
    forecast_demand,
    forecast_product_demand,
    forecast_daily_totals,
)
from cupel.models.recommendations import recommend_products, recommendations
from cupel.models.repeat_buyers import (
    predict_repeat_buyers,
    predict_repeat_probabilities,
)
from cupel.models.segments import segment_customers
from cupel.plans.common_sql import WITH_TABLES
from cupel.plans.gold import read_facts
from cupel.storage.scratch import materialize
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_instant,
    make_customer,
    final_plan,
    make_df,
    make_order,
    rows,
    run_sql,
    values,
    write_inputs,
)

MARCH = date(2026, 3, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def facts(data_dir) -> pd.DataFrame:
    columns, records = run_sql(data_dir, f"{WITH_TABLES} SELECT * FROM facts")
    return pd.DataFrame(records, columns=columns)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_forecast_outperforms_mean_baseline(spark, data_dir, facts):
    cutoff = date(2026, 3, 4)
    train = facts[facts.order_day < cutoff]
    holdout = facts[
        (facts.order_day >= cutoff) & facts.product_id.isin(train.product_id)
    ]
    forecast = forecast_product_demand(spark, data_dir).toPandas()
    forecast["flat"] = forecast.product_id.map(
        train.product_id.value_counts() / (cutoff - train.order_day.min()).days
    )

    def relative_error(group_col: str, actual_counts: pd.Series) -> float:
        totals = forecast.groupby(group_col)[["expected_orders", "flat"]].sum()
        errors = (
            totals.sub(actual_counts.reindex(totals.index, fill_value=0), axis=0)
            .pow(2)
            .sum()
        )
        return errors.expected_orders / errors["flat"]

    assert (
        len(forecast) == 28 * train.product_id.nunique()
        and forecast.expected_orders.between(0, 1e9).all()
    )
    assert relative_error("forecast_date", holdout.order_day.value_counts()) <= 0.3
    assert relative_error("product_id", holdout.product_id.value_counts()) <= 1


def test_forecast_is_robust_to_promotion_spike():
    day = np.arange(98)
    series = (200 + 3 * day) * np.array([1, 1, 1, 1, 1.2, 1.6, 0.5])[day % 7]
    assert forecast_daily_totals(
        series[:84] * np.where(day[:84] == 80, 3, 1), 14
    ) == pytest.approx(series[84:], rel=0.02)


def test_segments_are_compact_and_ordered_by_revenue(spark, data_dir, facts):
    result = segment_customers(spark, data_dir)
    expected_rfm = [
        (
            key,
            (date(2026, 7, 1) - group.order_day.max()).days,
            group.order_id.nunique(),
            float(group.amount.sum()),
        )
        for key, group in facts.groupby("customer_id")
    ]
    assert_same_rows(result.drop("segment"), expected_rfm)

    segments = result.toPandas()
    features = pd.concat(
        [segments.recency_days, np.log(segments.order_count), np.log(segments.revenue)],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(segments.groupby("segment").revenue.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (distances.argmin(axis=1) + 1 == segments.segment).mean() >= 0.95
    assert (
        distances[segments.index, segments.segment - 1].sum()
        <= 0.25 * features.pow(2).sum().sum()
    )


def test_repeat_buyer_scores_rank_well_and_are_calibrated(spark, data_dir, facts):
    scores = predict_repeat_buyers(spark, data_dir).toPandas()
    last_order_dates = (
        facts[facts.order_day < MARCH].groupby("customer_id").order_day.max()
    )
    labels = scores.customer_id.isin(facts[facts.order_day >= MARCH].customer_id)

    recencies = [(key, (MARCH - day).days) for key, day in last_order_dates.items()]
    assert sorted(zip(scores.customer_id, scores.recency_days)) == recencies
    assert (
        area_under_curve(scores.buy_probability, labels)
        >= area_under_curve(-scores.recency_days, labels) - 0.02
    )
    assert (scores.buy_probability - labels).pow(2).mean() <= 0.85 * labels.var(ddof=0)


def test_recommendations_outperform_popularity_baseline(spark, data_dir, facts):
    train = facts[facts.order_day < MARCH]
    products_by_customer = train.groupby("customer_id").product_id.agg(set)
    holdout_pairs = set(
        facts[facts.order_day >= MARCH][["customer_id", "product_id"]].itertuples(
            index=False, name=None
        )
    )
    popular = list(
        train.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = sum(
        (key, product) in holdout_pairs
        for key, purchased in products_by_customer.items()
        for product in [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
    )

    result = rows(recommend_products(spark, data_dir))
    pairs = {(key, product) for key, _, product in result}
    assert [row[:2] for row in result] == [
        (key, rank) for key in products_by_customer.index for rank in range(1, 11)
    ]
    assert len(pairs) == len(result) and not any(
        product in products_by_customer[key] for key, product in pairs
    )
    assert len(pairs & holdout_pairs) >= 1.2 * baseline_hits


def test_recommendations_fill_top_k_with_unpurchased_products(spark):
    catalogue = [f"P{number}" for number in range(9)]
    products_by_customer = {
        f"first {count}": catalogue[:count] for count in range(1, 10)
    } | {"niche": catalogue[-1:]}
    purchases = make_df(
        spark,
        "customer_id string, product_id string",
        [(k, p) for k, purchased in products_by_customer.items() for p in purchased],
    )
    result = rows(recommendations(purchases, 3))
    for key, purchased in products_by_customer.items():
        recommended = {rank: product for buyer, rank, product in result if buyer == key}
        assert list(recommended) == [1, 2, 3][: 9 - len(purchased)]
        assert len(set(recommended.values()) - set(purchased)) == len(recommended)


def test_scoring_avoids_joins_and_is_independent_of_shard_size(spark, monkeypatch):
    rng = np.random.default_rng(0)
    pairs = [
        (f"c{buyer}", f"P{item}")
        for buyer, item in np.argwhere(rng.random((200, 60)) < 0.1)
    ]
    null_key_pairs = [("c0", None), ("nothing known", None), (None, "P0")]
    purchases = materialize(
        make_df(spark, "customer_id string, product_id string", pairs + null_key_pairs)
    )
    single_shard_df = recommendations(purchases, 3)
    assert "Join" not in final_plan(single_shard_df)
    monkeypatch.setattr(tastes, "SHARD_PURCHASES", 300)
    assert_same_rows(recommendations(purchases, 3), single_shard_df)


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (forecast_product_demand, "03-04"),
        (predict_repeat_buyers, "03-01"),
        (recommend_products, "03-01"),
    ],
)
def test_no_leakage_from_orders_on_or_after_cutoff(spark, tmp_path, job, cutoff):
    tables = generate_edge_case_tables(seed=5)
    pre_cutoff_orders = [
        order for order in tables["stored_orders"] if order[4] < parse_instant(cutoff)
    ]
    full_result = rows(job(spark, write_inputs(tmp_path / "all", **tables)))
    assert full_result
    assert_same_rows(
        job(
            spark,
            write_inputs(
                tmp_path / "earlier", **tables | {"stored_orders": pre_cutoff_orders}
            ),
        ),
        full_result,
    )


@pytest.mark.parametrize(
    "job",
    [
        forecast_product_demand,
        segment_customers,
        predict_repeat_buyers,
        recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert rows(job(spark, write_inputs(tmp_path))) == []


def test_models_handle_one_or_two_buyers(spark, tmp_path):
    def write_order_inputs(*orders):
        buyers = [make_customer(key) for key in ("c1", "c2", "c3")]
        return write_inputs(
            tmp_path / str(len(orders)),
            stored_customers=buyers,
            stored_orders=list(orders),
        )

    first_order = make_order("O1", when="02-27")
    one_buyer_dir = write_order_inputs(first_order)
    two_buyers_dir = write_order_inputs(
        first_order,
        make_order("O2", "c2", amount=99, when="02-27"),
        make_order("O3", "c3", amount=math.nan),
    )
    assert rows(segment_customers(spark, one_buyer_dir), "customer_id", "segment") == [
        ("c1", 1)
    ]
    assert rows(segment_customers(spark, two_buyers_dir), "customer_id", "segment") == [
        ("c1", 1),
        ("c2", 2),
    ]
    assert rows(predict_repeat_buyers(spark, one_buyer_dir)) == [
        ("c1", 2, pytest.approx(0.9, abs=0.09))
    ]
    assert rows(recommend_products(spark, one_buyer_dir)) == []
    assert sum(
        values(
            forecast_demand(read_facts(spark, one_buyer_dir), MARCH, 7),
            "expected_orders",
        )
    ) == pytest.approx(3.5, 0.02)


def test_recommends_long_tail_product(spark):
    # 10,500 popular products have 13 random, uncorrelated buyers each. Niche products have at most 12.
    rng = np.random.default_rng(0)
    buyers_by_product = [rng.choice(40_000, 13, replace=False) for _ in range(10_500)]
    popular = [
        (f"c{buyer}", f"P{item}")
        for item, buyers in enumerate(buyers_by_product)
        for buyer in buyers
    ]
    niche = [
        (f"fan {buyer}", f"N{item}")
        for buyer in range(12)
        for item in range(12)
        if (buyer, item) != (0, 0)
    ]
    purchases = materialize(
        make_df(spark, "customer_id string, product_id string", popular + niche)
    )
    assert "N0" in values(
        recommendations(purchases, 10).where("customer_id = 'fan 0'"), "product_id"
    )


@pytest.mark.parametrize("days", [1, 14, 730])
def test_forecast_handles_short_and_long_histories(days):
    day = np.arange(days + 28)
    series = (500 + 0.5 * day) * np.array([1, 1, 1, 1, 1.2, 1.4, 0.6])[day % 7]
    errors = [
        forecast - series[days:]
        for forecast in (forecast_daily_totals(series[:days], 28), series[:days].mean())
    ]
    assert (errors[0] ** 2).sum() <= (1.001 if days == 1 else 0.3) * (
        errors[1] ** 2
    ).sum()


def test_forecast_stays_positive_after_long_period_without_sales():
    assert (
        forecast_daily_totals(np.r_[np.full(10, 100.0), np.zeros(200)], 28) > 0
    ).all()


@pytest.mark.parametrize("days", [14, 730])
def test_repeat_buyer_model_handles_short_and_long_histories(spark, days):
    rng = np.random.default_rng(0)
    purchase_matrix = rng.random((3000, days + 31)) < rng.gamma(0.5, 0.08, (3000, 1))
    history = [
        (f"c{buyer}", MARCH - timedelta(days - int(day)))
        for buyer, day in np.argwhere(purchase_matrix[:, :days])
    ]
    orders = make_df(spark, "customer_key string, order_date date", history)
    scores = predict_repeat_probabilities(orders, orders, MARCH, 31).toPandas()
    labels = scores.customer_id.map(
        lambda key: purchase_matrix[int(key[1:]), days:].any()
    )
    assert area_under_curve(scores.buy_probability, labels) >= area_under_curve(
        -scores.recency_days, labels
    )
    assert abs(scores.buy_probability.mean() - labels.mean()) < 0.1
