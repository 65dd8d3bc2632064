"""Collaborative filtering product recommendations based on the preference mixture model."""

import sys
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    explode,
    lit,
    log,
    posexplode,
    sequence,
)

from cupel.models.tastes import (
    PRIOR_PURCHASES,
    PreferenceModel,
    get_basket_indices,
    fit_preference_model,
)
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import top_k_per_group
from cupel.operators.windows import SlicedWindow, running_sum
from cupel.plans.gold import filter_by_dim_customers, read_dimension, read_order_facts
from cupel.storage.scratch import materialize

# Memberships and fractional purchase counts below this value are too small to affect a ranking.
NEGLIGIBLE_THRESHOLD = 0.05

# ID of the list that ranks all products by buyer count. It supplies candidates for every customer.
_BEST_SELLERS_LIST_ID = -1

# Approximate number of ranked list entries scored per chunk.
_CHUNK_SIZE = 500_000


def recommendations(purchases: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` unpurchased products for each buyer, or all of them if there are fewer.

    ``purchases`` holds distinct pairs of ``customer_id`` and ``product_id`` and is read more than once.

    The model covers every purchase and product. To avoid scoring each buyer against the full catalogue, products
    are ranked once per mixture component, and candidates come from the top of the lists for the buyer's components.
    For a buyer of n products, the top n + 3k entries are used, so truncation still leaves 3k unpurchased products.
    Each shard of buyers receives each truncated list once and emits only candidates that can reach the top ``k``.
    """
    n_purchases = purchases.count()
    if not n_purchases:
        return purchases.select("customer_id", lit(1).alias("position"), "product_id")
    model = fit_preference_model(purchases, n_purchases)
    totals = model.totals
    key_ddl = purchases.select("customer_id", "product_id").schema.toNullable().toDDL()
    shards = model.customers.groupBy("shard").cogroup(
        _truncate_ranked_lists(model, k).groupBy("shard")
    )
    candidates = shards.applyInArrow(
        lambda customers, lists: _score_candidates(
            customers, lists, totals, n_purchases, k
        ),
        f"{key_ddl}, score double",
    )
    # Round the scores so that floating-point error from the summation order does not break ties.
    order_by = [F.round(log("score"), 4).desc(), col("product_id")]
    return top_k_per_group(candidates, ["customer_id"], order_by, k).select(
        "customer_id", "position", "product_id"
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1), k: int = 10
) -> DataFrame:
    """Recommend products that each buyer has not ordered, training on all orders before ``cutoff``."""
    orders = read_order_facts(spark, data_dir).filter(col("order_date") < cutoff)
    purchases = filter_by_dim_customers(
        orders.select("customer_key", "product_id").distinct(),
        read_dimension(spark, data_dir),
    )
    return recommendations(materialize(purchases.toDF("customer_id", "product_id")), k)


def _build_ranked_lists(model: PreferenceModel) -> DataFrame:
    """Rank products by descending purchase count, per component and overall, as ``taste, place, product_id, count``."""
    counts = posexplode(array_prepend("counts", col("buyers").cast("float"))).alias(
        "index", "count"
    )
    entries = model.products.select("product_id", counts).filter(
        col("count") >= NEGLIGIBLE_THRESHOLD
    )
    list_id = col("index") + _BEST_SELLERS_LIST_ID
    sort_key = -F.round("count", 3)
    entries = materialize(
        entries.select(
            list_id.alias("taste"), sort_key.alias("standing"), "product_id", "count"
        )
    )
    window = SlicedWindow(["taste"], ["standing", "product_id"])
    ranked = window.compute(window.slice(entries), place=running_sum(lit(1)))
    return ranked.select("taste", "place", "product_id", "count")


def _truncate_ranked_lists(model: PreferenceModel, k: int) -> DataFrame:
    """Return the ranked lists for each ``shard``, truncated to the maximum depth that its customers need."""
    shares = posexplode(array_prepend("shares", lit(1).cast("float"))).alias(
        "index", "share"
    )
    memberships = model.customers.select("shard", "bought", shares).filter(
        col("share") >= NEGLIGIBLE_THRESHOLD
    )
    depths = memberships.groupBy("shard", "index").agg(F.max("bought").alias("bought"))
    ranks = explode(sequence(lit(1).cast("bigint"), col("bought") + 3 * k)).alias(
        "place"
    )
    required_ranks = depths.select(
        "shard", (col("index") + _BEST_SELLERS_LIST_ID).alias("taste"), ranks
    )
    return materialize(
        lookup_join(required_ranks, _build_ranked_lists(model), ["taste", "place"])
    )


def _compute_list_weights(
    shares: np.ndarray, totals: np.ndarray, n_purchases: int
) -> np.ndarray:
    """Compute each customer's per-purchase score weight for each list. Column 0 is the best sellers list."""
    weights = shares / totals
    # Every component's prior is proportional to overall popularity, so it weights the best sellers list.
    prior = weights.sum(axis=1) * PRIOR_PURCHASES / n_purchases
    return np.column_stack(
        [prior, np.where(shares >= NEGLIGIBLE_THRESHOLD, weights, 0)]
    )


def _score_candidates(
    customers: pa.Table, lists: pa.Table, totals: np.ndarray, n_purchases: int, k: int
) -> pa.Table:
    """Return ``customer_id, product_id, score`` for each customer's top ``k`` unpurchased products and near ties."""
    lists = lists.sort_by([("taste", "ascending"), ("place", "ascending")])
    encoded = (
        lists["product_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    products = encoded.indices.to_numpy()
    counts = lists["count"].to_numpy()
    n_products = len(encoded.dictionary)
    list_offsets = np.searchsorted(
        lists["taste"].to_numpy(), np.arange(_BEST_SELLERS_LIST_ID, len(totals) + 1)
    )

    shares = (
        customers["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(totals))
    )
    weights = _compute_list_weights(shares.astype(np.float64), totals, n_purchases)
    depths = np.minimum(
        customers["bought"].to_numpy()[:, None] + 3 * k, np.diff(list_offsets)
    ) * (weights > 0)
    _, chunk_starts = np.unique(
        np.cumsum(depths.sum(axis=1)) // _CHUNK_SIZE, return_index=True
    )

    scored_chunks = []
    for start, end in pairwise([*chunk_starts, len(customers)]):
        row_idx, list_idx = np.nonzero(depths[start:end])
        depth = depths[start + row_idx, list_idx]
        weight = weights[start + row_idx, list_idx]
        entry_idx = np.arange(depth.sum()) + np.repeat(
            list_offsets[list_idx] - (np.cumsum(depth) - depth), depth
        )
        pairs, pair_idx = np.unique(
            np.repeat(row_idx, depth) * n_products + products[entry_idx],
            return_inverse=True,
        )
        scores = np.bincount(pair_idx, np.repeat(weight, depth) * counts[entry_idx])

        baskets = customers["basket"][start:end].combine_chunks()
        purchased_idx = (
            pc.index_in(baskets.flatten(), encoded.dictionary, skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )
        is_unpurchased = ~np.isin(
            pairs,
            (get_basket_indices(baskets) * n_products + purchased_idx)[
                purchased_idx >= 0
            ],
        )
        (buyer_idx, product_idx), scores = (
            np.divmod(pairs[is_unpurchased], n_products),
            scores[is_unpurchased],
        )

        kth = (
            np.minimum(
                np.searchsorted(buyer_idx, buyer_idx) + k,
                np.searchsorted(buyer_idx, buyer_idx, "right"),
            )
            - 1
        )
        # This tolerance is wider than the rounding that the final ranking uses to detect ties.
        is_top = scores >= 0.999 * scores[np.lexsort((-scores, buyer_idx))][kth]
        ids = customers["customer_id"].take(
            start + buyer_idx[is_top]
        ), encoded.dictionary.take(product_idx[is_top])
        scored_chunks.append(
            pa.table(
                [*ids, scores[is_top]], names=["customer_id", "product_id", "score"]
            )
        )
    return pa.concat_tables(scored_chunks)


# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
