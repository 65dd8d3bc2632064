"""Preference mixture model: each customer mostly buys from one component ("taste"), a distribution over products.

It is fitted by collapsed variational Bayes (Asuncion et al., "On Smoothing and Inference for Topic
Models", 2009): a customer's memberships are updated from counts that exclude their own purchases,
which prevents rare products from reinforcing the current assignment. Several mixtures with different
initialisations are fitted together and averaged.

The model is stored as two tables, one keyed by product and one by customer. Customers are hashed into shards of
bounded size, and each iteration sends a shard one row per product bought in it. The large arrays are therefore
shuffled per customer, never per purchase. Only one total per component is collected to the driver.
"""

import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize, create_scratch_folder

TASTES, MIXTURES, PASSES = 48, 4, 4

# Prior pseudo-count for each component, distributed across products by overall popularity.
PRIOR_PURCHASES = 150

# Approximate number of purchases per shard, and the number whose arrays are held in memory at once.
SHARD_PURCHASES, _CHUNK = 100_000, 1024


class PreferenceModel(NamedTuple):
    """``products`` has ``product_id, buyers, counts`` and ``customers`` has ``customer_id, bought, shares``.

    Each array has one entry per component of each mixture: ``counts`` holds a product's purchase counts,
    ``shares`` a customer's memberships, and ``totals`` the total purchase counts including the prior.
    Each customer also has a ``shard`` and a ``basket`` of purchased products.
    """

    products: DataFrame
    customers: DataFrame
    totals: np.ndarray


def fit_preference_model(purchases: DataFrame, n_purchases: int) -> PreferenceModel:
    """Fit the model to all ``n_purchases`` distinct ``(customer_id, product_id)`` pairs. Requires at least one."""
    spark = purchases.sparkSession
    initial_components = (
        pmod(xxhash64(lit(mixture), "customer_id"), TASTES) + mixture * TASTES
        for mixture in range(MIXTURES)
    )
    shard = pmod(xxhash64("customer_id"), math.ceil(n_purchases / SHARD_PURCHASES))
    # Wrap the product ID in a struct so that collect_list does not drop nulls.
    basket = collect_list(struct("product_id"))["product_id"].alias("basket")
    baskets = purchases.dropna(subset="customer_id").groupBy("customer_id").agg(basket)
    baskets = materialize(baskets.withColumn("shard", shard))
    shard_product_ids = materialize(
        baskets.select("shard", explode("basket").alias("product_id")).distinct()
    )
    customers = baskets.withColumn(
        "shares", _one_hot_encode(array(*initial_components))
    )
    previous_folder = None
    for _ in range(PASSES):
        folder = create_scratch_folder(spark)
        products = materialize(_aggregate_product_counts(customers), folder)
        totals = (
            np.array(products.agg(_sum_arrays("counts")).first()[0], np.float32)
            + PRIOR_PURCHASES
        )
        shard_products = lookup_join(shard_product_ids, products, "product_id")
        customers = materialize(
            _update_customer_memberships(
                customers, shard_products, totals, n_purchases
            ),
            folder,
        )
        if previous_folder:
            previous_folder.delete()
        previous_folder = folder
    return PreferenceModel(products, customers, totals)


def get_basket_indices(baskets: pa.Array) -> np.ndarray:
    """Return the parent basket index of each product in the flattened ``baskets``."""
    return np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())


def _sum_arrays(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(column)), "float32")


def _one_hot_encode(components: Column) -> Column:
    def encode(components: pa.Array) -> pa.Array:
        indices = components.flatten().to_numpy().reshape(-1, MIXTURES)
        return _to_list_array(
            np.eye(MIXTURES * TASTES, dtype=np.float32)[indices].sum(axis=1)
        )

    return arrow_udf(encode, "array<float>")(components)


def _aggregate_product_counts(customers: DataFrame) -> DataFrame:
    """Count each product's buyers and sum their memberships."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                batch["basket"].flatten().dictionary_encode(null_encoding="encode")
            )
            buyer_idx, shares = get_basket_indices(batch["basket"]), _to_matrix(
                batch["shares"]
            )
            product_idx = encoded.indices.to_numpy()
            n_products = len(encoded.dictionary)
            counts = _to_list_array(
                _sum_by_group(
                    product_idx, n_products, lambda idx: shares[buyer_idx[idx]]
                ),
                np.float64,
            )
            yield pa.record_batch(
                {
                    "product_id": encoded.dictionary,
                    "buyers": np.bincount(product_idx),
                    "counts": counts,
                }
            )

    key_type = customers.schema["basket"].dataType.elementType.simpleString()
    schema = f"product_id {key_type}, buyers long, counts array<double>"
    partials = customers.select("basket", "shares").mapInArrow(
        aggregate_batches, schema
    )
    return partials.groupBy("product_id").agg(
        F.sum("buyers").alias("buyers"), _sum_arrays("counts").alias("counts")
    )


def _update_customer_memberships(
    customers: DataFrame, products: DataFrame, totals: np.ndarray, n_purchases: int
) -> DataFrame:
    """Return ``customers`` with their memberships recomputed from the ``products`` of each shard."""
    passthrough_cols = ["shard", "customer_id", "basket"]

    def update_shard(customers: pa.Table, products: pa.Table) -> pa.Table:
        baskets = customers["basket"].combine_chunks()
        shares = _to_matrix(customers["shares"].combine_chunks())
        match_idx = (
            pc.index_in(baskets.flatten(), products["product_id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        buyer_idx = get_basket_indices(baskets)[match_idx >= 0]
        product_idx = match_idx[match_idx >= 0]
        counts = _to_matrix(products["counts"].combine_chunks())
        prior = (
            products["buyers"].to_numpy() * (PRIOR_PURCHASES / n_purchases)
        ).astype(np.float32)

        def compute_log_counts(idx: np.ndarray) -> np.ndarray:
            """Return each purchased product's smoothed log count per component, excluding the buyer's contribution."""
            return np.log(
                np.maximum(counts[product_idx[idx]] - shares[buyer_idx[idx]], 0)
                + prior[product_idx[idx], None]
            )

        log_count_sums = _sum_by_group(
            buyer_idx, len(shares), compute_log_counts
        ).astype(np.float32)
        basket_sizes = np.bincount(buyer_idx, minlength=len(shares))
        updated = customers.select(passthrough_cols).append_column(
            "bought", pa.array(basket_sizes)
        )
        return updated.append_column(
            "shares",
            _to_list_array(
                _compute_memberships(log_count_sums, shares, basket_sizes, totals)
            ),
        ).filter(basket_sizes > 0)

    schema = f"{customers.select(passthrough_cols).schema.toNullable().toDDL()}, bought long, shares array<float>"
    shards = customers.select(*passthrough_cols, "shares").groupBy("shard")
    return shards.cogroup(products.groupBy("shard")).applyInArrow(update_shard, schema)


def _compute_memberships(
    log_count_sums: np.ndarray,
    shares: np.ndarray,
    basket_sizes: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Compute each customer's new component memberships, normalised to sum to 1 within each mixture."""
    sizes = basket_sizes[:, None]
    log_odds = (
        log_count_sums - sizes * np.log(np.maximum(totals - shares * sizes, 1))
    ).reshape(-1, MIXTURES, TASTES)
    odds = np.exp(np.maximum(log_odds - log_odds.max(axis=2, keepdims=True), -30))
    return odds / odds.sum(axis=2, keepdims=True)


def _sum_by_group(
    groups: np.ndarray, size: int, get_values: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each of ``size`` groups, sum the arrays that ``get_values`` returns for its indices in ``groups``."""
    sums = np.zeros((size, MIXTURES * TASTES))
    order = np.argsort(groups, kind="stable")
    for start in range(0, len(order), _CHUNK):
        idx = order[start : start + _CHUNK]
        group_ids, group_starts = np.unique(groups[idx], return_index=True)
        sums[group_ids] += np.add.reduceat(
            get_values(idx).astype(np.float64), group_starts
        )
    return sums


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, MIXTURES * TASTES)


def _to_list_array(matrix: np.ndarray, kind: type = np.float32) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, MIXTURES * TASTES)
    return pa.ListArray.from_arrays(offsets, matrix.astype(kind).ravel())


# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
