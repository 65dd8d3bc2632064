"""Market basket analysis: item pairs that co-occur in more than one basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize

# Baskets are split into blocks of about this many items, and each join key identifies a pair of blocks.
BLOCK_SIZE = 256


def find_frequent_pairs(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return exact ``(item_a, item_b, baskets, lift)`` for item pairs that co-occur in at least two baskets.

    Enumerating all pairs is quadratic in basket size, although few pairs from a huge basket recur. Each item is
    therefore excluded from the largest basket that contains it (its ``home``). A pair that shares two baskets is
    still generated from the smaller one. At most one co-occurrence is missed, in the smaller of the two ``home``
    baskets, and one lookup recovers it. A single huge basket thus generates no pairs, and two generate only pairs
    that are in the result. The remaining items of a large basket are self-joined in blocks, across tasks.
    """
    basket_items = materialize(
        df.select(*basket_keys, col(item_col).alias("item")).dropna().distinct()
    )
    sizes = basket_items.groupBy(*basket_keys).agg(count("*").alias("size"))
    multi_item_df = materialize(
        lookup_join(basket_items, sizes.filter(col("size") > 1), basket_keys)
    )

    sort_key = struct("size", *basket_keys)
    largest_baskets = multi_item_df.groupBy("item").agg(F.max(sort_key).alias("home"))
    items = materialize(
        largest_baskets.join(
            basket_items.groupBy("item").agg(count("*").alias("support")), "item"
        )
    )

    pruned_df = multi_item_df.join(items, "item").filter(sort_key != col("home"))
    pairs = (
        _generate_item_pairs(pruned_df, basket_keys, block_size)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("meetings"))
    )
    for side in "ab":
        pairs = pairs.join(
            items.toDF(f"item_{side}", f"home_{side}", f"support_{side}"),
            f"item_{side}",
        )
    lookup_item = when(col("home_a") < col("home_b"), col("item_b")).otherwise(
        col("item_a")
    )
    pairs = pairs.select(
        "*", least("home_a", "home_b").alias("home"), lookup_item.alias("item")
    ).select("*", "home.*")
    pairs = pairs.join(
        multi_item_df.select(*basket_keys, "item", lit(1).alias("at_home")),
        [*basket_keys, "item"],
        "left",
    )

    pair_count = col("meetings") + coalesce("at_home", lit(0))
    expected_count = (
        col("support_a").cast("double")
        * col("support_b")
        / sizes.agg(count("*")).scalar()
    )
    pair_stats = pairs.select(
        "item_a",
        "item_b",
        pair_count.alias("baskets"),
        (pair_count / expected_count).alias("lift"),
    )
    return pair_stats.filter(col("baskets") >= 2)


def _generate_item_pairs(
    basket_items: DataFrame, basket_keys: Sequence[str], block_size: int
) -> DataFrame:
    """Return one row per basket and item pair by joining each block to itself and to all later blocks."""
    n_blocks = ceil(col("size") / block_size)
    block_id = pmod(xxhash64("item"), n_blocks)
    left = basket_items.select(
        *basket_keys,
        col("item").alias("left"),
        block_id.alias("low"),
        explode(sequence(block_id, n_blocks - 1)).alias("high"),
    )
    right = basket_items.select(
        *basket_keys,
        col("item").alias("right"),
        block_id.alias("high"),
        explode(sequence(lit(0), block_id)).alias("low"),
    )
    joined = left.join(right, [*basket_keys, "low", "high"]).filter(
        "low < high OR `left` < `right`"
    )
    return joined.select(
        least("left", "right").alias("item_a"),
        greatest("left", "right").alias("item_b"),
    )
