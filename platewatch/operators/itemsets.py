"""Frequent itemset mining with a maximum itemset size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    product,
    size,
    try_divide,
)

from platewatch.operators.joins import broadcast_if_small
from platewatch.operators.records import union_batches
from platewatch.storage.workspace import materialize


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, min_support: Fraction, max_size: int
) -> DataFrame:
    """Find itemsets with at least `min_support`. `items_col` must hold sorted arrays without duplicates.

    Returns `items`, the number of `baskets` containing them, their `support`, and their `lift` over the
    support expected if the items were independent.

    Only frequent itemsets are extended, one item at a time. MLlib's FP-growth has no size limit and
    would enumerate every subset of large, recurring baskets.
    """
    projected_baskets = materialize(
        baskets.groupBy(col(items_col).alias("rest"))
        .agg(count("*").alias("weight"))
        .withColumn("prefix", F.slice("rest", 1, 0))
    )
    total_baskets = projected_baskets.select(F.sum("weight")).first()[0] or 0
    min_baskets = math.ceil(total_baskets * min_support)
    levels = [_find_frequent_extensions(projected_baskets, min_baskets)]
    while len(levels) < max_size:
        projected_baskets = _extend_prefixes(projected_baskets, levels[-1])
        levels.append(_find_frequent_extensions(projected_baskets, min_baskets))

    support = try_divide("baskets", lit(total_baskets))
    return (
        union_batches(levels)
        .select(array_append("prefix", col("item")).alias("items"), "baskets")
        .withColumn("item", explode("items"))
        .join(levels[0].select("item", support.alias("item_support")), "item")
        .groupBy("items", "baskets")
        .agg(
            support.alias("support"), (support / product("item_support")).alias("lift")
        )
    )


def _find_frequent_extensions(
    projected_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return each `prefix` and subsequent `item` that occur together in at least `min_baskets` baskets."""
    return materialize(
        projected_baskets.select("prefix", "weight", explode("rest").alias("item"))
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _extend_prefixes(
    projected_baskets: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    """Extend each prefix with each frequent item in its suffix, keeping later frequent items as the new suffix."""
    items_by_prefix = broadcast_if_small(
        frequent_extensions.groupBy("prefix").agg(
            collect_list("item").alias("followers")
        )
    )
    return (
        projected_baskets.join(items_by_prefix, "prefix")
        .select("prefix", "weight", array_intersect("rest", "followers").alias("rest"))
        .select("*", posexplode("rest").alias("index", "item"))
        .filter(col("index") + 1 < size("rest"))
        .select(
            array_append("prefix", col("item")).alias("prefix"),
            "weight",
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        )
    )
