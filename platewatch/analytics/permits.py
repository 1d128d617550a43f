"""Record linkage for permits that are likely related, to trace a poor inspection history to a new permit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    isnotnull,
    lit,
    to_json,
    when,
)

from platewatch.functions.text import match_key
from platewatch.operators.components import connected_components
from platewatch.operators.joins import salted_lookup_join
from platewatch.plans.scores import pooled_mean, restaurant_scores
from platewatch.storage.workspace import materialize


def find_linked_permit_groups(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Assign each restaurant to a connected component based on shared phone numbers and addresses.

    `group_id` is the lowest permit number in the component. Phones and addresses are the graph's nodes
    and each restaurant is one edge, so the edge count is linear rather than quadratic when many branches
    share a head office. A missing phone or address is replaced by a placeholder node unique to the permit.
    """
    placeholder_node = concat(lit("permit "), "camis")
    is_valid_phone = col("phone").rlike(r"^(?!0{10})[0-9]{10}\z")
    has_address = isnotnull("building") & isnotnull("street") & isnotnull("zipcode")
    address_key = to_json(array("building", match_key(col("street")), "zipcode"))
    permits = materialize(
        restaurants.join(restaurant_scores(visits), "camis", "left").select(
            "camis",
            "inspection_count",
            "score_total",
            when(is_valid_phone, col("phone"))
            .otherwise(placeholder_node)
            .alias("node"),
            when(has_address, address_key)
            .otherwise(placeholder_node)
            .alias("address_node"),
        )
    )
    components = connected_components(permits.select("node", "address_node").distinct())
    members = materialize(
        salted_lookup_join(
            permits.drop("address_node"), components, ["node"], spread_by=["camis"]
        )
    )
    group_stats = members.groupBy("component").agg(
        F.min("camis").alias("group_id"),
        count("*").alias("group_size"),
        pooled_mean().alias("group_avg_score"),
    )
    return salted_lookup_join(
        members.select("camis", "component"), group_stats, ["component"], ["camis"]
    ).drop("component")
