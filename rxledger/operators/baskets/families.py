"""Product families: connected components of the graph of strong co-purchase links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.graphs import connected_components
from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.functions.money import or_zero
from rxledger.operators.baskets.itemsets import basket_items
from rxledger.operators.baskets.pairs import (
    MIN_SHARED_BASKETS,
    PAIR_KEYS,
    symmetrize_pairs,
    co_occurrence,
)
from rxledger.session import materialize
from rxledger.sources.tables import Tables


def product_families(
    tables: Tables, min_similarity: float = 0.1, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return each sold medicine's family id (the lowest member id), family size and link count."""
    counts = co_occurrence(basket_items(tables), min_shared)
    similar_pairs = counts.with_similarity().filter(
        F.col("similarity") >= min_similarity
    )
    edges = materialize(similar_pairs.select(*PAIR_KEYS))
    components = connected_components(edges).toDF("item", "component")
    families = components.groupBy("component").agg(
        F.min("item").alias("family_id"), F.count("*").alias("family_size")
    )
    return (
        counts.items.join(
            lookup_join(components, families, ["component"]), "item", "left"
        )
        .join(
            count_by_keys(symmetrize_pairs(edges), "item", name="link_count"),
            "item",
            "left",
        )
        .select(
            F.col("item").alias("medicine_id"),
            F.coalesce("family_id", "item").alias("family_id"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
            or_zero("link_count").alias("link_count"),
        )
    )
