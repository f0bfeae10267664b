"""Market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.baskets import families, itemsets, pairs, rules
from rxledger.operators.baskets.itemsets import Support
from rxledger.sources.tables import Tables

MIN_SUPPORT = itemsets.STANDARD_SUPPORT.share


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    item: str = "medicine_id",
) -> DataFrame:
    """Find sets of medicines or categories that are frequently bought together."""
    tables = Tables.from_source(spark, data_dir)
    return itemsets.frequent_itemsets(tables, Support(min_support), item)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = rules.MIN_CONFIDENCE,
    item: str = "medicine_id",
) -> DataFrame:
    """Mine association rules between medicines, with support, confidence and lift."""
    tables = Tables.from_source(spark, data_dir)
    return rules.association_rules(tables, Support(min_support), min_confidence, item)


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, count: int = 3, item: str = "medicine_id"
) -> DataFrame:
    """Recommend additional medicines for each basket."""
    return rules.cross_sell_recommendations(
        Tables.from_source(spark, data_dir), count, item=item
    )


def product_bundles(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find maximal frequent itemsets of medicines, with their revenue and discount."""
    return rules.product_bundles(
        Tables.from_source(spark, data_dir), Support(min_support)
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-purchase lift of each category pair."""
    return pairs.category_affinity(Tables.from_source(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top co-purchased medicines for each medicine."""
    return pairs.bought_together(Tables.from_source(spark, data_dir), count)


def product_families(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.1
) -> DataFrame:
    """Group medicines into connected components of the co-purchase similarity graph."""
    return families.product_families(
        Tables.from_source(spark, data_dir), min_similarity
    )
