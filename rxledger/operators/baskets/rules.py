"""Association rules, cross-sell recommendations and bundles derived from frequent itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import broadcast_if_small, lookup_join
from rxledger.functions.money import cast_decimals_to_double, line_gross, total
from rxledger.functions.ranking import top_per_group
from rxledger.operators.baskets.itemsets import (
    STANDARD_SUPPORT,
    Baskets,
    FrequentSets,
    Support,
    format_items,
    basket_items,
    find_maximal_candidates,
    mine_frequent_sets,
)
from rxledger.operators.matching import aggregate_lines_by_sale
from rxledger.session import materialize
from rxledger.sources.tables import Tables

MIN_CONFIDENCE = 0.15


def generate_rules(
    frequent_sets: FrequentSets, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Generate rules from an `antecedent` array to one `consequent` that meet `min_confidence`."""
    antecedents = frequent_sets.sets.select(
        F.col("items").alias("antecedent"),
        F.col("basket_count").alias("antecedent_count"),
    )
    consequents = frequent_sets.sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"),
        F.col("basket_count").alias("consequent_count"),
    )
    confidence = F.col("basket_count") / F.col("antecedent_count")
    return (
        _candidate_rules(frequent_sets.sets)
        .join(broadcast_if_small(antecedents, frequent_sets.item_total), "antecedent")
        .join(broadcast_if_small(consequents, frequent_sets.item_total), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "basket_count",
            F.try_divide("basket_count", F.lit(frequent_sets.basket_total)).alias(
                "support"
            ),
            confidence.alias("confidence"),
            (confidence * frequent_sets.basket_total / F.col("consequent_count")).alias(
                "lift"
            ),
        )
    )


def association_rules(
    tables: Tables,
    support: Support = STANDARD_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    item: str = "medicine_id",
) -> DataFrame:
    """Mine association rules, formatting each antecedent as a comma-separated string."""
    rules = generate_rules(
        mine_frequent_sets(basket_items(tables, item), support), min_confidence
    )
    return rules.withColumn("antecedent", format_items("antecedent"))


def recommend_from_rules(
    baskets: DataFrame,
    frequent_sets: FrequentSets,
    count: int,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """For each distinct `basket`, return the top `count` items not in it, by rule confidence."""
    rules = (
        generate_rules(frequent_sets, min_confidence)
        .groupBy(F.col("antecedent").alias("items"))
        .agg(F.collect_list(F.struct("consequent", "confidence")).alias("leads"))
    )
    candidates = (
        _join_contained_sets(
            baskets, broadcast_if_small(rules, frequent_sets.item_total)
        )
        .select("basket", F.inline("leads"))
        .filter(~F.array_contains("basket", F.col("consequent")))
        .groupBy("basket", F.col("consequent").alias("item"))
        .agg(F.max("confidence").alias("confidence"))
    )
    order_by = [F.desc("confidence"), "item"]
    return top_per_group(candidates, ["basket"], order_by, count, "offer_rank")


def cross_sell_recommendations(
    tables: Tables,
    count: int = 3,
    support: Support = STANDARD_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    item: str = "medicine_id",
) -> DataFrame:
    """Recommend up to `count` more items per sale. Identical baskets are matched to rules once."""
    frequent_sets = mine_frequent_sets(basket_items(tables, item), support)
    recommendations = recommend_from_rules(
        frequent_sets.patterns, frequent_sets, count, min_confidence
    )
    return lookup_join(
        frequent_sets.baskets, recommendations, ["basket"], "inner"
    ).select("sale_id", "offer_rank", F.col("item").alias(item), "confidence")


def product_bundles(tables: Tables, support: Support = STANDARD_SUPPORT) -> DataFrame:
    """Return maximal frequent itemsets of two or more items, with their gross value and discount.

    Totals cover a bundle's own items, in the sales that contain the whole bundle.
    """
    baskets = Baskets.of(basket_items(tables), support)
    candidates = find_maximal_candidates(baskets).filter(F.size("items") > 1)
    subsets = _join_contained_sets(
        candidates.select(F.col("items").alias("basket")), candidates
    )
    non_maximal = (
        subsets.filter(F.size("items") < F.size("basket")).select("items").distinct()
    )
    bundles = materialize(candidates.join(non_maximal, "items", "left_anti"))
    item_total = bundles.agg(total(F.size("items"))).first()[0]

    lines = lookup_join(
        tables.lines, baskets.common.toDF("medicine_id"), ["medicine_id"], "left_semi"
    )
    measures = {"gross": line_gross(), "discount": F.col("discount_amount")}
    sale_baskets = (
        aggregate_lines_by_sale(lines, ["medicine_id"], measures)
        .groupBy("sale_id")
        .agg(F.collect_list(F.struct("medicine_id", *measures)).alias("lines"))
        .filter(F.size("lines") > 1)
        .select("lines", F.col("lines.medicine_id").alias("basket"))
    )
    return cast_decimals_to_double(
        _join_contained_sets(sale_baskets, broadcast_if_small(bundles, item_total))
        .select("items", "basket_count", F.inline("lines"))
        .filter(F.array_contains("items", F.col("medicine_id")))
        .groupBy(
            format_items("items"), F.size("items").alias("item_count"), "basket_count"
        )
        .agg(
            total("gross").alias("gross_value"),
            total("discount").alias("total_discount"),
        )
    )


def _candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Enumerate the splits of each multi-item itemset into an `antecedent` and one `consequent`."""
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )


def _join_contained_sets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each `basket` to the itemsets it contains, using their last item as the join key."""
    matched = lookup_join(
        baskets.withColumn("anchor", F.explode("basket")),
        itemsets.withColumn("anchor", F.element_at("items", -1)),
        ["anchor"],
        "inner",
    )
    return matched.filter(F.size(F.array_except("items", "basket")) == 0).drop("anchor")
