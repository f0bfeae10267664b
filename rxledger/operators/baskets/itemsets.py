"""Level-wise frequent itemset mining.

The results match those of Apriori, Eclat and FP-Growth. Using DataFrame aggregations rather than
Spark's `FPGrowth` distributes the work across all tasks and lets it spill to disk: no task has to
hold a tree of every basket that contains a popular item.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import (
    broadcast_if_small,
    count_by_keys,
    lookup_join,
    measured,
    union_by_name,
)
from rxledger.functions.money import total
from rxledger.operators.matching import normalise_category
from rxledger.session import materialize
from rxledger.sources.tables import Tables


@dataclass(frozen=True)
class Support:
    """Minimum support: an itemset must reach both a fraction (`share`) and a count (`baskets`)."""

    share: float = 0.002
    baskets: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError(
                f"the support share must be above 0 and at most 1, not {self.share}"
            )

    def threshold(self, basket_total: int) -> int:
        return max(self.baskets, math.ceil(Fraction(str(self.share)) * basket_total))


STANDARD_SUPPORT = Support()


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for mining. All item arrays are sorted."""

    basket_total: int
    # Minimum number of baskets that must contain an itemset for it to be frequent.
    threshold: int
    # Each `item` that appears on enough lines to be frequent.
    common: DataFrame
    # `sale_id` and `basket`, filtered to the common items.
    baskets: DataFrame
    # Each distinct filtered `basket`, with its count in `copies`.
    patterns: DataFrame

    @staticmethod
    def of(lines: DataFrame, support: Support) -> "Baskets":
        """Build baskets from `basket_items` rows. Later passes read only the distinct baskets."""
        basket_total = lines.select("sale_id").distinct().count()
        threshold = support.threshold(basket_total)
        common_items = measured(
            count_by_keys(lines, "item")
            .filter(F.col("copies") >= threshold)
            .select("item")
        )
        baskets = collect_baskets(lines, "sale_id", common_items)
        distinct_baskets = materialize(count_by_keys(baskets, "basket"))
        return Baskets(basket_total, threshold, common_items, baskets, distinct_baskets)

    def empty_set_occurrences(self) -> DataFrame:
        """Return the initial search state: empty `items`, with the whole basket in `rest`."""
        empty_itemset = F.slice("basket", 1, 0).alias("items")
        return self.patterns.select(
            empty_itemset, F.col("basket").alias("rest"), "copies"
        )


@dataclass(frozen=True)
class FrequentSets(Baskets):
    """The result of `mine_frequent_sets`."""

    # `items` and `basket_count` of every frequent itemset.
    sets: DataFrame
    # Sum of all itemset sizes, which bounds the size of anything derived from them.
    item_total: int


def basket_items(tables: Tables, item: str = "medicine_id") -> DataFrame:
    """Return `sale_id` and `item` (`medicine_id` or `category`) per line, dropping nulls."""
    lines = tables.lines
    if item == "category":
        categories = tables.medicines.select(
            "medicine_id", normalise_category().alias(item)
        )
        lines = lookup_join(lines, categories.distinct(), ["medicine_id"], "inner")
    elif item != "medicine_id":
        raise ValueError(f"a basket's items are medicine_id or category, not {item}")
    return lines.select("sale_id", F.col(item).alias("item")).dropna()


def collect_baskets(
    df: DataFrame, group_key: str, common_items: DataFrame
) -> DataFrame:
    """Collect `item` values into one `basket` per `group_key`, keeping only `common_items`.

    This bounds basket size: there are at most (mean lines per sale / support share) common items.
    """
    filtered = lookup_join(df, common_items, ["item"], "left_semi")
    return filtered.groupBy(group_key).agg(
        F.sort_array(F.collect_set("item")).alias("basket")
    )


def format_items(items_col: str) -> Column:
    """Format a sorted array of items as a comma-separated string."""
    return F.array_join(F.col(items_col).cast("array<string>"), ",").alias(items_col)


def mine_frequent_sets(
    lines: DataFrame, support: Support = STANDARD_SUPPORT
) -> FrequentSets:
    """Find every frequent itemset in the output of `basket_items`."""
    baskets = Baskets.of(lines, support)
    levels = []
    item_total = 0
    occurrences = baskets.empty_set_occurrences()
    while True:
        counts = (
            _extend_itemsets(occurrences)
            .groupBy("items")
            .agg(F.sum("copies").alias("basket_count"))
        )
        level = materialize(counts.filter(F.col("basket_count") >= baskets.threshold))
        itemset_count = level.count()
        levels.append(level)
        item_total += itemset_count * len(levels)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if itemset_count <= len(levels):
            return FrequentSets(
                **vars(baskets), sets=union_by_name(levels), item_total=item_total
            )
        # Single items were already pruned when the baskets were built.
        if len(levels) > 1:
            pruned = _prune_extensions(occurrences, level, itemset_count * len(levels))
            occurrences = materialize(pruned.filter(F.size("rest") > 1))
        occurrences = _extend_itemsets(occurrences)


def find_maximal_candidates(baskets: Baskets) -> DataFrame:
    """Return frequent itemsets (`items`, `basket_count`) that include all the maximal ones.

    The search follows `mine_frequent_sets` but skips subsets of large itemsets (Bayardo, 1998). A
    branch ends as soon as the union of its itemset and all candidate extensions is frequent. An
    item that occurs in every basket containing an itemset is added to it without branching.
    """
    candidates = []
    occurrences = _extend_itemsets(baskets.empty_set_occurrences())
    while True:
        extensions = (
            occurrences.select("items", F.explode("rest").alias("item"), "copies")
            .groupBy("items", "item")
            .agg(F.sum("copies").alias("baskets"))
            .filter(F.col("baskets") >= baskets.threshold)
            .groupBy("items")
            .agg(F.collect_list(F.struct("item", "baskets")).alias("followers"))
        )
        empty_itemset = F.slice("items", 1, 0)
        extension_items = F.coalesce(F.col("followers.item"), empty_itemset)
        has_all_extensions = F.size(F.array_except(extension_items, "rest")) == 0
        counts = (
            lookup_join(occurrences, extensions, ["items"])
            .groupBy("items")
            .agg(
                F.sum("copies").alias("support"),
                total(F.when(has_all_extensions, F.col("copies"))).alias(
                    "basket_count"
                ),
            )
        )
        perfect_extensions = F.filter(
            "followers", lambda ext: ext["baskets"] == F.col("support")
        )
        nodes = materialize(
            counts.join(extensions, "items", "left").select(
                "items",
                "basket_count",
                extension_items.alias("possible"),
                perfect_extensions["item"].alias("always"),
            )
        )
        is_leaf = F.col("basket_count") >= baskets.threshold
        full_itemset = F.sort_array(F.concat("items", "possible")).alias("items")
        candidates.append(nodes.filter(is_leaf).select(full_itemset, "basket_count"))
        if nodes.filter(~is_leaf).isEmpty():
            return union_by_name(candidates)
        branches = lookup_join(
            occurrences, nodes.filter(~is_leaf), ["items"], "inner"
        ).select(
            F.concat("items", F.sort_array("always")).alias("items"),
            F.array_except(F.array_intersect("rest", "possible"), "always").alias(
                "rest"
            ),
            "copies",
        )
        merged = branches.groupBy("items", "rest").agg(F.sum("copies").alias("copies"))
        occurrences = _extend_itemsets(materialize(merged))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset occurrence by each remaining item (`rest`) of its basket."""
    return occurrences.select("*", F.posexplode("rest").alias("place", "next")).select(
        F.concat("items", F.array("next")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "copies",
    )


def _prune_extensions(
    occurrences: DataFrame, level: DataFrame, item_count: int
) -> DataFrame:
    """Filter `rest` to the items that extend `items` to a frequent itemset in `level`."""
    extensions = level.groupBy(
        F.slice("items", 1, F.size("items") - 1).alias("items")
    ).agg(F.collect_list(F.element_at("items", -1)).alias("followers"))
    extendable = occurrences.filter(F.size("rest") > 0)
    matched = lookup_join(
        extendable, broadcast_if_small(extensions, item_count), ["items"], "inner"
    )
    return matched.select(
        "items", F.array_intersect("rest", "followers").alias("rest"), "copies"
    )


def frequent_itemsets(
    tables: Tables, support: Support = STANDARD_SUPPORT, item: str = "medicine_id"
) -> DataFrame:
    """Return every frequent itemset with its size, basket count and support."""
    frequent_sets = mine_frequent_sets(basket_items(tables, item), support)
    return frequent_sets.sets.select(
        format_items("items"),
        F.size("items").alias("item_count"),
        "basket_count",
        F.try_divide("basket_count", F.lit(frequent_sets.basket_total)).alias(
            "support"
        ),
    )
