"""Exact basket co-occurrence counts for item pairs, including infrequent items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, lookup_join, measured, union_by_name
from rxledger.functions.ranking import top_per_group
from rxledger.operators.baskets.itemsets import basket_items
from rxledger.session import SHUFFLE_PARTITIONS, materialize
from rxledger.sources.tables import Tables

# Pairs are generated in tiles of about this many items per side, regardless of basket size.
TILE_SIZE = 1000

MIN_SHARED_BASKETS = 3

PAIR_KEYS = ["item", "other"]


@dataclass(frozen=True)
class CoOccurrence:
    """The result of `co_occurrence`."""

    basket_total: int
    # Each `item` with the number of `baskets` that contain it.
    items: DataFrame
    # Pairs with `item` < `other`, and their counts: `shared`, `item_baskets` and `other_baskets`.
    pairs: DataFrame

    def with_similarity(self) -> DataFrame:
        """Return the pairs with Jaccard `similarity`: shared baskets / baskets with either item."""
        union_size = F.col("item_baskets") + F.col("other_baskets") - F.col("shared")
        return self.pairs.select(
            *PAIR_KEYS, "shared", (F.col("shared") / union_size).alias("similarity")
        )


def co_occurrence(
    lines: DataFrame, min_shared: int, tile_size: int = TILE_SIZE
) -> CoOccurrence:
    """Count the item pairs in `basket_items` rows that share at least `min_shared` baskets."""
    line_counts = count_by_keys(lines, "sale_id", name="lines")
    is_large = F.col("lines") > tile_size
    basket_total, large_count = line_counts.agg(
        F.count("*"), F.count_if(is_large)
    ).first()
    if large_count:
        large_baskets = measured(line_counts.filter(is_large).select("sale_id"))
        partial_counts = _large_basket_pairs(
            lines, large_baskets, min_shared, tile_size
        )
    else:
        partial_counts = _small_basket_pairs(lines)

    is_self_pair = F.col("item") == F.col("other")
    counts = materialize(
        _sum_pair_counts(partial_counts).filter(
            is_self_pair | (F.col("shared") >= min_shared)
        )
    )
    item_counts = counts.filter(is_self_pair).select(
        "item", F.col("shared").alias("baskets")
    )
    pairs = counts.filter(~is_self_pair)
    for key in PAIR_KEYS:
        pairs = lookup_join(pairs, item_counts.toDF(key, f"{key}_baskets"), [key])
    return CoOccurrence(basket_total, item_counts, pairs)


def _sum_pair_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy(*PAIR_KEYS).agg(F.sum("shared").alias("shared"))


def _with_unit_count(pairs: DataFrame) -> DataFrame:
    return pairs.select(*PAIR_KEYS, F.lit(1).alias("shared"))


def _small_basket_pairs(lines: DataFrame) -> DataFrame:
    """Pair each item with the later items in its basket, and with itself to count its baskets."""
    basket_suffix = F.slice("basket", F.col("place") + 1, F.size("basket"))
    return _with_unit_count(
        lines.groupBy("sale_id")
        .agg(F.sort_array(F.collect_set("item")).alias("basket"))
        .select("basket", F.posexplode("basket").alias("place", "item"))
        .select("item", F.explode(basket_suffix).alias("other"))
    )


def _large_basket_pairs(
    lines: DataFrame, large_baskets: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Return partial counts that sum to the exact count of every pair that can reach `min_shared`.

    Uses prefix filtering: two items that share `min_shared` baskets still co-occur after each
    item's `min_shared - 1` largest baskets are excluded. The very largest baskets are therefore
    never expanded into pairs, only probed for candidate pairs found elsewhere. The remaining
    `large_baskets` are split into tiles that are distributed across tasks.
    """
    members = materialize(
        lookup_join(lines, large_baskets, ["sale_id"], "left_semi").distinct()
    )
    with_size = lookup_join(
        members, count_by_keys(members, "sale_id", name="size"), ["sale_id"]
    )
    largest = top_per_group(
        with_size, ["item"], [F.desc("size"), "sale_id"], min_shared - 1, "place"
    )
    excluded = measured(largest.select("sale_id", "item"))
    partial_counts = [
        _small_basket_pairs(
            lookup_join(lines, large_baskets, ["sale_id"], "left_anti")
        ),
        _meetings_by_tile(
            with_size.join(excluded, ["sale_id", "item"], "left_anti"), tile_size
        ),
    ]
    prefix_counts = materialize(_sum_pair_counts(union_by_name(partial_counts)))

    candidates = symmetrize_pairs(prefix_counts.filter(F.col("item") != F.col("other")))
    probes = lookup_join(candidates, excluded, ["item"], "inner")
    confirmed = (
        lookup_join(
            probes, members.toDF("sale_id", "other"), ["sale_id", "other"], "left_semi"
        )
        .withColumns({"item": F.least(*PAIR_KEYS), "other": F.greatest(*PAIR_KEYS)})
        .distinct()
    )
    # Most pairs are below the threshold and matter only if an excluded basket adds to their count.
    is_below_threshold = (F.col("item") != F.col("other")) & (
        F.col("shared") < min_shared
    )
    return union_by_name(
        [
            prefix_counts.filter(~is_below_threshold),
            confirmed.filter(is_below_threshold).drop("sale_id").distinct(),
            _with_unit_count(confirmed),
            _with_unit_count(members.withColumn("other", F.col("item"))),
        ]
    )


def _meetings_by_tile(members: DataFrame, tile_size: int) -> DataFrame:
    num_buckets = F.ceil(F.col("size") / tile_size)
    item_bucket = F.pmod(F.hash("item"), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    tile_keys = ["sale_id", "row", "column"]
    left = members.select("sale_id", item_bucket, all_buckets, "item").toDF(
        *tile_keys, "item"
    )
    right = members.select("sale_id", all_buckets, item_bucket, "item").toDF(
        *tile_keys, "other"
    )
    # Tiles are small but expand into many pairs, so fix the partition count to stop AQE coalescing.
    num_partitions = int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    repartitioned = left.repartition(num_partitions, *tile_keys)
    return _with_unit_count(
        repartitioned.join(right, tile_keys).filter(F.col("item") < F.col("other"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row twice: once unchanged and once with `item` and `other` swapped."""
    swapped = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    value_cols = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.select(F.inline(F.array(F.struct(*PAIR_KEYS), swapped)), *value_cols)


def bought_together(
    tables: Tables, count: int = 5, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return each medicine's top `count` co-purchased medicines by Jaccard similarity."""
    pairs = symmetrize_pairs(
        co_occurrence(basket_items(tables), min_shared).with_similarity()
    )
    order_by = [F.desc("similarity"), "other"]
    return top_per_group(pairs, ["item"], order_by, count, "partner_rank").select(
        F.col("item").alias("medicine_id"),
        "partner_rank",
        F.col("other").alias("partner_id"),
        F.col("shared").alias("shared_baskets"),
        "similarity",
    )


def category_affinity(tables: Tables) -> DataFrame:
    """Compute support, confidence and lift for each ordered pair of co-purchased categories."""
    counts = co_occurrence(basket_items(tables, "category"), min_shared=1)
    forward = counts.pairs.select(
        "item", "other", "item_baskets", "other_baskets", "shared"
    )
    backward = forward.select(
        "other", "item", "other_baskets", "item_baskets", "shared"
    )
    confidence = F.col("shared") / F.col("item_baskets")
    return forward.union(backward).select(
        F.col("item").alias("category"),
        F.col("other").alias("other_category"),
        F.col("shared").alias("basket_count"),
        F.try_divide("shared", F.lit(counts.basket_total)).alias("support"),
        confidence.alias("confidence"),
        (confidence * counts.basket_total / F.col("other_baskets")).alias("lift"),
    )
