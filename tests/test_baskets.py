"""Tests comparing market basket analysis with brute-force results on edge-case baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxledger.functions.graphs import connected_components
from rxledger.operators.baskets import pairs
from rxledger.operators.baskets.itemsets import Support, basket_items, frequent_itemsets
from rxledger.operators.baskets.rules import cross_sell_recommendations, product_bundles
from tests.support import collect_rows


def build_sale_lines(baskets: list) -> list[tuple]:
    return [
        (1, sale_id, item) for sale_id, basket in enumerate(baskets) for item in basket
    ]


def generate_random_baskets(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    sizes = [1, 2, 2, 3, 4] * 12 + [9, 9, 12, 20, 30, 30]
    return [rng.choices(range(-3, 22), k=size) for size in sizes] + [[5] * 40]


def test_finds_frequent_itemsets_of_every_size(make_tables):
    baskets = [[10, 9, 100, 2, 3, 4]] * 3 + [
        basket[:7] for basket in generate_random_baskets(1)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 8)
        for items in combinations(sorted(set(basket)), size)
    )
    frequent = {items: count for items, count in counts.items() if count >= 3}
    tables = make_tables(pharmacy_sale_item=build_sale_lines(baskets))
    support = Support(0.01, 3)

    def collect_itemset_counts(report_df):
        rows = collect_rows(report_df.select("items", "basket_count"))
        return {tuple(map(int, items.split(","))): count for items, count in rows}

    assert collect_itemset_counts(frequent_itemsets(tables, support)) == frequent
    assert collect_itemset_counts(product_bundles(tables, support)) == {
        items: count
        for items, count in frequent.items()
        if len(items) > 1
        and not any(set(items) < set(other_items) for other_items in frequent)
    }


@pytest.mark.parametrize("others", [[], [[0, 99], [29, 99], [3, 4, 98]] * 5])
def test_finds_large_bundle_without_enumerating_subsets(make_tables, others):
    tables = make_tables(pharmacy_sale_item=build_sale_lines([range(30)] * 5 + others))
    bundles = {
        row["items"]: row.basket_count for row in product_bundles(tables).collect()
    }
    assert bundles == {",".join(map(str, basket)): 5 for basket in [range(30), *others]}


def test_supports_categories_as_basket_items(make_tables):
    tables = make_tables(
        medicine=[
            (1, "A", 0, "Pain"),
            (2, "B", 0, " pain"),
            (3, "C", 0, "Skin"),
            (4, "D", 0, ""),
        ],
        pharmacy_sale_item=build_sale_lines([[1, 4], *[[1, 3], [2, 3], [1, 2, 3]] * 3]),
    )
    itemsets_df = frequent_itemsets(tables, item="category").select(
        "items", "basket_count"
    )
    assert dict(collect_rows(itemsets_df)) == {"pain": 10, "skin": 9, "pain,skin": 9}
    assert collect_rows(cross_sell_recommendations(tables, item="category")) == [
        (0, 1, "skin", 0.9)
    ]


def test_support_threshold_is_exact():
    assert Support(0.07, 1).threshold(100) == 7
    assert [Support().threshold(total) for total in (0, 2500, 2501, 3500)] == [
        5,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(1, 4), (3, 4), (5, 8), (3, 1000)]
)
def test_pair_counts_are_exact_for_any_tile_size(make_tables, min_shared, tile_size):
    baskets = generate_random_baskets(2)
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    basket_items_df = basket_items(
        make_tables(pharmacy_sale_item=build_sale_lines(baskets))
    )

    result = pairs.co_occurrence(basket_items_df, min_shared, tile_size)
    assert result.basket_total == len(baskets)
    assert dict(collect_rows(result.items)) == item_counts
    assert sorted(collect_rows(result.pairs)) == sorted(
        (item, other, count, item_counts[item], item_counts[other])
        for (item, other), count in pair_counts.items()
        if count >= min_shared
    )


def test_two_oversized_baskets_are_counted_without_pair_explosion(
    make_tables, monkeypatch
):
    tiled_row_counts = []
    original_fn = pairs._meetings_by_tile

    def spy_on_tiling(members, tile_size):
        tiled_row_counts.append(members.count())
        return original_fn(members, tile_size)

    monkeypatch.setattr(pairs, "_meetings_by_tile", spy_on_tiling)
    tables = make_tables(
        pharmacy_sale_item=build_sale_lines([range(3000), range(3000), [1, 2]])
    )
    assert sorted(collect_rows(pairs.bought_together(tables))) == [
        (1, 1, 2, 3, 1),
        (2, 1, 1, 3, 1),
    ]
    assert tiled_row_counts == [0]


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain_df = spark.range(300).select(
        F.col("id").alias("item"), (F.col("id") + 1).alias("other")
    )
    star_df = spark.range(1001, 1200).select(F.lit(1000), "id")
    by_component = connected_components(chain_df.union(star_df)).groupBy("component")
    stats_df = by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert sorted(collect_rows(stats_df)) == [(0, 300, 301), (1000, 1199, 200)]
