"""Jobs that train, save and apply the repeat-purchase model and build the campaign list."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, lookup_join, union_by_name
from rxledger.functions.ranking import top_per_group
from rxledger.functions.text import or_unknown
from rxledger.operators.baskets.itemsets import (
    collect_baskets,
    basket_items,
    mine_frequent_sets,
)
from rxledger.operators.baskets.rules import recommend_from_rules
from rxledger.operators.customers.habits import customer_purchases
from rxledger.operators.customers.preparation import (
    PROFILE_CATEGORIES,
    PROFILE_NUMBERS,
    FeaturePreparation,
)
from rxledger.operators.customers.repeat_purchase import (
    RepeatPurchaseModel,
    build_customer_examples,
    customer_scores,
    prepare_model_and_examples,
    get_training_cutoff,
)
from rxledger.operators.matching import deduplicate_catalogue
from rxledger.session import run_in_parallel, materialize
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables

# Minimum repeat-purchase probability for each segment. Customers below both count as churned.
GROW_FROM_PROBABILITY = 0.5
WIN_BACK_FROM_PROBABILITY = 0.15


def prepare_profiles(profiles: DataFrame, store: Store) -> DataFrame:
    """Impute and encode the profiles, saving the fitted parameters for `FeaturePreparation.load`."""
    preprocessor = FeaturePreparation.fit(profiles, PROFILE_NUMBERS, PROFILE_CATEGORIES)
    with store.commit() as commit:
        preprocessor.save(commit)
    return preprocessor.apply(profiles).select("customer_id", *preprocessor.columns)


def score_customers(
    tables: Tables, store: Store, today: date, retrain: bool = True
) -> DataFrame:
    """Overwrite the scores using the model in `store`. If `retrain`, first train and save a new one."""
    if retrain:
        model, examples = prepare_model_and_examples(tables, today)
        with store.commit(trained_at=get_training_cutoff(today).isoformat()) as commit:
            model.save(commit)
    else:
        examples = build_customer_examples(tables, today)
    return store.publish(
        "scores", customer_scores(RepeatPurchaseModel.load(store), examples)
    )


def explain_repeat_purchases(tables: Tables, today: date) -> DataFrame:
    """Return feature contributions to each customer's repeat-purchase log-odds, ranked by magnitude.

    Rows with a null `customer_id` give global feature importance: their `contribution` is the mean
    absolute contribution over all customers.
    """
    model, examples = prepare_model_and_examples(tables, today)
    contributions = materialize(model.contributions(examples))
    magnitude = F.abs("contribution")
    global_importance = contributions.groupBy("feature").agg(
        F.avg(magnitude).alias("contribution")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(magnitude.desc(), "feature")
    return union_by_name([contributions, global_importance]).withColumn(
        "feature_rank", F.row_number().over(rank_window)
    )


def customer_offer_list(
    tables: Tables, store: Store, today: date, max_offers: int = 3
) -> DataFrame:
    """Publish the target customers, each with a segment and up to `max_offers` medicines.

    Likely repeat customers (`grow`) are first offered association-rule recommendations based on
    their purchases (`cross_sell`). Lapsing customers (`win_back`) are first offered medicines they
    have bought before (`refill`).
    """
    scores, candidates = run_in_parallel(
        store.spark,
        lambda: customer_scores(*prepare_model_and_examples(tables, today)),
        lambda: _candidate_offers(tables, today, max_offers),
    )
    is_loyal = F.col("probability") >= GROW_FROM_PROBABILITY
    audience = scores.filter(F.col("probability") >= WIN_BACK_FROM_PROBABILITY)
    matches_segment = is_loyal == (F.col("reason") == "cross_sell")
    eligible_offers = candidates.join(audience, "customer_id")
    offers = top_per_group(
        eligible_offers,
        ["customer_id"],
        [matches_segment.desc(), "place"],
        max_offers,
        "offer_rank",
    )
    offer_list = lookup_join(
        offers, deduplicate_catalogue(tables.medicines), ["medicine_id"]
    ).select(
        "customer_id",
        "probability",
        "decile",
        F.when(is_loyal, "grow").otherwise("win_back").alias("approach"),
        "offer_rank",
        "medicine_id",
        or_unknown("name").alias("name"),
        "reason",
        "confidence",
    )
    return store.publish("offer_list", offer_list)


def _candidate_offers(tables: Tables, today: date, max_offers: int) -> DataFrame:
    """Return up to `max_offers` medicines per customer and `reason`, with their rank in `place`."""
    purchase_counts = materialize(
        count_by_keys(
            customer_purchases(tables, today),
            "customer_id",
            "medicine_id",
            name="bills",
        )
    )
    frequency_order = [F.desc("bills"), "medicine_id"]
    refills = top_per_group(
        purchase_counts, ["customer_id"], frequency_order, max_offers, "place"
    )
    prior_bills = tables.sales.filter(F.col("sale_datetime") < F.lit(today)).select(
        "sale_id"
    )
    prior_items = lookup_join(
        basket_items(tables), prior_bills.distinct(), ["sale_id"], "left_semi"
    )
    itemsets = mine_frequent_sets(materialize(prior_items))
    items = purchase_counts.withColumnRenamed("medicine_id", "item")
    baskets = materialize(collect_baskets(items, "customer_id", itemsets.common))
    offers = recommend_from_rules(
        baskets.select("basket").distinct(), itemsets, max_offers
    )
    ranked_offers = offers.withColumnsRenamed(
        {"item": "medicine_id", "offer_rank": "place"}
    )
    cross_sells = lookup_join(baskets, ranked_offers, ["basket"], "inner")
    return union_by_name(
        [
            refills.drop("bills").withColumn("reason", F.lit("refill")),
            cross_sells.drop("basket").withColumn("reason", F.lit("cross_sell")),
        ]
    )
