"""Recommend the medicines each customer is most likely to buy next.

A logistic regression, trained on the last horizon before the cutoff, predicts purchases from
medicine popularity and the customer's purchase history. Medicines a customer has never bought
differ only in popularity, so only previously purchased medicines and the N most popular can rank
in their top N. Scoring just these candidates avoids a cross join with the full catalogue.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import (
    count_by_keys,
    with_hash_join_hint,
    lookup_join,
    combine_single_rows,
    repartition_by_row_count,
    union_by_name,
)
from rxledger.functions.money import or_zero
from rxledger.functions.ranking import top_per_group
from rxledger.operators.customers.features import HORIZON_DAYS
from rxledger.operators.customers.habits import customer_purchases
from rxledger.session import materialize
from rxledger.sources.tables import Tables

KEY_COLUMNS = ["cutoff", "customer_id", "medicine_id"]

# Half-life of the `habit` feature, which decays exponentially from the last purchase.
HABIT_HALF_LIFE_DAYS = 120

# Features and their fallback weights if no model can be fitted. All are positive purchase signals.
DEFAULT_WEIGHTS = {
    "popularity": 1.0,
    "bought_before": 1.0,
    "repeats": 1.0,
    "habit": 1.0,
}


@dataclass(frozen=True)
class Recommendations:
    """Ranked `offers` and a `quality` row comparing their `hits` with a popularity baseline."""

    offers: DataFrame
    quality: DataFrame


def recommend_medicines(
    tables: Tables, cutoff: date, count: int = 10, horizon_days: int = HORIZON_DAYS
) -> Recommendations:
    """Rank `count` medicines per customer from sales before `cutoff`; evaluate on later sales."""
    horizon = timedelta(horizon_days)
    cutoffs = [cutoff - horizon, cutoff]
    purchases = customer_purchases(tables, cutoff + horizon)
    candidates = _generate_candidates(
        materialize(_build_purchase_histories(purchases, cutoffs, horizon_days)), count
    )
    score = _fit_score_expression(candidates.filter(F.col("cutoff") < F.lit(cutoff)))

    current_candidates = materialize(
        candidates.filter(F.col("cutoff") == F.lit(cutoff))
    )
    order_by = [F.desc("score"), F.desc("popularity"), "medicine_id"]
    scored = repartition_by_row_count(
        current_candidates, ["customer_id"], current_candidates.count()
    ).withColumn("score", score)
    offers = materialize(
        top_per_group(scored, ["customer_id"], order_by, count, "offer_rank")
    )
    is_baseline_hit = F.col("is_popular") & F.col("is_bought")
    metrics = [
        offers.agg(F.count("*").alias("offers"), F.count_if("is_bought").alias("hits")),
        current_candidates.agg(F.count_if(is_baseline_hit).alias("most_popular_hits")),
    ]
    return Recommendations(
        offers.select("customer_id", "offer_rank", "medicine_id", "score"),
        combine_single_rows(metrics),
    )


def _build_purchase_histories(
    purchases: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute pre-cutoff frequency and recency, and the `is_bought` label, per `KEY_COLUMNS`."""
    days_before_cutoff = F.datediff("cutoff", "sale_date")
    return (
        purchases.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(days_before_cutoff > -horizon_days)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count_if(days_before_cutoff > 0).alias("times_bought"),
            F.min(F.when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "days_since"
            ),
            F.bool_or(days_before_cutoff <= 0).alias("is_bought"),
        )
    )


def _generate_candidates(histories: DataFrame, count: int) -> DataFrame:
    """Build features and labels per customer for past purchases and the top `count` medicines."""
    prior_purchases = histories.filter(F.col("times_bought") > 0)
    buyer_counts = materialize(
        count_by_keys(prior_purchases, "cutoff", "medicine_id", name="buyers")
    )
    top_medicines = top_per_group(
        buyer_counts, ["cutoff"], [F.desc("buyers"), "medicine_id"], count, "place"
    )
    # Small enough to broadcast: one row per cutoff, with at most `count` IDs.
    popular_ids = top_medicines.groupBy("cutoff").agg(
        F.collect_list("medicine_id").alias("ids")
    )
    customers = materialize(prior_purchases.select("cutoff", "customer_id").distinct())
    popular_candidates = (
        customers.join(F.broadcast(popular_ids), "cutoff")
        .select("cutoff", "customer_id", F.explode("ids").alias("medicine_id"))
        .withColumn("is_popular", F.lit(True))
    )
    medicine_count, prior_pair_count = (
        buyer_counts.agg(F.count("*"), F.sum("buyers")).fillna(0).first()
    )
    combined = union_by_name([histories, popular_candidates])
    candidates = (
        repartition_by_row_count(
            combined, KEY_COLUMNS, prior_pair_count + count * customers.count()
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in KEY_COLUMNS
            )
        )
        .fillna({"times_bought": 0, "is_bought": False, "is_popular": False})
        .filter(F.col("is_popular") | (F.col("times_bought") > 0))
    )
    return lookup_join(
        candidates,
        with_hash_join_hint(buyer_counts, medicine_count),
        ["cutoff", "medicine_id"],
    ).select(
        *KEY_COLUMNS,
        "is_popular",
        "is_bought",
        F.log("buyers").alias("popularity"),
        (F.col("times_bought") > 0).cast("double").alias("bought_before"),
        F.log(F.greatest("times_bought", F.lit(1))).alias("repeats"),
        or_zero(F.pow(0.5, F.col("days_since") / HABIT_HALF_LIFE_DAYS)).alias("habit"),
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit a linear score with non-negative weights, so no non-candidate could rank in the top N."""
    weights = list(DEFAULT_WEIGHTS.values())
    # Round features so examples aggregate into a few weighted rows, keeping solver passes cheap.
    features = F.array(*(F.round(name, 1) for name in DEFAULT_WEIGHTS)).alias("signals")
    label = F.col("is_bought").cast("int").alias("label")
    training_df = materialize(count_by_keys(examples, features, label, name="weight"))
    if training_df.select("label").distinct().count() == 2:
        estimator = LogisticRegression(weightCol="weight", regParam=1e-4)
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(F.col("signals")))
        )
        # Round to four decimals to mask floating-point noise from partition aggregation order.
        weights = [max(round(float(weight), 4), 0.0) for weight in model.coefficients]
    return sum(weight * F.col(name) for name, weight in zip(DEFAULT_WEIGHTS, weights))
