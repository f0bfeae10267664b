"""Tests for the customer models, evaluated on held-out sales."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, product
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from rxledger import Store, Tables
from rxledger.definitions import load_definition
from rxledger.jobs import campaigns
from rxledger.jobs.evaluation import evaluate_repeat_purchase_model
from rxledger.operators.customers.preparation import FeaturePreparation
from rxledger.operators.customers.recommendations import recommend_medicines
from rxledger.operators.customers.repeat_purchase import RepeatPurchaseModel
from rxledger.operators.customers.segments import RFM_COLUMNS, segment_customers
from tests.dates import EVALUATION_CUTOFF, TODAY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sample_folder,
    query_pandas_df,
    query_rows,
    without_sales_from,
)

PURCHASES_QUERY = """SELECT DISTINCT customer_id, medicine_id, sale_datetime::DATE
               FROM pharmacy_sale JOIN pharmacy_sale_item USING (sale_id)
               WHERE COLUMNS('customer_id|medicine_id|sale_datetime') IS NOT NULL"""


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder) -> Tables:
    return Tables.from_folder(spark, folder)


@pytest.fixture(scope="module")
def scoring_store(spark, tables, tmp_path_factory) -> Store:
    """Return a store containing a trained model and today's scores."""
    store = Store(spark, str(tmp_path_factory.mktemp("scoring")))
    campaigns.score_customers(tables, store, TODAY)
    return store


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_classifier_meets_baselines_and_reports_metrics(tables, folder, store):
    predictions = evaluate_repeat_purchase_model(
        tables, store, EVALUATION_CUTOFF
    ).toPandas()
    ground_truth = query_pandas_df(folder, load_definition("customer_features"))
    customers = ground_truth.merge(predictions, on=["customer_id", "buys_again"])
    assert len(customers) == len(ground_truth) == len(predictions)

    labels = customers.buys_again
    accuracy = (customers.predicted == labels).mean()
    majority_baseline = max(labels.mean(), 1 - labels.mean())
    auc = roc_auc(customers.probability, labels)
    assert accuracy > majority_baseline + 0.1
    assert auc > roc_auc(customers.engagement_score, labels) - 0.02
    metrics = store.read("repeat_purchase_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(customers), accuracy, auc, majority_baseline)
    )


def test_scores_form_deciles_and_beat_recency_baseline(scoring_store, folder):
    scores = scoring_store.read("scores").toPandas()
    scores = scores.sort_values(["probability", "customer_id"], ascending=[False, True])
    assert list(scores.decile) == [
        10 * rank // len(scores) + 1 for rank in range(len(scores))
    ]
    expected_recency = [
        row[:2] for row in query_rows(folder, load_definition("customer_value"))
    ]
    assert sorted(zip(scores.customer_id, scores.recency_days)) == sorted(
        expected_recency
    )

    buyers = query_pandas_df(
        folder, f"FROM pharmacy_sale WHERE sale_datetime >= '{TODAY}'"
    ).customer_id
    labels = scores.customer_id.isin(buyers.dropna())
    assert roc_auc(scores.probability, labels) > roc_auc(-scores.recency_days, labels)


def test_scores_are_independent_of_future_sales_and_partitioning(
    tables, scoring_store, store
):
    scores = campaigns.score_customers(without_sales_from(tables, TODAY), store, TODAY)
    assert_same_rows(collect_rows(scores), collect_rows(scoring_store.read("scores")))


def test_saved_model_scores_new_customers_without_retraining(
    messy, scoring_store, store
):
    with store.commit() as commit:
        RepeatPurchaseModel.load(scoring_store).save(commit)
    model_path = store.location("trees")
    for _ in range(2):
        scores = campaigns.score_customers(
            messy, store, TODAY, retrain=False
        ).toPandas()
    assert store.location("trees") == model_path
    assert scores.customer_id.is_unique and scores.probability.between(0, 1).all()
    assert scores.probability.nunique() > 1


def test_contributions_match_exact_shapley_values(tables, scoring_store):
    explanations = campaigns.explain_repeat_purchases(tables, TODAY).toPandas()
    is_overall = explanations.customer_id.isna()
    per_customer = explanations[~is_overall]
    overall = explanations[is_overall]
    channels = per_customer[per_customer.feature == "signup_channel_code"]
    assert set(channels.recorded) == {
        row.signup_channel for row in tables.profiles.collect()
    }
    importances = per_customer.contribution.abs().groupby(per_customer.feature).mean()
    assert dict(zip(overall.feature, overall.contribution)) == pytest.approx(
        importances.to_dict()
    )
    assert overall[overall.feature_rank == 1].feature.item() == importances.idxmax()

    model = RepeatPurchaseModel.load(scoring_store)
    customer = per_customer[per_customer.customer_id == per_customer.customer_id.min()]
    customer = customer.set_index("feature").loc[model.features]
    indices = range(len(customer))

    def predict_log_odds(subset: tuple[int, ...]) -> float:
        values = np.where(
            np.isin(indices, subset), customer.value, model.preparation.defaults
        )
        return 2 * model.trees.predictRaw(Vectors.dense(values))[1]

    subsets = (
        subset
        for size in range(len(indices) + 1)
        for subset in combinations(indices, size)
    )
    log_odds = {frozenset(subset): predict_log_odds(subset) for subset in subsets}
    shapley_values = [
        sum(
            (log_odds[subset | {index}] - log_odds[subset])
            / comb(len(indices) - 1, len(subset))
            for subset in log_odds
            if index not in subset
        )
        / len(indices)
        for index in indices
    ]
    assert list(customer.contribution) == pytest.approx(shapley_values, abs=1e-9)


def test_probability_defaults_to_half_without_training_data(make_tables, store):
    tables = make_tables(pharmacy_sale=[(1, "2025-11-20", None, None, 7)])
    assert collect_rows(campaigns.score_customers(tables, store, TODAY)) == [
        (7, 11, 0.5, 1)
    ]


def test_fitted_feature_preparation_applies_to_new_profiles(make_tables, store):
    training_rows = [(1, None, 20, None, "𐐀", None), (2, None, 31, None, "￮", None)]
    campaigns.prepare_profiles(
        make_tables(customer_profile=training_rows).profiles, store
    )
    preparation = FeaturePreparation.load(store)
    new_rows = [(3, None, None, None, "𐐀", "web"), (4, None, 50, 2, "unseen", None)]
    prepared = preparation.apply(make_tables(customer_profile=new_rows).profiles)
    assert sorted(collect_rows(prepared.select(preparation.columns))) == [
        (25.5, 0, 1, 0),
        (50, 2, 2, 0),
    ]


def test_segments_have_lower_inertia_than_spend_quintiles(tables, folder):
    segmented = segment_customers(tables, TODAY)
    assert_matches_sql(
        segmented.drop("segment"), folder, load_definition("customer_value")
    )
    customers = segmented.toPandas().sort_values(["spend", "customer_id"])
    log_rfm = np.log1p(customers[RFM_COLUMNS].astype(float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std()
    centroids = features.groupby(customers.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(customers.segment) < compute_inertia(
        5 * np.arange(len(features)) // len(features)
    )


@pytest.mark.parametrize(
    ("spends", "segments"),
    [([], []), ([9], [0]), ([0, 0, 0], [0, 0, 0]), ([90, 5, 90], [1, 0, 1])],
)
def test_segment_count_is_limited_by_distinct_rfm_values(make_tables, spends, segments):
    tables = make_tables(
        pharmacy_sale=[(n, "2025-01-01", None, None, n) for n in range(len(spends))],
        pharmacy_sale_item=[(n, n, 1, "B", 1, spend) for n, spend in enumerate(spends)],
    )
    assert [
        row[-1] for row in sorted(collect_rows(segment_customers(tables, TODAY)))
    ] == segments


def test_recommendations_beat_popularity_baseline_without_leakage(tables, folder):
    result = recommend_medicines(tables, EVALUATION_CUTOFF)
    offers = result.offers.toPandas().sort_values(["customer_id", "offer_rank"])
    end = EVALUATION_CUTOFF + timedelta(180)
    purchases = query_rows(folder, PURCHASES_QUERY)
    train = {
        (customer, medicine)
        for customer, medicine, day in purchases
        if day < EVALUATION_CUTOFF
    }
    holdout = {
        (customer, medicine)
        for customer, medicine, day in purchases
        if EVALUATION_CUTOFF <= day < end
    }

    by_customer = offers.groupby("customer_id")
    assert set(by_customer.groups) == {customer for customer, _ in train}
    assert (
        by_customer.medicine_id.nunique() == 10
    ).all() and by_customer.score.is_monotonic_decreasing.all()
    assert (
        by_customer.medicine_id.agg(frozenset).value_counts(normalize=True).max() < 0.5
    )

    buyer_counts = pd.Series([medicine for _, medicine in train]).value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda medicine: (-buyer_counts[medicine], medicine)
    )[:10]
    popular_hits = sum(
        (customer, medicine) in holdout
        for customer in by_customer.groups
        for medicine in popular
    )
    hits = len(holdout & set(zip(offers.customer_id, offers.medicine_id)))
    assert hits > popular_hits
    assert tuple(result.quality.first()) == (len(offers), hits, popular_hits)

    history_only = recommend_medicines(
        without_sales_from(tables, EVALUATION_CUTOFF), EVALUATION_CUTOFF
    )
    assert_same_rows(collect_rows(history_only.offers), collect_rows(result.offers))


def test_small_catalogue_is_fully_recommended_to_every_customer_on_a_sale(make_tables):
    tables = make_tables(
        pharmacy_sale=[
            (1, "2025-06-01", None, None, 7),
            (1, "2025-06-02", None, None, 8),
        ],
        pharmacy_sale_item=[(1, 1, 5), (2, 1, 6), (3, 1, None)],
    )
    offers = recommend_medicines(tables, EVALUATION_CUTOFF).offers.drop("score")
    assert sorted(collect_rows(offers)) == [(7, 1, 5), (7, 2, 6), (8, 1, 5), (8, 2, 6)]


def test_hits_include_every_customer_and_date_of_duplicate_sale_ids(
    messy, messy_folder
):
    result = recommend_medicines(messy, EVALUATION_CUTOFF, count=3)
    end = EVALUATION_CUTOFF + timedelta(180)
    purchases = query_rows(messy_folder, PURCHASES_QUERY)
    train = {
        (customer, medicine)
        for customer, medicine, day in purchases
        if day < EVALUATION_CUTOFF
    }
    holdout = {
        (customer, medicine)
        for customer, medicine, day in purchases
        if EVALUATION_CUTOFF <= day < end
    }
    buyer_counts = Counter(medicine for _, medicine in train)
    customers = {customer for customer, _ in train}
    popular = sorted(
        buyer_counts, key=lambda medicine: (-buyer_counts[medicine], medicine)
    )[:3]
    offers = set(collect_rows(result.offers.select("customer_id", "medicine_id")))
    popular_hits = len(holdout & set(product(customers, popular)))
    assert tuple(result.quality.first()) == (
        3 * len(customers),
        len(holdout & offers),
        popular_hits,
    )


def test_duplicate_sale_id_after_cutoff_counts_as_hit(make_tables):
    tables = make_tables(
        pharmacy_sale=[
            (1, "2025-06-01", None, None, 7),
            (1, "2025-07-02", None, None, 7),
        ],
        pharmacy_sale_item=[(1, 1, 5)],
    )
    assert tuple(recommend_medicines(tables, EVALUATION_CUTOFF).quality.first()) == (
        1,
        1,
        1,
    )


def test_offer_list_prefers_cross_sell_for_loyal_and_refill_for_lapsing_customers(
    tables, folder, store
):
    offers_df = campaigns.customer_offer_list(tables, store, TODAY)
    history = without_sales_from(tables, TODAY)
    lines = tables.lines.join(history.sales, "sale_id", "left_semi")
    history = history.replacing(pharmacy_sale_item=lines)
    assert_same_rows(
        collect_rows(campaigns.customer_offer_list(history, store, TODAY)),
        collect_rows(offers_df),
    )
    offers = offers_df.toPandas()
    bought = {
        (customer, medicine)
        for customer, medicine, day in query_rows(folder, PURCHASES_QUERY)
        if day < TODAY
    }
    was_bought = [
        pair in bought for pair in zip(offers.customer_id, offers.medicine_id)
    ]
    assert was_bought == list(offers.reason == "refill")
    assert not offers.duplicated(["customer_id", "medicine_id"]).any()
    assert set(offers.offer_rank) == {1, 2, 3}
    assert list(offers.approach == "grow") == list(offers.probability >= 0.5)
    top_offer_reasons = (
        offers[offers.offer_rank == 1].groupby("approach").reason.agg(pd.Series.mode)
    )
    assert top_offer_reasons.to_dict() == {"grow": "cross_sell", "win_back": "refill"}
