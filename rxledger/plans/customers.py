"""Customer analysis and repeat-purchase prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.jobs import campaigns, evaluation
from rxledger.operators.customers import audience, features, habits, segments
from rxledger.plans.defaults import resolve_cutoff, resolve_date, get_output_store
from rxledger.sources.tables import Tables


def customer_features(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Build customer features from sales before `cutoff`, labelled by repeat purchase after it."""
    return features.customer_features(
        Tables.from_source(spark, data_dir), resolve_cutoff(cutoff)
    )


def prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute numeric columns and encode categorical columns of the customer profiles.

    The fitted preprocessing is saved to `out_dir`.
    """
    profiles = Tables.from_source(spark, data_dir).profiles
    return campaigns.prepare_profiles(profiles, get_output_store(spark, out_dir))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict repeat purchases after `cutoff` from earlier sales; write metrics to `out_dir`."""
    tables = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return evaluation.evaluate_repeat_purchase_model(
        tables, store, resolve_cutoff(cutoff)
    )


def repeat_purchase_scoring(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    out_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score all customers and assign deciles using the model saved in `out_dir`."""
    tables = Tables.from_source(spark, data_dir)
    return campaigns.score_customers(
        tables, get_output_store(spark, out_dir), resolve_date(today), retrain
    )


def repeat_purchase_drivers(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute feature contributions to the repeat-purchase prediction, per customer and overall."""
    return campaigns.explain_repeat_purchases(
        Tables.from_source(spark, data_dir), resolve_date(today)
    )


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return audience.repeat_purchase_cohorts(Tables.from_source(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per category, by month and overall."""
    return audience.approx_monthly_buyers(Tables.from_source(spark, data_dir))


def customer_segments(
    spark: SparkSession, data_dir: str, today: date | None = None, count: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        Tables.from_source(spark, data_dir), resolve_date(today), count
    )


def refills_due(
    spark: SparkSession, data_dir: str, today: date | None = None, notice_days: int = 14
) -> DataFrame:
    """Find recurring customer purchases that are due soon or overdue."""
    return habits.refills_due(
        Tables.from_source(spark, data_dir), resolve_date(today), notice_days
    )


def customer_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    count: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend each customer's most likely next medicines; write hit counts to `out_dir`."""
    tables = Tables.from_source(spark, data_dir)
    store = get_output_store(spark, out_dir)
    return evaluation.evaluate_recommendations(
        tables, store, resolve_cutoff(cutoff), count
    )


def customer_offer_list(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the list of target customers and the medicines to offer them."""
    tables = Tables.from_source(spark, data_dir)
    return campaigns.customer_offer_list(
        tables, get_output_store(spark, out_dir), resolve_date(today)
    )
