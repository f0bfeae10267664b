"""Jobs that evaluate models on held-out sales and publish the metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from rxledger.operators.customers.recommendations import recommend_medicines
from rxledger.operators.customers.repeat_purchase import (
    prepare_model_and_examples,
    evaluate_predictions,
    predict_repeat_purchases,
)
from rxledger.operators.planning.learned_forecast import (
    demand_forecast_learned,
    compute_forecast_errors,
)
from rxledger.session import materialize
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables

logger = logging.getLogger(__name__)


def evaluate_repeat_purchase_model(
    tables: Tables, store: Store, cutoff: date
) -> DataFrame:
    """Return predictions at `cutoff`; publish accuracy, ROC AUC and the majority-class baseline."""
    predictions = materialize(
        predict_repeat_purchases(*prepare_model_and_examples(tables, cutoff))
    )
    _publish_metrics(
        store, "repeat_purchase_quality", evaluate_predictions(predictions)
    )
    return predictions


def evaluate_recommendations(
    tables: Tables, store: Store, cutoff: date, top_k: int
) -> DataFrame:
    """Return recommendations at `cutoff`; publish hits for the model and a popularity baseline."""
    result = recommend_medicines(tables, cutoff, top_k)
    _publish_metrics(store, "recommendation_quality", result.quality)
    return result.offers


def evaluate_learned_forecast(tables: Tables, store: Store, today: date) -> DataFrame:
    """Return the forecast from `today`; publish errors for the model and a yearly-mean baseline."""
    forecast = demand_forecast_learned(tables, today)
    _publish_metrics(store, "forecast_quality", compute_forecast_errors(forecast))
    return forecast


def _publish_metrics(store: Store, name: str, metrics: DataFrame) -> None:
    logger.info("%s: %s", name, store.publish(name, metrics).first().asDict())
