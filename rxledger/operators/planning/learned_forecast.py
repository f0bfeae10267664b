"""Global demand model trained across all medicines.

Most medicines have too few sales to estimate their own seasonality or trend. A pooled regression
adjusts each medicine's yearly mean using its recent demand, its sales a year ago and its category's
seasonality. The model is fitted in a single pass using the normal equations.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.functions.money import or_zero, total
from rxledger.operators.matching import deduplicate_catalogue
from rxledger.operators.planning.demand import aggregate_weekly_demand
from rxledger.operators.planning.forecasts import (
    HORIZON_WEEKS,
    expand_by_forecast_origin,
    sum_units_in_weeks,
)
from rxledger.session import materialize
from rxledger.sources.tables import Tables

WEEKS_PER_YEAR = 52

# The `year_ago` feature averages the same week last year and this many weeks on either side.
SEASON_MARGIN = 2

RECENT_FEATURES = ["past_quarter", "past_month"]
SEASONAL_FEATURES = ["year_ago", "category_season"]

# Cauchy scale: a week gets half weight when its chain-wide residual is this multiple of baseline.
RESIDUAL_SCALE = 2


def demand_forecast_learned(tables: Tables, today: date) -> DataFrame:
    """Return weekly `forecast_qty` per recently sold medicine, with its yearly mean and actuals.

    The model is trained on the past year's horizons, the last of which ends just before `today`.
    """
    examples = materialize(_build_examples(tables, today))
    baseline = F.col("baseline_qty")
    correction = _fit_baseline_correction(examples.filter(F.col("origin") < 0))
    return examples.filter(F.col("origin") == 0).select(
        "medicine_id",
        F.date_add(F.lit(today), F.col("week") * 7).alias("week_start"),
        F.greatest(baseline + correction, F.lit(0.0)).alias("forecast_qty"),
        baseline,
        "actual_qty",
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row comparing the totals and absolute errors of a forecast and its baseline."""
    actual = F.col("actual_qty")
    return forecast.agg(
        total(actual).alias("actual_units"),
        total("forecast_qty").alias("forecast_units"),
        total("baseline_qty").alias("baseline_units"),
        total(F.abs(F.col("forecast_qty") - actual)).alias("forecast_error"),
        total(F.abs(F.col("baseline_qty") - actual)).alias("baseline_error"),
    )


def _build_examples(tables: Tables, today: date) -> DataFrame:
    """Build one row per medicine, `origin` and forecast `week`, with features as of the origin."""

    def average_units(start_week: int, end_week: int) -> Column:
        return sum_units_in_weeks(start_week, end_week) / (end_week - start_week + 1)

    def build_target(week: int) -> Column:
        return F.struct(
            F.lit(week).alias("week"),
            average_units(
                week - WEEKS_PER_YEAR - SEASON_MARGIN,
                week - WEEKS_PER_YEAR + SEASON_MARGIN,
            ).alias("year_ago"),
            sum_units_in_weeks(week, week).alias("actual_qty"),
        )

    lookback_weeks = WEEKS_PER_YEAR + SEASON_MARGIN
    demand = aggregate_weekly_demand(
        tables, today, WEEKS_PER_YEAR + lookback_weeks, HORIZON_WEEKS
    )
    histories = (
        expand_by_forecast_origin(
            demand,
            list(range(-WEEKS_PER_YEAR, 1, HORIZON_WEEKS)),
            lookback_weeks,
            HORIZON_WEEKS,
        )
        .groupBy("medicine_id", "origin")
        .agg(
            F.bool_or(F.col("week").between(-WEEKS_PER_YEAR, -1)).alias("is_selling"),
            average_units(-WEEKS_PER_YEAR, -1).alias("baseline_qty"),
            average_units(-13, -1).alias("past_quarter"),
            average_units(-4, -1).alias("past_month"),
            F.array(*map(build_target, range(HORIZON_WEEKS))).alias("targets"),
        )
        .filter("is_selling")
    )
    medicine_features = (
        materialize(
            lookup_join(
                histories,
                deduplicate_catalogue(tables.medicines),
                ["medicine_id"],
                "inner",
            )
        )
        .select("*", F.inline("targets"))
        .drop("targets", "is_selling")
    )
    season_keys = ["category", "origin", "week"]
    seasonal_indices = medicine_features.groupBy(*season_keys).agg(
        F.try_divide(F.sum("year_ago"), F.sum("baseline_qty")).alias("season")
    )
    # Without sales a year ago there is too little history for seasonality, so the feature is null.
    seasonal_baseline = F.when(
        F.col("season") > 0, F.col("season") * F.col("baseline_qty")
    )
    return lookup_join(medicine_features, seasonal_indices, season_keys).withColumn(
        "category_season", seasonal_baseline
    )


def _fit_baseline_correction(examples: DataFrame) -> Column:
    """Fit a regression on all `examples` and return the additive baseline correction."""
    baseline = F.col("baseline_qty")
    has_seasonality = F.col("category_season").isNotNull()
    features = [
        baseline,
        F.when(has_seasonality, 0.0).otherwise(baseline),
        *(F.col(name) - baseline for name in RECENT_FEATURES),
        *(
            or_zero(F.when(has_seasonality, F.col(name) - baseline))
            for name in SEASONAL_FEATURES
        ),
    ]
    # Compute one Cauchy weight per week of the past year. Seasonal peaks keep almost full weight,
    # while outliers lose influence as they grow.
    relative_residual = (F.sum("actual_qty") - F.sum(baseline)) / (
        F.abs(F.sum(baseline)) + 1
    )
    week_weights = examples.groupBy("origin", "week").agg(
        (1 / (1 + (relative_residual / RESIDUAL_SCALE) ** 2)).alias("week_weight")
    )
    training = examples.join(F.broadcast(week_weights), ["origin", "week"]).select(
        array_to_vector(F.array(*features)).alias("features"),
        (F.col("actual_qty") - baseline).alias("label"),
        # Inverse-variance weighting: the variance of a count grows with its mean.
        (F.col("week_weight") / (F.abs(baseline) + 1)).alias("weight"),
    )
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # Skip fitting when the training set is empty or the label is constant.
        return F.lit(min_label or 0.0)
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=1e-3, weightCol="weight"
    )
    coefficients = regression.fit(training).coefficients
    return sum(float(coef) * feature for coef, feature in zip(coefficients, features))
