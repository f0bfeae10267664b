"""Plan targeted, time-limited offers to replace blanket discounts.

Weekly demand is modelled as scaling by exp(response * discount_rate), where the discount rate is a
fraction of the price. The response coefficient is estimated from sales history. Each medicine is
then assigned the offer with the highest expected profit, or no offer.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import in_days_before, month_of
from rxledger.functions.joins import lookup_join
from rxledger.functions.money import or_zero, ratio
from rxledger.operators.margins.uplift import aggregate_weekly_sales
from rxledger.operators.matching import deduplicate_catalogue
from rxledger.operators.stock.expiry import SALES_VELOCITY_DAYS, get_unexpired_batches
from rxledger.session import materialize
from rxledger.sources.tables import Tables

OFFER_PERCENTS = [5, 10, 15, 20, 25]
OFFER_DAYS = [7, 14, 21, 28]
MIN_EXTRA_UNITS = 1

# Prior standard deviation of the response: medicine around category, and category around chain.
RESPONSE_SPREAD = 1.0

# Minimum average discount rate that counts as a blanket discount to be discontinued.
BLANKET_DEPTH = 0.01


def discount_offer_plan(tables: Tables, today: date) -> DataFrame:
    """Return one recommendation for each catalogued medicine sold in the past year.

    `action` is `volume_offer` (incremental sales cover the discount), `clearance_offer` (profitable
    through avoided expiry write-offs), `end_discount`, `no_change` or `cost_unknown`. `offer_gain`
    is the offer's incremental profit over full price; `blanket_loss` is the weekly profit lost to
    the past year's average discount, relative to full price.
    """
    is_complete_week = F.date_add("week_start", 7) <= F.lit(today)
    weekly_sales = materialize(aggregate_weekly_sales(tables).filter(is_complete_week))
    yearly_sales = (
        weekly_sales.filter(
            in_days_before("week_start", today, SALES_VELOCITY_DAYS + today.weekday())
        )
        .groupBy("medicine_id")
        .agg(
            F.sum("units").alias("yearly_units"),
            ratio(F.sum("gross"), F.sum("units")).alias("price"),
            F.try_divide(F.sum("cost"), F.sum("costed_units")).alias("unit_cost"),
            _discount_rate(F.sum("discount"), F.sum("gross")).alias("usual_depth"),
        )
    )
    # Window partitions and collected lists stay small: one entry per expiry date.
    expiry_window = Window.partitionBy("medicine_id").orderBy("days")
    expiry_schedules = (
        get_unexpired_batches(tables, today)
        .groupBy(
            "medicine_id", (F.datediff("expiry_date", F.lit(today)) + 1).alias("days")
        )
        .agg(F.sum("remaining_qty").alias("units"))
        .withColumn("units", F.sum("units").over(expiry_window))
        .groupBy("medicine_id")
        .agg(F.collect_list(F.struct("days", "units")).alias("expiring_within"))
    )
    offer_inputs = yearly_sales.join(
        discount_response(weekly_sales, deduplicate_catalogue(tables.medicines)),
        "medicine_id",
    )
    return select_best_offers(
        offer_inputs.join(expiry_schedules, "medicine_id", "left"), today
    )


def discount_response(weekly_sales: DataFrame, medicines: DataFrame) -> DataFrame:
    """Estimate each medicine's `response`: the slope of log weekly units on the discount rate.

    Weeks are compared only within a medicine and month to control for seasonality and trend.
    Estimates with little data shrink towards the category's, and those towards the chain-wide one.
    """
    discount_rate = _discount_rate(F.col("discount"), F.col("gross"))
    log_units = F.log("units")
    # The variance of a log count is about 1/count, so weight each month by its units.
    monthly_stats = weekly_sales.groupBy("medicine_id", month_of("week_start")).agg(
        (F.sum("units") * F.var_pop(discount_rate)).alias("evidence"),
        (F.sum("units") * F.covar_pop(discount_rate, log_units)).alias("effect"),
    )
    sum_exprs = [F.sum("evidence").alias("evidence"), F.sum("effect").alias("effect")]
    medicine_stats = materialize(
        monthly_stats.groupBy("medicine_id")
        .agg(*sum_exprs)
        .join(medicines, "medicine_id")
    )
    global_prior = (
        medicine_stats.agg(*sum_exprs).select(_shrink_to_prior(F.lit(0.0))).scalar()
    )
    category_stats = medicine_stats.groupBy("category").agg(*sum_exprs)
    category_priors = category_stats.select(
        "category", _shrink_to_prior(global_prior).alias("prior")
    )
    return lookup_join(medicine_stats, category_priors, ["category"]).select(
        *medicines.columns, _shrink_to_prior(F.col("prior")).alias("response")
    )


def select_best_offers(offer_inputs: DataFrame, today: date) -> DataFrame:
    """Select the most profitable discount rate and offer duration for each medicine.

    `expiring_within` lists the cumulative `units` expiring within each number of `days`. An offer
    sells only this stock, first expired, first out (FEFO), and never sells expired units. It runs
    for whole weeks or until an expiry date, and never beyond the last expiry date.
    """
    price = F.col("price")
    cost = F.col("unit_cost")
    response = F.col("response")
    avg_weekly_units = F.col("yearly_units") / (SALES_VELOCITY_DAYS / 7)
    baseline_weekly_units = avg_weekly_units / F.exp(response * F.col("usual_depth"))
    expiry_schedule = F.col("expiring_within")
    baseline_daily_units = baseline_weekly_units / 7

    def estimate_waste(
        demand_fn: Callable[[Column], Column], schedule: Column = expiry_schedule
    ) -> Column:
        unsold_units = F.transform(
            schedule, lambda entry: entry["units"] - demand_fn(entry["days"])
        )
        return F.greatest(F.array_max(unsold_units), F.lit(0.0))

    def evaluate_offer(discount_pct: Column, duration: Column) -> Column:
        discount_rate = discount_pct / 100
        baseline_units = baseline_daily_units * duration

        def forecast_demand(days: Column) -> Column:
            return baseline_daily_units * (
                days + F.expm1(response * discount_rate) * F.least(days, duration)
            )

        expired_units = estimate_waste(
            forecast_demand,
            F.filter(expiry_schedule, lambda entry: entry["days"] <= duration),
        )
        offer_units = F.least(
            forecast_demand(duration),
            F.array_max(expiry_schedule["units"]) - expired_units,
        )
        incremental_profit = offer_units * (
            price * (1 - discount_rate) - cost
        ) - baseline_units * (price - cost)
        avoided_waste = F.least(
            offer_units - baseline_units,
            estimate_waste(lambda days: baseline_daily_units * days)
            - estimate_waste(forecast_demand),
        )
        return F.struct(
            F.when(
                offer_units - baseline_units >= MIN_EXTRA_UNITS,
                incremental_profit + avoided_waste * cost,
            ).alias("gain"),
            (incremental_profit > 0).alias("pays_alone"),
            discount_pct.alias("percent"),
            duration.alias("length"),
            (offer_units - baseline_units).alias("extra_units"),
        )

    max_duration = F.least(
        or_zero(F.array_max(expiry_schedule["days"])), F.lit(max(OFFER_DAYS))
    )
    candidate_durations = F.array_union(F.lit(OFFER_DAYS), expiry_schedule["days"])
    valid_durations = F.filter(candidate_durations, lambda days: days <= max_duration)
    offers = F.transform(
        F.lit(OFFER_PERCENTS),
        lambda discount_pct: F.transform(
            valid_durations, lambda duration: evaluate_offer(discount_pct, duration)
        ),
    )
    best_offer = F.array_max(
        F.filter(F.flatten(offers), lambda offer: offer["gain"] > 0)
    )
    avg_weekly_profit = avg_weekly_units * (price * (1 - F.col("usual_depth")) - cost)
    blanket_loss = baseline_weekly_units * (price - cost) - avg_weekly_profit
    action = (
        F.when(cost.isNull(), "cost_unknown")
        .when(F.col("pays_alone"), "volume_offer")
        .when(F.col("gain").isNotNull(), "clearance_offer")
        .when(
            (F.col("usual_depth") >= BLANKET_DEPTH) & (blanket_loss > 0), "end_discount"
        )
        .otherwise("no_change")
    )
    return offer_inputs.select("*", F.inline(F.array(best_offer))).select(
        "medicine_id",
        "name",
        response.alias("discount_response"),
        (F.col("usual_depth") * 100).alias("usual_discount_pct"),
        blanket_loss.alias("blanket_loss"),
        action.alias("action"),
        F.col("percent").alias("offer_discount_pct"),
        F.when(F.col("length").isNotNull(), F.lit(today)).alias("offer_start"),
        F.date_add(F.lit(today), F.col("length") - 1).alias("offer_end"),
        "extra_units",
        F.col("gain").alias("offer_gain"),
    )


def _discount_rate(discount: Column, gross: Column) -> Column:
    return F.least(F.greatest(ratio(discount, gross), F.lit(0.0)), F.lit(1.0))


def _shrink_to_prior(prior: Column) -> Column:
    prior_weight = RESPONSE_SPREAD**-2
    return (F.col("effect") + prior * prior_weight) / (F.col("evidence") + prior_weight)
