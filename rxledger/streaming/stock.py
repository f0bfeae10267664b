"""Streaming stock jobs: batch balances, expiry watch list, reorder alerts and unmatched batches.

The ledger must count every row, however late, so these jobs use no watermarks. Spark pre-aggregates
each micro-batch before the shuffle and keeps one state row per stock batch or medicine.

Each job can be bootstrapped from `books`: the historical purchases and lines that precede the
stream. They are aggregated once, with the first micro-batch, and never pass through the stream.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import within_days_from
from rxledger.functions.joins import (
    null_safe_join,
    lookup_join,
    narrowed_to,
    union_by_name,
)
from rxledger.functions.money import total
from rxledger.operators.planning.demand import compute_demand_statistics
from rxledger.operators.planning.reorder import DEFAULT_REORDER_POLICY, ReorderPolicy
from rxledger.operators.stock.expiry import EXPIRY_WARNING_DAYS
from rxledger.session import materialize
from rxledger.sources.schemas import BATCH_KEY
from rxledger.sources.store import Commit
from rxledger.sources.tables import Tables
from rxledger.streaming.live import LiveJob

MOVEMENT_TABLES = ["purchase_stock", "pharmacy_sale_item"]

STOCK_LEVELS = "stock_levels"
BATCH_BALANCES = "batch_balances"
WATCH_LIST = "watch_list"
REORDER_POINTS = "reorder_points"
OPEN_ALERTS = "open_alerts"
BATCH_ARRIVALS = "batch_arrivals"
ISSUES = "issues"
OPENING_BALANCES = "opening_balances"


def _union_movements(arrivals: Tables) -> DataFrame:
    purchases = arrivals.purchases.select(
        *BATCH_KEY,
        "purchase_quantity",
        "expiry_date",
        F.col("loaded_at").alias("booked_at")
    )
    return union_by_name(
        [purchases, arrivals.lines.select(*BATCH_KEY, "sold_quantity", "loaded_at")]
    )


def _stock_balance() -> Column:
    return total("purchase_quantity") - total("sold_quantity")


def _with_opening_balances(
    books: Tables | None, job: LiveJob, keys: list[str]
) -> LiveJob:
    """Wrap `job` so that its balances per `keys` include the opening balances from `books`."""

    def merge_batch(updates: DataFrame, commit: Commit) -> None:
        updates = materialize(updates)
        if OPENING_BALANCES in commit.store:
            opening_balances = narrowed_to(commit.read(OPENING_BALANCES), updates, keys)
            opening_balances = null_safe_join(
                opening_balances, updates.select(*keys), keys, "left_semi"
            )
        else:
            opening_balances = commit.upsert(OPENING_BALANCES, job.stream(books), keys)
        agg_exprs = (
            (F.min if name == "expiry_date" else F.sum)(name).alias(name)
            for name in updates.drop(*keys).columns
        )
        job.merge(
            union_by_name([updates, opening_balances]).groupBy(*keys).agg(*agg_exprs),
            commit,
        )

    return job if books is None else replace(job, merge=merge_batch)


def stock_levels(books: Tables | None = None) -> LiveJob:
    """Build a job that tracks units purchased, sold and on hand per batch key.

    Null keys are included so that every unit is counted.
    """

    def aggregate_balances(arrivals: Tables) -> DataFrame:
        return (
            _union_movements(arrivals)
            .groupBy(*BATCH_KEY)
            .agg(
                total("purchase_quantity").alias("purchased_qty"),
                total("sold_quantity").alias("sold_qty"),
                _stock_balance().alias("on_hand"),
            )
        )

    def merge_batch(updates: DataFrame, commit: Commit) -> None:
        commit.upsert(STOCK_LEVELS, updates, BATCH_KEY)

    return _with_opening_balances(
        books,
        LiveJob(STOCK_LEVELS, MOVEMENT_TABLES, aggregate_balances, merge_batch),
        BATCH_KEY,
    )


def build_expiry_watch_list_job(
    today: date | None = None,
    days: int = EXPIRY_WARNING_DAYS,
    books: Tables | None = None,
) -> LiveJob:
    """Build a job that lists in-stock batches expiring within `days` of `today`.

    If `today` is omitted, the window moves with the current date. All balances are stored too, so
    the first micro-batch of a new day can re-evaluate batches that have had no stock movement.
    """

    def aggregate_balances(arrivals: Tables) -> DataFrame:
        return (
            _union_movements(arrivals)
            .dropna(subset=BATCH_KEY)
            .groupBy(*BATCH_KEY)
            .agg(
                F.min("expiry_date").alias("expiry_date"),
                _stock_balance().alias("remaining_qty"),
            )
        )

    def merge_batch(updates: DataFrame, commit: Commit) -> None:
        as_of_date = today or date.today()
        is_at_risk = within_days_from("expiry_date", as_of_date, days) & (
            F.col("remaining_qty") > 0
        )
        days_left = F.datediff("expiry_date", F.lit(as_of_date)).alias("days_left")
        columns = [*BATCH_KEY, "expiry_date", days_left, "remaining_qty"]
        updates = commit.upsert(BATCH_BALANCES, updates, BATCH_KEY)
        window = [as_of_date.isoformat(), days]
        if commit.progress.get("window") == window:
            commit.upsert(
                WATCH_LIST, updates.select(*columns), BATCH_KEY, keep=is_at_risk
            )
        else:
            at_risk_batches = commit.read(BATCH_BALANCES).filter(is_at_risk)
            commit.replace(WATCH_LIST, at_risk_batches.select(*columns))
            commit.progress["window"] = window

    return _with_opening_balances(
        books,
        LiveJob(WATCH_LIST, MOVEMENT_TABLES, aggregate_balances, merge_batch),
        BATCH_KEY,
    )


def reorder_alerts(
    static_tables: Tables,
    today: date,
    policy: ReorderPolicy = DEFAULT_REORDER_POLICY,
    books: Tables | None = None,
) -> LiveJob:
    """Build a job that raises alerts for medicines with stock at or below their reorder point.

    Reorder points are computed once, on the first run. `raised_in` holds the store version that
    opened an alert and stays unchanged until stock recovers and the alert closes. Downstream
    consumers can use it to identify new alerts.
    """

    def aggregate_balances(arrivals: Tables) -> DataFrame:
        return (
            _union_movements(arrivals)
            .groupBy("medicine_id")
            .agg(_stock_balance().alias("on_hand"))
        )

    def merge_batch(updates: DataFrame, commit: Commit) -> None:
        store = commit.store
        if REORDER_POINTS not in store:
            demand = compute_demand_statistics(
                static_tables, today, policy.history_weeks
            )
            reorder_point = policy.reorder_point().alias("reorder_point")
            commit.replace(REORDER_POINTS, demand.select("medicine_id", reorder_point))
        alerts = updates.join(
            commit.read(REORDER_POINTS), "medicine_id", "left"
        ).withColumns(
            {
                "shortfall": F.col("reorder_point") - F.col("on_hand"),
                "raised_in": F.lit(store.version + 1).cast("bigint"),
            }
        )
        if OPEN_ALERTS in store:
            existing_alerts = store.read(OPEN_ALERTS).select(
                "medicine_id", F.col("raised_in").alias("first_raised_in")
            )
            alerts = (
                alerts.join(existing_alerts, "medicine_id", "left")
                .withColumn("raised_in", F.coalesce("first_raised_in", "raised_in"))
                .drop("first_raised_in")
            )
        commit.upsert(
            OPEN_ALERTS, alerts, ["medicine_id"], keep=F.col("shortfall") >= 0
        )

    job = LiveJob(OPEN_ALERTS, MOVEMENT_TABLES, aggregate_balances, merge_batch)
    return _with_opening_balances(books, job, ["medicine_id"])


def unmatched_batches(books: Tables | None = None) -> LiveJob:
    """Build a job that flags batches sold before any purchase arrived and records when one does.

    Ordering depends only on `loaded_at`. If the purchase stream lags, an issue may be raised and
    later retracted. To support this, `BATCH_ARRIVALS` stores each batch's pre-purchase lines by
    `loaded_at`, and its earliest purchase in a row with a null `loaded_at`.
    """
    keys = [*BATCH_KEY, "loaded_at"]

    def aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
        return arrivals.groupBy(*keys).agg(
            F.sum("line_count").alias("line_count"),
            total("units").alias("units"),
            F.min("booked_at").alias("booked_at"),
        )

    def merge_batch(movements: DataFrame, commit: Commit) -> None:
        if books is not None and BATCH_ARRIVALS not in commit.store:
            movements = union_by_name([movements, _union_movements(books)])
        measures = {"line_count": F.lit(1), "units": F.col("sold_quantity")}
        arrivals = materialize(aggregate_arrivals(movements.withColumns(measures)))
        if BATCH_ARRIVALS in commit.store:
            stored_arrivals = narrowed_to(
                commit.read(BATCH_ARRIVALS), arrivals, BATCH_KEY
            )
            arrivals = aggregate_arrivals(union_by_name([arrivals, stored_arrivals]))
        first_purchases = arrivals.groupBy(*BATCH_KEY).agg(
            F.min("booked_at").alias("resolved_at")
        )
        joined_df = materialize(lookup_join(arrivals, first_purchases, BATCH_KEY))

        is_purchase = F.col("loaded_at").isNull()
        resolved_at = F.col("resolved_at")
        is_before_purchase = resolved_at.isNull() | (F.col("loaded_at") < resolved_at)
        issues = (
            joined_df.filter(~is_purchase)
            .groupBy(*BATCH_KEY)
            .agg(
                total(F.when(is_before_purchase, F.col("line_count"))).alias(
                    "line_count"
                ),
                total(F.when(is_before_purchase, F.col("units"))).alias("units"),
                F.min("loaded_at").alias("first_seen"),
                F.min(resolved_at).alias("resolved_at"),
            )
        )
        commit.upsert(
            BATCH_ARRIVALS,
            joined_df.filter(is_purchase | is_before_purchase).drop(resolved_at),
            keys,
        )
        commit.upsert(ISSUES, issues, BATCH_KEY, keep=F.col("line_count") > 0)

    return LiveJob(ISSUES, MOVEMENT_TABLES, _union_movements, merge_batch)
