"""Streaming sales jobs: monthly revenue, weekly top sellers and daily takings.

These jobs need joins, and a stateful streaming join can neither pre-aggregate its inputs nor split
a skewed `sale_id`. Each micro-batch therefore uses a batch join and adds to the stored totals.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of, timestamp_ntz_literal, week_of
from rxledger.functions.joins import narrowed_to, union_by_name
from rxledger.functions.money import line_gross, net, or_zero
from rxledger.functions.ranking import top_per_group
from rxledger.operators.matching import (
    aggregate_lines_by_sale,
    count_header_duplicates,
    aggregate_lines_by_header,
    compute_weighted_sums,
)
from rxledger.operators.revenue.totals import (
    AMOUNT_COLUMNS,
    aggregate_amounts_by,
    aggregate_medicine_amounts,
    get_sale_months,
)
from rxledger.session import run_in_parallel
from rxledger.sources.store import Commit
from rxledger.sources.tables import Tables
from rxledger.streaming.live import LiveJob

MONTHLY_REVENUE = "monthly_revenue"
WEEKLY_UNITS = "weekly_units"
TOP_SELLERS = "top_sellers"
DAILY_TAKINGS = "daily_takings"
PENDING_BILLS = "waiting_bills"
PENDING_HEADERS = "waiting_headers"

MAX_WAIT = timedelta(days=7)

# At this bucket size, three out of four lines probe only one time bucket for their header.
JOIN_WINDOWS_PER_BUCKET = 7


def monthly_revenue(static_tables: Tables) -> LiveJob:
    """Build the monthly revenue job, which joins new lines to static headers and medicines."""

    def merge_batch(lines: DataFrame, commit: Commit) -> None:
        headers = get_sale_months(narrowed_to(static_tables.sales, lines, ["sale_id"]))
        amounts = aggregate_amounts_by(
            ["month_start"],
            aggregate_medicine_amounts(lines, headers),
            static_tables.medicines,
        )
        if MONTHLY_REVENUE in commit.store:
            by_month = union_by_name([amounts, commit.read(MONTHLY_REVENUE)]).groupBy(
                "month_start"
            )
            amounts = by_month.agg(
                *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
            )
        commit.replace(
            MONTHLY_REVENUE, amounts.withColumn("net_revenue", net(*AMOUNT_COLUMNS))
        )

    return LiveJob(
        MONTHLY_REVENUE,
        ["pharmacy_sale_item"],
        lambda arrivals: arrivals.lines,
        merge_batch,
    )


def build_top_sellers_job(static_tables: Tables, count: int = 10) -> LiveJob:
    """Build a job that ranks the weekly top `count` sellers. Late lines update only their week."""
    weekly_keys = ["week_start", "medicine_id"]

    def merge_batch(lines: DataFrame, commit: Commit) -> None:
        lines = lines.dropna(subset=["medicine_id", "sold_quantity"])
        dated_sales = narrowed_to(static_tables.sales, lines, ["sale_id"]).dropna(
            subset=["sale_datetime"]
        )
        headers = dated_sales.select(
            "sale_id", week_of("sale_datetime").alias("week_start")
        )
        units = aggregate_lines_by_header(
            lines, headers, ["medicine_id"], {"units": F.col("sold_quantity")}
        )
        affected_weeks = (
            commit.accumulate(WEEKLY_UNITS, units, weekly_keys)
            .select("week_start")
            .distinct()
        )
        # Safe to broadcast: there is at most one row per calendar week.
        weekly_units = commit.read(WEEKLY_UNITS).join(
            F.broadcast(affected_weeks), "week_start", "left_semi"
        )
        sort_order = [F.desc("units"), "medicine_id"]
        top_sellers = top_per_group(
            weekly_units, ["week_start"], sort_order, count, "sales_rank"
        )
        rank_keys = ["week_start", "sales_rank"]
        commit.upsert(
            TOP_SELLERS,
            top_sellers.select(*rank_keys, "medicine_id", "units"),
            rank_keys,
        )

    return LiveJob(
        TOP_SELLERS,
        ["pharmacy_sale_item"],
        lambda arrivals: arrivals.lines,
        merge_batch,
    )


def build_daily_takings_job(max_wait: timedelta = MAX_WAIT) -> LiveJob:
    """Build a job that totals lines, gross revenue and discount by sale date and payment mode.

    Each line joins every header of its sale that arrives within `max_wait` of it. Both streams
    must be ordered by `loaded_at`, but either may lag: a row stays buffered until the other stream
    has advanced past its join window.
    """
    keys = ["sale_date", "payment_mode"]

    def union_streams(arrivals: Tables) -> DataFrame:
        lines = arrivals.lines.withColumnRenamed("loaded_at", "line_at")
        headers = arrivals.sales.withColumnRenamed("loaded_at", "header_at")
        return union_by_name(
            [lines, headers.withColumn("sale_date", day_of("sale_datetime"))]
        )

    def merge_batch(batch_df: DataFrame, commit: Commit) -> None:
        measures = {
            "line_count": F.lit(1),
            "gross_revenue": or_zero(line_gross()),
            "total_discount": or_zero("discount_amount"),
        }
        sale_totals = aggregate_lines_by_sale(
            batch_df.filter(F.col("line_at").isNotNull()), ["line_at"], measures
        )
        headers = count_header_duplicates(
            batch_df.filter(F.col("header_at").isNotNull()).select(
                "sale_id", "header_at", *keys
            )
        )
        sale_totals, headers, max_timestamps = run_in_parallel(
            batch_df.sparkSession,
            partial(
                buffer_rows, commit, PENDING_BILLS, sale_totals, "line_at", "header_at"
            ),
            partial(
                buffer_rows, commit, PENDING_HEADERS, headers, "header_at", "line_at"
            ),
            batch_df.agg(
                *(
                    F.max(time_col).alias(time_col)
                    for time_col in ("line_at", "header_at")
                )
            ).first,
        )
        new_matches = (
            _join_within_interval(sale_totals, headers, max_wait)
            .filter(sale_totals["is_new"] | headers["is_new"])
            .select(*keys, "copies", *measures)
        )
        commit.accumulate(
            DAILY_TAKINGS, compute_weighted_sums(new_matches, list(measures)), keys
        )
        for time_col, latest in max_timestamps.asDict().items():
            if latest:
                commit.progress[time_col] = latest.isoformat()

    def buffer_rows(
        commit: Commit,
        table: str,
        new_df: DataFrame,
        time_col: str,
        other_time_col: str,
    ) -> DataFrame:
        """Add `new_df` to the buffer and evict rows that the other stream can no longer match."""
        buffered_df = new_df.withColumn("is_new", F.lit(True))
        if table in commit.store:
            pending_df = commit.store.read(table).withColumn("is_new", F.lit(False))
            if other_time_col in commit.store.progress:
                watermark = (
                    datetime.fromisoformat(commit.store.progress[other_time_col])
                    - max_wait
                )
                pending_df = pending_df.filter(
                    F.col(time_col) >= timestamp_ntz_literal(watermark)
                )
            buffered_df = buffered_df.unionByName(pending_df)
        return commit.replace(table, buffered_df)

    return LiveJob(
        DAILY_TAKINGS,
        ["pharmacy_sale", "pharmacy_sale_item"],
        union_streams,
        merge_batch,
    )


def _join_within_interval(
    sale_totals: DataFrame, headers: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Join on `sale_id` within `max_wait`. Time buckets limit skew from IDs reused for years."""
    interval = F.lit(max_wait)
    bucket_days = JOIN_WINDOWS_PER_BUCKET * (max_wait.days + 1)

    def to_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_date(timestamp.cast("date")) / bucket_days)

    line_at = F.col("line_at")
    header_at = F.col("header_at")
    candidate_buckets = F.explode(
        F.sequence(to_bucket(line_at - interval), to_bucket(line_at + interval))
    )
    return (
        sale_totals.withColumn("slot", candidate_buckets)
        .join(headers.withColumn("slot", to_bucket(header_at)), ["sale_id", "slot"])
        .filter(header_at.between(line_at - interval, line_at + interval))
    )
