"""Daily stock checks against reorder points recomputed weekly, with an alert history.

Each check runs as of midnight and includes only rows loaded before then, so a sale line is not
counted until its header arrives and late-arriving rows never change an earlier check. Each stock
movement is therefore assigned to the first check that includes it. Checks are indexed by day offset
from the start date, and weeks by week offset.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import day_of
from rxledger.functions.joins import union_by_name
from rxledger.functions.money import or_zero, total
from rxledger.jobs.refresh import compute_incremental_sums
from rxledger.operators.matching import (
    aggregate_lines_by_sale,
    filter_to_catalogue,
    count_header_duplicates,
)
from rxledger.operators.planning.demand import demand_history_aggregates, week_offset
from rxledger.operators.planning.reorder import DEFAULT_REORDER_POLICY, ReorderPolicy
from rxledger.session import materialize
from rxledger.sources.store import Commit, Store
from rxledger.sources.tables import Tables
from rxledger.streaming.live import LiveJob

INPUT_TABLES = ["purchase_stock", "pharmacy_sale", "pharmacy_sale_item"]

ALERT_HISTORY = "alert_history"
LEDGER = "ledger"
REORDER_POINTS = "reorder_points"

_USED_COLUMNS = [
    "feed",
    "loaded_at",
    "medicine_id",
    "purchase_date",
    "purchase_quantity",
    "sale_datetime",
    "sale_id",
    "sold_quantity",
]


@dataclass(frozen=True)
class StockMonitor:
    """Monitors stock from `start` onward. `books` holds the catalogue and rows loaded earlier."""

    books: Tables
    start: date
    policy: ReorderPolicy = DEFAULT_REORDER_POLICY

    def job(self, end_date: date = date.max) -> LiveJob:
        """Build the streaming job, which runs each check once all three feeds reach its cutoff.

        Each feed must arrive in `loaded_at` order, but any may lag. `ALERT_HISTORY` has one row per
        run of consecutive checks at which a medicine was at or below its reorder point.
        """

        def union_feeds(tables: Tables) -> DataFrame:
            return union_by_name(
                tables[name].withColumn("feed", F.lit(name)) for name in INPUT_TABLES
            )

        def merge_batch(df: DataFrame, commit: Commit) -> None:
            # Materialize the micro-batch so each use does not rescan the files of all three feeds.
            df = materialize(df.select(*_USED_COLUMNS))
            latest = (
                df.groupBy("feed")
                .agg(F.max(self._check_after("loaded_at")) - 1)
                .collect()
            )
            watermarks = commit.progress.get("reached", dict.fromkeys(INPUT_TABLES, 0))
            watermarks = watermarks | {
                feed: max(check, watermarks[feed]) for feed, check in latest
            }
            commit.progress["reached"] = watermarks
            if commit.progress.setdefault("start", str(self.start)) != str(self.start):
                raise ValueError(
                    f"this store has been monitored since {commit.progress['start']}"
                )
            is_first_batch = LEDGER not in commit.store
            self._file(
                union_by_name([df, union_feeds(self.books)]) if is_first_batch else df,
                commit,
            )
            self._check(commit, min(*watermarks.values(), (end_date - self.start).days))

        return LiveJob(ALERT_HISTORY, INPUT_TABLES, union_feeds, merge_batch)

    def check_through(self, store: Store, end_date: date) -> DataFrame:
        """Run checks blocked by an idle feed, assuming all rows before `end_date` have arrived."""
        store = Store(store.spark, store.folder.root)
        with store.commit() as commit:
            self._check(commit, (end_date - self.start).days)
        return store.read(ALERT_HISTORY)

    def _check_after(self, *columns: str) -> Column:
        day_offsets = (
            F.datediff(day_of(column), F.lit(self.start)) + 1 for column in columns
        )
        return F.greatest(*day_offsets, F.lit(0))

    def _file(self, df: DataFrame, commit: Commit) -> None:
        """Append new or newly matched stock movements from `df` to `LEDGER`, compacting weekly."""
        next_check = commit.progress.get("next_check", 0)
        purchases, headers, lines = (
            df.filter(F.col("feed") == name) for name in INPUT_TABLES
        )
        lines = lines.withColumn("line_check", self._check_after("loaded_at"))
        headers = headers.dropna(subset=["sale_datetime"]).select(
            "sale_id",
            week_offset("sale_datetime", self.start).alias("week"),
            self._check_after("loaded_at", "sale_datetime").alias("check"),
        )
        line_totals = aggregate_lines_by_sale(
            lines, ["medicine_id", "line_check"], {"sold": or_zero("sold_quantity")}
        )
        sales = compute_incremental_sums(
            commit,
            line_totals,
            count_header_duplicates(self._folded(headers, next_check)),
            ["sold"],
        )
        sales = sales.withColumn("check", F.greatest("check", "line_check"))
        purchases = purchases.dropna(subset=["purchase_date"]).select(
            "medicine_id",
            self._check_after("loaded_at", "purchase_date").alias("check"),
            F.col("purchase_quantity").alias("purchased"),
        )
        movements = union_by_name([sales, purchases]).dropna(subset=["medicine_id"])
        if commit.progress.get("folded_in_week") == next_check // 7:
            commit.append(LEDGER, _aggregate_movements(movements))
            return
        if LEDGER in commit.store:
            movements = union_by_name([movements, commit.read(LEDGER)])
        commit.replace(
            LEDGER, _aggregate_movements(self._folded(movements, next_check))
        )
        commit.progress["folded_in_week"] = next_check // 7

    def _folded(self, df: DataFrame, next_check: int) -> DataFrame:
        """Clamp earlier checks to `next_check` and null out weeks older than the history window."""
        is_recent = F.col("week") >= next_check // 7 - self.policy.history_weeks
        return df.withColumns(
            {
                "check": F.greatest("check", F.lit(next_check)),
                "week": F.when(is_recent, F.col("week")),
            }
        )

    def _check(self, commit: Commit, last_check: int) -> None:
        """Run all pending checks up to and including `last_check` in a single pass."""
        next_check = commit.progress.get("next_check", 0)
        if last_check < next_check:
            return
        commit.progress["next_check"] = last_check + 1
        ledger = self._folded(commit.read(LEDGER), next_check)
        if renewal_weeks := [
            check // 7 for check in range(next_check, last_check + 1) if check % 7 == 0
        ]:
            points = self._reorder_points(ledger, renewal_weeks)
            if next_check % 7:
                points = points.union(
                    commit.read(REORDER_POINTS).filter(f"renewal = {next_check // 7}")
                )
            commit.replace(REORDER_POINTS, points)

        stock_levels = self._states(
            ledger, commit.read(REORDER_POINTS), next_check, last_check
        )
        if ALERT_HISTORY in commit.store:
            open_alerts = commit.read(ALERT_HISTORY).filter(F.col("closed_on").isNull())
            stock_levels = stock_levels.union(open_alerts.drop("closed_on"))
        is_new = F.datediff("opened_on", F.lit(self.start)) >= next_check
        changed_alerts = _build_alerts(stock_levels).filter(
            is_new | F.col("closed_on").isNotNull()
        )
        commit.upsert(ALERT_HISTORY, changed_alerts, ["medicine_id", "opened_on"])

    def _reorder_points(self, ledger: DataFrame, renewal_weeks: list[int]) -> DataFrame:
        """Compute reorder points for medicines with sales, as of the start of each renewal week.

        Weekly sales are aggregated once for all `renewal_weeks`, which must be consecutive. Each
        running total is valid until a late-arriving sale changes it or the week leaves the history
        window. The calendar bounds the ledger rows per medicine, which limits skew, so a single
        shuffle by medicine is enough for every step.
        """
        history_weeks = self.policy.history_weeks
        week = F.col("week")
        window = Window.partitionBy("medicine_id", "week").orderBy("since")
        valid_from = F.greatest(
            F.ceil(F.col("check") / 7).cast("int"), week + 1, F.lit(renewal_weeks[0])
        )
        valid_to = F.least(
            F.lead("since").over(window) - 1,
            week + history_weeks,
            F.lit(renewal_weeks[-1]),
        )
        demand_stats = (
            ledger.filter(week.isNotNull())
            .withColumn("since", valid_from)
            .repartition("medicine_id")
            .withColumns({"units": F.sum("sold").over(window), "through": valid_to})
            .filter(F.col("since") <= F.col("through"))
            .withColumn("renewal", F.explode(F.sequence("since", "through")))
            .withColumn("week", week - F.col("renewal"))
            .groupBy("medicine_id", "renewal")
            .agg(*demand_history_aggregates(history_weeks))
        )
        return filter_to_catalogue(demand_stats, self.books.medicines).select(
            "medicine_id", "renewal", self.policy.reorder_point().alias("reorder_point")
        )

    def _states(
        self, ledger: DataFrame, points: DataFrame, next_check: int, last_check: int
    ) -> DataFrame:
        """Return the stock level and reorder point for each `day` when either may have changed."""
        check = F.col("check")
        week_start = 7 * F.col("renewal")
        reorder_point_events = (
            points.filter(F.col("renewal") >= next_check // 7)
            .withColumn("check", F.explode(F.array(week_start, week_start + 7)))
            .withColumn(
                "new_point", F.when(check == week_start, F.col("reorder_point"))
            )
        )
        window = Window.partitionBy("medicine_id").orderBy("check")
        effective_point = F.max("new_point").over(
            window.rangeBetween(-6, Window.currentRow)
        )
        return (
            union_by_name([ledger, reorder_point_events])
            .filter(check <= last_check)
            .groupBy("medicine_id", "check")
            .agg(
                (total("purchased") - total("sold")).alias("change"),
                F.max("new_point").alias("new_point"),
            )
            .withColumns(
                {
                    "stock": F.sum("change").over(window),
                    "reorder_point": effective_point,
                }
            )
            .filter(check >= next_check)
            .withColumn("day", F.date_add(F.lit(self.start), "check"))
            .select("medicine_id", "day", "stock", "reorder_point")
        )


def _aggregate_movements(movements: DataFrame) -> DataFrame:
    return movements.groupBy("medicine_id", "check", "week").agg(
        F.sum("purchased").alias("purchased"), F.sum("sold").alias("sold")
    )


def _build_alerts(stock_levels: DataFrame) -> DataFrame:
    """Build one alert for each run of consecutive low-stock rows.

    Each medicine has at most one row per day, which bounds the window partition size.
    """
    window = Window.partitionBy("medicine_id").orderBy("day")
    is_low = F.coalesce(F.col("stock") <= F.col("reorder_point"), F.lit(False))
    return (
        stock_levels.withColumn(
            "has_turned", is_low != F.lag(is_low, 1, False).over(window)
        )
        .filter("has_turned")
        .withColumn("closed_on", F.lead("day").over(window))
        .filter(is_low)
        .drop("has_turned")
        .withColumnRenamed("day", "opened_on")
    )
