"""Incremental refresh of stored aggregates, including late-arriving rows.

A load consists of the rows that previous loads have not processed. Each table's watermark is
committed atomically with the load's writes, so an interrupted load is rerun in full and a completed
one is never applied twice. Lines and headers are persisted as per-sale aggregates, because a header
may arrive late or be resent at any time, and every duplicate counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.dates import (
    as_datetime,
    day_of,
    timestamp_ntz_literal,
    month_of,
)
from rxledger.functions.joins import (
    count_by_keys,
    join_in_blocks,
    narrowed_to,
    union_by_name,
)
from rxledger.functions.money import or_zero, total
from rxledger.operators.matching import (
    aggregate_lines_by_sale,
    count_header_duplicates,
    compute_weighted_sums,
)
from rxledger.operators.revenue.totals import (
    line_amounts,
    get_sale_months,
    with_gst,
    with_net_revenue,
)
from rxledger.session import run_in_parallel, materialize, new_scratch_path
from rxledger.sources.files import Folder
from rxledger.sources.store import Commit, Store
from rxledger.sources.tables import Tables

DAILY_SALES = "daily_medicine_sales"
STOCK_LEDGER = "monthly_stock_ledger"
SEEN_BILLS = "seen_bills"
SEEN_HEADERS = "seen_headers"


@dataclass(frozen=True)
class RefreshJob:
    """An incrementally maintained aggregate over the source tables listed in `growing`.

    `merge` applies a load to the stored aggregate, and `read` returns the result.
    """

    growing: Sequence[str]
    merge: Callable[[Tables, Commit], None]
    read: Callable[[Store], DataFrame]

    def refresh(
        self,
        tables: Tables,
        store: Store,
        until: date | None = None,
        load_ends: Sequence[date] = (),
    ) -> bool:
        """Merge the rows loaded before `until`. Return False if all were already merged.

        A backlog is split at `load_ends` into loads that are committed separately.

        `loaded_at` is the hour of arrival, so more rows may arrive with a table's latest timestamp.
        The table's watermark therefore never advances past that timestamp. Rows in this open hour
        are persisted, so the next load can reread the hour and process only the new ones.
        """
        watermarks, initial_version = store.progress.get("marks", {}), store.version
        if "loaded_until" in store.progress:
            raise ValueError(
                f"{store.folder.root} may lack late rows; refresh into a new folder"
            )
        cutoff = as_datetime(until or datetime.max)
        ends = sorted(
            {cutoff, *(end for end in map(as_datetime, load_ends) if end < cutoff)}
        )

        split_tasks = (
            partial(_split_into_spans, name, tables[name], watermarks.get(name), ends)
            for name in self.growing
        )
        for spans in zip(*run_in_parallel(store.spark, *split_tasks)):
            if "marks" in store.progress and not any(span.has_news for span in spans):
                continue
            watermarks = watermarks | {
                span.name: span.mark for span in spans if span.has_news
            }
            with store.commit(marks=watermarks) as commit:
                new_rows = run_in_parallel(
                    store.spark, *(partial(span.take, commit) for span in spans)
                )
                self.merge(
                    tables.replacing(**dict(zip(self.growing, new_rows))), commit
                )
        return store.version > initial_version


class _Watermark(NamedTuple):
    """A read position: all rows before `stamp` are processed, plus `open_rows` rows at `stamp`."""

    stamp: str
    open_rows: int


@dataclass(frozen=True)
class _Span:
    """The `rows` of one table covered by a load, starting at the `earlier` watermark."""

    name: str
    rows: DataFrame
    earlier: _Watermark
    mark: _Watermark
    has_news: bool

    @classmethod
    def of(
        cls,
        name: str,
        pending_rows: DataFrame,
        previous_watermark: _Watermark,
        end: datetime,
    ) -> "_Span":
        is_in_load = F.col("loaded_at") < timestamp_ntz_literal(end)
        row_count, has_newer_rows, latest_timestamp, latest_row_count = (
            count_by_keys(pending_rows, "loaded_at")
            .agg(
                total(F.when(is_in_load, F.col("copies"))),
                F.bool_or(
                    is_in_load
                    & (F.col("loaded_at") > _watermark_timestamp(previous_watermark))
                ),
                F.max("loaded_at"),
                F.max_by("copies", "loaded_at"),
            )
            .first()
        )
        if row_count <= previous_watermark.open_rows and not has_newer_rows:
            return cls(
                name,
                pending_rows.limit(0),
                previous_watermark,
                previous_watermark,
                False,
            )
        watermark = _Watermark(
            min(latest_timestamp, end).isoformat(),
            latest_row_count if latest_timestamp < end else 0,
        )
        return cls(
            name, pending_rows.filter(is_in_load), previous_watermark, watermark, True
        )

    def take(self, commit: Commit) -> DataFrame:
        """Persist the rows of the open hour, and return the rows no previous load has processed."""
        rows = self.rows
        loaded_at = F.col("loaded_at")
        open_hour_table = f"open_hour/{self.name}"
        if self.has_news and self.mark.open_rows:
            open_hour_rows = commit.replace(
                open_hour_table,
                rows.filter(loaded_at == _watermark_timestamp(self.mark)),
            )
            rows = rows.filter(loaded_at < _watermark_timestamp(self.mark)).union(
                open_hour_rows
            )
        if self.has_news and self.earlier.open_rows:
            late_rows = rows.filter(
                loaded_at == _watermark_timestamp(self.earlier)
            ).exceptAll(commit.store.read(open_hour_table))
            rows = rows.filter(loaded_at > _watermark_timestamp(self.earlier)).union(
                late_rows
            )
        return rows


def _split_into_spans(
    name: str, table: DataFrame, stored: list | None, ends: list[datetime]
) -> list[_Span]:
    """Split a table, from its `stored` watermark on, into one span per end in ascending `ends`."""
    watermark = _Watermark(*stored or (datetime.min.isoformat(), 0))
    spans = []
    loads = _split_by_load(
        table.filter(F.col("loaded_at") >= _watermark_timestamp(watermark)), ends[:-1]
    )
    for load_index, end in enumerate(ends):
        if load_index not in loads:
            span = _Span(name, table.limit(0), watermark, watermark, False)
        elif load_index < max(loads) and not watermark.open_rows:
            # This load neither starts nor ends in an open hour, so no row count is needed.
            span = _Span(
                name, loads[load_index], watermark, _Watermark(end.isoformat(), 0), True
            )
        else:
            pending_rows = union_by_name(
                rows for index, rows in loads.items() if index >= load_index
            )
            span = _Span.of(name, pending_rows, watermark, end)
        spans.append(span)
        watermark = span.mark
    return spans


def _split_by_load(
    pending_rows: DataFrame, cutoffs: list[datetime]
) -> dict[int, DataFrame]:
    """Split rows at the ascending `cutoffs` into loads indexed from 0, omitting empty splits.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so filtering the table costs a full
    scan per load. Only the first load does that; one more scan writes each later load to its own
    partition directory.
    """
    if not cutoffs:
        return {0: pending_rows}
    spark = pending_rows.sparkSession
    loaded_at = F.col("loaded_at")
    index_exprs = (
        F.when(loaded_at < timestamp_ntz_literal(cutoff), index)
        for index, cutoff in enumerate(cutoffs)
    )
    first_load = pending_rows.filter(loaded_at < timestamp_ntz_literal(cutoffs[0]))
    backlog = pending_rows.filter(loaded_at >= timestamp_ntz_literal(cutoffs[0]))
    backlog = backlog.withColumn("load", F.coalesce(*index_exprs, F.lit(len(cutoffs))))
    folder = Folder(spark, new_scratch_path(spark, "backlog"))
    backlog.write.partitionBy("load").parquet(folder.root)

    loads = {} if first_load.isEmpty() else {0: first_load}
    for partition_dir in folder.visible_names():
        load_index = int(partition_dir.removeprefix("load="))
        loads[load_index] = spark.read.schema(pending_rows.schema).parquet(
            folder.path(partition_dir)
        )
    return loads


def _watermark_timestamp(watermark: _Watermark) -> Column:
    return timestamp_ntz_literal(datetime.fromisoformat(watermark.stamp))


def compute_incremental_sums(
    commit: Commit,
    sale_totals: DataFrame,
    headers: DataFrame,
    sum_columns: list[str],
    many_headers: bool = False,
) -> DataFrame:
    """Persist a load's sale totals and headers, and sum the new join matches they produce.

    The inputs come from `aggregate_lines_by_sale` and `count_header_duplicates`. Set `many_headers`
    when one sale may have hundreds of headers, such as one per day, to spread them across tasks.
    """

    def join_on_sale_id(left: DataFrame, right: DataFrame) -> DataFrame:
        if many_headers:
            return join_in_blocks(left, right, "sale_id")
        return left.join(right, "sale_id")

    store = commit.store
    sale_totals, headers = run_in_parallel(
        store.spark,
        partial(commit.append, SEEN_BILLS, sale_totals.sortWithinPartitions("sale_id")),
        partial(commit.append, SEEN_HEADERS, headers.sortWithinPartitions("sale_id")),
    )
    if SEEN_BILLS not in store:
        return compute_weighted_sums(join_on_sale_id(sale_totals, headers), sum_columns)
    all_headers, previous_totals = run_in_parallel(
        store.spark,
        partial(narrowed_to, commit.read(SEEN_HEADERS), sale_totals, ["sale_id"]),
        partial(narrowed_to, store.read(SEEN_BILLS), headers, ["sale_id"]),
    )
    if many_headers:
        # The join reads the headers twice, so materialize them to avoid rescanning the history.
        all_headers = materialize(all_headers)
    new_matches = [
        join_on_sale_id(sale_totals, all_headers),
        join_on_sale_id(previous_totals, headers),
    ]
    return compute_weighted_sums(union_by_name(new_matches), sum_columns)


def _merge_daily_sales(load: Tables, commit: Commit) -> None:
    counts = {"line_count": F.lit(1), "units": F.col("sold_quantity")}
    measures = counts | line_amounts()
    sale_totals = aggregate_lines_by_sale(load.lines, ["medicine_id"], measures)
    sale_dates = load.sales.select(
        "sale_id", day_of("sale_datetime").alias("sale_date")
    )
    sums = compute_incremental_sums(
        commit,
        sale_totals,
        count_header_duplicates(sale_dates),
        list(measures),
        many_headers=True,
    )
    keys = ["sale_date", "medicine_id"]
    increments = with_gst(sums, load.medicines, *counts).select(
        *keys, *(or_zero(name).alias(name) for name in (*measures, "total_gst"))
    )
    commit.accumulate(DAILY_SALES, increments, keys)


def _merge_stock_ledger(load: Tables, commit: Commit) -> None:
    keys = ["medicine_id", "month_start"]
    sale_totals = aggregate_lines_by_sale(
        load.lines, ["medicine_id"], {"sold_qty": F.col("sold_quantity")}
    )
    monthly_sales = compute_incremental_sums(
        commit,
        sale_totals,
        count_header_duplicates(get_sale_months(load.sales)),
        ["sold_qty"],
    )
    monthly_purchases = load.purchases.groupBy(
        "medicine_id", month_of("purchase_date").alias("month_start")
    ).agg(F.sum("purchase_quantity").alias("purchased_qty"))
    entries = (
        union_by_name([monthly_purchases, monthly_sales])
        .dropna(subset=keys)
        .withColumn("is_new", F.lit(True))
    )
    if STOCK_LEDGER in commit.store:
        entries = materialize(entries)
        affected_entries = narrowed_to(
            commit.store.read(STOCK_LEDGER), entries, ["medicine_id"]
        )
        entries = union_by_name([entries, affected_entries])

    running_window = Window.partitionBy("medicine_id").orderBy("month_start")
    net_change = F.col("purchased_qty") - F.col("sold_qty")
    restated = (
        entries.groupBy(*keys)
        .agg(
            total("purchased_qty").alias("purchased_qty"),
            total("sold_qty").alias("sold_qty"),
            F.bool_or("is_new").alias("is_new"),
        )
        .select(
            *keys,
            (F.sum(net_change).over(running_window) - net_change).alias(
                "opening_stock"
            ),
            "purchased_qty",
            "sold_qty",
            F.sum(net_change).over(running_window).alias("closing_stock"),
            F.bool_or("is_new").over(running_window).alias("is_restated"),
        )
    )
    commit.upsert(
        STOCK_LEDGER, restated.filter("is_restated").drop("is_restated"), keys
    )


# Line count, units and revenue per sale date and catalogued medicine.
DAILY_MEDICINE_SALES = RefreshJob(
    ["pharmacy_sale_item", "pharmacy_sale"],
    _merge_daily_sales,
    lambda store: with_net_revenue(store.read(DAILY_SALES)),
)

# Opening stock, movements and closing stock per medicine and month. A back-dated row restates its
# own month and all later months for that medicine.
MONTHLY_STOCK_LEDGER = RefreshJob(
    ["pharmacy_sale_item", "pharmacy_sale", "purchase_stock"],
    _merge_stock_ledger,
    lambda store: store.read(STOCK_LEDGER),
)
