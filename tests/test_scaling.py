"""Test the physical plan properties required to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from rxledger.functions import joins
from rxledger.functions.ranking import running_totals, top_per_group
from rxledger.jobs import cleaning
from rxledger.jobs.export import standard_reports
from rxledger.operators.customers.habits import customer_purchases
from rxledger.operators.customers.recommendations import recommend_medicines
from rxledger.operators.customers.repeat_purchase import build_customer_examples
from rxledger.operators.margins.profit import medicine_margins
from rxledger.operators.revenue.totals import monthly_revenue
from rxledger.operators.stock import expiry
from rxledger.operators.stock.movement import stock_movement
from rxledger.session import materialize, get_shared_folder
from tests.dates import EVALUATION_CUTOFF, PERIOD, TODAY
from tests.support import assert_same_rows, collect_rows, run_plan, with_scan_counter

LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(df: DataFrame, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", get_physical_plan(df))


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Plan queries as if every table were too large to broadcast."""
    configure(LARGE_SCALE_SPARK_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def test_standard_reports_scan_sale_items_once_and_avoid_unscalable_operators(
    messy, as_if_large
):
    for name, report in standard_reports(messy, PERIOD, TODAY).items():
        assert len(find_file_scans(report, "pharmacy_sale_item")) <= 1, name
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python", get_physical_plan(report)
        ), name


def test_scans_use_predicate_pushdown_and_column_pruning(messy, configure):
    configure(LARGE_SCALE_SPARK_CONF)
    reports = standard_reports(messy, PERIOD, TODAY)
    pruned_schema = "struct<medicine_id:bigint,sold_quantity:int>"
    expectations = [
        (
            "revenue_by_customer_payment",
            "pharmacy_sale",
            "GreaterThanOrEqual(sale_datetime",
        ),
        (
            "revenue_by_customer_payment",
            "pharmacy_sale_item",
            "GreaterThanOrEqual(sale_id",
        ),
        ("stock_movement", "pharmacy_sale", "LessThanOrEqual(sale_datetime"),
        ("stock_movement", "purchase_stock", "LessThanOrEqual(purchase_date"),
        ("near_expiry_batches", "purchase_stock", "LessThanOrEqual(expiry_date"),
        ("top_medicines_by_quantity", "pharmacy_sale_item", pruned_schema),
    ]
    for report, table, pushed_down in expectations:
        assert {
            pushed_down in scan for scan in find_file_scans(reports[report], table)
        } == {True}


@pytest.mark.parametrize(
    "plan",
    ["monthly_revenue", "monthly_revenue_tax_inclusive", "revenue_cube", "gst_by_rate"],
)
def test_tax_rates_are_joined_after_aggregation(spark, messy_folder, as_if_large, plan):
    physical_plan = get_physical_plan(run_plan(plan, spark, messy_folder))
    assert re.search(
        r"Join \[greatest\(medicine_id.*HashAggregate.*Join \S*sale_id",
        physical_plan,
        re.S,
    )


def test_sale_items_are_filtered_to_expiring_batches_before_aggregation(
    make_tables, monkeypatch
):
    aggregated_batches = []
    original_sold_batches = expiry.sold_batches

    def spy_sold_batches(sale_items_df: DataFrame) -> DataFrame:
        aggregated_batches.extend(row.batch_no for row in sale_items_df.collect())
        return original_sold_batches(sale_items_df)

    monkeypatch.setattr(expiry, "sold_batches", spy_sold_batches)
    tables = make_tables(
        purchase_stock=[
            (1, 1, 1, "soon", None, TODAY, 5),
            (2, 1, 1, "late", None, "2030-01-01"),
        ],
        pharmacy_sale_item=[(1, 1, 1, "soon", 1), (2, 1, 1, "late", 1)],
    )
    assert expiry.near_expiry_batches(tables, TODAY).first().remaining_qty == 4
    assert aggregated_batches == ["soon"]


def test_valid_sales_skip_batch_join(
    make_tables, store, as_if_large, configure, monkeypatch
):
    def count_shuffled_full_rows(node) -> int:
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_full_row_shuffle = (
            node.nodeName() == "Exchange"
            and "selling_price" in node.output().toString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_full_row_shuffle
            else 0
        )
        return records_written + sum(map(count_shuffled_full_rows, children))

    def spy_materialize(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        shuffled_row_counts.append(
            count_shuffled_full_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialized_df

    shuffled_row_counts = []
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(cleaning, "materialize", spy_materialize)
    tables = make_tables(
        medicine=[(1,)],
        purchase_stock=[(1, 1, 1, "B-1")],
        pharmacy_sale=[(n,) for n in range(50)],
        pharmacy_sale_item=[(n, n // 2, 1, "B-1" if n else "b1") for n in range(100)],
    )
    assert (
        cleaning.clean_source_tables(tables, store).filter("outcome != 'kept'").count()
        == 1
    )
    # All items are shuffled for the header join; only the two from the sale with a mistyped
    # batch number are shuffled again.
    assert sum(shuffled_row_counts) == 100 + 2


def test_features_for_two_cutoffs_scan_sale_items_once(messy):
    instrumented_tables, get_scan_count = with_scan_counter(messy)
    single_pass_rows = collect_rows(
        build_customer_examples(instrumented_tables, EVALUATION_CUTOFF, TODAY)
    )
    assert get_scan_count() == 1
    expected_df = build_customer_examples(messy, EVALUATION_CUTOFF).union(
        build_customer_examples(messy, TODAY)
    )
    assert_same_rows(single_pass_rows, collect_rows(expected_df))


def test_partition_count_scales_with_purchases_without_changing_offers(
    make_tables, monkeypatch
):
    def get_max_partition_rows(df: DataFrame) -> int:
        return max(
            row.copies
            for row in joins.count_by_keys(df, F.spark_partition_id()).collect()
        )

    days = ["2024-06-01", "2025-03-01", "2025-09-01", "2026-01-01"]
    tables = make_tables(
        pharmacy_sale=[(n, days[n % 4], None, None, n % 199) for n in range(1000)],
        pharmacy_sale_item=[(n, n // 3, n * n % 97) for n in range(3000)],
    )
    baseline = recommend_medicines(tables, TODAY)
    monkeypatch.setattr(joins, "TASK_ROWS", 200)
    repartitioned = recommend_medicines(tables, TODAY)
    assert get_max_partition_rows(customer_purchases(tables, TODAY)) < 400
    assert get_max_partition_rows(repartitioned.offers) < 400
    assert_same_rows(collect_rows(repartitioned.offers), collect_rows(baseline.offers))
    assert collect_rows(repartitioned.quality) == collect_rows(baseline.quality)


def test_block_join_spreads_two_sided_skew_across_partitions(spark):
    key = F.greatest(F.col("id") - 1999, F.lit(0)).alias("key")
    left_df, right_df = (
        spark.range(2010).select(key, F.col("id").alias(name)) for name in "ab"
    )
    joined_df = joins.join_in_blocks(left_df, right_df, "key")
    partition_sizes = [
        row.copies
        for row in joins.count_by_keys(joined_df, F.spark_partition_id()).collect()
    ]
    assert sum(partition_sizes) == 2000 * 2000 + 10
    assert joined_df.filter("a % 100 = 0").distinct().count() == 20 * 2000 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_aqe_splits_skewed_partition_for_lookup_join_but_not_plain_join(
    spark, configure
):
    configure({**LARGE_SCALE_SPARK_CONF, "spark.sql.shuffle.partitions": "32"})
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = joins.count_by_keys(skewed_df, "key")

    def uses_skew_join(joined_df: DataFrame) -> bool:
        result_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("copies"))
        assert len(result_df.collect()) == 60_001
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(joins.lookup_join(skewed_df, lookup_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_duplicate_keys_multiply_totals_without_join_explosion(make_tables):
    copies = 20_000
    tables = make_tables(
        medicine=[(1, "A", 0)] * copies,
        purchase_stock=[(1, 1, 1, "B", "2025-02-01", None, 1, 1)] * copies,
        pharmacy_sale=[(1, "2025-02-01")] * copies,
        pharmacy_sale_item=[(1, 1, 1, "B", 1, 2)] * copies,
    )
    assert monthly_revenue(tables).first().gross_revenue == 2 * copies**3
    assert medicine_margins(tables).first().total_gross_profit == copies**3
    assert stock_movement(tables, PERIOD).first().sales_during_period == copies**2


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_running_totals_accumulate_across_range_partitions(spark, configure, groups):
    configure(LARGE_SCALE_SPARK_CONF)
    group = F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("group")
    df = spark.range(500).select("id", group, (F.col("id") % 11 - 4).alias("value"))
    window_sum = F.sum("value").over(Window.partitionBy(*groups).orderBy(F.desc("id")))
    totals_df = running_totals(df, [F.desc("id")], {"total": F.col("value")}, groups)
    assert_same_rows(
        collect_rows(totals_df), collect_rows(df.withColumn("total", window_sum))
    )


def test_top_per_group_applies_partial_limit_before_shuffle(messy):
    top_df = top_per_group(messy.lines, ["medicine_id"], ["sale_item_id"], 3, "place")
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(top_df))


def test_only_tables_within_row_limit_are_broadcast(spark, configure, monkeypatch):
    configure(LARGE_SCALE_SPARK_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    history_df = spark.range(100).toDF("sale_id")
    for size in (10, 11):
        incoming_df = spark.range(50, 50 + 2 * size, 2).toDF("sale_id")
        joined_df = history_df.join(joins.measured(incoming_df), "sale_id")
        filtered_df = joins.narrowed_to(history_df, incoming_df, ["sale_id"])
        assert [
            "Broadcast" in get_physical_plan(df) for df in (joined_df, filtered_df)
        ] == [size == 10] * 2
        assert (
            incoming_df.exceptAll(filtered_df).isEmpty()
            and filtered_df.count() < 2 * size
        )


def test_large_sparse_key_set_filters_history_without_broadcast_or_sort(
    spark, as_if_large
):
    history_df = spark.range(1000).select(
        F.nullif("id", F.lit(333)).alias("sale_item_id")
    )
    incoming_df = spark.createDataFrame(
        [(0,), (None,), (666,), (666,), (999,)], "sale_item_id long"
    )
    filtered_df = joins.narrowed_to(
        history_df.union(history_df), incoming_df, ["sale_item_id"]
    )
    assert_same_rows(collect_rows(filtered_df), [(0,), (None,), (666,), (999,)] * 2)
    assert not re.search("Broadcast|Sort", get_physical_plan(filtered_df))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
