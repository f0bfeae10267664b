"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.functions.money import line_gross
from rxledger.operators.matching import aggregate_lines_by_sale
from rxledger.session import materialize
from rxledger.sources.tables import Tables

RFM_COLUMNS = ["recency_days", "sale_count", "spend"]

# K-means converges once no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def customer_value(tables: Tables, today: date) -> DataFrame:
    """Compute each customer's recency, sale count and gross `spend` from sales before `today`."""
    sales = (
        tables.sales.filter(F.col("sale_datetime") < F.lit(today))
        .dropna(subset=["customer_id"])
        .groupBy("customer_id", "sale_id")
        .agg(
            F.count("*").alias("copies"),
            F.max("sale_datetime").cast("date").alias("last_day"),
        )
    )
    spend = F.greatest(F.sum(F.col("gross") * F.col("copies")), F.lit(0))
    return (
        lookup_join(
            sales,
            aggregate_lines_by_sale(tables.lines, [], {"gross": line_gross()}),
            ["sale_id"],
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("last_day")).alias("recency_days"),
            F.count("sale_id").alias("sale_count"),
            spend.cast("double").alias("spend"),
        )
    )


def segment_customers(
    tables: Tables, today: date, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a k-means `segment` to `customer_value`, numbered by ascending centroid spend.

    The RFM features are long-tailed, so they are log-transformed and standardised first.
    """
    customers = materialize(customer_value(tables, today))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn("features", _standardise_log_features(customers))
    # The block solver, which Spark would pick, fails with fewer distinct points than clusters.
    estimator = KMeans(
        k=num_segments,
        seed=seed,
        tol=CENTROID_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        solver="row",
    )
    model = estimator.fit(features_df)
    centroid_spends = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def _standardise_log_features(customers: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    stats = customers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return array_to_vector(F.array(*scaled))
