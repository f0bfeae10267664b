"""Gradient-boosted classifier that predicts repeat purchases within the horizon."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import month_start_before
from rxledger.functions.ranking import with_row_number, running_totals
from rxledger.operators.customers.features import customer_behaviour
from rxledger.operators.customers.preparation import (
    PROFILE_CATEGORIES,
    PROFILE_NUMBERS,
    FeaturePreparation,
)
from rxledger.session import materialize
from rxledger.sources.store import Commit, Store
from rxledger.sources.tables import Tables

NUMERIC_FEATURES = [
    "engagement_score",
    "return_rate",
    "popularity_index",
    "recency_days",
    "tenure_days",
    "sale_count",
    "recent_sale_count",
    *PROFILE_NUMBERS,
]

# At depth 2, no leaf depends on more than two features, which `contributions` relies on.
TREE_DEPTH = 2
TREE_COUNT = 20
LEARNING_RATE = 0.2
MIN_LEAF_CUSTOMERS = 20
CUSTOMERS_PER_PARTITION = 100_000


def build_customer_examples(tables: Tables, *cutoffs: date) -> DataFrame:
    """Compute customer behaviour features at each cutoff and left join customer profiles."""
    behaviour = customer_behaviour(tables, cutoffs)
    return materialize(behaviour.join(tables.profiles, "customer_id", "left"))


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """The classifier and its feature preprocessing. `trees` is None for an empty training set."""

    preparation: FeaturePreparation
    trees: GBTClassificationModel | None

    @classmethod
    def train(cls, examples: DataFrame, seed: int = 42) -> "RepeatPurchaseModel":
        """Fit the preprocessing and the classifier using only `examples`."""
        preparation = FeaturePreparation.fit(
            examples, NUMERIC_FEATURES, PROFILE_CATEGORIES
        )
        row_count = examples.count()
        if not row_count:
            return cls(preparation, None)
        # Spark samples splits per partition, so fix partitioning and order for reproducibility.
        training_df = materialize(
            preparation.apply(examples)
            .repartition(1 + row_count // CUSTOMERS_PER_PARTITION, "customer_id")
            .sortWithinPartitions("customer_id")
            .select(
                array_to_vector(F.array(*preparation.columns)).alias("features"),
                F.col("buys_again").cast("int").alias("label"),
            )
        )
        estimator = GBTClassifier(
            maxDepth=TREE_DEPTH,
            maxIter=TREE_COUNT,
            stepSize=LEARNING_RATE,
            minInstancesPerNode=MIN_LEAF_CUSTOMERS,
            seed=seed,
        )
        return cls(preparation, estimator.fit(training_df))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add each customer's `probability` of buying again."""
        prepared = self.preparation.apply(examples.withColumn("given", F.struct("*")))
        scored = self._with_log_odds(prepared, F.array(*self.features), "log_odds")
        return scored.select(
            "given.*", (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability")
        )

    @property
    def features(self) -> list[str]:
        return self.preparation.columns

    def contributions(self, examples: DataFrame) -> DataFrame:
        """Return the raw value, preprocessed value and contribution per customer and feature.

        Each `contribution` is a Shapley value relative to a baseline customer with all features
        imputed, so they sum to the difference in log-odds between the two. Since interactions are
        at most pairwise, it is exactly the mean of the feature's marginal contributions when added
        first and when added last.
        """
        actual = F.col("own")
        baseline = F.lit(self.preparation.defaults)
        feature_index = F.col("place")

        def replace_feature(values: Column, replacements: Column) -> Column:
            return F.transform(
                values,
                lambda x, i: F.when(i == feature_index, replacements[i]).otherwise(x),
            )

        raw_values = F.array(
            *(F.col(name).cast("string") for name in self.preparation.sources)
        )
        customers = self.preparation.apply(
            examples.withColumn("recorded", raw_values)
        ).select("customer_id", "recorded", F.array(*self.features).alias("own"))
        scored = self._with_log_odds(customers, actual, "log_odds")
        scored = self._with_log_odds(scored, baseline, "none")
        scored = scored.select(
            "*", F.posexplode(F.lit(self.features)).alias("place", "feature")
        )
        scored = self._with_log_odds(
            scored, replace_feature(baseline, actual), "only_it"
        )
        scored = self._with_log_odds(
            scored, replace_feature(actual, baseline), "all_but_it"
        )
        marginal_sum = (F.col("only_it") - F.col("none")) + (
            F.col("log_odds") - F.col("all_but_it")
        )
        return scored.select(
            "customer_id",
            "feature",
            F.col("recorded")[feature_index].alias("recorded"),
            actual[feature_index].alias("value"),
            (marginal_sum / 2).alias("contribution"),
            "log_odds",
        )

    def save(self, commit: Commit) -> None:
        """Write the classifier and its preprocessing in one `commit` so they stay in sync."""
        self.preparation.save(commit)
        if self.trees is None:
            commit.drop("trees")
        else:
            self.trees.save(commit.new_location("trees"))

    @classmethod
    def load(cls, store: Store) -> "RepeatPurchaseModel":
        """Load the latest saved model from `store`."""
        trees = (
            GBTClassificationModel.load(store.location("trees"))
            if "trees" in store
            else None
        )
        return cls(FeaturePreparation.load(store), trees)

    def _with_log_odds(
        self, df: DataFrame, feature_array: Column, output_col: str
    ) -> DataFrame:
        """Add the predicted log-odds for `feature_array` as `output_col`."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(0.0))
        scored = self.trees.transform(
            df.withColumn("features", array_to_vector(feature_array))
        )
        margin = vector_to_array(F.col("rawPrediction"))[1]
        return scored.select(*df.columns, (margin * 2).alias(output_col))


def get_training_cutoff(cutoff: date) -> date:
    """Return the month start six months before `cutoff`, so all labels are known by `cutoff`."""
    return month_start_before(cutoff, 6)


def prepare_model_and_examples(
    tables: Tables, cutoff: date
) -> tuple[RepeatPurchaseModel, DataFrame]:
    """Return a model trained on labels known by `cutoff`, and the examples to score at `cutoff`."""
    examples = build_customer_examples(tables, get_training_cutoff(cutoff), cutoff)
    is_current = F.col("cutoff") == F.lit(cutoff)
    return RepeatPurchaseModel.train(examples.filter(~is_current)), examples.filter(
        is_current
    )


def predict_repeat_purchases(
    model: RepeatPurchaseModel, examples: DataFrame
) -> DataFrame:
    """Return each customer's actual label, predicted probability and predicted label."""
    scored = model.score(examples).select("customer_id", "buys_again", "probability")
    return scored.withColumn("predicted", F.col("probability") >= 0.5)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the `accuracy`, `roc_auc` and `majority_baseline` for `predictions`."""
    is_positive = F.col("buys_again")
    counts_by_score = predictions.groupBy("probability").agg(
        F.count_if(is_positive).alias("buyers"),
        F.count_if(~is_positive).alias("others"),
        F.count_if(F.col("predicted") == is_positive).alias("correct"),
    )
    cumulative_counts = running_totals(
        counts_by_score, ["probability"], {"others_so_far": F.col("others")}
    )
    # Mann-Whitney U: for each positive, count the lower-scored negatives plus half of those tied.
    u_statistic = F.sum(
        F.col("buyers") * (F.col("others_so_far") - F.col("others") / 2)
    )
    positives = F.sum("buyers")
    negatives = F.sum("others")
    return cumulative_counts.agg(
        (positives + negatives).alias("customers"),
        F.try_divide(F.sum("correct"), positives + negatives).alias("accuracy"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        F.try_divide(F.greatest(positives, negatives), positives + negatives).alias(
            "majority_baseline"
        ),
    )


def customer_scores(model: RepeatPurchaseModel, examples: DataFrame) -> DataFrame:
    """Return each customer's `probability` and `decile`, where decile 1 is most likely to buy."""
    scored = model.score(examples).select("customer_id", "recency_days", "probability")
    ranked = with_row_number(scored, [F.desc("probability"), "customer_id"], "place")
    decile_index = F.call_function(
        "div", (F.col("place") - 1) * 10, F.lit(max(examples.count(), 1))
    )
    return ranked.select(
        *scored.columns, (decile_index + 1).cast("int").alias("decile")
    )
