"""Mean imputation and label encoding, shared by training and inference.

Labels are encoded by joining to a lookup table. Spark's `StringIndexer` would collect all labels in
one process, and sorts them by UTF-16 code unit rather than by code point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import count_by_keys, lookup_join
from rxledger.functions.money import or_zero
from rxledger.functions.ranking import with_row_number
from rxledger.session import run_in_parallel, materialize
from rxledger.sources.store import Commit, Store

PROFILE_NUMBERS = ["age", "distance_km"]
PROFILE_CATEGORIES = ["home_area", "signup_channel"]


@dataclass(frozen=True)
class FeaturePreparation:
    """Fitted means and a `codes` lookup with one (`feature`, `label`, `code`) row per label."""

    means: dict[str, float]
    label_counts: dict[str, int]
    codes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "FeaturePreparation":
        """Fit numeric means (0 if all null) and assign categorical codes in sorted label order."""
        means_df = df.agg(
            *(or_zero(F.avg(F.col(name).cast("double"))) for name in numeric_cols)
        )
        labels = (
            df.unpivot([], list(categorical_cols), "feature", "label")
            .dropna()
            .distinct()
        )

        def build_label_codes() -> DataFrame:
            ranked = with_row_number(labels, ["label"], "place", ["feature"])
            code = (F.col("place") - 1).cast("int").alias("code")
            return materialize(ranked.select("feature", "label", code))

        means, codes = run_in_parallel(
            df.sparkSession, means_df.first, build_label_codes
        )
        # Safe to collect: one row per categorical column.
        label_counts = dict.fromkeys(categorical_cols, 0) | dict(
            count_by_keys(codes, "feature").collect()
        )
        return cls(dict(zip(numeric_cols, means)), label_counts, codes)

    @property
    def sources(self) -> list[str]:
        """Input column names: numeric columns, then categorical columns."""
        return [*self.means, *self.label_counts]

    @property
    def columns(self) -> list[str]:
        """Output column names: numeric columns, then `NAME_code` for each categorical column."""
        return [*self.means, *(f"{name}_code" for name in self.label_counts)]

    @property
    def defaults(self) -> list[float]:
        """The value imputed for each of `columns` when its input is null."""
        return [*self.means.values(), *map(float, self.label_counts.values())]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute numeric nulls and encode labels. Null or unseen labels get the next free code."""
        for name, unknown_code in self.label_counts.items():
            codes = self.codes.filter(F.col("feature") == name).select("label", "code")
            encoded = lookup_join(df, codes.toDF(name, f"{name}_code"), [name])
            df = encoded.fillna({f"{name}_code": unknown_code})
        imputed_cols = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(mean))
            for name, mean in self.means.items()
        }
        return df.withColumns(imputed_cols)

    def save(self, commit: Commit) -> None:
        """Write the fitted parameters and label codes as part of `commit`."""
        params = {"means": self.means, "label_counts": self.label_counts}
        fields = [
            F.struct(
                *(F.lit(value).alias(name) for name, value in values.items())
            ).alias(param_name)
            for param_name, values in params.items()
        ]
        commit.replace(
            "feature_defaults", commit.store.spark.range(0, 1, 1, 1).select(*fields)
        )
        commit.replace("feature_codes", self.codes)

    @classmethod
    def load(cls, store: Store) -> "FeaturePreparation":
        """Load the latest fitted parameters and label codes from `store`."""
        params = store.read("feature_defaults").first().asDict(recursive=True)
        return cls(**params, codes=store.read("feature_codes"))
