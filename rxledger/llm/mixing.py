"""Upsample and downsample documents so that each source reaches its target share of words."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import measured
from rxledger.functions.ranking import with_row_number, running_totals
from rxledger.llm.frames import (
    join_annotations,
    unique_column_name,
    deterministic_uniform,
)
from rxledger.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of `docs` as many times as `plan_mix` specifies, without adding columns."""
    rate_col = unique_column_name(docs, "_rate")
    copy_col = unique_column_name(docs, "_copy")
    rates = source_rates(docs, weights, budget, max_rate).select(_source_key(), "rate")
    docs_with_rates = join_annotations(
        docs, _source_key(), measured(rates.toDF("key", rate_col))
    )
    copies = F.explode(
        F.array_repeat(F.lit(0), _sample_copy_count(F.col(rate_col), seed))
    )
    return docs_with_rates.withColumn(copy_col, copies).drop(rate_col, copy_col)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of `docs` (doc_id, text, source).

    Adds `size` in words, the source's `source_size`, `target` and `rate` (see `source_rates`), and
    `copies`: the floor of the rate, plus one with probability equal to its fractional part.
    Sampling hashes `seed`, doc_id and text, so it is reproducible and duplicate rows get the same
    result. Existing columns with these names are overwritten.

    Null and empty texts have size 0 and are sampled normally. Long texts are not truncated. A null
    source or doc_id is treated as an ordinary value. Empty input produces empty output.
    """
    rates = source_rates(docs, weights, budget, max_rate)
    rate_lookup = rates.select(
        _source_key().alias("key"), "source_size", "target", "rate"
    )
    docs_with_rates = join_annotations(docs, _source_key(), measured(rate_lookup))
    return docs_with_rates.withColumns(
        {"size": word_count("text"), "copies": _sample_copy_count(F.col("rate"), seed)}
    )


def source_rates(
    docs: DataFrame, weights: Weights, budget: float, max_rate: float
) -> DataFrame:
    """Return each source's word count (`source_size`), `weight`, word `target` and sampling `rate`.

    `weights` is either a mapping by source, where unlisted sources get 0, or a sequence cycled over
    the sources in code point order, nulls last. `budget` times the total word count is allocated in
    proportion to weight. Each target is capped at `max_rate` times the source's size, and the excess
    is redistributed to the other sources. A source with no words has target and rate 0. There may
    be as many sources as documents.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, budget or rate"
        )
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    )
    sources = _with_source_weights(sizes, weights).withColumn(
        "cap", F.col("source_size") * float(max_rate)
    )
    target = F.least("cap", F.col("weight") * _words_per_weight(sources, budget))
    rate = F.least(
        F.try_divide(target, F.greatest("source_size", F.lit(1))), F.lit(max_rate)
    )
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _with_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_source)).cast("array<string>"),
            F.lit(list(by_source.values())).cast("array<double>"),
        )
        null_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
        weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source")), null_weight, F.lit(0.0)
        )
        return sizes.withColumn("weight", weight)
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    ranked = with_row_number(sizes, [F.asc_nulls_last("source")], "place")
    return materialize(ranked.withColumn("weight", weight))


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit weight at which the capped targets sum to the budget (water-filling).

    Sources reach their caps in order of cap / weight. Treating only the sources before a given one
    as capped yields a lower bound on the result. One of these bounds is exact, so take the maximum.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    cumulative = running_totals(
        sources.filter("weight > 0"),
        [F.col("cap") / F.col("weight"), "source"],
        {"caps": F.col("cap"), "weights": F.col("weight")},
    )
    remaining_words = budget * total_words - (F.col("caps") - F.col("cap"))
    remaining_weight = F.greatest(total_weight - F.col("weights"), F.lit(0.0)) + F.col(
        "weight"
    )
    return cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0]


def _source_key() -> Column:
    """Return a fixed-width join key, so the source count bounds the lookup table's size in bytes."""
    return F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))


def _sample_copy_count(rate: Column, seed: int) -> Column:
    has_extra_copy = deterministic_uniform(
        F.lit(seed), "doc_id", "text"
    ) < rate - F.floor(rate)
    return F.floor(rate).cast("int") + has_extra_copy.cast("int")
