"""A toxicity classifier trained by weak supervision."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import broadcast_if_small
from rxledger.llm.batches import make_arrow_udf, map_chunks
from rxledger.llm.examples import collect_examples, labelled_texts
from rxledger.llm.families import collect_families, inverse_family_size_weights
from rxledger.llm.frames import bounded_sample, workspace
from rxledger.llm.label_model import LabelModel
from rxledger.llm.linear_models import OrdinalModel, SparseRows
from rxledger.llm.terms import STEM_LENGTHS, find_terms
from rxledger.llm.voters import ENGLISH_VOTERS, Lexicon, Voters

CUTOFF = 0.3
MAX_EXAMPLES = 30_000

# A single occurrence of a learned term may be noise, so only one voter fires on it.
_LEARNED_MIN_WEIGHT = 1.5

# Just above the highest precision lower bound that a single text can produce.
_MIN_PRECISION = 0.52

# Sentinel family ID for examples with no near-duplicates, so they are aggregated as one group.
_ALONE = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear `classifier` over `vocabulary`, and the voters that labelled its training data."""

    voters: Voters
    label_model: LabelModel
    vocabulary: pa.Array
    classifier: OrdinalModel

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.classifier.chances_above(_extract_features(texts, self.vocabulary))[
                :, 0
            ]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = ENGLISH_VOTERS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a toxicity model on `docs` (doc_id, text) with few or no `labels` (doc_id, toxic).

    1. Learn word and stem lexicons from the labelled documents (any language) to extend `voters`.
    2. Apply all voters to every document and fit a `LabelModel` to estimate their reliability.
    3. Fit a logistic regression to the posterior labels, using all terms associated with toxic
       texts. This generalizes to terms that no voter covers.

    Steps 1 and 3 each train on at most `max_examples` documents. Exact duplicates count once. A
    family of near-duplicates is weighted as one text, or one per class if only some are toxic.
    Null labels and labels with no matching document are ignored, and conflicts resolve to toxic.
    With no toxic examples, or no documents, every text gets the same low score.
    """
    spark = docs.sparkSession
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    with workspace(spark, "toxicity") as save:
        labelled = save(labelled_texts(docs, labels, "toxic", max_examples))
        families = collect_families(labelled)
        gold_labels = _compute_sample_weights(families, families["label"].to_numpy())
        lexicons = _learn_lexicons(_build_examples(labelled, gold_labels))
        voters = Voters({**voters.lexicons, **lexicons}, voters.patterns)
        votes = make_arrow_udf(voters.votes, "int")("text").alias("votes")
        gold_labels = broadcast_if_small(
            spark.createDataFrame(gold_labels).drop("family"), len(gold_labels)
        )
        text_votes = save(
            texts.select("text_key", votes)
            .distinct()
            .join(gold_labels, "text_key", "left")
        )

        sampled_votes = bounded_sample(
            text_votes.drop("weight"), "text_key", max_examples
        )
        sampled_texts = save(
            texts.join(
                broadcast_if_small(sampled_votes, max_examples), "text_key"
            ).distinct()
        )
        sample = collect_families(sampled_texts)
        label_model = _fit_label_model(text_votes, sample, len(voters.names))

        posterior = label_model.posterior(
            _unpack_votes(sample["votes"], len(voters.names))
        )
        observed = sample["label"].to_numpy()
        soft_labels = _compute_sample_weights(
            sample, np.where(observed >= 0, observed, posterior)
        )
        examples = _build_examples(sampled_texts, soft_labels)
        vocabulary = _find_predictive_terms(examples)["term"].combine_chunks()
        classifier = _fit_classifier(
            examples, soft_labels["weight"].to_numpy(), vocabulary
        )
        return ToxicityModel(voters, label_model, vocabulary, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Add or replace the columns `score` (0 to 1) and `predicted` (1 if score >= `cutoff`).

    The score depends only on `text`, which is not truncated. No term lowers a score, so benign
    words cannot offset abuse. Null and empty texts get the minimum score. Rows are scored
    independently, so other columns, duplicate rows and empty DataFrames pass through.
    """
    scored = docs.withColumn("score", make_arrow_udf(model.scores, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(make_arrow_udf(model.scores, "double")("text") < cutoff)


def _compute_sample_weights(sample: pa.Table, labels: np.ndarray) -> pa.Table:
    """Return each text's label, family and sample weight.

    Families are split by class, so toxic variants of a clean text form a separate family.
    """
    families = 2 * sample["family"].to_numpy() + (labels >= 0.5)
    weights = inverse_family_size_weights(families)
    columns = [
        sample["text_key"],
        labels,
        np.where(weights < 1, families, _ALONE),
        weights,
    ]
    return pa.table(columns, ["text_key", "label", "family", "weight"])


def _build_examples(texts: DataFrame, labels: pa.Table) -> DataFrame:
    labels_df = broadcast_if_small(
        texts.sparkSession.createDataFrame(labels), len(labels)
    )
    return texts.select("text_key", "text").join(labels_df, "text_key")


def _learn_lexicons(labelled: DataFrame) -> dict[str, Lexicon]:
    """Build a lexicon per term type from the highest-precision terms of each toxic text."""
    predictive_terms = _find_predictive_terms(labelled)
    vocabulary = predictive_terms["term"].combine_chunks()
    toxic = labelled.filter("label = 1")
    features, _ = collect_examples(
        toxic, partial(_extract_features, vocabulary=vocabulary)
    )
    text_ids = np.repeat(np.arange(len(features.lengths)), features.lengths)
    precision = predictive_terms["precision"].to_numpy()[features.columns]
    max_precision = np.zeros(len(features.lengths))
    np.maximum.at(max_precision, text_ids, precision)
    terms = vocabulary.take(
        np.unique(features.columns[precision == max_precision[text_ids]])
    ).to_pylist()
    term_types = {
        "learned words": -1,
        **{f"learned stems of {n}": n for n in STEM_LENGTHS},
    }
    return {"any learned term": Lexicon(terms)} | {
        name: Lexicon(
            [term for term in terms if term.find("*") == length], _LEARNED_MIN_WEIGHT
        )
        for name, length in term_types.items()
    }


def _find_predictive_terms(examples: DataFrame) -> pa.Table:
    """Return the terms that occur mostly in toxic texts, based on a lower bound on `precision`.

    Regardless of its size, a family contributes the mean over its members that contain the term.
    """

    def count_terms(batch: pa.RecordBatch) -> list:
        matches = find_terms(batch["text"])
        toxic_weights = matches.weights * batch["label"].to_numpy()[matches.texts]
        pairs = batch["family"].to_numpy()[matches.texts] << 32 | matches.terms
        pairs, pair_ids = np.unique(pairs, return_inverse=True)
        families, term_ids = np.divmod(pairs, 1 << 32)
        sums = (
            np.bincount(pair_ids, w) for w in (None, matches.weights, toxic_weights)
        )
        return [matches.vocabulary.take(term_ids), families, *sums]

    schema = "term string, family long, texts long, uses double, toxic double"
    n_members = F.when(F.col("family") == _ALONE, 1).otherwise(F.sum("texts"))
    # Lower bound of the Wilson score interval with z = 2.
    total, toxic = F.sum("uses"), F.sum("toxic")
    precision = (toxic + 2 - 2 * F.sqrt(toxic * F.abs(total - toxic) / total + 1)) / (
        total + 4
    )
    return (
        map_chunks(examples, count_terms, schema)
        .groupBy("term", "family")
        .agg((total / n_members).alias("uses"), (toxic / n_members).alias("toxic"))
        .groupBy("term")
        .agg(F.round(precision, 9).alias("precision"))
        .filter(F.col("precision") > _MIN_PRECISION)
        .toArrow()
        .sort_by([("precision", "descending"), ("term", "ascending")])
    )


def _fit_label_model(
    text_votes: DataFrame, sample: pa.Table, n_voters: int
) -> LabelModel:
    """Fit the label model on all votes.

    An unlabelled text gets the mean weight of the unlabelled texts in `sample` with the same votes.
    """
    classes = {"unknown": None, "clean": 0, "toxic": 1}
    weight = F.coalesce("weight", F.lit(1.0))
    totals = (
        F.sum(F.when(F.col("label").eqNullSafe(v), weight).otherwise(0))
        for v in classes.values()
    )
    totals = (F.round(total, 9).alias(name) for name, total in zip(classes, totals))
    patterns = text_votes.groupBy("votes").agg(*totals).toArrow().sort_by("votes")
    unlabelled, *labelled = (patterns[name].to_numpy() for name in classes)

    sample = sample.filter(sample["label"].is_null())
    pattern_ids = patterns["votes"].to_numpy().searchsorted(sample["votes"].to_numpy())
    overcount = np.bincount(
        pattern_ids,
        1 - inverse_family_size_weights(sample["family"].to_numpy()),
        len(patterns),
    )
    unlabelled = unlabelled * (
        1 - overcount / np.bincount(pattern_ids, minlength=len(patterns)).clip(1)
    )
    return LabelModel.fit(
        _unpack_votes(patterns["votes"], n_voters),
        unlabelled,
        np.stack(labelled, axis=1),
    )


def _fit_classifier(
    examples: DataFrame, weights: np.ndarray, vocabulary: pa.Array
) -> OrdinalModel:
    """Fit the classifier on `examples`. `weights` must be ordered by `text_key`."""
    features, labels = collect_examples(
        examples, partial(_extract_features, vocabulary=vocabulary)
    )
    # Add a clean pseudo-example with no terms so a model fit on no data doesn't flag every text.
    features = features._replace(lengths=np.append(features.lengths, 0))
    labels = np.append(labels, 0)
    targets = np.stack([1 - labels, labels], axis=1) * np.append(weights, 1)[:, None]
    return OrdinalModel.fit(
        features, len(vocabulary), targets, 0.1, only_evidence_for=True
    )


def _extract_features(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    matches = find_terms(texts, vocabulary)
    return SparseRows(
        np.bincount(matches.texts, minlength=len(texts)), matches.terms, matches.weights
    )


def _unpack_votes(votes: pa.ChunkedArray, n_voters: int) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(n_voters) & 1
