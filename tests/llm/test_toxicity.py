import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxledger.llm import queries
from rxledger.llm.examples import is_held_out
from rxledger.llm.frames import local_table
from rxledger.llm.label_model import LabelModel
from rxledger.llm.terms import find_terms
from rxledger.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from rxledger.llm.voters import ENGLISH_VOTERS
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_words,
    generate_words,
)
from tests.support import collect_rows, get_sample_folder


def synthetic_corpus(spark):
    """Build a synthetic corpus whose toxic documents contain English insults or an invented stem."""
    toxic_phrases = {
        0: "You stupid idiot, a zorblat!",
        1: "Moron; worthless scum, zorblat.",
        2: "grumb{}",
    }
    rows = [
        (n, " ".join([*generate_words(n, 30), toxic_phrases.get(n % 20, "").format(n)]))
        for n in range(400)
    ]
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 20 < 3)) for n in range(200)] + [
        (None, 1),
        (5, None),
        (0, 0),
        (999, 1),
    ]
    labels_df = local_table(spark, label_rows, "doc_id long, toxic int")
    return fit_toxicity_model(
        corpora.with_conflicting_columns(synthetic_corpus(spark), "label"), labels_df
    )


def test_scores_edge_cases_and_detects_toxic_terms_at_any_position(spark, model):
    long_clean_text = " ".join(generate_words("long", 100_000))
    clean_texts = [*EDGE_CASE_TEXTS, long_clean_text, long_clean_text]
    toxic_texts = ["grumbling", f"{long_clean_text} GRUMBX"]
    rows = [(None, text) for text in clean_texts + toxic_texts]
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "score"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(clean_texts) + [1] * len(
        toxic_texts
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    corpora.assert_conflicting_columns_preserved(scored_rows)
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[: len(clean_texts)]


def test_classifies_all_unlabelled_documents_correctly_given_accurate_labels(
    spark, model
):
    scored_rows = score_toxicity(
        synthetic_corpus(spark).filter("doc_id >= 200"), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [
        row.doc_id % 20 < 3 for row in scored_rows
    ]


def test_classifier_learns_term_unknown_to_voters_without_labels(spark):
    model = fit_toxicity_model(synthetic_corpus(spark))
    assert model.voters.votes(pa.array(["zorblat"])).to_pylist() == [0]
    toxic_score, clean_score = model.scores(
        pa.array(["you zorblat", "w1 w2"])
    ).to_pylist()
    assert toxic_score > 0.5 > 0.1 > clean_score


@pytest.mark.parametrize("labelled_copies", [0, 200])
def test_near_duplicates_of_long_toxic_text_are_weighted_as_one_example(
    spark, labelled_copies
):
    # This long toxic text is synthetic test data. Its near-duplicates make up a third of the rows.
    base_words = (
        [f"{n}own" for n in range(3000)]
        + generate_words("long", 500)
        + ["stupid idiot, zorblat"] * 8
    )
    near_duplicates_df = create_documents_df(
        spark,
        [(1000 + n, " ".join(mutate_words(base_words, n, 30))) for n in range(200)],
    )
    label_rows = [(n, int(n % 20 < 3)) for n in range(200)]
    label_rows += [(1000 + n, 1) for n in range(labelled_copies)]
    docs_df = synthetic_corpus(spark).union(near_duplicates_df)
    model = fit_toxicity_model(
        docs_df, local_table(spark, label_rows, "doc_id long, toxic int")
    )
    predictions = collect_rows(
        score_toxicity(docs_df, model).select("doc_id", "predicted")
    )
    assert [
        n for n, predicted in predictions if predicted != (n >= 1000 or n % 20 < 3)
    ] == []
    assert not any(term.endswith("own") for term in model.vocabulary.to_pylist())


def test_large_vocabulary_retains_every_predictive_term(spark):
    # These 6,000 toxic terms are synthetic test data. Each appears in two dissimilar texts.
    toxic_terms = np.array([chr(0x4E00 + n) for n in range(6000)]).reshape(75, 80)
    toxic_texts = [
        " ".join(words.tolist() * 4) for words in (*toxic_terms, *toxic_terms.T)
    ]
    texts = toxic_texts + [" ".join(generate_words(n, 30)) for n in range(400)]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    labels_df = local_table(spark, label_rows, "doc_id long, toxic int")
    model = fit_toxicity_model(create_documents_df(spark, enumerate(texts)), labels_df)
    assert len(set(toxic_terms.flat) - set(model.vocabulary.to_pylist())) == 0


def test_model_fit_on_empty_corpus_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity_model(
        empty_df, local_table(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(empty_df, model).collect() == []
    assert model.scores(pa.array(["anything"]))[0].as_py() < 0.3


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    folder = get_sample_folder("sf0.1")
    labels_df = queries.table(spark, folder, "labels")
    flipped_label_col = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label_col).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    scored_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(collect_rows(scored_df.select("predicted", "toxic"))).T
    # Recall cannot exceed 0.95 because 5% of the documents labelled toxic have no toxic content.
    assert predicted[toxic == 1].mean() > 0.98 * 0.95
    assert predicted[toxic == 0].mean() < 0.005


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.3], [0.01, 0.02, 0.05, 0.01, 0.1]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[
        :, [0, 1, 2, 3, 4, 4]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((len(patterns), 2)))
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    correlated_pair_posterior, accurate_pair_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_pair_posterior < 0.05 and accurate_pair_posterior > 0.95


def test_terms_are_lowercase_words_and_stems_without_punctuation():
    matches = find_terms(pa.array(["Élan,élan/ab", None, "ab"]))
    terms = matches.vocabulary.take(matches.terms).to_pylist()
    assert sorted(zip(matches.texts, terms, matches.weights)) == [
        (0, "ab", 1),
        (0, "éla*", 2),
        (0, "élan", 2),
        (0, "élan*", 2),
        (2, "ab", 1),
    ]


def test_term_weight_is_capped_frequency_in_densest_window():
    def build_spaced_text(*gaps: int) -> str:
        return "".join("pad " * (gap - 1) + "ab " for gap in gaps)

    texts = [
        build_spaced_text(5000),
        build_spaced_text(1, 299),
        build_spaced_text(1, 300),
        build_spaced_text(1, 900, 9, 9),
        build_spaced_text(*[1] * 9),
    ]
    assert find_terms(pa.array(texts), pa.array(["ab"])).weights.tolist() == [
        1,
        2,
        1,
        3,
        4,
    ]


def test_vote_bitmask_has_one_bit_per_voter():
    # This toxic text is synthetic test data.
    vote_mask = ENGLISH_VOTERS.votes(pa.array(["Shut up, IDIOTS."]))[0].as_py()
    matched_voters = [
        name for bit, name in enumerate(ENGLISH_VOTERS.names) if vote_mask >> bit & 1
    ]
    assert matched_voters == ["insults", "dismissal"]
