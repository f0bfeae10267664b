import numpy as np
import pytest

from rxledger.llm import queries
from rxledger.llm.frames import local_table
from rxledger.llm.linear_models import OrdinalModel, SparseRows
from rxledger.llm.quality import fit_quality_model, grade_documents
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_words
from tests.support import collect_rows, get_sample_folder

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate synthetic text with a higher proportion of spam for lower grades."""
    return " ".join(
        generate_words(seed, 20 + 20 * grade) + ["buy$$$"] * (80 - 20 * grade)
    )


def test_grades_unseen_texts_and_handles_edge_cases(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_graded_text(n, n % 5)) for n in range(300)] + [(300, None)]
    )
    rating_rows = [(n, n % 5) for n in range(301)] + [
        (None, 1),
        (1, None),
        (2, 99),
        (4, 4),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df,
        local_table(spark, rating_rows, RATINGS_SCHEMA),
        grades=5,
        max_examples=250,
    )
    assert (np.diff(model.thresholds) > 0).all()

    texts = [generate_graded_text(-1, grade) for grade in range(5)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words("long", 200_000)),
    ]
    unseen_df = create_documents_df(spark, [(None, text) for text in texts])
    graded_rows = grade_documents(
        corpora.with_conflicting_columns(unseen_df, "selected"), model, 3
    ).collect()
    assert [round(row.expected_grade) for row in graded_rows[:5]] == [0, 1, 2, 3, 4]
    assert [row.selected for row in graded_rows[:5]] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 4
        for row in graded_rows
    )
    assert (
        len(graded_rows) == len(texts)
        and graded_rows[5].expected_grade == graded_rows[6].expected_grade
    )
    corpora.assert_conflicting_columns_preserved(graded_rows)


def test_model_without_ratings_predicts_constant_grade(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_quality_model(
        empty_df, local_table(spark, [], RATINGS_SCHEMA), grades=3
    )
    assert grade_documents(empty_df, model, 1).collect() == []
    graded_df = grade_documents(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model, 1
    )
    assert len({row.expected_grade for row in graded_df.collect()}) == 1


def test_ordinal_model_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        np.full(len(values), 3), np.tile([0, 1, 2], len(values)), values.ravel()
    )
    model = OrdinalModel.fit(features, 3, np.eye(4)[grades], penalty=0.1)
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_held_out_documents_are_selected_by_quality(spark):
    folder = get_sample_folder("sf0.1")
    labels_df = queries.table(spark, folder, "labels")
    graded_df = (
        queries.quality_grades(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    selected, quality = np.array(
        collect_rows(graded_df.select("selected", "quality"))
    ).T
    assert selected[quality == 1].mean() > 0.98
    assert selected[quality == 0].mean() < 0.05
