import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from rxledger.llm import queries, signature_tree
from rxledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    meets_jaccard_threshold,
    create_documents_df,
    mutate_words,
    generate_words,
    get_shingles,
)
from tests.support import assert_same_rows, collect_rows, get_sample_folder


def build_mixed_corpus() -> list[tuple]:
    """Build borderline near-duplicates, a chain, a large cluster, boilerplate and edge cases."""
    texts = [
        mutate_words(generate_words(n % 12, 40 + n % 12 * 9), n, n % 4)
        for n in range(90)
    ]
    texts += [generate_words("chain", 400)[n * 6 : n * 6 + 60] for n in range(30)]
    texts += [mutate_words(generate_words("family", 70), n, n % 3) for n in range(120)]
    texts += [
        generate_words("footer", 20) + generate_words(n, n % 9) for n in range(40)
    ]
    # The first two share three of four shingles, which is exactly the 75% threshold.
    texts += [
        generate_words("tie", 7),
        generate_words("tie", 8),
        generate_words("tie", 4),
        generate_words("tie", 5),
    ]
    texts += [
        generate_words("long", 60_000),
        mutate_words(generate_words("long", 60_000), 1, 500),
    ]
    rows = [((n * 37) % 1009, " ".join(words)) for n, words in enumerate(texts)]
    rows += [
        (2000 + n, text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2 + ["ONE", "É", "é"])
    ]
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text"),
        (None, rows[2][1]),
        (None, "alone"),
    ]


@pytest.mark.parametrize(
    "percent, block_tokens", [(75, 500_000), (75, 9_000), (40, 30_000)]
)
def test_jaccard_join_matches_brute_force(spark, percent, block_tokens):
    rows = build_mixed_corpus()
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]

    def is_linked(a: int, b: int) -> bool:
        return not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ) and meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)

    expected = corpora.compute_degrees_and_components(ids, is_linked)
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "n_links", "text_key"
    )
    assert_same_rows(
        collect_rows(jaccard_join(docs, percent / 100, block_tokens=block_tokens)),
        [
            (doc_id, len(shingles), component_id, degree)
            for doc_id, shingles, (degree, component_id) in zip(
                ids, shingle_sets, expected
            )
        ],
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(generate_words(0, 100))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (9, "other"),
    ]
    rows += [(10, None), (11, None), (12, "")]
    docs = corpora.with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    actual = deduplicated_df.collect()
    assert sorted(row.doc_id for row in actual) == [3, 9, 10, 11, 12]
    corpora.assert_conflicting_columns_preserved(actual)


def test_dedup_rescans_texts_once_without_shuffling_them(spark, tmp_path):
    rows = [(n, " ".join(generate_words(n % 7, 30))) for n in range(10)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    deduplicated_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    plan = corpora.get_physical_plan(deduplicated_df)
    assert plan.count("FileScan parquet") == 1 and "hashpartitioning" not in plan
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(7))


def test_templated_copies_late_in_corpus_do_not_inflate_candidates(spark, monkeypatch):
    member_counts = []
    original_join_cells = signature_tree.join_cells

    def spy_join_cells(members, *args):
        member_counts.append(members.count())
        return original_join_cells(members, *args)

    monkeypatch.setattr(signature_tree, "join_cells", spy_join_cells)
    base_texts = [generate_words(n, 40) for n in range(400)]
    texts = base_texts + [
        generate_words("template", 200) + words for words in base_texts
    ]
    actual = jaccard_join(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [row.n_links for row in actual] == [0] * len(texts)
    assert sum(member_counts) < 5 * len(texts)


def test_large_shuffles_are_limited_and_materialized_separately(
    spark, configure, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(corpora.get_physical_plan(writer._df))
        original_parquet(writer, path)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    texts = [
        " ".join(mutate_words(generate_words("family", 200), n, n % 2))
        for n in range(60)
    ]
    actual = jaccard_join(
        create_documents_df(spark, enumerate(texts)), block_tokens=5_000
    ).collect()
    assert [(row.component_id, row.n_links) for row in actual] == [(0, 59)] * 60

    shingle_count_plans = [plan for plan in plans if "hashpartitioning(shingle" in plan]
    assert len(shingle_count_plans) == 2 and not any(
        "Join" in plan for plan in shingle_count_plans
    )
    full_shuffle_pattern = (
        r"Exchange hash.*\n(?:.*- (?:Filter|Project) .*\n)*.*FileScan \S+ \S*item#"
    )
    assert len(re.findall(full_shuffle_pattern, "".join(plans))) == 1


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.001")
    result = queries.near_duplicate_documents(spark, folder)
    corpora.assert_matches_reference_sql(
        result, folder, "documents", "near_duplicate_documents"
    )


SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=80)


@settings(deadline=None, database=None)
@given(SETS, SETS, st.sampled_from([30, 75, 100]))
def test_traversal_matches_brute_force(left, right, percent):
    arrays = [[np.array(sorted(tokens)) for tokens in side] for side in (left, right)]
    for other_sets, other_arrays in zip((left, right), arrays):
        actual = signature_tree.similar_sets(
            arrays[0], other_arrays, Fraction(percent, 100)
        )
        self_pairs = np.eye(len(left), dtype=bool) if other_sets is left else False
        assert (actual | self_pairs).tolist() == [
            [meets_jaccard_threshold(a, b, percent) for b in other_sets] for a in left
        ]


def test_traversal_prunes_pairs_from_unrelated_clusters(monkeypatch):
    visited_pairs = []
    original_leaf_pairs = signature_tree.leaf_pairs

    def spy_leaf_pairs(*trees):
        visited_pairs.extend(original_leaf_pairs(*trees))
        return visited_pairs

    monkeypatch.setattr(signature_tree, "leaf_pairs", spy_leaf_pairs)
    sets = [
        np.arange(20) + 100 * (n % 16) for n in range(16 * signature_tree.LEAF_SETS)
    ]
    assert signature_tree.similar_sets(sets, sets, Fraction(3, 4)).sum() == 16 * 32 * 32
    assert len(visited_pairs) == 16
