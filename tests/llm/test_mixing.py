import re
from collections import Counter

import pytest

from rxledger.llm.mixing import mix_sources, plan_mix, source_rates
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, split_words


def allocate_capped_budget(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    """Allocate the word budget by weight, redistributing any excess over 3x a source's size."""
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining -= sum(capped.values())


def build_skewed_rows() -> list[tuple]:
    counts = {
        "web": 6000,
        "Books": 300,
        "é": 2000,
        "😀": 900,
        "￿": 30,
        "": 5,
        None: 1500,
    }
    texts = [
        ("a\tb c " * (1 + n % 4), s)
        for s, count in counts.items()
        for n in range(count)
    ]
    texts += [(text, "web") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    rows = [(n, *row) for n, row in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", "web")]


def test_each_source_is_sampled_to_its_capped_target(spark):
    rows, sizes = build_skewed_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_budget(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )

    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, rows, "source string"), "rate", "size"
    )
    plan_df = plan_mix(docs_df, (5, 2, 1))
    assert not re.search("Python|Pandas|Arrow", corpora.get_physical_plan(plan_df))
    plan_rows = plan_df.collect()
    sampled_sizes = Counter()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.rate) < 1 and row.copies <= 3
        sampled_sizes[row.source] += row.size * row.copies
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.05)

    mixed_df = mix_sources(docs_df.repartition(5), (5, 2, 1))
    assert mixed_df.schema == docs_df.schema
    mixed_rows = mixed_df.collect()
    planned_copies = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies
    corpora.assert_conflicting_columns_preserved(plan_rows + mixed_rows)


@pytest.mark.parametrize(
    "weights, budget, targets",
    [
        ({"a": 1, None: 3}, 0.001, {"a": 25.05, None: 75.15, "b": 0}),
        ({"a": 1, "b": 1, None: 1}, 1, {"a": 99_600, None: 300, "b": 300}),
        ((1,), 9, {"a": 300_000, None: 300, "b": 300}),
    ],
)
def test_targets_match_hand_computed_values(spark, weights, budget, targets):
    rows = [(1, "w " * 100_000, "a"), (2, "w " * 100, "b"), (3, "w " * 100, None)]
    rates_df = source_rates(
        create_documents_df(spark, rows, "source string"), weights, budget, max_rate=3
    )
    assert {row.source: row.target for row in rates_df.collect()} == pytest.approx(
        targets
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(
            create_documents_df(spark, [], "source string"), (5, 2, 1)
        ).collect()
        == []
    )
