import random

import numpy as np
import pytest

from rxledger.llm.minhash import Banding
from rxledger.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    meets_jaccard_threshold,
    create_documents_df,
    mutate_words,
    generate_words,
    split_words,
)


def generate_line(seed: object, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def generate_edited_line(
    seed: object, word_count: int, edit_positions: list[int]
) -> str:
    return " ".join(
        "changed" if n in edit_positions else w
        for n, w in enumerate(generate_words(seed, word_count))
    )


def wrap_text(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


QUOTE = generate_line("quote", 50)
SHORT = generate_line("short", 49)
OWN = generate_line("comment", 30)
WRAPPED = QUOTE.upper().replace(" ", "\n", 12)

# An edit every 45 words prevents any exact 50-word match, so only MinHash can detect these.
NEAR_DUPLICATE_EDIT_POSITIONS = [[], [44, 89, 134], [20, 44, 65, 89, 110, 134]]

CASES = {
    1: (
        f"é😀 {QUOTE} end\n{SHORT}\n{generate_edited_line('near', 180, NEAR_DUPLICATE_EDIT_POSITIONS[0])}",
        None,
    ),
    2: (f"ü😀 {OWN} {QUOTE} after\n{SHORT}", f"ü😀 {OWN} after\n{SHORT}"),
    3: (f"top\n{WRAPPED}\nbottom", "top\nbottom"),
    4: (
        f"a\r\n{generate_edited_line('near', 180, NEAR_DUPLICATE_EDIT_POSITIONS[1])}\r\nb",
        "a\r\nb",
    ),
    5: (
        f"{generate_edited_line('near', 180, NEAR_DUPLICATE_EDIT_POSITIONS[2])}\nc",
        "c",
    ),
    6: (f"{generate_line('own', 60)}\n{generate_line('own', 60)}", None),
    7: ("\n".join(generate_line(n, 10) for n in range(6)), None),
    8: ("\n".join(generate_line(n, 10) for n in range(6)), ""),
    9: (f"{generate_line('long', 100_000)} {QUOTE}", generate_line("long", 100_000)),
    None: (f"{QUOTE} {generate_line('last', 30)}", generate_line("last", 30)),
    **{20 + n: (text, None) for n, text in enumerate(EDGE_CASE_TEXTS * 2)},
}


@pytest.fixture(scope="module")
def cleaned(spark) -> list:
    rows = [(doc_id, text) for doc_id, (text, _) in CASES.items()]
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, rows + rows[:2]), "removed_words"
    )
    return remove_repeated_passages(docs_df).collect()


@pytest.mark.parametrize("doc_id", CASES)
def test_removes_only_duplicate_passages(cleaned, doc_id):
    text, expected = CASES[doc_id]
    rows = [row for row in cleaned if row.doc_id == doc_id]
    assert len(rows) == (2 if doc_id in (1, 2) else 1)
    for row in rows:
        assert row.text == (text if expected is None else expected)
        assert row.removed_words == len(split_words(text)) - len(split_words(row.text))
        remaining_text = text
        for start, stop in reversed(row.removed_spans):
            remaining_text = remaining_text[:start] + remaining_text[stop:]
        assert remaining_text == row.text


def test_removes_multiline_near_duplicates_and_preserves_surrounding_lines(spark):
    def make_near_duplicate(seed: object, words_per_line: int) -> str:
        return wrap_text(generate_edited_line(seed, 120, [30, 75]), words_per_line)

    def add_surrounding_lines(
        seed: object, text: str, words_per_line: int
    ) -> tuple[str, str]:
        above, below = (
            wrap_text(generate_line((seed, count), count), words_per_line)
            for count in (73, 90)
        )
        return f"{above}\n{text}\n{below}", f"{above}\n{below}"

    originals = [
        add_surrounding_lines("first", wrap_text(generate_line("verse", 120), 15), 11)[
            0
        ],
        wrap_text(generate_line("list", 120), 2),
        generate_line("unbroken", 120),
        wrap_text(generate_line("broken", 120), 30),
    ]
    cases = [
        *zip(originals, originals),
        add_surrounding_lines("second", make_near_duplicate("verse", 15), 17),
        add_surrounding_lines("third", make_near_duplicate("list", 2), 2),
        (make_near_duplicate("unbroken", 10), ""),
        (make_near_duplicate("broken", 120), ""),
        (wrap_text(generate_edited_line("verse", 120, list(range(5, 120, 12))), 15),)
        * 2,
    ]
    texts, expected = zip(*cases)
    cleaned_rows = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.text for row in cleaned_rows} == dict(enumerate(expected))


def test_other_columns_pass_through(cleaned):
    corpora.assert_conflicting_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_removals_match_brute_force_when_cells_are_split(spark):
    rng, min_words = random.Random(1), 20
    texts = [
        rng.choice(" \n").join(
            " ".join(
                mutate_words(
                    generate_words(
                        template_id := rng.randrange(8), 15 + 9 * template_id
                    ),
                    (n, k),
                    n % 3,
                )
            )
            for k in range(3)
        )
        for n in range(120)
    ]
    removed_positions = [set() for _ in texts]
    first_doc_by_ngram = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words, start = split_words(text), 0
        for i in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + min_words]), doc_id)
                < doc_id
            ):
                removed_positions[doc_id].update(range(i, i + min_words))
        for paragraph in text.split("\n"):
            positions = range(start, start := start + len(split_words(paragraph)))
            if len(positions) >= min_words:
                paragraphs.append((doc_id, positions, corpora.get_shingles(paragraph)))
    doc_ids, spans, shingle_sets = zip(*paragraphs)
    components = corpora.compute_degrees_and_components(
        doc_ids, lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    )
    for doc_id, positions, (_, first_doc_id) in zip(doc_ids, spans, components):
        removed_positions[doc_id].update(positions if first_doc_id < doc_id else ())

    docs_df = create_documents_df(spark, enumerate(texts))
    for row in remove_repeated_passages(
        docs_df, min_words, block_tokens=2_000
    ).collect():
        words = enumerate(split_words(texts[row.doc_id]))
        assert split_words(row.text) == [
            word for i, word in words if i not in removed_positions[row.doc_id]
        ]


def test_tuned_banding_meets_target_recall_with_few_false_positives():
    banding = Banding.tuned(0.75, 0.995)
    rng = np.random.default_rng(0)
    assert banding.collision_chance(0.75) >= 0.995

    def estimate_collision_rate(shared_count: int) -> float:
        tokens = rng.integers(-(2**63), 2**63, (2000, 80))
        unshared_count = (80 - shared_count) // 2
        return np.mean(
            [
                (
                    banding.keys(t[unshared_count:])
                    == banding.keys(t[:-unshared_count])
                ).any()
                for t in tokens
            ]
        )

    assert estimate_collision_rate(60) > 0.99
    assert estimate_collision_rate(8) < 0.01
