import hashlib
import json
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rxledger.llm import bpe, queries
from rxledger.llm.bpe_automaton import Automaton
from rxledger.llm.frames import local_table
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_rows, get_sample_folder

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 2024, we'LL   see\n\n  <|endoftext|>ΟΔΟΣ İ é<|startoftext|><|ENDOFTEXT|>",
    "<|endoftext|>",
    "a\x1cb\x85c᠎d 　e",
    "a" * 3001 + " " + "=" * 777 + " " + "ab" * 999,
    " ".join(corpora.generate_words(0, 50_000)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


def reference_round_trip(
    reference: tokenizers.Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list) -> None:
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    for text, *actual in zip(
        texts, ids.to_pylist(), tokenizer.decode(ids).to_pylist(), strict=True
    ):
        assert tuple(actual) == reference_round_trip(reference, text), ascii(text)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.none() | st.text() | st.text("aAbe' \n1é.")))
def test_arbitrary_texts_match_reference_tokenizer(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_unicode_characters_match_reference_tokenizer(both):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 997),
    ]
    samples = [f"a{chr(code_point)}." for code_point in code_points]
    assert_matches_reference_tokenizer(
        both, [" ".join(samples[n : n + 64]) for n in range(0, len(code_points), 64)]
    )


def test_encodes_and_decodes_documents_without_shuffle(spark, both):
    tokenizer, reference = both
    rows = [*enumerate(TEXTS), (None, "twice"), (None, "twice")]
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert "Exchange" not in corpora.get_physical_plan(result)
    actual = result.collect()
    assert [(r.token_ids, r.decoded) for r in actual] == [
        reference_round_trip(reference, t) for _, t in rows
    ]
    corpora.assert_conflicting_columns_preserved(actual)
    assert (
        bpe.encode_and_decode(create_documents_df(spark, []), tokenizer).collect() == []
    )


def test_decode_skips_invalid_token_ids(spark, both):
    tokenizer, reference = both
    df = local_table(
        spark, [(None,), ([70, None, -1, 10**6, 127],)], "token_ids array<long>"
    )
    decoded = [row.decoded for row in bpe.decode(df, tokenizer).collect()]
    assert decoded == ["", reference.decode([70, 127])]


def test_sample_corpus_digests_match_reference_tokenizer(spark):
    folder = get_sample_folder("sf0.001")
    path = Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE
    reference = tokenizers.Tokenizer.from_file(str(path))
    expected = []
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        ids, text = reference_round_trip(reference, row["text"])
        digests = (
            hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4"), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(collect_rows(queries.token_digests(spark, folder))) == sorted(
        expected
    )


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_sequential_merges(seed):
    """Use a two-symbol alphabet so that overlapping and unreachable merges are common."""
    rng, merges = random.Random(seed), []
    vocab = ["a", "b"]
    while len(merges) < 25:
        left, right = (rng.randrange(len(vocab)) // rng.choice([1, 3]) for _ in "uv")
        if (token_text := vocab[left] + vocab[right]) not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(token_text)
    words = [
        rng.choices([0, 1], [1, 1 + n % 4], k=rng.randint(1, 30)) for n in range(200)
    ]

    def apply_merges(tokens: list[int]) -> list[int]:
        for left, right, token in merges:
            merged = []
            for current in tokens:
                merged.append(current)
                if merged[-2:] == [left, right]:
                    merged[-2:] = [token]
            tokens = merged
        return tokens

    automaton = Automaton.compile({0: 0, 1: 1}, merges, len(vocab))
    tokens, offsets = automaton.encode(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == list(
        map(apply_merges, words)
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE).read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        bpe.Tokenizer.from_file(tmp_path / "other.json")
