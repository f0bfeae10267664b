import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm import fingerprints
from rxledger.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_rows


def plain_fingerprint(text: str | None) -> str:
    sums = np.zeros(64, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digests = (
            hashlib.sha512(f"{salt}:{paragraph}".encode()).digest() for salt in (0, 1)
        )
        sums += np.frombuffer(b"".join(digests), ">u2").astype(np.int64) - 2**15
    return (sums % 2**32).astype(">u4").tobytes().hex()


def lines(paragraph_ids) -> str:
    return "\n".join(f"paragraph {n}" for n in paragraph_ids)


def test_fingerprint_equals_sum_of_paragraph_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\na\n",
        "a\nb",
        "a\nb\na",
        "x" * 500_000,
        lines(range(5000)),
    ]
    docs = create_documents_df(spark, [(None, text) for text in texts])
    result = with_fingerprints(
        corpora.with_conflicting_columns(docs, "fingerprint").coalesce(2)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", corpora.get_physical_plan(result)
    )
    actual = result.collect()
    assert [row.fingerprint for row in actual] == list(map(plain_fingerprint, texts))
    assert actual[5].fingerprint == actual[6].fingerprint != actual[8].fingerprint
    corpora.assert_conflicting_columns_preserved(actual)
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_inserts_and_deletes_paragraphs_without_original_text(spark):
    after_insert = fingerprints.insert_paragraphs(
        F.lit(plain_fingerprint("a\nb")), F.lit("c\na")
    )
    after_delete = fingerprints.delete_paragraphs(after_insert, F.lit("b\na"))
    actual = spark.range(1).select(after_insert, after_delete).first()
    assert tuple(actual) == (plain_fingerprint("a\na\nb\nc"), plain_fingerprint("c\na"))


def test_aggregate_fingerprint_is_independent_of_row_boundaries(spark):
    rows = [(1, "a\nb"), (1, "c"), (None, "c\na"), (None, "b"), (None, None)]
    result = fingerprints.aggregate_fingerprints(
        with_fingerprints(create_documents_df(spark, rows)), "doc_id"
    )
    assert dict(collect_rows(result)) == dict.fromkeys(
        [1, None], plain_fingerprint("a\nb\nc")
    )


def test_similarity_estimates_paragraph_overlap(spark):
    rows = [
        (shift, lines(range(n, n + 20)), lines(range(n + shift, n + shift + 20)))
        for shift in (0, 10, 20)
        for n in range(0, 2000, 50)
    ]
    rows += [(0, "", None), (20, "", "something")]
    similarity = fingerprint_similarity(fingerprint("text"), fingerprint("other"))
    pairs = create_documents_df(spark, rows, "other string")
    means = dict(collect_rows(pairs.groupBy("doc_id").agg(F.avg(similarity))))
    assert (
        means[0] == 1 and means[10] == pytest.approx(0.5, abs=0.05) and means[20] < 0.1
    )
    null_similarity = fingerprint_similarity(
        F.lit(None).cast("string"), fingerprint(F.lit("a"))
    )
    assert spark.range(1).select(null_similarity).first()[0] is None
