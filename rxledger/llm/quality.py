"""Document quality grading with ordinal regression on hashed text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.batches import make_arrow_udf
from rxledger.llm.examples import collect_examples, labelled_texts
from rxledger.llm.frames import with_fields
from rxledger.llm.linear_models import OrdinalModel, SparseRows
from rxledger.llm.shingles import distinct, ngram_hashes, word_hashes

MAX_EXAMPLES = 10_000
WORD_BUCKETS = 1 << 16

# Text statistics are thermometer-encoded: one feature for each of these thresholds they exceed.
_LEVELS = np.linspace(0.05, 0.95, 16)
_NUM_SHAPE_MEASURES = 7
_NUM_FEATURES = WORD_BUCKETS + 256 + _NUM_SHAPE_MEASURES * len(_LEVELS)
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.1,
) -> OrdinalModel:
    """Fit a model to the `ratings` (doc_id, grade) of `docs`, with grades from 0 to `grades` - 1.

    All grades share the same feature weights and differ only in their ordered thresholds. Training
    runs in a single process on at most `max_examples` rated documents. Null, out-of-range and
    unmatched ratings are ignored. If a text has several ratings, the highest is used. With no valid
    ratings, the model gives every text the same grade.
    """
    if grades < 2:
        raise ValueError("a rating scale has at least two grades")
    valid_ratings = ratings.filter(F.col("grade").between(0, grades - 1))
    examples = labelled_texts(docs, valid_ratings, "grade", max_examples)
    features, labels = collect_examples(examples, text_features)
    return OrdinalModel.fit(
        features, _NUM_FEATURES, np.eye(grades)[labels.astype(int)], penalty
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `selected` columns.

    A row is selected if its tail probability is at least `min_probability`. Existing columns with
    these names are overwritten. Grading uses only `text`, without truncation, and treats null as
    empty. Rows are graded independently, so other columns, duplicates and empty input pass through.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")

    def grade_batch(texts: pa.Array) -> pa.Array:
        tail_probs = model.chances_above(text_features(texts))
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]],
            ["expected_grade", "tail_probability"],
        )

    grade_udf = make_arrow_udf(
        grade_batch, "expected_grade double, tail_probability double"
    )
    graded = with_fields(docs, grade_udf("text"))
    return graded.withColumn("selected", F.col("tail_probability") >= min_probability)


def text_features(texts: pa.Array) -> SparseRows:
    """Featurize each text as square-root frequencies of hashed words and bytes, plus text stats."""
    columns, values = zip(
        *(
            _extract_features(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        )
    )
    return SparseRows(
        np.array([len(row) for row in columns]),
        np.concatenate(columns, dtype=np.int32),
        np.concatenate(values, dtype=np.float32),
    )


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    words = word_hashes(text)
    lines = text.split(b"\n")
    n_words = max(len(words), 1)
    buckets, counts = np.unique(words % WORD_BUCKETS, return_counts=True)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    byte_indices = np.flatnonzero(byte_freqs)
    text_stats = [
        np.log2(n_words) / 12,
        len(text) / n_words / 20,
        len(buckets) / n_words,
        len(distinct(ngram_hashes(words, 3))) / max(n_words - 2, 1),
        len(set(lines)) / len(lines),
        np.sqrt(counts.max(initial=0) / n_words),
        np.sqrt(byte_freqs[_SYMBOLS].sum()),
    ]
    stat_indices = np.flatnonzero(np.greater.outer(text_stats, _LEVELS))
    columns = [buckets, WORD_BUCKETS + byte_indices, WORD_BUCKETS + 256 + stat_indices]
    values = [
        counts / n_words,
        byte_freqs[byte_indices],
        np.full(len(stat_indices), 1 / len(_LEVELS)),
    ]
    return np.concatenate(columns), np.sqrt(np.concatenate(values))
