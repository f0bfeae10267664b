"""Cluster training examples into families of near-duplicates using MinHash LSH."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.batches import make_arrow_udf
from rxledger.llm.minhash import Banding
from rxledger.llm.shingles import HASH_MULTIPLIERS, shingle_set, word_hashes

_NUM_HASHES = 64
_ROWS_PER_BAND = 2
_SHINGLE_WIDTH = 5

# Lower bound on the Jaccard similarity of two texts that each have similarity 0.75 with a third.
_MIN_SIMILARITY = 0.5


def collect_families(examples: DataFrame) -> pa.Table:
    """Collect a bounded sample sorted by `text_key`, replacing `text` with a `family` ID.

    Each text is linked to the first text in its LSH bucket if at least half of their MinHash values
    match. A family is a connected component, identified by the index of one of its rows.
    """
    signature = make_arrow_udf(_minhash_signatures, "array<long>")(
        F.col("text").cast("binary")
    )
    table = examples.withColumn("text", signature).toArrow().sort_by("text_key")
    signatures = (
        table["text"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_HASHES)
    )
    return table.drop_columns("text").append_column(
        "family", pa.array(_cluster_signatures(signatures))
    )


def inverse_family_size_weights(family_ids: np.ndarray) -> np.ndarray:
    """Return per-row sample weights that sum to 1 within each family."""
    return 1 / np.bincount(family_ids)[family_ids]


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    shingle_sets = (
        shingle_set(word_hashes(text), _SHINGLE_WIDTH) for text in texts.to_pylist()
    )
    banding = Banding(_NUM_HASHES, 1)
    zeros = np.zeros(_NUM_HASHES, np.int64)
    return pa.array(
        [banding.keys(s) if len(s) else zeros for s in shingle_sets],
        pa.list_(pa.int64()),
    )


def _cluster_signatures(signatures: np.ndarray) -> np.ndarray:
    parents = list(range(len(signatures)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    for start in range(0, _NUM_HASHES, _ROWS_PER_BAND):
        band_hashes = (
            signatures[:, start : start + _ROWS_PER_BAND]
            @ HASH_MULTIPLIERS[:_ROWS_PER_BAND]
        )
        _, first_rows, buckets = np.unique(
            band_hashes, return_index=True, return_inverse=True
        )
        representatives = first_rows[buckets]
        candidates = np.flatnonzero(representatives < np.arange(len(representatives)))
        similarity = (
            signatures[candidates] == signatures[representatives[candidates]]
        ).mean(axis=1)
        for row in candidates[similarity >= _MIN_SIMILARITY]:
            parents[find_root(row)] = find_root(representatives[row])
    return np.array([find_root(row) for row in range(len(parents))], np.int64)
