"""Tokenize texts into terms: lowercase words and their prefix stems.

Stems end in an asterisk, so "fools" yields the terms fools, foo*, fool* and fools*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_LENGTHS = (3, 4, 5, 6, 7)

# A term's weight is its peak count in any sliding window of words, up to a cap. This way padding
# cannot dilute it, and incidental occurrences spread across a long text do not accumulate.
WINDOW_WORDS = 300
MAX_TERM_WEIGHT = 4


class Occurrences(NamedTuple):
    """Distinct (text, term) pairs, as sorted indices into the batch and the vocabulary."""

    texts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array


def find_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> Occurrences:
    """Find occurrences of `vocabulary` terms, or of all terms if None. Null texts have no terms."""
    tokens = pc.ascii_split_whitespace(texts)
    text_ids = pc.list_parent_indices(tokens).to_numpy()
    # Dictionary-encode so the expensive steps run once per distinct whitespace-delimited token.
    tokens = tokens.flatten().dictionary_encode()
    words = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+")
    parent_ids = pc.list_parent_indices(words).to_numpy()
    words = words.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    token_ids = [parent_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(words.filter(lengths >= length), length, 2**31, "*")
        )
        token_ids.append(parent_ids[lengths >= length])

    terms = pa.concat_arrays(terms)
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, token_ids = (
        term_ids[term_ids >= 0],
        np.concatenate(token_ids)[term_ids >= 0],
    )
    order = np.argsort(token_ids, kind="stable")
    offsets = (
        token_ids[order]
        .searchsorted(np.arange(len(tokens.dictionary) + 1))
        .astype(np.int32)
    )
    matches = pa.ListArray.from_arrays(offsets, term_ids[order]).take(tokens.indices)
    positions = pc.list_parent_indices(matches).to_numpy()
    pairs, weights = _peak_density_weights(
        text_ids[positions] << 32 | matches.flatten().to_numpy(), positions
    )
    return Occurrences(*np.divmod(pairs, 1 << 32), weights, vocabulary)


def _peak_density_weights(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `keys` and their weights. `positions` must be ascending."""
    order = np.argsort(keys, kind="stable")
    keys, positions = keys[order], positions[order]
    counts = np.ones(len(keys), np.int8)
    for shift in range(1, MAX_TERM_WEIGHT):
        in_window = positions[shift:] - positions[:-shift] < WINDOW_WORDS
        counts[:-shift] += in_window & (keys[shift:] == keys[:-shift])
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.maximum.reduceat(counts, group_starts).astype(float)
