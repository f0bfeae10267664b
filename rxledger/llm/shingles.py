"""64-bit hashes of words and word n-grams.

Input text is UTF-8. Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

MAX_NGRAM_WORDS = 1024

# Fixed odd multipliers: the hash of a sequence is its weighted sum modulo 2^64.
HASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"%d" % i) | 1 for i in range(MAX_NGRAM_WORDS)], np.uint64
).view(np.int64)


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each `width`-word n-gram in order. Return an empty array if there are too few words."""
    if not 0 < width <= MAX_NGRAM_WORDS:
        raise ValueError(f"a run has 1 to {MAX_NGRAM_WORDS} words, not {width}")
    return (
        np.correlate(words, HASH_MULTIPLIERS[:width])
        if len(words) >= width
        else words[:0]
    )


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the `width`-word shingles.

    Input shorter than `width` words yields a single shingle, and empty input yields none.
    """
    return (
        distinct(ngram_hashes(words, min(width, len(words)))) if len(words) else words
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Several times faster than `np.unique` on random hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
