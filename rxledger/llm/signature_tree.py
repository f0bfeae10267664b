"""Exact Jaccard set similarity join using dual-tree traversal of signature trees.

Each tree node stores the union of its subtree's tokens and the min and max set size. A node pair
is pruned if the upper bound on its overlap is too small for its smallest sets to meet the
threshold. The top level is distributed: a cell's signature is a set of rows that Spark joins with
each set's keys. Lower levels are held as bitmaps within a task.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.llm.cells import join_cells
from rxledger.llm.cores import Metric
from rxledger.llm.frames import Save

BLOCK_TOKENS = 500_000
LEAF_SETS = 32

# Fixed overhead added to each set's token count, which bounds the number of sets per block.
_SET_OVERHEAD = 256


class Signature(NamedTuple):
    """A signature tree node covering the contiguous slice `sets` of a tile."""

    sets: slice
    bitmap: np.ndarray
    min_size: int
    max_size: int
    children: tuple


def exact_ratio(threshold: float) -> Fraction:
    """Convert the similarity threshold to a fraction so rounding errors cannot affect a match."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be from 0.001 to 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def join_sets(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_tokens: int,
    save: Save,
) -> DataFrame:
    """Find all similar pairs among sets that share a key; see `join_cells` for the output.

    `candidates` is a materialized table of node, size, keys and home, a cell ID that similar sets
    tend to share. `sets` has node, copies and item (the distinct tokens). Each set is assigned to
    its home cell and replicated to every lower-numbered cell where a set of compatible size shares
    one of its keys. It is thus shuffled once per neighbouring cell, not once per key or pair.
    """
    postings = candidates.select("node", "size", "home", F.explode("keys").alias("key"))
    signatures = postings.groupBy("key", F.col("home").alias("cell")).agg(
        F.min("size").alias("min_size"), F.max("size").alias("max_size")
    )
    numerator, denominator = threshold.as_integer_ratio()
    replicas = (
        lookup_join(postings, signatures, ["key"], "inner")
        .filter(F.col("cell") < F.col("home"))
        .filter(denominator * F.col("size") >= numerator * F.col("min_size"))
        .filter(denominator * F.col("max_size") >= numerator * F.col("size"))
        .select("cell", "node", F.lit(False).alias("resident"), "size")
        .distinct()
    )
    members = replicas.union(candidates.select("home", "node", F.lit(True), "size"))
    members = save(members.withColumn("weight", F.col("size") + _SET_OVERHEAD))
    compare = partial(similar_sets, threshold=threshold)
    metric = Metric(
        compare,
        float(1 - threshold),
        _jaccard_distance,
        _majority_tokens,
        "array<long>",
    )
    return join_cells(members, sets, metric, block_tokens, save)


def similar_sets(
    left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a `left` x `right` mask of the pairs that meet `threshold`. Sets must be non-empty."""
    sets = left if right is left else left + right
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = _build_bitmaps(sets, sizes)
    # Sets with the same minimum token tend to be similar, so grouping them keeps unions sparse.
    is_right = np.arange(len(sets)) >= len(left)
    order = np.lexsort((sizes, [tokens[0] for tokens in sets], is_right))
    bitmaps, sizes = bitmaps[order], sizes[order]
    left_tree = _build_tree(bitmaps, sizes, 0, len(left))
    right_tree = (
        left_tree
        if right is left
        else _build_tree(bitmaps, sizes, len(left), len(sets))
    )

    adjacency = np.zeros((len(sets), len(sets)), bool)
    for a, b in leaf_pairs(left_tree, right_tree, threshold):
        shared_cols = np.flatnonzero(a.bitmap & b.bitmap)
        intersections = (
            bitmaps[a.sets, shared_cols][:, None] & bitmaps[b.sets, shared_cols]
        )
        overlaps = np.bitwise_count(intersections).sum(axis=2, dtype=np.int64)
        is_similar = _meets_threshold(
            overlaps, sizes[a.sets, None] + sizes[b.sets], threshold
        )
        adjacency[order[a.sets, None], order[b.sets]] = is_similar
    return (adjacency | adjacency.T)[: len(left), -len(right) :]


def leaf_pairs(
    first: Signature, second: Signature, threshold: Fraction
) -> list[tuple[Signature, Signature]]:
    """Return the leaf pairs that may contain a match. A self-join returns each pair only once."""
    candidates, stack = [], [(first, second)]
    while stack:
        left, right = stack.pop()
        shared_count = int(np.bitwise_count(left.bitmap & right.bitmap).sum())
        max_overlap = min(shared_count, left.max_size, right.max_size)
        min_size_sum = max(left.min_size, max_overlap) + max(
            right.min_size, max_overlap
        )
        if not _meets_threshold(max_overlap, min_size_sum, threshold):
            continue
        if not left.children and not right.children:
            candidates.append((left, right))
        elif left is right:
            low, high = left.children
            stack += [(low, low), (low, high), (high, high)]
        else:
            stack += [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
    return candidates


def _jaccard_distance(one: np.ndarray, other: np.ndarray) -> float:
    overlap = len(np.intersect1d(one, other, assume_unique=True))
    return 1 - overlap / (len(one) + len(other) - overlap)


def _majority_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """Return the tokens in over half of `sets`. For near-duplicates, this estimates the original."""
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    return tokens[2 * counts > len(sets)]


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _build_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit per shared token so overlaps are exact."""
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    mask = is_shared[token_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[mask]
    bits = (np.cumsum(is_shared) - 1)[token_ids[mask]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.int64)
    np.add.at(
        bitmaps.reshape(-1), rows * bitmaps.shape[1] + (bits >> 6), 1 << (bits & 63)
    )
    return bitmaps.view(np.uint64)


def _build_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, start: int, stop: int
) -> Signature:
    sets = slice(start, stop)
    if stop - start <= LEAF_SETS:
        children = ()
        bitmap = np.bitwise_or.reduce(bitmaps[sets])
    else:
        mid = (start + stop) // 2
        children = _build_tree(bitmaps, sizes, start, mid), _build_tree(
            bitmaps, sizes, mid, stop
        )
        bitmap = children[0].bitmap | children[1].bitmap
    return Signature(
        sets, bitmap, int(sizes[sets].min()), int(sizes[sets].max()), children
    )
