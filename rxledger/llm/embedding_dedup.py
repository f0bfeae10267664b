"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere."""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.llm.batches import map_chunks, numpy_lists
from rxledger.llm.cells import join_cells, with_components
from rxledger.llm.cores import Metric
from rxledger.llm.frames import bounded_sample, workspace
from rxledger.session import materialize

MIN_PIVOTS = 32
MAX_PIVOTS = 4096

# Rounding may replicate a vector to an extra cell, but never omits a required one.
_MARGIN = 1e-7
_ROWS_PER_BATCH = 512


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 1000,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Link same-label `vectors` (vec_id, embedding, label) with cosine similarity >= `threshold`.

    Returns one row per input row: vec_id, n_links (the number of other rows directly linked),
    component_id (the lowest vec_id in its connected component) and kept (whether the IDs match).

    About one in `cell_rows` distinct vectors becomes a pivot, capped at `max_pivots` to bound the
    data sent to each task. Each vector is assigned to the cell of its label's nearest pivot and
    replicated to cells whose boundary is within the radius. The result is exact for any choice of
    pivots, and skewed cells are split into blocks. Similarities are computed in double precision.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions never link. Repeated rows count as exact
    duplicates. A null vec_id is never chosen as a component ID. Other columns are ignored, and
    empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine is between -1 and 1, not {threshold}")
    hashed_df = _with_vector_hash(vectors)
    radius = math.sqrt(2 - 2 * threshold)
    with workspace(vectors.sparkSession, "embedding-dedup") as save:
        nodes = save(
            hashed_df.dropna(subset=["identity"])
            .groupBy("identity", "label", "item")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        items = save(_assign_spaces(nodes))
        num_pivots = min(max(nodes.count() // cell_rows, MIN_PIVOTS), max_pivots)
        assign_cells = partial(
            _assign_cells,
            pivots=_select_pivots(items, num_pivots, threshold),
            radius=radius,
        )
        members = map_chunks(
            items, assign_cells, "cell long, node long, resident boolean"
        )
        members = save(members).withColumn("weight", F.lit(1))
        compare = partial(_cosine_matches, threshold=threshold)
        metric = Metric(
            compare, radius, _distance_to, _median_direction, "array<double>"
        )
        link_summaries = join_cells(members, items, metric, 2 * cell_rows, save)
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            lookup_join(
                hashed_df, with_components(nodes, link_summaries), ["identity"]
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _with_vector_hash(vectors: DataFrame) -> DataFrame:
    """Select each vector as `item`, with a 128-bit content hash as `identity` (null if invalid)."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hash_parts = (F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.concat_ws(":", *hash_parts)).alias("identity"),
        "label",
        F.col("embedding").alias("item"),
    )


def _assign_spaces(nodes: DataFrame) -> DataFrame:
    """Assign each node a `space` ID: the lowest node with the same label and vector dimension."""
    items = nodes.select(
        "node", "copies", "item", "label", F.size("item").alias("length")
    )
    spaces = items.groupBy("label", "length").agg(F.min("node").alias("space"))
    return lookup_join(items, spaces, ["label", "length"]).drop("label", "length")


def _select_pivots(
    items: DataFrame, sample_size: int, threshold: float
) -> dict[int, tuple[np.ndarray, ...]]:
    """Sample up to `sample_size` pivots and return their node IDs and unit vectors by space.

    Candidates that link with an earlier one are dropped: they would put a cell boundary through a
    cluster of near-duplicates, forcing those vectors to be replicated across it.
    """
    candidates_by_space = defaultdict(list)
    pivots = {}
    for batch in bounded_sample(items, "node", sample_size).toArrow().to_batches():
        for space, node, item in zip(
            batch["space"], batch["node"], numpy_lists(batch["item"])
        ):
            candidates_by_space[space.as_py()].append((node.as_py(), item))
    for space, candidates in candidates_by_space.items():
        nodes, vectors = zip(*candidates)
        points = _unit_vectors(vectors)
        keep_mask = [
            (points[:i] @ point < threshold).all() for i, point in enumerate(points)
        ]
        pivots[space] = np.array(nodes)[keep_mask], points[keep_mask]
    return pivots


def _assign_cells(
    piece: pa.RecordBatch, pivots: dict, radius: float
) -> list[np.ndarray]:
    """Return a batch's (cell, node, resident) columns. A space without pivots is a single cell."""
    spaces = piece["space"].to_numpy()
    nodes = piece["node"].to_numpy()
    items = numpy_lists(piece["item"])
    no_pivots = ~np.isin(spaces, np.array(list(pivots), np.int64))
    assignments = [(spaces[no_pivots], nodes[no_pivots], no_pivots[no_pivots])]
    for space in np.unique(spaces[~no_pivots]):
        cells, centres = pivots[space]
        space_rows = np.flatnonzero(spaces == space)
        for rows in np.array_split(
            space_rows, math.ceil(len(space_rows) / _ROWS_PER_BATCH)
        ):
            nearest, cell_mask = find_candidate_cells(
                _unit_vectors([items[i] for i in rows]), centres, radius
            )
            row_idx, cell_idx = np.nonzero(cell_mask)
            assignments.append(
                (cells[cell_idx], nodes[rows[row_idx]], cell_idx == nearest[row_idx])
            )
    return [np.concatenate(column) for column in zip(*assignments)]


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's nearest pivot, and a mask of that cell and its replica cells.

    The segment from x to a match in another cell crosses the hyperplane bisecting the two pivots,
    so by the triangle inequality x lies within `radius` of it. This implies, and is tighter than,
    d(x, other) <= d(x, own) + 2 radius. Only the vector in the higher-indexed cell is replicated.
    """
    cosines = points @ pivots.T
    nearest = cosines.argmax(axis=1)
    cosine_gap = cosines.max(axis=1, keepdims=True) - cosines
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[nearest] @ pivots.T, 0))
    near_boundary = cosine_gap <= radius * pivot_distances + _MARGIN
    return nearest, near_boundary & (np.arange(len(pivots)) <= nearest[:, None])


def _cosine_matches(left: list, right: list, threshold: float) -> np.ndarray:
    a = _rescale_vectors(left)
    b = _rescale_vectors(right)
    cosines = a @ b.T
    cosines /= np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
    return cosines >= threshold


def _distance_to(item: np.ndarray, point: np.ndarray) -> float:
    return np.linalg.norm(_unit_vectors([item]) - point)


def _median_direction(items: list[np.ndarray]) -> np.ndarray:
    return np.median(_unit_vectors(items), axis=0)


def _unit_vectors(items: list[np.ndarray]) -> np.ndarray:
    matrix = _rescale_vectors(items)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rescale_vectors(items: list[np.ndarray]) -> np.ndarray:
    """Cast to float64 and scale exactly by a power of two so squares don't overflow or underflow."""
    matrix = np.array(items, np.float64)
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponent)
