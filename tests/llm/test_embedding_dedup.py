import math

import numpy as np
import pytest

from rxledger.llm import queries
from rxledger.llm.embedding_dedup import find_candidate_cells, embedding_duplicates
from rxledger.llm.frames import local_table
from tests.llm import corpora
from tests.support import assert_same_rows, collect_rows, get_sample_folder

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors() -> list[tuple]:
    """Generate 3D vectors, a third of them near-duplicates, plus edge cases.

    In three dimensions, many similar pairs cross a cell boundary.
    """
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(300, 3)), *rng.normal([1, 2, 3], 0.3, (150, 3))]
    rows = [
        ((n * 37) % 1009, vector.tolist(), n % 2) for n, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    edge_cases += [[1.0, 2.0], [1e-300, 2e-300], [1e300, 2e300]]
    rows += [(2000 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [(3000, [1.0, 2.0, 3.0], None), (3001, [1.0, 2.0, 3.0], None)]
    return [*rows, rows[0], (None, *rows[1][1:])]


def direction(vector: list | None) -> np.ndarray | None:
    values = np.array(vector or [0], float)
    if np.isfinite(values).all() and values.any():
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)
    return None


@pytest.mark.parametrize("cell_rows, max_pivots", [(1000, 4096), (5, 4096), (20, 1)])
def test_range_join_matches_brute_force(spark, cell_rows, max_pivots):
    rows = generate_clustered_vectors()
    ids, vectors, labels = zip(*rows)
    unit_vectors = list(map(direction, vectors))

    def is_linked(a: int, b: int) -> bool:
        if (
            unit_vectors[a] is None
            or unit_vectors[b] is None
            or labels[a] is None
            or labels[a] != labels[b]
        ):
            return False
        return (
            len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.98
        )

    expected = corpora.compute_degrees_and_components(ids, is_linked)
    df = corpora.with_conflicting_columns(
        local_table(spark, rows, SCHEMA), "kept", "identity"
    )
    assert_same_rows(
        collect_rows(
            embedding_duplicates(df, cell_rows=cell_rows, max_pivots=max_pivots)
        ),
        [
            (vec_id, degree, component_id, vec_id == component_id)
            for vec_id, (degree, component_id) in zip(ids, expected)
        ],
    )


def test_replicates_only_vectors_near_cell_boundary():
    angles = np.radians([5, 40, 50, 85])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    home_cells, candidate_mask = find_candidate_cells(points, np.eye(2), radius=0.2)
    assert home_cells.tolist() == [0, 0, 1, 1]
    assert candidate_mask.tolist() == [
        [True, False],
        [True, False],
        [True, True],
        [False, True],
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(local_table(spark, [], SCHEMA)).collect() == []


def test_sample_vectors_match_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    result = queries.near_duplicate_vectors(spark, folder)
    corpora.assert_matches_reference_sql(
        result, folder, "embeddings", "near_duplicate_vectors"
    )
