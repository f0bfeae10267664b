import numpy as np
import pytest

from rxledger.llm import cells
from rxledger.llm.embedding_dedup import embedding_duplicates
from rxledger.llm.frames import local_table
from rxledger.llm.jaccard_join import jaccard_join
from tests.llm import corpora
from tests.llm.corpora import (
    meets_jaccard_threshold,
    create_documents_df,
    mutate_words,
    generate_words,
    get_shingles,
)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows that each join assigns to tiles."""
    row_counts, original_tiles_of = [], cells.tiles_of

    def spy_tiles_of(*args):
        tiles = original_tiles_of(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(cells, "tiles_of", spy_tiles_of)
    return row_counts


def test_large_text_cluster_is_linked_exactly_without_pairwise_tiling(spark, tile_rows):
    mutation_counts = [1] * 600 + list(range(2, 16)) + [0] * 3
    texts = [
        " ".join(mutate_words(generate_words("family", 150), n, count))
        for n, count in enumerate(mutation_counts)
    ]
    shingle_sets = [get_shingles(text) for text in texts]
    actual = jaccard_join(
        create_documents_df(spark, enumerate(texts)), block_tokens=8_000
    ).collect()

    ids = range(len(shingle_sets))
    expected = corpora.compute_degrees_and_components(
        ids, lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    )
    assert [(row.n_links, row.component_id) for row in sorted(actual)] == expected
    # The cluster spans 30 blocks, so tiling all block pairs would produce 30 rows per text.
    assert sum(tile_rows) < 3 * len(texts)


def test_large_vector_cluster_is_linked_exactly_without_pairwise_tiling(
    spark, tile_rows
):
    rng = np.random.default_rng(0)
    noise_scales = np.concatenate(
        [np.full(900, 0.04), np.linspace(0.08, 0.4, 25), np.full(30, 9)]
    )
    vectors = (1 + noise_scales[:, None] * rng.normal(size=(len(noise_scales), 16)))[
        [0, *range(len(noise_scales))]
    ]
    rows = [(n, vector * (1 + n % 3), 0) for n, vector in enumerate(vectors)]
    df = local_table(spark, rows, "vec_id long, embedding array<double>, label int")
    actual = embedding_duplicates(df, cell_rows=15).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    expected = corpora.compute_degrees_and_components(
        range(len(rows)), lambda a, b: adjacency[a, b]
    )
    assert [(row.n_links, row.component_id) for row in sorted(actual)] == expected
    assert sum(tile_rows) < 3 * len(rows)
