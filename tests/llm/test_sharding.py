import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm.min_cost_flow import solve_min_cost_flow
from rxledger.llm.sharding import Shards, reshard, write_shards
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def generate_numbered_texts(count: int) -> list[tuple]:
    return [(n, f"{n}é" + "x" * (n * 7 % 90)) for n in range(count)]


def assert_shards_complete(shards: Shards, expected_rows: list[tuple]) -> list:
    """Assert that rows and sizes match and each shard's slots are contiguous; return the rows."""
    actual_rows = shards.read().collect()
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(
        expected_rows
    )
    for row in actual_rows:
        assert row.size == len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert shard_sizes == shards.sizes()
    return actual_rows


def test_reshard_moves_only_excess_rows_and_reuses_unchanged_files(spark, tmp_path):
    rows = generate_numbered_texts(4000) + [
        (5000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "slot", "_metadata"
    )
    # Shards 0 and 1 each hold 10% of the rows, shard 2 holds 70%, and shard 9 will be removed.
    skewed_shard_col = F.lit([0, 1, 9] + [2] * 7)[(F.col("doc_id") % 10).cast("int")]
    old_shards = write_shards(docs_df, skewed_shard_col, str(tmp_path / "old shards"))
    reshard(old_shards, [1, 1, 1, 2], str(tmp_path / "new"))
    new_shards = Shards.open(spark, str(tmp_path / "new"))

    old_assignments = {
        row.doc_id: row.shard for row in assert_shards_complete(old_shards, rows)
    }
    new_rows = assert_shards_complete(new_shards, rows)
    size_per_weight = old_shards.sizes().total() / 5
    assert [new_shards.sizes()[n] / size_per_weight for n in range(4)] == pytest.approx(
        [1, 1, 1, 2], rel=0.01
    )
    moved_bytes = sum(
        row.size for row in new_rows if row.shard != old_assignments[row.doc_id]
    )
    assert moved_bytes == pytest.approx(
        old_shards.sizes()[9] + old_shards.sizes()[2] - size_per_weight, rel=0.005
    )
    assert {file for file in old_shards.files if file.shard < 2} < set(
        old_shards.files
    ) & set(new_shards.files)
    corpora.assert_conflicting_columns_preserved(new_rows)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    rows = generate_numbered_texts(1000) * 2 + [(None, "hot" * 20)] * 2000
    old_shards = write_shards(
        create_documents_df(spark, rows), F.lit(None), str(tmp_path / "old")
    )
    new_shards = reshard(old_shards, [1] * 5, str(tmp_path / "new"))
    shards_per_text = Counter(
        text
        for text, _ in {
            (row.text, row.shard) for row in assert_shards_complete(new_shards, rows)
        }
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "hot" * 20
    ]
    assert max(new_shards.sizes().values()) < 1.03 * min(new_shards.sizes().values())


@pytest.mark.parametrize(
    "rows", [[], [(1, "x" * 3_000_000), (2, None)]], ids=["none", "long"]
)
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    old_shards = write_shards(
        create_documents_df(spark, rows), F.lit(0), str(tmp_path / "old")
    )
    assert_shards_complete(reshard(old_shards, [1] * 4, str(tmp_path / "new")), rows)


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 3, 5)
    destinations = rng.integers(0, 4, 6)
    costs = rng.integers(0, 6, (3, 4)).astype(float)
    supplies = np.bincount(sources, minlength=3)
    capacities = np.bincount(destinations, minlength=4)
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (flow >= 0).all() and (flow.sum(axis=0) <= capacities).all()
    assert (flow.sum(axis=1) == supplies).all()
    min_cost = min(
        costs[sources, assignment].sum()
        for assignment in itertools.permutations(destinations, 5)
    )
    assert (flow * costs).sum() == min_cost
