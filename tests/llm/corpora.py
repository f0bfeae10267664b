"""Small synthetic test corpora and reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.definitions import load_definition
from rxledger.llm.frames import local_table
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "é\x00    😀"]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = "_key _record _rows _cuts _rate _copy _ways _origin node key start first a.b A`b".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def mutate_words(words: Sequence[str], seed: object, num_mutations: int) -> list[str]:
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(num_mutations):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_shingles(text: str | None) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, percent: int = 75
) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return local_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_degrees_and_components(
    ids: Sequence, is_linked
) -> list[tuple[int, int | None]]:
    """Compute each row's degree and the minimum ID in its connected component by brute force."""
    nodes = range(len(ids))
    neighbours = [[b for b in nodes if a != b and is_linked(a, b)] for a in nodes]
    component_ids: dict[int, int | None] = {}
    for start in nodes:
        if start not in component_ids:
            component, visited = [start], {start}
            for member in component:
                component += set(neighbours[member]) - visited
                visited.update(neighbours[member])
            min_id = min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            )
            component_ids |= {member: min_id for member in component}
    return [(len(neighbours[node]), component_ids[node]) for node in nodes]


def assert_matches_reference_sql(
    result: DataFrame, folder: str, table: str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(load_definition(query_name))
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())
