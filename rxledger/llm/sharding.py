"""Sharded document storage, with resharding that minimizes data movement."""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxledger.functions.joins import broadcast_if_small, measured
from rxledger.llm.frames import join_annotations, unique_column_name, local_table
from rxledger.llm.min_cost_flow import solve_min_cost_flow
from rxledger.session import SHUFFLE_PARTITIONS
from rxledger.sources.files import Folder

BLOCKS_PER_FILE = 256

# Duplicates of one text totaling more than this many bytes are salted across several write tasks.
_GROUP_BYTES = 1 << 20
_MANIFEST = "_shards.json"


class ShardFile(NamedTuple):
    path: str
    shard: int
    rows: int
    size: int


class Transfer(NamedTuple):
    """Routes rows of a file's `block` to `shard`; the lowest `upto` above a row's sample applies."""

    path: str
    block: int | None
    upto: float
    shard: int


@dataclass(frozen=True)
class Shards:
    """A sharded Parquet dataset. A row's `size` is its text length in UTF-8 bytes plus one."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Shards":
        """Load the manifest of a completed `write_shards` or `reshard` run from `data_dir`."""
        manifest = json.loads(Folder(spark, data_dir).read_text(_MANIFEST))
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> Counter:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read all rows with `shard` and `slot` (zero-based index in it), without shuffling text."""
        row_counts, offsets = Counter(), []
        for file in self.files:
            offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offsets_df = local_table(
            self.spark, offsets, "path string, shard int, slot long"
        )
        df, origin_col = self._scan([file.path for file in self.files])
        df = join_annotations(
            df,
            F.col(origin_col)["file_path"],
            broadcast_if_small(offsets_df, len(offsets)),
        )
        return df.withColumn(
            "slot", F.col("slot") + F.col(origin_col)["row_index"]
        ).drop(origin_col)

    def _scan(self, paths: Sequence[str]) -> tuple[DataFrame, str]:
        """Read `paths`, returning the rows and the name of an added (file_path, row_index) struct."""
        escaped_paths = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path)) for path in paths
        ]
        df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
        origin_col = unique_column_name(df, "_origin")
        metadata = df.metadataColumn("_metadata")
        origin = F.struct(
            *(metadata[field].alias(field) for field in ("file_path", "row_index"))
        )
        return df.withColumn(origin_col, origin), origin_col


def write_shards(docs: DataFrame, shard: Column, output_dir: str) -> Shards:
    """Write `docs` (doc_id, text) to a new `output_dir`, partitioned by `shard` (null maps to 0).

    Identical texts in a shard are co-located in one file so that they move together, unless they
    are skewed enough to need salting. Existing size, shard and slot columns are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    shard_id = F.coalesce(shard.cast("int"), F.lit(0))
    df = docs.withColumns({"size": size, "shard": shard_id}).drop("slot")
    text_key = F.xxhash64("text")
    n_salts_col = unique_column_name(df, "_ways")
    salt_counts = df.groupBy(text_key).agg(
        F.ceil((F.sum("size") - F.max("size")) / _GROUP_BYTES)
    )
    skewed_keys = measured(
        salt_counts.toDF("key", n_salts_col).filter(F.col(n_salts_col) > 1)
    )
    salted_key = F.xxhash64(text_key, F.pmod(F.xxhash64("doc_id"), F.col(n_salts_col)))
    partitioned = join_annotations(df, text_key, skewed_keys).repartitionByRange(
        int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS)), "shard", salted_key
    )
    return _publish(partitioned.drop(n_salts_col), output_dir, kept=())


def reshard(
    shards: Shards,
    capacities: Sequence[float],
    output_dir: str,
    cost_fn: Callable[[int, int], float] = lambda src, dst: 1.0,
    tolerance: float = 0.01,
) -> Shards:
    """Rebalance into shards 0, 1, ... in proportion to `capacities`, minimizing the bytes moved.

    A minimum-cost flow determines how many bytes each old shard sends to each new one. Data that
    stays in place is free, and `cost_fn` gives the per-byte cost of a move, e.g. between sites.
    Quotas are filled with whole files first, then with blocks of the few files that fit no quota.
    Identical texts in a file share a block, which is split only if it would overfill a shard by
    more than `tolerance`. Rows are never split, so a very long text may still overfill a shard.

    Only files that lose rows are read, and they are rewritten to the new `output_dir` without a
    shuffle. The other files are referenced in place, and the old shards remain valid. The plan has
    one row per file and `BLOCKS_PER_FILE` per split file. All rows are preserved, including null
    texts (size 1), null IDs and duplicates. Empty input produces empty shards.
    """
    if not any(capacities) or min(capacities) < 0:
        raise ValueError("give a positive capacity, and no negative one")
    sizes = shards.sizes()
    scale = Fraction(sizes.total()) / sum(map(Fraction, capacities))
    target_sizes = [math.ceil(scale * Fraction(capacity)) for capacity in capacities]
    costs = [
        0 if src == dst else cost_fn(src, dst)
        for src in sizes
        for dst in range(len(target_sizes))
    ]
    costs = np.array(costs, float).reshape(len(sizes), len(target_sizes))
    quotas = dict(
        zip(sizes, solve_min_cost_flow(list(sizes.values()), target_sizes, costs))
    )

    transfers, files_to_split = _assign_files(shards.files, quotas)
    transfers += _assign_blocks(
        shards, files_to_split, quotas, tolerance * np.array(target_sizes)
    )
    shard_by_path = {file.path: file.shard for file in shards.files}
    affected_paths = {
        move.path for move in transfers if move.shard != shard_by_path[move.path]
    }
    reassigned = _apply_transfers(
        shards, [move for move in transfers if move.path in affected_paths]
    )
    return _publish(
        reassigned,
        output_dir,
        [file for file in shards.files if file.path not in affected_paths],
    )


def _assign_files(
    files: Sequence[ShardFile], quotas: dict[int, np.ndarray]
) -> tuple[list[Transfer], list[ShardFile]]:
    """Assign whole files, largest first, updating `quotas`. Also return the files that don't fit."""
    transfers, files_to_split = [], []
    for file in sorted(files, key=lambda file: -file.size):
        remaining = quotas[file.shard]
        if remaining.max() >= file.size:
            transfers.append(Transfer(file.path, None, 1.0, int(remaining.argmax())))
            remaining[remaining.argmax()] -= file.size
        else:
            files_to_split.append(file)
    return transfers, files_to_split


def _assign_blocks(
    shards: Shards,
    files: Sequence[ShardFile],
    quotas: dict[int, np.ndarray],
    slack: np.ndarray,
) -> list[Transfer]:
    """Fill the remaining `quotas` with the blocks of `files`, largest first."""
    df, origin_col = shards._scan([file.path for file in files])
    blocks = df.groupBy(F.col(origin_col)["file_path"], _block_id()).agg(
        F.sum("size"), F.count("*")
    )
    index_by_path = {file.path: index for index, file in enumerate(files)}
    transfers = []
    for path, block, size, count in sorted(
        blocks.collect(), key=lambda row: (-row[2], index_by_path[row[0]], row[1])
    ):
        remaining = quotas[files[index_by_path[path]].shard]
        assigned = 0
        while assigned < size:
            shard = int(remaining.argmax())
            fits = count == 1 or size - assigned <= remaining[shard] + slack[shard]
            n_bytes = size - assigned if fits else int(remaining[shard])
            remaining[shard] -= n_bytes
            assigned += n_bytes
            transfers.append(Transfer(path, block, assigned / size, shard))
    return transfers


def _apply_transfers(shards: Shards, transfers: Sequence[Transfer]) -> DataFrame:
    """Read the files in `transfers` and assign each row its new `shard`."""
    routes: dict[str, list[list]] = {}
    for path, block, upper_bound, shard in transfers:
        if path not in routes:
            routes[path] = [[] for _ in range(1 if block is None else BLOCKS_PER_FILE)]
        routes[path][block or 0].append((upper_bound, shard))
    df, origin_col = shards._scan(list(routes))
    schema = "path string, shard array<array<struct<upto: double, shard: int>>>"
    routes_df = broadcast_if_small(
        local_table(shards.spark, routes.items(), schema), len(transfers)
    )
    block_routes = F.col("shard")[_block_id() % F.size("shard")]
    # A golden-ratio low-discrepancy sequence covers [0, 1) more evenly than random sampling.
    sample = F.col(origin_col)["row_index"] * ((math.sqrt(5) - 1) / 2) % 1
    shard = F.filter(block_routes, lambda route: sample < route["upto"])[0]["shard"]
    routed = join_annotations(df, F.col(origin_col)["file_path"], routes_df)
    return routed.withColumn("shard", shard).drop(origin_col)


def _block_id() -> Column:
    return F.pmod(F.hash("text"), F.lit(BLOCKS_PER_FILE))


def _publish(df: DataFrame, output_dir: str, kept: Sequence[ShardFile]) -> Shards:
    """Write `df` partitioned by shard, then write the manifest of all files as the success marker."""
    spark = df.sparkSession
    schema = df.drop("shard").schema
    df.write.partitionBy("shard").parquet(output_dir)
    written_df = spark.read.schema(df.schema).parquet(output_dir)
    path = written_df.metadataColumn("_metadata")["file_path"]
    file_stats = (
        written_df.groupBy(path, "shard").agg(F.count("*"), F.sum("size")).collect()
    )
    files = (*kept, *sorted(ShardFile(*row) for row in file_stats))
    manifest = {"schema": schema.jsonValue(), "files": files}
    Folder(spark, output_dir).create_text(_MANIFEST, json.dumps(manifest))
    return Shards(spark, schema, files)
