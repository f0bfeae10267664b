"""Blocked similarity join within cells of any size, and connected components of the links.

A node represents one distinct item and all its exact duplicates. Each node is a resident of one
cell and may be replicated to others. Residents are compared with each other and with replicas, so
replicating one node of every candidate pair to the other's cell finds each link exactly once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.graphs import connected_components
from rxledger.functions.joins import lookup_join, union_by_name
from rxledger.llm.batches import numpy_lists
from rxledger.llm.cores import Metric, split_off_cores
from rxledger.llm.frames import Save
from rxledger.session import SHUFFLE_PARTITIONS

_CELL_KEYS = ["cell", "core"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_LINK_SUMMARY_COLUMNS = ["node", "n_links", "root"]
_TILES_PER_OUTPUT_BATCH = 256

# Minimum fraction of a full block that justifies a separate task.
_MIN_SHARE = 1 / 32


class _Member(NamedTuple):
    tile: tuple[int, bool, int, int]
    block: int
    node: int
    copies: int
    item: np.ndarray


def join_cells(
    members: DataFrame, items: DataFrame, metric: Metric, block_weight: int, save: Save
) -> DataFrame:
    """Compare the `members` (cell, node, resident, weight) by their `items` (node, copies, item).

    Each cell is split into blocks of at most roughly `block_weight`, and each pair of blocks forms
    a tile, so a task holds two blocks regardless of cell size. Blocks are made smaller if they would
    exceed a task's share of the load, and a cell's tiles are partitioned round-robin. If the
    residents exceed one block, those guaranteed to link are not compared with each other; see
    `split_off_cores`.

    Pairs are aggregated within each tile, which emits one row per linked `node`: `n_links` counts
    its neighbours in the tile, including their duplicates, and `root` is the lowest node reachable
    in the tile. The roots yield the same components as the links. `save` persists the result.
    """
    cell_weights = members.groupBy("cell").agg(
        F.sum("weight").alias("weight"),
        _sum_weight_where(F.col("resident")).alias("residing"),
    )
    total_weight, max_resident_weight = (
        cell_weights.agg(F.sum("weight"), F.max("residing")).fillna(1).first()
    )
    members = members.withColumn("core", F.lit(False))
    core_summaries = []
    if max_resident_weight > block_weight:
        skewed_cells = save(
            cell_weights.filter(F.col("residing") > block_weight).select("cell")
        )
        members, *core_summaries = split_off_cores(
            members, items, skewed_cells, metric, save
        )

    max_tasks = math.ceil(total_weight / (block_weight * _MIN_SHARE))
    num_partitions = min(
        int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS)), max_tasks
    )
    partition_key = (
        F.hash("cell")
        + F.col("low")
        + F.shiftright(F.col("high") * (F.col("high") + 1), 1)
    )
    tile_summaries = (
        tiles_of(members, items, min(2 * total_weight / num_partitions, block_weight))
        .repartitionById(
            num_partitions, F.pmod(partition_key, F.lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(
            partial(_join_tiles, metric=metric), "node long, n_links long, root long"
        )
    )
    return save(union_by_name([tile_summaries, *core_summaries]))


def tiles_of(members: DataFrame, items: DataFrame, block_weight: float) -> DataFrame:
    """Explode each member to one row per tile of its block. Resident blocks are numbered first."""
    is_resident = F.col("resident")
    resident_blocks = F.col("own")
    replica_blocks = F.col("guest")
    block_counts = (
        members.groupBy(*_CELL_KEYS)
        .agg(
            F.ceil(_sum_weight_where(is_resident) / block_weight).alias("own"),
            F.ceil(_sum_weight_where(~is_resident) / block_weight).alias("guest"),
            F.count("*").alias("members"),
        )
        .filter("members > 1 AND own > 0 AND (guest > 0 OR NOT core)")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_resident, F.pmod(node_hash, resident_blocks)).otherwise(
        resident_blocks + F.pmod(node_hash, replica_blocks)
    )
    first_partner = F.when(is_resident & F.col("core"), resident_blocks).otherwise(0)
    last_partner = (
        resident_blocks + F.when(is_resident, replica_blocks).otherwise(0) - 1
    )
    return (
        lookup_join(members, block_counts, _CELL_KEYS, "inner")
        .join(items, "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(first_partner, last_partner)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, *_Member._fields[1:])
    )


def resolve_components(link_summaries: DataFrame) -> DataFrame:
    """Return the connected `component` of each linked `node` in the output of `join_cells`."""
    return connected_components(
        link_summaries.filter("node != root").select("node", "root")
    )


def with_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to `nodes` (node, copies, first_id).

    Exact duplicates count as linked to each other. A component's ID is its lowest `first_id`.
    """
    components = resolve_components(link_summaries)
    component_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("name"))
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("partners"))
    return (
        nodes.join(
            lookup_join(components, component_ids, ["component"]), "node", "left"
        )
        .join(link_counts, "node", "left")
        .select(
            *nodes.columns,
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("name", "first_id").alias("component_id"),
        )
    )


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def _join_tiles(
    batches: Iterable[pa.RecordBatch], metric: Metric
) -> Iterator[pa.RecordBatch]:
    summaries = []
    for (*_, low, high), group in groupby(
        _iter_members(batches), key=lambda member: member.tile
    ):
        members = list(group)
        left = [member.item for member in members if member.block == low]
        right = (
            left if low == high else [member.item for member in members[len(left) :]]
        )
        if left and right and (links := metric.compare(left, right)).any():
            adjacency = np.zeros((len(members), len(members)), bool)
            adjacency[: len(left), -len(right) :] = links
            summaries.append(_summarize_links(members, np.triu(adjacency, 1)))
        if len(summaries) == _TILES_PER_OUTPUT_BATCH:
            yield pa.record_batch(
                list(np.hstack(summaries)), names=_LINK_SUMMARY_COLUMNS
            )
            summaries = []
    if summaries:
        yield pa.record_batch(list(np.hstack(summaries)), names=_LINK_SUMMARY_COLUMNS)


def _iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_Member]:
    for batch in batches:
        *tile, block, node, copies = (
            np.asarray(column).tolist() for column in batch.columns[:-1]
        )
        yield from map(
            _Member, zip(*tile), block, node, copies, numpy_lists(batch["item"])
        )


def _summarize_links(members: list[_Member], links: np.ndarray) -> np.ndarray:
    """Compute a tile's `_LINK_SUMMARY_COLUMNS` from the upper triangle of its adjacency matrix."""
    adjacency = links | links.T
    nodes, copies = np.array([(member.node, member.copies) for member in members]).T
    roots = nodes.copy()
    has_link = adjacency.any(axis=1)
    unvisited = has_link.copy()
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.array([nodes, np.einsum("ij,j->i", adjacency, copies), roots])[
        :, has_link
    ]
