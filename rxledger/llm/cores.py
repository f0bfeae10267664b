"""Link large clusters of near-duplicates without pairwise comparisons.

By the triangle inequality, items within half the link radius of a centre point all link with each
other, and nothing more than 1.5 radii from the centre links with any of them. Such a core needs
one distance computation per item, and is only compared with the boundary items in between.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import (
    broadcast_if_small,
    lookup_join,
    measured,
    union_by_name,
)
from rxledger.functions.ranking import top_per_group
from rxledger.llm.batches import make_arrow_udf, map_rows, numpy_lists
from rxledger.llm.frames import Save

# Residents sampled to estimate a cell's centre. A poor estimate is slower but never loses a link.
_CENTRE_SAMPLE_SIZE = 15

# Rounding may exclude an item from the core or include it in the boundary, but never the reverse.
_MARGIN = 1e-7


class Metric(NamedTuple):
    """Link criterion: items link if their `distance`, which must be a metric, is at most `radius`.

    `compare` returns the exact link matrix between two blocks; a self-comparison passes the same
    object twice. `centre` returns a point of type `centre_type` close to most of the given items.
    """

    compare: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]
    radius: float
    distance: Callable[[np.ndarray, np.ndarray], float]
    centre: Callable[[list[np.ndarray]], np.ndarray]
    centre_type: str


def split_off_cores(
    members: DataFrame,
    items: DataFrame,
    skewed_cells: DataFrame,
    metric: Metric,
    save: Save,
) -> tuple[DataFrame, DataFrame]:
    """Move each skewed cell's core to a separate cell and replicate only its boundary items there.

    Returns the updated `members`, with `core` set to true for the new cells, and a summary of the
    links within the cores. See `join_cells` for the schemas.
    """
    skewed_members = save(lookup_join(members, skewed_cells, ["cell"], "left_semi"))
    centres = save(_estimate_centres(skewed_members.filter("resident"), items, metric))
    # Broadcast when possible to avoid shuffling all items for just a few skewed cells.
    skewed_members = broadcast_if_small(skewed_members, skewed_members.count())

    def compute_distances(pairs: pa.StructArray) -> pa.Array:
        return pa.array(
            map(metric.distance, *map(numpy_lists, pairs.flatten())), pa.float64()
        )

    member_distances = save(
        lookup_join(
            skewed_members.join(items.select("node", "copies", "item"), "node"),
            centres,
            ["cell"],
        )
        .withColumn(
            "distance",
            make_arrow_udf(compute_distances, "double")(F.struct("item", "centre")),
        )
        .drop("item", "centre")
    )
    in_core = F.col("resident") & (F.col("distance") <= metric.radius / 2 - _MARGIN)
    near_core = F.col("distance") <= 1.5 * metric.radius + _MARGIN
    regrouped = [
        lookup_join(members, skewed_cells, ["cell"], "left_anti"),
        member_distances.filter(~in_core),
        member_distances.filter(near_core).withColumns(
            {"core": F.lit(True), "resident": in_core}
        ),
    ]
    return union_by_name(regrouped).select(members.columns), _summarize_core_links(
        member_distances.filter(in_core)
    )


def _estimate_centres(
    residents: DataFrame, items: DataFrame, metric: Metric
) -> DataFrame:
    def compute_centre(cell: int, sample: list[list]) -> tuple:
        return cell, metric.centre([np.array(item) for item in sample])

    sampled_nodes = top_per_group(
        residents, ["cell"], [F.xxhash64("node")], _CENTRE_SAMPLE_SIZE, "place"
    )
    samples = (
        measured(sampled_nodes)
        .join(items, "node")
        .groupBy("cell")
        .agg(F.collect_list("item"))
    )
    return map_rows(samples, compute_centre, f"cell long, centre {metric.centre_type}")


def _summarize_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("cell").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("n_links")
    return lookup_join(cores, totals, ["cell"]).select("node", n_links, "root")
