"""Connected components, and groups of rows cut into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.joins import join_splittable
from tradewind.session import checkpointed

#: Rows of two whole numbers that are broadcast at most, some 100 MB in an executor.
BROADCAST_ROWS = 2_000_000


def all_settled(edges: DataFrame) -> bool:
    """Whether each node that points anywhere points at one node only, which itself points nowhere."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("out")), F.struct(F.col("v").alias("node"), F.lit(0).alias("out"))))
    nodes = edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.out").alias("out"), F.count("*").alias("all"))
    return nodes.where("out > 0 and all > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The components of a graph given by its edges in two long columns.

    Returns one row per node that has an edge to a smaller id in reach: id and
    component, the smallest id that can be reached. Each round points every node's
    larger neighbours at its smallest neighbour, and then its smaller ones, until all
    point at their component; the number of rounds grows with the logarithm of the
    graph's size, and links that do so from the start need none. Edges are saved to
    the shared checkpoint folder between rounds, and only counts reach the driver.
    A node with very many edges is a hot key of the joins, which adaptive execution splits.
    """
    a, b = links.columns
    edges = checkpointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    while not all_settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = join_splittable(both, least, ["u"]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_splittable(large, least, ["u"])
        edges = checkpointed(small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u <> v").distinct())
    return edges.toDF("id", "component")


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """The ``rows`` whose id has a component, with that component.

    ``components`` is a saved table of id and component. It is broadcast while it has up
    to ``BROADCAST_ROWS`` rows, so that wide rows stay where they are; beyond, both sides are shuffled.
    """
    few = components.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(components) if few else components, "id")


def in_tiles(members: DataFrame, group: list[str], id_col: str, weight: str, most: int) -> DataFrame:
    """Rows dealt to tiles, so that any two rows of a group meet in one and no tile is large.

    A group whose ``weight`` adds up to ``most`` or less is one tile. A larger one
    is cut into blocks of about that weight by a hash of ``id_col``, and each two blocks
    make a tile. Adds tile_a and tile_b, the two blocks, and block, the row's own.
    """
    blocks = members.groupBy(*group).agg(F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(id_col), F.col("_blocks")).cast("int")
    return (
        join_splittable(members, blocks, group)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile_a", F.least("block", "_other"))
        .withColumn("tile_b", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def per_tile(tiles: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str, n_calls: int) -> DataFrame:
    """``function`` applied to the rows of each combination of whole-number ``keys``.

    Most groups have few rows, so they come in ``n_calls`` lots, each with many groups.
    """

    def apply(lot: pa.Table) -> pa.Table:
        lot = lot.combine_chunks().sort_by([(key, "ascending") for key in keys])
        values = np.stack([lot[key].to_numpy() for key in keys])
        starts = np.flatnonzero(np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0)))
        ends = np.append(starts[1:], len(lot))
        return pa.concat_tables([function(lot.slice(start, end - start)) for start, end in zip(starts.tolist(), ends.tolist())])

    return tiles.withColumn("_lot", F.pmod(F.xxhash64(*keys), F.lit(n_calls))).groupBy("_lot").applyInArrow(apply, schema)
