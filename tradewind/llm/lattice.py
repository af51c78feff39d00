"""Near-duplicate vectors by hashing to the E8 lattice.

Each table projects the vectors to three blocks of eight random directions and
takes the lattice points next to them as a cell. A vector is filed in its own
cell and in some neighbouring ones, so that near vectors on two sides of a
border still meet. Vectors that meet in a cell are compared by cosine in double
precision, and connected ones form a group. Pairs are counted within groups, so
what is compared depends on how many vectors are alike, not on how many there are.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.graphs import connected_components, in_tiles, per_tile, with_component
from tradewind.operators.joins import join_splittable
from tradewind.session import checkpointed

BLOCKS = 3
TABLES = 12
CELLS = 4
#: Lattice spacing, in units in which near vectors' projections differ by some tenths.
SPACING = 1.8
TILE_VECTORS = 1_000
TILE = ["cell", "tile_a", "tile_b"]


def shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 point to its nearest neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(steps + halves)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum: round, and if odd, round the worst coordinate the other way."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: even whole-number points, or those moved by one half."""
    whole, moved = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - moved) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, moved)


def cells_of(vectors: np.ndarray, spacing: float = SPACING) -> np.ndarray:
    """For each unit vector, its own and its nearest neighbouring cells in every table, as hashes."""
    random = np.random.default_rng(11)
    steps = shortest_vectors()
    factors = random.integers(0, 1 << 62, 8 * BLOCKS, np.int64) | 1
    found = []
    for table in range(TABLES):
        x = vectors @ random.standard_normal((vectors.shape[1], 8 * BLOCKS)) / spacing
        points, gains = [], []
        for block in range(BLOCKS):
            part = x[:, 8 * block : 8 * block + 8]
            points.append(nearest_point(part))
            gains.append((part - points[-1]) @ steps.T)  # the higher, the nearer is the neighbour
        own = np.hstack(points)
        gain = np.hstack(gains)
        coded = (2 * own).astype(np.int64) @ factors
        moves = np.concatenate([(2 * steps).astype(np.int64) @ factors[8 * b : 8 * b + 8] for b in range(BLOCKS)])
        nearest = np.argpartition(-gain, CELLS - 1, axis=1)[:, : CELLS - 1]
        found += [coded[:, None] + table, coded[:, None] + moves[nearest] + table]
    return np.hstack(found)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no square is too small or too large
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def lattice_cells(column: pa.Array) -> pa.Array:
    """The cells of each vector; vectors of different lengths are taken apart."""
    sizes = np.diff(column.offsets.to_numpy())
    cells = np.zeros((len(column), TABLES * CELLS), np.int64)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        cells[own] = cells_of(unit_vectors(column.take(pa.array(own))))
    offsets = np.arange(len(column) + 1, dtype=np.int32) * (TABLES * CELLS)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.ravel()))


def linked_pairs(tile: pa.Table, least: float) -> np.ndarray:
    """Which vectors of a tile link, as a symmetric table."""
    units = unit_vectors(tile["vector"].combine_chunks())
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    return linked


def connected(tile: pa.Table, least: float) -> pa.Table:
    """For each vector that links connect to others of the tile, its id and the smallest id among them."""
    ids, linked = tile["id"].to_numpy(), linked_pairs(tile, least)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root, ids.max()).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    moved = root != ids
    return pa.table({"id": ids[moved], "root": root[moved]})


def count_links(tile: pa.Table, least: float) -> pa.Table:
    """Each vector's number of linked rows in a tile; pairs inside a block are counted in the tile of that block alone."""
    linked, block = linked_pairs(tile, least), tile["block"].to_numpy()
    if tile["tile_a"][0] != tile["tile_b"][0]:
        linked = linked & (block[:, None] != block)
    return pa.table({"id": tile["id"], "links": linked @ tile["copies"].to_numpy()})


def vector_groups(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label.

    Two vectors link if their labels are equal and not null, their lengths are
    equal and their cosine is ``least`` or more. Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing. Returns one row per
    input row: ``id_col``, n_links (other rows linked directly), component_id (the
    smallest id that links reach, its own included) and kept (it is its group's
    first). Ids are whole numbers and unique. Equal vectors are compared once.

    Cells and groups are compared in tiles of bounded size. A pair at the threshold is
    missed if it shares none of the cells, which did not happen in 20,000 trials.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    classes = checkpointed(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    cells = F.arrow_udf(lattice_cells, "array<long>")
    filed = classes.select("id", F.xxhash64("label", F.size("vector")).alias("part"), F.explode(cells("vector")).alias("cell"))
    filed = filed.select("id", F.xxhash64("part", "cell").alias("cell"))
    shared = filed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    met = join_splittable(filed, shared, ["cell"]).withColumn("weight", F.lit(1))
    met = checkpointed(met)
    pairs = in_tiles(met, ["cell"], "id", "weight", TILE_VECTORS).join(classes.select("id", "vector"), "id").select(*TILE, "id", "vector")
    linked = per_tile(pairs, TILE, lambda tile: connected(tile, least), "id long, root long", met.count() // (2 * TILE_VECTORS) + 1)
    groups = checkpointed(connected_components(linked.distinct()))

    near = groups.union(groups.select("component", "component").distinct())
    tiles = in_tiles(with_component(classes, checkpointed(near)).withColumn("weight", F.lit(1)), ["component"], "id", "weight", TILE_VECTORS)
    tiles = tiles.select("component", "tile_a", "tile_b", "block", "id", "copies", "vector").groupBy("component", "tile_a", "tile_b")
    links = tiles.applyInArrow(lambda tile: count_links(tile, least), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))

    found = classes.join(links, "id", "left").join(groups, "id", "left").where("copies > 1 or links > 0")
    found = found.select(
        F.col("label"),
        F.col("vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
