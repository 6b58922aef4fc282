"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors are rotated and cut into blocks of dimensions. If two vectors are
within a squared distance, then in at least one block they are within that
block's share of it. So each block is range-joined on its own: rows are laid
out along the block's first dimension in cells two radii wide, with a copy in
the next cell where the radius reaches into it. Pairs within the budget of some
block are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventarc.llm.groups import connected_components, tiles
from eventarc.llm.similar import smallest_reached

BLOCKS = 4
#: Rows of one cell that are compared at once, against as many others.
BLOCK_ROWS = 4096
#: Rows that are compared exactly at once with all others of a tile.
STRIP_ROWS = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@cache
def _rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a length."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    rotated = _unit(vectors) @ _rotation(vectors.shape[1])
    return np.array_split(rotated, min(BLOCKS, vectors.shape[1]), axis=1)


def _budgets(size: int, least: float) -> list[float]:
    """Each block's share of the squared distance, with a margin for rounding."""
    blocks = np.array_split(np.arange(size), min(BLOCKS, size))
    return [(2 - 2 * least) * len(block) / size + 1e-9 for block in blocks]


def _with_partner(block: np.ndarray, budget: float, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of a tile have one of the other side within the budget; in single precision, so with a margin."""
    squares, ones = (block**2).sum(axis=1), np.ones(len(block))
    distances = np.column_stack((-2 * block, squares, ones)).astype("f4")[left] @ np.column_stack((block, ones, squares)).astype("f4")[right].T
    if left is right:
        np.fill_diagonal(distances, np.inf)
    found = np.zeros(len(block), bool)
    found[left] |= distances.min(axis=1) <= budget + 1e-5
    found[right] |= distances.min(axis=0) <= budget + 1e-5
    return found


def _links_in_tile(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each vector: how many others are linked here, counted by copies, and the smallest id that these links lead to.

    A pair within the budget of several blocks is counted in the first, and in the cell where its smaller id is at home.
    """
    rows = rows.sort_values("id", ignore_index=True)
    own, tile_a, tile_b = (int(rows[name][0]) for name in ("part", "tile_a", "tile_b"))
    vectors = np.stack(rows.vector.to_numpy()).astype(float)
    budgets, blocks = _budgets(vectors.shape[1], least), _subspaces(vectors)[:own + 1]
    left = np.flatnonzero(rows.block == tile_a)
    found = _with_partner(blocks[own], budgets[own], left, left if tile_a == tile_b else np.flatnonzero(rows.block == tile_b))
    rows, unit, blocks = rows[found], _unit(vectors[found]), [block[found] for block in blocks]
    ids, home, side = rows.id.to_numpy(), rows.home.to_numpy(), rows.block.to_numpy()
    linked = np.zeros((len(rows), len(rows)), bool)
    for start in range(0, len(rows), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        close = home[strip, None] & (unit[strip] @ unit.T >= least) & (ids[strip, None] < ids)
        for part, (block, budget) in enumerate(zip(blocks, budgets)):
            squares = (block**2).sum(axis=1)
            within = squares[strip, None] + squares - 2 * block[strip] @ block.T <= budget
            close &= within if part == own else ~within
        linked[strip] = close if tile_a == tile_b else close & (side[strip, None] != side)
    linked |= linked.T
    links = pd.DataFrame({"id": ids, "reached": ids[smallest_reached(linked)], "n_links": linked @ rows.n_copies.to_numpy()})
    return links[linked.any(axis=1)]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93) -> DataFrame:
    """id, n_links, component_id and kept of every row: which vectors of a label have a cosine of ``least`` or more.

    Equal vectors of a label are compared once and count as often as they
    occur. Rows whose label or vector is null, and zero vectors or those with
    null or non-finite components, link with nothing; so do vectors of
    different lengths with each other. Ids are integers, each in one row.
    """
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast(kind).alias("vector"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.where(sound & F.col("id").isNotNull())
    different = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies")).checkpoint()

    def in_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Two rows for each block of a vector: one in its home cell, one in the cell that its radius reaches into."""
        for batch in batches:
            for size, own in batch.groupby(batch.vector.map(len)):
                for part, (block, budget) in enumerate(zip(_subspaces(np.stack(own.vector.to_numpy())), _budgets(size, least))):
                    at = block[:, 0] / (2 * budget**0.5)
                    cell = np.floor(at).astype("int64")
                    for home, place in ((True, cell), (False, np.where(at - cell < 0.5, cell - 1, cell + 1))):
                        yield own.assign(size=size, part=part, cell=place, home=home)

    cells = different.select("id", "n_copies", "vector", "label").mapInPandas(
        in_cells, f"id long, n_copies long, vector {kind}, label {different.schema['label'].dataType.simpleString()}, size int, part int, cell long, home boolean")
    keys = ["label", "size", "part", "cell"]
    tile = [*keys, "tile_a", "tile_b"]  # dealt out anew, or all tiles of a large cell would stay in one task
    links = tiles(cells, keys, F.xxhash64("id"), BLOCK_ROWS).repartition(*tile).groupBy(*tile).applyInPandas(
        lambda rows: _links_in_tile(rows, least), "id long, reached long, n_links long").checkpoint()
    components = connected_components(links, "id", "reached")
    known = different.join(links.groupBy(F.col("id").alias("linked_id")).agg(F.sum("n_links").alias("n_links")), F.col("id") == F.col("linked_id"), "left").join(
        components, F.col("id") == F.col("node"), "left").select(
        F.col("label").alias("known_label"), F.col("vector").alias("known_vector"), (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(known, sound & (F.col("label") == F.col("known_label")) & (F.col("vector") == F.col("known_vector")), "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))
