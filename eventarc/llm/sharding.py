"""Shards along a Hilbert curve, so that a shard spans little of every metadata dimension.

Each dimension is cut at its quantiles into equal shares. The cell of a row has
a number on a Hilbert curve through all cells; neighbours on the curve are
neighbours in every dimension. Rows are sorted by that number and cut into runs
of equal counts, so minima and maxima of the dimensions prune whole shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each dimension has 2 to this power cells.
BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (0 to 2**bits - 1 in each dimension) on the Hilbert curve."""
    x = cells.T.astype("int64").copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:  # undo the turns of the curve, from the largest cubes to the smallest
        low = bit - 1
        for axis in range(len(x)):
            turned = (x[axis] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swapped)
            x[axis] ^= swapped
        bit >>= 1
    for axis in range(1, len(x)):  # Gray code over the axes
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for own in x:
            index = index << 1 | (own >> bit & 1)
    return index


def _string_cuts(rows: DataFrame, column: str) -> list[str]:
    """The strings that cut ``column`` into equal shares of its rows. No task sees more than its range of the different strings."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("part")).checkpoint()
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = ranged.join(F.broadcast(before), "part").select("value", "n", "total", upto.alias("upto"))
    return [row.value for row in placed.where(f"upto * {2**BITS} div total > (upto - n) * {2**BITS} div total").select("value").collect()]


def hilbert_shards(rows: DataFrame, dimensions: list[str], n_shards: int, ties: list[str]) -> DataFrame:
    """``rows`` with curve, shard (0 to ``n_shards`` - 1) and slot (its place in the shard, from 0).

    Shards' row counts differ by one at most. ``dimensions`` are numbers or
    strings, which are compared whole; nulls lie in the first cell. Rows of a cell
    are sorted by ``ties``; rows that are equal there too may change places. Columns
    of the three names are replaced. No task sees more than its range of the sorted rows.
    """
    kinds = dict(rows.dtypes)
    numbers = [name for name in dimensions if kinds[name] != "string"]
    steps = [n / 2**BITS for n in range(1, 2**BITS)]
    found = rows.agg(F.lit(0), *[F.percentile_approx(F.col(name).cast("double"), steps, 10_000) for name in numbers]).first()
    cuts = dict(zip(numbers, found[1:])) | {name: _string_cuts(rows, name) for name in dimensions if kinds[name] == "string"}

    def cell(name: str) -> Column:
        kind = "string" if kinds[name] == "string" else "double"
        own = F.array(*[F.lit(cut) for cut in sorted(set(cuts[name] or []))]).cast(f"array<{kind}>")
        return F.when(F.col(name).isNull(), 0).otherwise(F.size(F.filter(own, lambda cut: cut < F.col(name).cast(kind))))

    @F.pandas_udf("long")
    def curve(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(cells), BITS))

    # The rows' own columns stay in a struct, where their names cannot clash with these.
    placed = rows.select(F.struct("*").alias("row"), curve(*[cell(name) for name in dimensions]).alias("curve"))
    order = ["curve", *[F.col("row")[name] for name in ties]]
    # The id holds the number of the range in its upper bits and the place in the range below.
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    sizes = ranged.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    numbered = ranged.join(F.broadcast(before), F.shiftright("place", 33) == F.col("part")).withColumn("rank", F.expr(f"before + (place & {2**33 - 1})"))
    sharded = numbered.withColumn("shard", F.expr(f"int(rank * {n_shards} div total)"))
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("curve", "shard", "slot")]
    return sharded.select(*kept, "curve", "shard", (F.col("rank") - first).alias("slot"))
