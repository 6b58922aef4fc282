"""Documents packed into sequences of a fixed length by a grouping genetic algorithm.

A solution is a set of sequences. Crossover takes the best-filled sequences of
one solution whole into another, removes the sequences there that hold the same
documents, and puts the documents that lost their place where they fit best.
Groups of documents evolve apart; each has islands that start from different
orders, and the islands' elites then meet and are crossed once more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventarc.llm.tokens import ids_of

#: About so many pieces are packed together.
GROUP_PIECES = 6000
ISLANDS = 2
POPULATION = 10
#: Evolution ends when so many generations in a row save no sequence.
PATIENCE = 25

Bins = list[list[int]]


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Add pieces in this order, each to the fullest bin that still has room, else to a new one."""
    bins = [list(own) for own in bins]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for place, own in enumerate(bins):
        room = capacity - sum([lengths[piece] for piece in own])
        by_room[room].append(place)
        rooms |= 1 << room
    for piece in order:
        length = lengths[piece]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, len(bins)
            bins.append([])
        bins[place].append(piece)
        by_room[room - length].append(place)
        rooms |= 1 << (room - length)
    return bins


def cross(giver: Bins, taker: Bins, lengths: list[int], capacity: int, share: float) -> Bins:
    """``taker`` with the fullest bins of ``giver``; displaced pieces go where they fit best, the longest first."""
    filled = sorted(giver, key=lambda own: -sum([lengths[piece] for piece in own]))[:max(1, int(share * len(giver)))]
    taken = {piece for own in filled for piece in own}
    kept = [own for own in taker if taken.isdisjoint(own)]
    displaced = {piece for own in taker for piece in own} - taken - {piece for own in kept for piece in own}
    return best_fit(sorted(displaced, key=lambda piece: (-lengths[piece], piece)), lengths, capacity, filled + kept)


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Bins]) -> Bins:
    """The best solution found from ``elites`` and new ones.

    It ends where no solution can be shorter, or after ``PATIENCE`` generations that saved no sequence.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)

    def rated(bins: Bins) -> tuple[int, int, Bins]:
        return len(bins), -sum(sum([lengths[piece] for piece in own]) ** 2 for own in bins), bins

    population = sorted(map(rated, elites))
    while len(population) < POPULATION and not (population and population[0][0] <= least):
        blur = rng.uniform(0, 0.15 * capacity * len(population) / POPULATION, len(lengths)) if population or seed else np.zeros(len(lengths))
        order = np.argsort(-(np.array(lengths) + blur), kind="stable").tolist()
        population = sorted([*population, rated(best_fit(order, lengths, capacity, []))])
    idle = 0
    while population[0][0] > least and idle < PATIENCE:
        shortest = population[0][0]
        giver, taker = rng.choice(len(population), 2, replace=False)
        child = cross(population[giver][2], population[taker][2], lengths, capacity, rng.uniform(0.3, 0.9))
        population = sorted([*population, rated(child)])[:POPULATION]
        idle = 0 if population[0][0] < shortest else idle + 1
    return population[0][2]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, piece, start, length and ids_crc32 of each piece of a tokenized document with its end id.

    Only documents over ``capacity`` are cut; the rest above whole pieces comes first. A null text is empty.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, ids in zip(batch.id, ids_of(batch.text, tokenizer_file)):
                ids += end
                n = len(ids) // 4
                stops = range(n - (n - 1) // capacity * capacity, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, in few sequences of at most ``capacity``.

    ``length`` says how much room a row takes, from 1 to ``capacity``. Rows may
    be equal in every column. Whole pieces fill a sequence of their own. Columns
    of the two names are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")).checkpoint()
    length = F.col("piece.length")
    open_rows = rows.where(length < capacity).select("row", length.alias("length"))
    groups = max(1, round(open_rows.count() / GROUP_PIECES))
    grouped = open_rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def solved(part: pd.DataFrame, seed: int, elites: list[Bins]) -> np.ndarray:
        place = np.empty(len(part), "int64")
        for number, own in enumerate(evolve(part.length.tolist(), capacity, seed, elites)):
            place[own] = number
        return place

    def start(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row", ignore_index=True)
        return part.assign(place=solved(part, int(part.island[0]), []))

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        """Each island's elite comes as one place for each piece."""
        part = part.sort_values("row", ignore_index=True)
        places = np.stack(part.places.to_numpy())
        elites = [[own.tolist() for own in np.split(np.argsort(at, kind="stable"), np.cumsum(np.bincount(at))[:-1])] for at in places.T]
        part["place"] = solved(part, ISLANDS, elites)
        offset = part.groupby("place").length.cumsum() - part.length
        return pd.DataFrame({"packed_row": part.row, "sequence_id": part.group * 2**32 + part.place, "offset": offset})

    islands = grouped.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).groupBy("group", "island").applyInPandas(
        start, "row long, length long, group long, island int, place long")
    elites = islands.groupBy("group", "row", "length").agg(F.array_sort(F.collect_list(F.struct("island", "place"))).alias("places")).select(
        "group", "row", "length", F.col("places.place").alias("places"))
    packed = elites.groupBy("group").applyInPandas(meet, "packed_row long, sequence_id long, offset long")
    return rows.join(packed, F.col("row") == F.col("packed_row"), "left").select(
        "piece.*", F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"))
