"""Packing, sharding, vector links and components against brute-force versions, on rows made up for the tests."""

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventarc.llm import vectors as vector_links
from eventarc.llm.groups import connected_components
from eventarc.llm.packing import evolve, pack, token_pieces
from eventarc.llm.sharding import hilbert_index, hilbert_shards
from eventarc.llm.vectors import near_vectors


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(50)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, 200)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {n: 0 for n in range(51)} | {n: 100 for n in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_sequences_are_gapless_and_few(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 700).tolist() + [100] * 5
    rows = pack(spark.createDataFrame([(n % 300, n) for n in lengths], "doc_id long, length long"), 100).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for own in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(own)))
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(sequences) <= 1.02 * sum(lengths) / 100 + 1


def test_long_documents_are_cut_into_whole_pieces(spark):
    docs = spark.createDataFrame([(1, "word " * 50), (2, None)], "doc_id long, text string")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=16).orderBy("doc_id", "piece").collect()
    assert [row.length for row in pieces if row.doc_id == 1][1:] == [16] * (len(pieces) - 2)
    assert [(row.start, row.length) for row in pieces if row.doc_id == 2] == [(0, 1)]
    assert pack(token_pieces(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equal_counts(spark):
    rows = spark.createDataFrame([(n, None if n % 7 == 0 else "ab"[n % 2], n % 10, n) for n in range(103)], "id long, kind string, size int, shard int")
    found = hilbert_shards(rows, ["kind", "size"], 5, ["id"])
    sizes = {row.shard: (row.n, row.last) for row in found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()}
    assert sorted(sizes) == list(range(5)) and {n for n, _ in sizes.values()} == {20, 21} and all(n == last + 1 for n, last in sizes.values())
    assert hilbert_shards(rows.limit(0), ["kind", "size"], 5, ["id"]).count() == 0


def test_shards_follow_whole_strings_and_keep_every_column(spark):
    names = [f"https://example.org/feeds/{n:02d}" for n in range(16)]  # alike for longer than any fixed prefix
    rows = spark.createDataFrame([(n, names[n * 7 % 16], n, n, n) for n in range(320)], "id long, source string, part int, before int, total int")
    found = hilbert_shards(rows, ["source"], 16, ["id"])
    assert found.columns == [*rows.columns, "curve", "shard", "slot"]
    kept = found.collect()
    assert sorted((row.id, row.part, row.before, row.total) for row in kept) == [(n, n, n, n) for n in range(320)]
    assert {(row.shard, row.source) for row in kept} == set(enumerate(names))


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_vectors_link_as_by_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)  # small blocks: a cell is compared in many tiles
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    vectors = [(n, (centres[n % 30] + 0.13 * rng.standard_normal(16)).tolist(), n % 2) for n in range(240)]
    vectors += [(240, vectors[0][1], 0), (241, None, 0), (242, [0.0] * 16, 0), (243, [float("nan")] * 16, 1), (244, vectors[0][1], None)]
    rows = near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()
    usable = vectors[:241]
    units = np.array([own / np.linalg.norm(own) for own in np.array([vector for _, vector, _ in usable])])
    labels = np.array([label for *_, label in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = np.arange(len(usable))
    for _ in usable:
        least = np.minimum(least, np.where(linked, least, len(usable)).min(axis=1))
    assert linked.sum() > 500
    expected = {n: (int(linked[n].sum()), int(least[n])) for n in range(241)} | {n: (0, n) for n in range(241, 245)}
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_evolution_goes_on_while_it_saves_sequences():
    lengths = np.random.default_rng(6).integers(25, 60, 1000).tolist()
    start = evolve(lengths, 100, 0, [])
    assert sorted(piece for own in start for piece in own) == list(range(1000))
    assert max(sum(lengths[piece] for piece in own) for own in start) <= 100
    assert len(start) <= 436 and len(evolve(lengths, 100, 2, [start, evolve(lengths, 100, 1, [])])) <= 434
