"""Codes and neighbours of embeddings on small built rows, against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm import vector_codes, vector_search

ROWS = "vec_id long, embedding array<float>, label int, code string, rank string, ids int"


def build(spark, vectors):
    """Rows with extra columns, some named like columns of the operators."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], (i or 0) % 3 or None, "x", "y", 1)
                                  for i, v in vectors], ROWS)


@pytest.fixture(scope="module")
def vectors():
    """Clusters, a vector with hundreds of copies, and rows that can't be used."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6, 8))[rng.integers(0, 6, 900)] + rng.normal(scale=0.3, size=(900, 8))
    points[300:650] = points[7]
    odd = [None, [], [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.5] * 5, [0.0] * 8]
    return list(enumerate(np.float32(points).tolist())) + [(2000 + k, v) for k, v in enumerate(odd)]


def test_curve_visits_every_cell_and_moves_by_one():
    for axes, bits in ((1, 4), (2, 3), (3, 2), (5, 1)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        places = vector_codes.curve_positions(cells, bits)
        assert sorted(places.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_shortlist_holds_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(1)
    for _ in range(200):
        entries, points = rng.integers(-50, 50, (20, 3)), rng.integers(-9, 9, (30, 3)) + rng.integers(-50, 50, 3)
        listed = vector_codes.shortlist(points.min(0), points.max(0), entries)
        best = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (listed[vector_codes.nearest(points, entries[listed])[0]] == best).all()


def test_large_components_are_compared_exactly():
    base = (1 << 26) - 2
    points, entries = np.array([[base, base]]), np.array([[-base, 0], [1 - base, 0], [-base, 1]])
    best, error = vector_codes.nearest(points, entries)
    assert best.tolist() == [1] and error.tolist() == [(2 * base - 1) ** 2 + base ** 2]


def brute_codes(points, entries, rounds):
    parts = np.floor(points.astype(float) * 1024).astype(np.int64).reshape(len(points), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()

    def assign():
        far = ((parts.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        return far.argmin(2), far.min(2).sum(0)

    for _ in range(rounds):
        best, _ = assign()
        for p, e in itertools.product(range(4), range(len(books[0]))):
            if (best[p] == e).any():
                books[p, e] = parts[best[p] == e, p].sum(0) // (best[p] == e).sum()
    best, errors = assign()
    return ["".join(f"{b:02x}" for b in code) for code in best.T], errors.tolist(), books


def test_codes_equal_brute_force(spark, vectors):
    usable = [(i, v) for i, v in vectors if i < 2000 or i == 2006]
    codes, errors, books = brute_codes(np.float32([v for _, v in usable]), 40, 3)
    got, codebooks = vector_codes.compress(build(spark, vectors[::-1]), entries=40, rounds=3)
    assert (codebooks == books).all()
    rows = sorted(got.collect())
    assert [(r.vec_id, r.code, r.error) for r in rows] == [(i, c, e) for (i, _), c, e in zip(usable, codes, errors)]
    assert got.columns == ["vec_id", "label", "rank", "ids", "code", "error"]


def test_codes_of_few_short_and_no_vectors(spark):
    few = build(spark, [(1, [1, 2, 3, 4, 5]), (1, [1, 2, 3, 4, 5]), (None, [9, 9, 9, 9, 9])])
    rows = vector_codes.compress(few)[0].collect()
    # The fourth part is all filling, so everyone's is equal there.
    assert sorted((r.code, r.error) for r in rows) == [("00000000", 0), ("00000000", 0), ("02020200", 0)]
    assert vector_codes.compress(build(spark, []))[0].collect() == []


def test_label_errors_and_codebook_digest(spark, vectors, tmp_path):
    build(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    totals = {}
    for r in rows:
        totals[r.vec_id % 3] = totals.get(r.vec_id % 3, 0) + r.error
    assert len(rows) == 901 and all(r.label_error == totals[r.vec_id % 3] for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1


def brute_neighbours(usable, query):
    """All others, nearest first, with their distances."""
    ids, points = np.array([i for i, _ in usable]), np.float64(np.float32([v for _, v in usable]))
    far = np.sqrt(((points - points[ids == query]) ** 2).sum(1))
    order = np.lexsort((ids, far))
    return {int(ids[k]): float(far[k]) for k in order if ids[k] != query}


def test_neighbours_equal_brute_force(spark, vectors):
    usable = [(i, v) for i, v in vectors if i < 2000]
    rows = vector_search.nearest_vectors(build(spark, vectors), F.col("vec_id") % 50 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert sorted(found) == list(range(0, 900, 50))
    hits = 0
    for query, got in found.items():
        want = brute_neighbours(usable, query)
        assert len(got) == 10
        hits += len({i for _, i in got} & set(list(want)[:10]))
        assert all(abs(s - want[i]) < 1e-12 for s, i in got)
    assert hits >= 0.95 * 10 * len(found)
    # Copies are all equally near: the smallest ids are named, the query's own left out.
    assert [i for _, i in found[300]] == [7, *range(301, 310)]


def test_neighbours_of_few_and_no_vectors(spark):
    few = build(spark, [(0, [1, 0]), (1, [0, 1]), (2, [3, 0]), (3, [0, 0]), (None, [1, 0]), (4, None)])
    rows = vector_search.nearest_vectors(few, F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in rows) == [(1, 1), (2, 2)]
    assert vector_search.nearest_vectors(few, F.col("vec_id") == 9).collect() == []
    assert vector_search.nearest_vectors(build(spark, []), F.lit(True)).collect() == []


def test_recall_on_thousands_of_vectors():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 32))[rng.integers(0, 20, 4000)] + rng.normal(scale=0.7, size=(4000, 32))
    links, start = vector_search.build_graph(points)
    ids, _ = vector_search.beam_search(points, links, start, points[:200], vector_search.SEARCH_BEAM)
    best = ((points[:200, None] - points) ** 2).sum(2).argsort(1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) for a, b in zip(ids.tolist(), best.tolist())]) >= 9.5
