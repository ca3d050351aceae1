"""Whitening and hard negatives against direct computations on small made-up vectors."""

import numpy as np
import pytest

from kobo.llm.hard_negatives import embedding_negatives, hard_negatives, packed_scores
from kobo.llm.whitening import strongest, whiten, whitened_embeddings

VECTORS = "vec_id long, vector array<long>, n long"
LABELLED = "vec_id long, label int, vector array<long>, rank long"


def _whitened(vectors, count):
    """(n, squared deviations, whitened rows, explained) by a full eigendecomposition."""
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    return n, np.square(n * vectors - sums).sum(axis=1), \
        (vectors - sums / n) @ directions[:, :count] / np.sqrt(values[:count]), values[:count] / values.sum()


def test_whitening_counts_repeated_vectors_once(spark):
    rng = np.random.default_rng(4)
    vectors = 1_000_000 + (rng.standard_normal((300, 12)) * np.arange(3, 15) * 10).astype(int)
    vectors[200:] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [5], 1)]
    found = whiten(spark.createDataFrame(rows + odd, VECTORS), components=5).orderBy("vec_id", "component").toPandas()
    n, deviation, whitened, explained = _whitened(vectors, 5)
    assert found.vec_id.tolist() == np.repeat(np.arange(300), 5).tolist() and set(found.n) == {n}
    assert found.deviation.tolist() == np.repeat(deviation, 5).tolist()
    got = found.whitened.to_numpy().reshape(-1, 5)
    assert np.allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, atol=1e-9)
    assert np.allclose(found.explained[:5], explained, rtol=1e-9) and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows, ids", [
    ([], []), ([(1, None, 1)], []), ([(1, [3, 4], 1), (2, [3, 4], 1)], []),
    # Only one direction has any variance; a vector without an id counts like the others.
    ([(1, [0, 2, 2], 1), (None, [0, 4, 4], 1), (3, [0, 9, 9], 1)], [None, 1, 3])])
def test_whitening_leaves_out_what_does_not_vary(spark, rows, ids):
    found = whiten(spark.createDataFrame(rows, VECTORS)).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == ids


def test_strongest_eigenvectors_of_a_nearly_flat_spectrum():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.sort(np.append(rng.uniform(60, 62, 80), rng.uniform(62.5, 64, 10)))[::-1]
    matrix = turn * values @ turn.T
    found, directions = strongest(lambda block: matrix @ block, 90, 10)
    assert np.allclose(found, values[:10], rtol=1e-12)
    assert np.allclose(np.abs((directions * turn[:, :10]).sum(axis=0)), 1)


@pytest.mark.parametrize("size", [3, 200, 10**7, 2**40])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size % 97)
    a, v = rng.integers(-size, size, (7, 33)), rng.integers(-size, size // 2, (40, 33))
    assert (packed_scores(a, v) == a.astype(object) @ v.astype(object).T).all()


def _negatives(rows, is_anchor, positives, negatives):
    rows = [r for r in rows if None not in r[:3]]
    found = []
    for anchor, label, own, _ in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, lab) for i, lab, v, _ in rows)
        for score, match, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found += [(anchor, match, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [16384, 50])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr("kobo.llm.hard_negatives.VECTOR_BLOCK", block)
    monkeypatch.setattr("kobo.llm.hard_negatives.ANCHOR_BLOCK", block // 5)
    rng = np.random.default_rng(9)
    # Few different values, so that many scores tie.
    rows = [(i, int(rng.integers(3)), rng.integers(-2, 4, 5).tolist(), 0) for i in range(160)]
    rows += [(None, 1, [9] * 5, 0), (1000, None, [9] * 5, 0), (1001, 1, None, 0)]
    table = spark.createDataFrame(rows, LABELLED)
    found = hard_negatives(table, table.vec_id % 4 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == _negatives(rows, lambda i: i % 4 == 0, 3, 4)
    assert hard_negatives(table.limit(0), table.vec_id == 0).count() == 0


def test_unsound_embeddings_take_no_part(spark, scratch):
    rows = [(i, [float(i % 5), 0.1 * i], i % 2) for i in range(120)]
    broken = [(200, [float("nan"), 1.0], 0), (300, [None, 1.0], 1), (400, [float("inf"), 1.0], 1), (500, None, 1)]
    table = spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>, label int")
    assert {r.anchor_id for r in embedding_negatives(table).collect()} <= {0, 100}
    table.write.parquet(f"{scratch}/embeddings.parquet")
    assert {r.vec_id for r in whitened_embeddings(spark, scratch).collect()} == set(range(120))
