"""Operators on vectors, compared with plain versions in numpy."""

import hashlib
import random

import numpy as np
import pytest

from basketry.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, nearest string, n long, cluster int"


def table(spark, vectors, ids=None):
    """Vectors in a table whose other columns have names that the operators use too."""
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], "x", "x", 0, 0) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def draw(n, size=6, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size)) * 2
    return np.float32(centres[rng.integers(0, 5, n)] + rng.normal(size=(n, size)) / 3)


ODD = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]


def plain_clusters(ids, x, k, rounds):
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), list(x[i])))
    centroids = x[order[:k]]
    for turn in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        if turn < rounds:
            centroids = np.array(
                [x[cluster == i].sum(axis=0) // (cluster == i).sum() if (cluster == i).any() else c for i, c in enumerate(centroids)]
            )
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    least = far.min(axis=1)
    return [
        (ids[i], cluster[i], least[i], least[cluster == cluster[i]].sum(), least.sum(), digests[cluster[i]]) for i in range(len(x))
    ]


@pytest.mark.parametrize("n", [200, 3])
def test_clusters_match_a_plain_version(spark, n):
    vectors = draw(n)
    vectors[1] = vectors[0]  # a tie between centroids or members
    ids = random.Random(1).sample(range(10**6), n)
    rows = table(spark, [*vectors, *ODD], [*ids, *range(-6, 0)])
    found = clustering.cluster(clustering.whole_vectors(rows, "embedding", size=6, scale=256), k=7, rounds=3)
    expected = plain_clusters(ids, np.floor(vectors.astype(float) * 256).astype(np.int64), 7, 3)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_repeated_rows_count_each_time(spark):
    rows = table(spark, [[1.0, 1.0]] * 5 + [[3.0, 3.0]], [1] * 5 + [2])
    found = clustering.cluster(clustering.whole_vectors(rows, "embedding", size=2, scale=1), k=1, rounds=1)
    assert sorted(r.distance for r in found.collect()) == [0] * 5 + [8]


def test_no_vectors(spark):
    rows = table(spark, ODD[:1])
    assert clustering.cluster(clustering.whole_vectors(rows, "embedding", size=6, scale=256)).count() == 0
    assert whitening.components(rows).count() == 0


def test_components_match_a_plain_version(spark):
    vectors = draw(300, size=40) * np.linspace(1, 3, 40, dtype=np.float32)
    found = whitening.components(table(spark, [*vectors, *ODD]), k=4).toPandas()
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(axis=0)
    centred = apart / len(x)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    scores = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(scores * np.sign((scores * expected).sum(axis=0)) - expected).max() < 1e-7
    first = found[found.component == 1].sort_values("vec_id")
    assert list(first.deviation) == list((apart**2).sum(axis=1)) and set(found.n) == {300}
    assert np.allclose(found.explained.unique(), values[::-1][:4] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9


def test_equal_vectors_have_no_components(spark):
    assert whitening.components(table(spark, [[1.0, 2.0]] * 4)).count() == 0
    line = whitening.components(table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).toPandas()
    assert set(line.component) == {1} and line.explained[0] == pytest.approx(1)


@pytest.mark.parametrize(
    "variances",
    [
        [1e8, *(1 / i for i in range(1, 60))],
        [2.0**-i for i in range(60)],
        list(np.linspace(1, 2, 200)),
        [1e6, 1e3, 1, *(1e-3 * (1 + i / 100) for i in range(60))],
        [3, 2, 1],
    ],
    ids=["one dominates", "halving", "flat", "steep", "few"],
)
def test_leading_directions_of_hard_spectra(variances):
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(len(variances),) * 2))[0]
    covariance = (basis * np.array(variances)) @ basis.T
    found, directions = whitening.leading(lambda block: covariance @ block, len(variances), min(8, len(variances)))
    expected = sorted(variances, reverse=True)[:8]
    assert np.allclose(found, expected, rtol=1e-6)
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-9)


def test_deviations_beyond_64_bits(spark):
    rows = table(spark, [[-1e12], [1e12]])
    found = whitening.components(rows).toPandas()
    assert found.deviation.isna().all() and np.allclose(found.whitened.abs(), 1)
