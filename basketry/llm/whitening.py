"""Whitened principal components of vectors by filtered subspace iteration.

The covariance matrix is never formed.  A pass over the data multiplies a block of
directions by it: every task centres its vectors, projects them on the block and
adds up the products, and only sums of the block's size reach the driver.  A
Chebyshev polynomial of the covariance, one pass for each degree, damps directions
of small variance.  The block is then made orthogonal, and the best components
within it are taken (Rayleigh-Ritz).  This goes on until the residual of every
wanted component shows that it is an eigenvector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions in the block beyond those wanted; they speed up convergence.
SPARE = 16
DEGREE = 8
#: Passes that estimate the smallest variance.
LANCZOS_STEPS = 8
#: How much more a filter may raise one direction of the block than another.
LARGEST_GAIN = 1e10
#: Largest residual of a component, as a share of its variance.
TOLERANCE = 1e-12
MAX_ROUNDS = 60


@dataclass
class Whitening:
    """What ``whiten`` needs of the fitted data: ``n`` vectors, exact sums of each
    dimension, components as columns with their variances, and total variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(rows: DataFrame, column: str, scale: int, shift: int) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has no NULL or non-finite
    entry: each entry times ``scale``, rounded down, plus ``shift``."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(value, lambda x: F.floor(x * F.lit(float(scale))) + F.lit(shift))
    return rows.filter(F.col(column).isNotNull() & finite).select("vec_id", scaled.alias("vector"))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """An Arrow array of lists of ``size`` longs as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def added(vectors: DataFrame, size: int, product) -> np.ndarray:
    """The sum over all rows of ``product(X)``, a matrix of fixed size, where ``X``
    has some of the vectors as rows.  Tasks return one matrix each; they are added in
    Spark before the driver sees them."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            if part.num_rows:
                found = product(matrix(part.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(total.size), pa.int32()), "value": total.ravel()})

    shape = product(np.zeros((1, size), np.int64)).shape
    sums = vectors.select("vector").mapInArrow(batches, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    total = np.zeros(int(np.prod(shape)))
    for at, value in sums:
        total[at] = value
    return total.reshape(shape)


def least_variance(multiply, d: int, steps: int = LANCZOS_STEPS) -> float:
    """An estimate just below the smallest variance in any direction, from a few
    passes with one direction each (Lanczos)."""
    basis = np.random.default_rng(1).normal(size=(d, 1))
    basis /= np.linalg.norm(basis)
    images = np.zeros((d, 0))
    for _ in range(min(steps, d)):
        images = np.hstack([images, multiply(basis[:, -1:])])
        rest = images[:, -1:] - basis @ (basis.T @ images[:, -1:])
        rest -= basis @ (basis.T @ rest)
        size = np.linalg.norm(rest)
        if size <= 1e-9 * np.linalg.norm(images[:, -1]):
            break
        basis = np.hstack([basis, rest / size])
    basis = basis[:, : images.shape[1]]
    values, turn = np.linalg.eigh(basis.T @ images)
    return max(0.0, float(values[0] - np.linalg.norm(images @ turn[:, 0] - values[0] * (basis @ turn[:, 0]))))


def filtered(multiply, block: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to ``block``: it stays small
    for variances between ``low`` and ``cut`` and is 1 at ``top``.

    Its degree is lower where ``top`` stands out, so that the other directions of the
    block don't drown in that one."""
    half, middle = (cut - low) / 2, (cut + low) / 2
    growth = np.arccosh(max((top - middle) / half, 1 + 1e-9))
    sigma = first = half / (top - middle)
    before, now = block, (multiply(block) - middle * block) * (sigma / half)
    for _ in range(min(DEGREE, int(np.log(LARGEST_GAIN) / growth)) - 1):
        after = 1 / (2 / first - sigma)
        before, now = now, (multiply(now) - middle * now) * (2 * after / half) - sigma * after * before
        sigma = after
    return now


def leading(multiply, d: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest variances, falling, and their directions as columns.

    A direction is certain once the covariance maps it on itself but for
    ``TOLERANCE``.  Certain ones are set aside and kept out of the block, so that
    large variances don't disturb small ones."""
    known, variances = np.zeros((d, 0)), np.zeros(0)

    def apart(block: np.ndarray) -> np.ndarray:
        return block - known @ (known.T @ block)

    def within(block: np.ndarray) -> np.ndarray:
        return apart(multiply(block))

    block = np.random.default_rng(0).normal(size=(d, min(d, k + SPARE)))
    low = None
    for _ in range(MAX_ROUNDS):
        block = np.linalg.qr(apart(np.linalg.qr(apart(block))[0]))[0]
        image = within(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(variances.max(initial=0), values[0])
        certain = np.linalg.norm(image - block * values, axis=0) <= np.maximum(TOLERANCE * values, 1e-14 * top)
        new = len(values) if certain.all() else int(np.argmin(certain))
        known, variances = np.hstack([known, block[:, :new]]), np.append(variances, values[:new])
        if len(variances) >= k:
            order = np.argsort(-variances, kind="stable")[:k]
            return variances[order], known[:, order]
        block, values = block[:, new:], values[new:]
        if low is None:
            low = least_variance(multiply, d)
        elif values[-1] < low:
            low = 0.0  # the estimate was too high, so the filter raised what lies below it
        cut = max(values[-1], low + 1e-9 * values[0])
        if values[0] > cut:
            block = filtered(within, block, low, cut, values[0])
    raise ArithmeticError(f"only {len(variances)} of {k} components are certain after {MAX_ROUNDS} rounds")


def fit(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """The ``k`` components of largest variance over all ``vectors``, which hold
    longs and are of equal length; NULL without vectors.

    There are fewer components where the vectors vary in fewer directions.
    """
    first = vectors.select("vector").first()
    if first is None or not first.vector:
        return None
    d = len(first.vector)
    n, *sums = vectors.agg(F.count("*"), *[F.sum(F.col("vector")[i]) for i in range(d)]).first()
    mean = np.array([s / n for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return added(vectors, d, product) / n

    total = float(added(vectors, d, lambda x: ((x - mean) ** 2).sum(axis=0, keepdims=True)).sum()) / n
    if total == 0:
        return Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0)
    values, found = leading(multiply, d, min(d, k))
    held = values > 1e-12 * values[0]
    return Whitening(n, sums, found[:, held], values[held], total)


def whiten(vectors: DataFrame, found: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` (squared distance from the mean times ``n`` squared,
    exact) and ``whitened``: the row's component scores, each of variance 1."""
    n, d = found.n, len(found.sums)
    mean = np.array([s / n for s in found.sums])
    scale = found.components / np.sqrt(found.variances)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = matrix(part.column("vector"), d)
            # Python's own integers where a sum of squares may not fit 64 bits.
            wide = n * float(np.abs(x - mean).max(initial=0)) * d**0.5 > 2**31
            apart = n * x.astype(object if wide else np.int64) - np.array(found.sums, object if wide else np.int64)
            squares = [Decimal(int(v)) for v in (apart * apart).sum(axis=1)]
            scores = (x - mean) @ scale
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": part.column("vec_id"),
                    "deviation": pa.array(squares, pa.decimal128(38, 0)),
                    "whitened": pa.array(list(scores), pa.list_(pa.float64())),
                }
            )

    return vectors.select("vec_id", "vector").mapInArrow(
        batches, "vec_id long, deviation decimal(38,0), whitened array<double>"
    )


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """Largest entry of the whitened rows' covariance minus the identity."""
    mean = np.array([s / found.n for s in found.sums])
    scale = found.components / np.sqrt(found.variances)

    def product(x: np.ndarray) -> np.ndarray:
        scores = (x - mean) @ scale
        return np.vstack([scores.T @ scores, scores.sum(axis=0)])

    sums = added(vectors, len(found.sums), product) / found.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(found.variances))).max(initial=0))


def components(rows: DataFrame, column: str = "embedding", k: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """One row for each vector and component: the score in the component, scaled to
    variance 1, with figures of the fit.

    ``rows`` needs ``vec_id`` and vectors in ``column``.  Vectors that are NULL, hold a
    NULL or non-finite entry or are not of the most frequent length are left out;
    repeated rows count each time.  Directions without variance are no components, so
    a table without rows, with one row or with equal rows gives no rows.
    ``deviation`` is NULL where it does not fit a long.
    """
    vectors = whole_vectors(rows, column, scale, shift).checkpoint()
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.filter(F.size("vector") == (lengths.size if lengths else 0))
    found = fit(vectors, k)
    kind = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if found is None or not len(found.variances):
        return rows.sparkSession.createDataFrame([], kind)
    shares = F.lit([float(v / found.total) for v in found.variances])
    return (
        whiten(vectors, found)
        .select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(found.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.element_at(shares, F.col("at") + 1).alias("explained"),
            F.lit(identity_error(vectors, found)).alias("identity_error"),
        )
    )
