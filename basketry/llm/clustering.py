"""Clusters of vectors around centroids, in whole numbers.

Vectors and centroids hold integers, so distances, sums and means are exact and do
not depend on how rows are dealt to tasks.  All work on vectors is column
expressions: distances to the centroids, which stand in the plan as literal
arrays, and one sum for each component and cluster.  Only the centroids, whose
number is fixed, ever reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[int]]


def whole_vectors(rows: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """``rows`` whose vector in ``column`` has ``size`` components, none NULL or
    non-finite, with ``vector``: each component times ``scale``, rounded down."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(value, lambda x: F.floor(x * F.lit(float(scale))))
    return rows.filter((F.size(column) == size) & finite).withColumn("vector", scaled)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> Centroids:
    """The ``k`` vectors whose ids hash lowest, fewer if there are fewer vectors."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return [list(r.vector) for r in vectors.orderBy(order, "vector").select("vector").limit(k).collect()]


def nearest(vector: Column, centroids: Centroids) -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centroid; of equally
    near ones that with the smallest number."""

    def distance(centroid: Column) -> Column:
        apart = F.zip_with(vector, centroid, lambda a, b: a - b)
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)

    known = F.lit([[int(x) for x in c] for c in centroids]).cast("array<array<long>>")
    return F.array_min(F.transform(known, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def assign(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """``vectors`` with ``nearest``, the struct of ``distance`` and ``cluster``."""
    return vectors.withColumn("nearest", nearest(F.col("vector"), centroids))


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the mean of its vectors, rounded down; one without
    vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = assign(vectors, centroids).groupBy("nearest.cluster").agg(F.count("*").alias("n"), *sums).collect()
    means = {r.cluster: [s // r.n for s in r[2:]] for r in found}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def fit(vectors: DataFrame, k: int, rounds: int, seed: int) -> Centroids:
    """Centroids after ``rounds`` of assigning every vector and moving centroids."""
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(vectors, centroids)
    return centroids


def by_cluster(values: Sequence, kind: str) -> Column:
    """The value of the row's cluster."""
    return F.element_at(F.lit(list(values)).cast(f"array<{kind}>"), F.col("cluster") + 1)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """For each row of ``vectors`` (``vec_id`` and ``vector``, an array of longs of
    equal length): its cluster and squared distance, the sums of distances over the
    cluster and over all, and the SHA-256 digest of the centroid.

    Repeated rows count each time.  With fewer rows than ``k`` there are as many
    clusters as rows, and an empty table gives an empty one.  Components may reach
    2 ** 28 in size for vectors of 64; beyond, distances overflow and the job fails.
    """
    vectors = vectors.select("vec_id", "vector")
    centroids = fit(vectors, k, rounds, seed)
    kind = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not centroids:
        return vectors.sparkSession.createDataFrame([], kind)
    found = assign(vectors, centroids).select("vec_id", "nearest.cluster", "nearest.distance").checkpoint()
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        by_cluster([sums.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        by_cluster(digests, "string").alias("centroid_sha256"),
    )
