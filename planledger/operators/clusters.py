"""Deterministic k-means clustering, independent of row order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.sources.scratch import materialize, scratch_scope

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3

type Centres = list[tuple[float, ...]]


@scratch_scope()
def cluster_of(rows: DataFrame, axes: Sequence[str], clusters: int) -> Column:
    """Fit k-means with at most ``clusters`` centroids and return a cluster index expression.

    Each iteration is one aggregation over the distinct points, weighted by row count. Centroids
    are initialized greedily, each at the point that contributes most to the error. Sums use
    decimals, so they don't depend on summation order.
    """
    points = materialize(rows.groupBy(*axes).agg(F.count("*").alias("weight")))
    centroids: Centres = []
    while len(centroids) < clusters:
        error = F.col("weight") * (
            F.array_min(_squared_distances(axes, centroids)) if centroids else 1
        )
        max_error_point = (
            points.where(error > 0).orderBy(error.desc(), *axes).select(*axes).first()
        )
        if max_error_point is None:
            break
        centroids.append(tuple(max_error_point))
    if not centroids:
        return F.lit(0)

    means = [
        F.expr(f"sum(cast({x} * weight AS decimal(30, 12))) / sum(weight)")
        for x in axes
    ]
    for _ in range(_MAX_ITERATIONS):
        cluster_means = (
            points.groupBy(_nearest_centroid(axes, centroids)).agg(*means).collect()
        )
        updated = {
            cluster_id: tuple(map(float, mean)) for cluster_id, *mean in cluster_means
        }
        previous, centroids = centroids, [
            updated.get(i, centroid) for i, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, previous, centroids)) < _TOLERANCE:
            break
    return _nearest_centroid(axes, centroids)


def _squared_distances(axes: Sequence[str], centroids: Centres) -> Column:
    def squared_distance_sql(centroid: tuple[float, ...]) -> str:
        return " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(axes, centroid)
        )

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _nearest_centroid(axes: Sequence[str], centroids: Centres) -> Column:
    distances = _squared_distances(axes, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
