"""k-means clustering for sparse vectors, implemented as a short series of aggregations.

MLlib's k-means may return fewer than k clusters, and its result depends on the partitioning.
User-facing clusters must be complete and deterministic, so this implementation initialises from
frequent, well-separated points and reseeds any cluster that becomes empty.

A point is a non-empty array of ``(axis, value)`` structs sorted by axis. Every iteration scans all rows;
only the k centroids, and a few initial candidates for each, are collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.literals import nested_literal
from stallwise.operators.frames import literal_frame
from stallwise.sources.scratch import materialise

Centroids = list[dict[str, float]]

_SEED_CANDIDATES_PER_CLUSTER = 20


def k_means(
    df: DataFrame, k: int, unsettled: float = 0.005, max_passes: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows by ``point`` into k clusters, or one per distinct point if there are fewer.

    Returns the rows with ``group``, ``group_size`` and the ``distance`` to their centroid, and the
    centroids as ``group``, ``axis`` and ``value``. ``unsettled`` is the convergence tolerance: the maximum
    fraction of rows that may be closer to another centroid than to their own. Raises ``RuntimeError``
    if the algorithm does not converge within ``max_passes`` iterations.
    """
    df = materialise(df)
    # Each row is assigned to the nearest of ``centroids``; ``means`` and ``sizes`` describe the resulting clusters.
    centroids = _seeds(df, k)
    means, sizes, _ = _update_centroids(df, centroids, centroids)
    for _ in range(max_passes):
        next_centroids = means if all(sizes) else _reseed_empty_clusters(df, means)
        next_means, next_sizes, num_reassigned = _update_centroids(
            df, next_centroids, centroids
        )
        if all(sizes) and num_reassigned <= unsettled * sum(sizes):
            break
        centroids, means, sizes = next_centroids, next_means, next_sizes
    else:
        raise RuntimeError(f"k-means has not settled after {max_passes} passes")

    distance = F.sqrt(F.greatest(F.get(_squared_distances(means), "group"), F.lit(0.0)))
    clustered_df = df.withColumn("group", _nearest_centroid(centroids)).withColumns(
        {
            "group_size": F.get(nested_literal(sizes, "array<bigint>"), "group"),
            "distance": distance,
        }
    )
    coordinates = [
        (cluster, *coordinate)
        for cluster, mean in enumerate(means)
        for coordinate in mean.items()
    ]
    return clustered_df, literal_frame(
        df.sparkSession, coordinates, "group int, axis string, value double"
    )


def _seeds(df: DataFrame, k: int) -> Centroids:
    """Choose initial centroids with a deterministic variant of k-means++.

    Each new seed maximises its row count times its squared distance to the nearest existing seed.
    """
    candidates = _collect_top_points(
        df.groupBy("point").count(), "count", k * _SEED_CANDIDATES_PER_CLUSTER
    )
    seeds: Centroids = []

    def score_candidate(candidate: tuple[dict[str, float], int]) -> float:
        point, count = candidate
        distances = (
            sum((point.get(axis, 0) - seed.get(axis, 0)) ** 2 for axis in point | seed)
            for seed in seeds
        )
        return count * min(distances, default=1.0)

    while candidates and len(seeds) < k:
        best = max(candidates, key=score_candidate)
        candidates.remove(best)
        seeds.append(best[0])
    return seeds


def _update_centroids(
    df: DataFrame, centroids: Centroids, previous: Centroids
) -> tuple[Centroids, list[int], int]:
    """Assign rows to their nearest centroid and return the cluster means, sizes and number of reassigned rows."""
    assigned_df = df.select(
        "point",
        _nearest_centroid(centroids).alias("group"),
        _nearest_centroid(previous).alias("old_group"),
    )
    sums_df = (
        assigned_df.selectExpr(
            "group",
            "group != old_group AS moved",
            "posexplode(point) AS (place, entry)",
        )
        .groupBy("group", "entry.axis")
        .agg(
            F.sum("entry.value"),
            F.expr("count_if(place = 0)"),
            F.expr("count_if(place = 0 AND moved)"),
        )
    )
    totals: Centroids = [{} for _ in centroids]
    sizes, num_reassigned = [0] * len(centroids), 0
    for cluster, axis, total, axis_rows, axis_reassigned in sorted(sums_df.collect()):
        totals[cluster][axis] = total
        sizes[cluster] += axis_rows
        num_reassigned += axis_reassigned
    means = [
        {axis: total / size for axis, total in cluster.items()}
        for cluster, size in zip(totals, sizes)
    ]
    return means, sizes, num_reassigned


def _reseed_empty_clusters(df: DataFrame, means: Centroids) -> Centroids:
    """Replace the centroids of empty clusters with the points farthest from the remaining centroids."""
    non_empty = [mean for mean in means if mean]
    distances_df = (
        df.select("point")
        .distinct()
        .withColumn("gap", F.array_min(_squared_distances(non_empty)))
    )
    return non_empty + [
        point
        for point, _ in _collect_top_points(
            distances_df, "gap", len(means) - len(non_empty)
        )
    ]


def _collect_top_points(
    points_df: DataFrame, score_col: str, n: int
) -> list[tuple[dict[str, float], float]]:
    top_df = points_df.orderBy(F.desc(score_col), F.xxhash64("point")).limit(n)
    return [(dict(map(tuple, row.point)), row[score_col]) for row in top_df.collect()]


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from ``point`` to each centroid.

    Starts from the centroids' squared norms, so only the axes present in the point need to be visited.
    """
    axes = sorted({axis for centroid in centroids for axis in centroid})
    # One row per axis and one column per centroid. The last row is all zeros, for axes absent from every centroid.
    matrix = np.array(
        [[centroid.get(axis, 0.0) for centroid in centroids] for axis in [*axes, None]]
    )

    def compute_distances(points: pa.Array) -> pa.Array:
        names, values = points.flatten().flatten()
        centroid_values = matrix[
            pc.index_in(names, pa.array(axes, names.type))
            .fill_null(len(axes))
            .to_numpy()
        ]
        x = values.to_numpy()[:, None]
        sizes = points.value_lengths().to_numpy()
        distances = (matrix**2).sum(0) + np.add.reduceat(
            x * (x - 2 * centroid_values), sizes.cumsum() - sizes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * distances.shape[1], distances.ravel()
        )

    return F.arrow_udf(compute_distances, "array<double>")("point")
