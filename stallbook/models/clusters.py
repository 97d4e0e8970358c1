"""Customer segmentation using k-means rather than fixed rules.

Every k-means iteration scans all buyers, so good initial centroids matter. Buyers are first
aggregated into a coarse grid, and the restarts run on its small set of weighted cells. MLlib's
KMeans is not used: it does not accept initial centroids, and its initialisation ignores weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from stallbook.operators.rfm import AS_OF, dated_buyers
from stallbook.sources.tables import Source, open_tables
from stallbook.sources.workspace import materialize

# Cell width at the centre of the grid, in standard deviations. Cells widen outwards, so even a
# trillion buyers span fewer than 150 cells per axis. The grid is refined by a factor of four until
# it has MIN_CELLS occupied cells, or one for each distinct point.
CELL_SIZE = 0.2
MIN_CELLS = 200
_MAX_REFINEMENTS = 12

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100

_AXES = ("z_recency", "z_frequency", "z_monetary")


def _standardize_features(buyers: DataFrame) -> tuple[DataFrame, int]:
    """Return the buyers with z-scored features (0 for a constant feature) and the buyer count."""
    features = [
        col("recency_days").cast("double"),
        log("frequency"),
        log1p(greatest("monetary", lit(0.0))),
    ]
    stats = (struct(avg(feature), stddev_pop(feature)) for feature in features)
    buyer_count, *stats = buyers.agg(F.count("*"), *stats).first()
    z_scores = {
        axis: (feature - mean) / stddev if stddev else lit(0.0)
        for axis, feature, (mean, stddev) in zip(_AXES, features, stats)
    }
    return buyers.withColumns(z_scores), buyer_count


def _compute_centroids(
    points: DataFrame, group_keys: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's centroid and size in key order. The number of groups must be bounded."""
    means = points.groupBy(group_keys).agg(*map(avg, _AXES), F.count("*"))
    rows = np.array(sorted(means.collect()))
    return rows[:, len(group_keys) : -1], rows[:, -1]


def _fit_cells(cells: np.ndarray, weights: np.ndarray, count: int, seed: int):
    """Run weighted k-means++ once and return the cost and centroids.

    Returns fewer than ``count`` centroids if there are not enough cells.
    """

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, init_weights = cells[:0], weights
    while len(centroids) < count and init_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * compute_squared_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        labels = compute_squared_distances(centroids).argmin(axis=1)
        membership = (labels == np.unique(labels)[:, None]) * weights
        previous, centroids = centroids, membership @ cells / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous, centroids):
            break
    return weights @ compute_squared_distances(centroids).min(axis=1), centroids


def _nearest_centre(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid for each row."""
    distances = ", ".join(
        " + ".join(
            f"pow({axis} - {float(value)}D, 2)" for axis, value in zip(_AXES, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def _cells(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's centroid and size for the coarsest grid with enough occupied cells."""
    target_cell_count = len(points.select(*_AXES).distinct().take(MIN_CELLS))
    for refinement in range(_MAX_REFINEMENTS):
        width = CELL_SIZE / 4**refinement
        cells, weights = _compute_centroids(
            points, [floor(asinh(axis) / width) for axis in _AXES]
        )
        if len(cells) >= target_cell_count:
            break
    return cells, weights


def _reseed_empty_clusters(
    centroids: np.ndarray, cells: np.ndarray, count: int
) -> np.ndarray:
    """Reseed empty clusters with the cells farthest from the existing centroids."""
    while len(centroids) < min(count, len(cells)):
        farthest = ((cells[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).argmax()
        centroids = np.vstack([centroids, cells[farthest]])
    return centroids


def customer_clusters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    clusters: int = 6,
    restarts: int = 20,
) -> DataFrame:
    """Group all buyers into ``clusters`` segments by recency, frequency and monetary value (RFM).

    Frequency and monetary value are log-transformed, and all three features are standardised.
    """
    buyers = materialize(dated_buyers(open_tables(spark, source), as_of), "buyers")
    points, buyer_count = _standardize_features(buyers)
    if not buyer_count:
        return buyers.withColumn("cluster", lit(0))

    cells, weights = _cells(points)
    fits = (_fit_cells(cells, weights, clusters, seed) for seed in range(restarts))
    _, centroids = min(fits, key=lambda fit: fit[0])

    for _ in range(MAX_ITERATIONS):
        previous = _reseed_empty_clusters(centroids, cells, clusters)
        centroids, _ = _compute_centroids(points, [_nearest_centre(previous)])
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() <= TOLERANCE
        ):
            break
    return points.withColumn("cluster", _nearest_centre(centroids)).drop(*_AXES)
