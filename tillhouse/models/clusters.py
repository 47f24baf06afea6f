"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns
from tillhouse.reports.customers import customer_activity

_FEATURE_COLUMNS = ("recency_days", "sale_rows", "revenue")
# Grid cell widths, in standard deviations, for binning customers before fitting. The first width
# that gives enough cells is used; a width of 0 gives one cell per distinct point.
_CELL_WIDTHS = (0.05, 1e-3, 1e-5, 1e-8, 0.0)
_CELLS_PER_CLUSTER = 20


def cluster_customers(
    fact: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's recency, sale count, revenue and k-means `cluster_id`.

    Features are log-transformed and standardised. Centroids are fitted to the weighted cells of a
    fine grid, whose cell count plateaus as the customer count grows. Each customer is then assigned
    to the nearest centroid. Clusters are numbered in ascending order of revenue.
    """
    customers = customer_activity(fact, sale_rows="count(*)")
    customers = customers.withColumn("revenue", F.expr("double(revenue)"))
    log_features = [f"log1p(greatest({feature}, 0))" for feature in _FEATURE_COLUMNS]
    moments = customers.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("cluster_id", F.lit(0))
    scaled_features = [
        f"({x} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for x, (mean, stddev) in zip(log_features, moments)
    ]

    for width in _CELL_WIDTHS:
        cells = _aggregate_grid_cells(customers, scaled_features, width)
        if (cell_count := cells.count()) >= _CELLS_PER_CLUSTER * num_clusters:
            break
    if (k := min(num_clusters, cell_count)) < 2:
        return customers.withColumn("cluster_id", F.lit(0))
    k_means = KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=width / 5)
    model = k_means.fit(
        cells.select(array_to_vector("middle").alias("features"), "weight")
    )

    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    squared_distances = ", ".join(
        " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(scaled_features, centroid)
        )
        for centroid in centroids
    )
    nearest_cluster = F.expr("int(array_position(distances, array_min(distances))) - 1")
    with_distances = customers.withColumn(
        "distances", F.expr(f"array({squared_distances})")
    )
    return with_distances.withColumn("cluster_id", nearest_cluster).drop("distances")


def _aggregate_grid_cells(
    customers: DataFrame, features: list[str], width: float
) -> DataFrame:
    """Return the centroid (`middle`) and customer count (`weight`) of each non-empty grid cell."""
    cell_coords = (
        f"floor({feature} / {width!r}D)" if width else feature for feature in features
    )
    centroid = f"array({', '.join(f'avg({feature})' for feature in features)})"
    return scratch.materialize(
        customers.groupBy(*aliased_columns(cell=f"array({', '.join(cell_coords)})"))
        .agg(*aliased_columns(middle=centroid, weight="count(*)"))
        .sortWithinPartitions("cell")
    )
